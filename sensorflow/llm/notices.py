"""Licence notices to look for, by SPDX identifier.

The wording is that of the licences' own notices and of the short lines commonly
put in their place.  Matching ignores case and punctuation.  A notice that grants
no licence has an identifier of its own, as SPDX provides with ``LicenseRef-``.
"""

from __future__ import annotations

PUBLISHED = "as published by the Free Software Foundation"
LATER = "of the License, or (at your option) any later version"

NOTICES: list[tuple[str, str]] = [
    ("AGPL-3.0-only", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0-or-later", f"under the terms of the GNU Affero General Public License {PUBLISHED}, either version 3 {LATER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0-only", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0-or-later", f"under the terms of the GNU General Public License {PUBLISHED}; either version 2 {LATER}"),
    ("GPL-3.0-only", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", f"under the terms of the GNU General Public License {PUBLISHED}, either version 3 {LATER}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("LGPL-2.1-or-later", f"under the terms of the GNU Lesser General Public License {PUBLISHED}; either version 2.1 {LATER}"),
    ("LGPL-3.0-or-later", f"under the terms of the GNU Lesser General Public License {PUBLISHED}; either version 3 {LATER}"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# Source files often name their licence by a tag with its identifier.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in NOTICES}) if not name.startswith("LicenseRef-")]
