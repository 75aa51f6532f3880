"""Ship Python task code with the job.

Pandas UDFs refer to functions of this package.  Spark pickles them by
reference by default, which needs the package installed on every executor.
Modules registered here are pickled by value instead, so a job also runs
where only the driver has the package (for example, a notebook or a
``spark-submit`` without ``--py-files``).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value in tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
