"""Corpus preparation for language-model training: de-duplication, secret and
licence scans, quality scoring, decontamination, mixing, tokenised output,
page extraction and sharding.

Every operator takes and returns DataFrames.  ``queries`` applies them to a
folder of tables (``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels``).
"""
