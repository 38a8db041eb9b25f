"""Operators for preparing language-model training text: scoring, sharding, tokenising, filtering and de-duplicating.

Nothing else in the library imports this package.  Each module holds one
operator that takes and returns DataFrames; :mod:`grocerlens.llm.jobs` has the
runnable jobs over a folder of tables.
"""
