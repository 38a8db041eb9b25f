"""Name folding: one key for spellings that differ only in case, accents or spacing.

Spark has no Unicode normalisation function, so the fold runs as an
Arrow-batched pandas UDF.  Callers apply it after aggregating by the stored
spelling, so it sees each distinct spelling once rather than every order row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case and normalise white space."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def folded(col: str | Column) -> Column:
    """Column form of :func:`fold_text`.

    The UDF body is defined here, inside the call, so it is shipped to the
    Python workers by value and they need nothing but the standard library
    and pandas installed.  The optimiser takes it for non-deterministic, which
    keeps filters on the folded text from moving below the aggregation, where
    they would fold every row.
    """

    def fold_series(values: pd.Series) -> pd.Series:
        def fold(value: str) -> str:
            decomposed = unicodedata.normalize("NFKD", value)
            bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(bare.lower().split())

        return values.map(fold, na_action="ignore")

    fold_column = F.pandas_udf(fold_series, T.StringType()).asNondeterministic()
    return fold_column(F.col(col) if isinstance(col, str) else col)


def folded_spellings(df: DataFrame, column: str, key: str) -> DataFrame:
    """Each stored spelling of ``column`` with its folded ``key``; spellings without one are left out."""
    return df.select(column).distinct().withColumn(key, folded(column)).where(F.col(key) != "")
