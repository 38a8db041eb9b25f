"""Deterministic ordering for leaderboards.

Report sorts often fall on rounded values, so ties are common; every top-k
here ends its sort on the group key so the cut is reproducible.  ``limit``
after ``orderBy`` plans as ``TakeOrderedAndProject``: each task keeps only its
own k best rows, so a top-k never sorts or moves the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def largest(measure: str) -> Column:
    return F.col(measure).desc_nulls_last()


def smallest(measure: str) -> Column:
    return F.col(measure).asc_nulls_first()


def by_key(*keys: str) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)
