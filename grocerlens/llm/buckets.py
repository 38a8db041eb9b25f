"""Compare the members of hash buckets with one another, whatever the buckets' sizes.

A large bucket is cut into slices, and each pair of slices meets in a group of
its own, so a bucket holding a third of all rows is spread over many tasks and
no task holds more than two slices.  Groups give back links that span what
they found, or counts per member, never every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a slice.
SLICE_ROWS = 2048


def slice_pairs(members: DataFrame, member: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Rows of ``members`` (with a long column ``bucket``) dealt to the groups in which they are compared.

    Adds ``low`` and ``high``, the two slices that meet, and ``side``, the
    slice the row is from.  Buckets of one member are left out.  Rows come
    sorted by group, low slice first.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    cut = sizes.select("bucket", F.ceil(F.col("size") / slice_rows).cast("int").alias("slices"))
    placed = members.join(cut, "bucket").withColumn("side", F.pmod(F.xxhash64(member), F.col("slices")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    dealt = met.select(*members.columns, "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    return dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "side", member)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, each with the first row of every group and the row count."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        firsts = _first_rows(table)
        if len(firsts) > 2:
            yield table.slice(0, firsts[-2]), firsts[:-1]
        held = table.slice(firsts[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _first_rows(table)


def _first_rows(table: pa.Table) -> np.ndarray:
    new = np.ones(table.num_rows + 1, bool)
    new[1:-1] = False
    for name in ("bucket", "low", "high"):
        values = table[name].to_numpy()
        new[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def compare(pairs: DataFrame, within: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``within`` to the groups of :func:`slice_pairs`, some groups at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, firsts in whole_groups(batches):
            yield from within(table, firsts)

    return pairs.mapInArrow(run, schema)
