"""Deal records to weighted shards by rendezvous hashing.

Each shard draws a number from a hash of the record's key and the shard, scaled
by its weight, and the highest draw wins.  A record's shard depends on nothing
but its key and the shards there are, so a new shard takes records only into
itself, and a removed one gives up only its own.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the records of a shard are numbered side by side.
NUMBERING_PARTS = 256
_DRAWS = 1 << 53


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard for a key: shards are numbered from 0, in proportion to their weights (0: none)."""
    draws = []
    for shard, weight in enumerate(weights):
        if weight < 0:
            raise ValueError("shard weights must not be negative")
        if weight:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(_DRAWS))
            draws.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a weight")
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """``records`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the records of a shard from 0 without gaps.  ``grown_shard`` is
    where the record goes once one more shard of ``new_weight`` is there: its old
    shard or the new one.  Rows with equal keys share a shard and have slots of
    their own; rows without a key all go to the shard that a NULL hashes to.
    Columns that the records have under these three names are replaced.
    """
    # All columns that can be hashed, so that the rows of a frequent key are numbered in many parts.
    spread = [F.col(f"`{field.name}`") for field in records.schema if not re.search("map<|variant", field.dataType.simpleString())]
    kept = [F.col(f"`{c}`") for c in records.columns if c not in ("shard", "slot", "grown_shard")]
    placed = records.select(
        F.struct(*kept).alias("record"),
        F.col(f"`{key}`").alias("key"),
        shard_of(F.col(f"`{key}`"), weights).alias("shard"),
        shard_of(F.col(f"`{key}`"), [*weights, new_weight]).alias("grown_shard"),
        F.pmod(F.xxhash64(*spread, F.lit("slot")), F.lit(NUMBERING_PARTS)).cast("int").alias("part"),
    )
    # Counts per shard and part: at most NUMBERING_PARTS rows for each shard, whatever the input.
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")) - 1
    numbered = placed.withColumn("slot", within.cast("long")).join(F.broadcast(before), ["shard", "part"])
    return numbered.select("record.*", "shard", (F.col("slot") + F.col("before")).alias("slot"), "grown_shard")
