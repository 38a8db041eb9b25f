"""Connected components of a graph too large for one machine, by hashed contraction.

Every round, each node points at the neighbour (or itself) with the smallest
hash, pointers are followed, and links are rewritten between the nodes pointed
at.  Hashes change each round, so pointer chains stay short and the graph
shrinks by a constant factor: a few rounds settle near-duplicate groups, and a
group holding a third of all nodes costs one combined row per task.  Each
round is saved with ``checkpoint()``, so lost executors cost one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (long columns ``a`` and ``b``).

    The component is its smallest node.  Repeated links, loops and links with a
    NULL end are ignored; nodes without a link to another node have no row.
    """
    edges = checkpointed(_tidy(links.select("a", "b")))
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(_ranked("b", len(steps))).alias("best"))
        step = checkpointed(nearest.select("a", F.least("best", _ranked("a", len(steps)))["node"].alias("parent")))
        steps.append(step)
        ends = edges.join(step.toDF("a", "pa"), "a").join(step.toDF("b", "pb"), "b")
        edges = checkpointed(_tidy(ends.select(F.col("pa").alias("a"), F.col("pb").alias("b"))))
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = steps.pop().toDF("node", "root")
    # The last round left no link, so its parents are final; earlier rounds look theirs up.
    while steps:
        step = steps.pop().toDF("node", "parent")
        later = found.toDF("parent", "root")
        found = step.join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    found = checkpointed(found)
    smallest = found.groupBy("root").agg(F.min(F.least("node", "root")).alias("component"))
    return found.join(smallest, "root").select("node", "component")


def _ranked(node: str, turn: int) -> Column:
    """A node with its hash of this round in front, for comparisons."""
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("node"))


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link between two different nodes once."""
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ordered.distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (smallest member of each item's group) after linking items ``a`` and ``b`` pairwise."""
    while not np.array_equal(labels[a], labels[b]):
        low = np.minimum(labels[a], labels[b])
        for ends in (labels[a], labels[b]):
            np.minimum.at(labels, ends, low)
        while not np.array_equal(further := labels[labels], labels):
            labels = further
    return labels
