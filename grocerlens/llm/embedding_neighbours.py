"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes form a key in each of
several tables, and vectors that share a key in any table are compared exactly.
Equal vectors are one class throughout, so copies cost nothing.  Near pairs are
counted where they are found and only spanning links leave a task; links form
components across the cluster.

At a cosine of 0.98 two vectors share a given table's key with a chance of
about 0.34, so sixteen tables miss one pair in about a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.buckets import compare, slice_pairs
from grocerlens.llm.components import connected_components, merge_labels
from grocerlens.session import checkpointed


@lru_cache(4)
def _hyperplanes(dimensions: int, tables: int, planes: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((dimensions, tables * planes)).astype(np.float32)


def _keys(batches: Iterator[pa.RecordBatch], tables: int, planes: int) -> Iterator[pa.RecordBatch]:
    """Adds the key of each vector in each table."""
    for batch in batches:
        vectors = batch["embedding"]
        sizes = vectors.value_lengths().to_numpy()
        flat, ends = vectors.flatten().to_numpy(), np.cumsum(sizes)
        keys = np.zeros((len(sizes), tables), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            signs = flat[(ends[rows] - size)[:, None] + np.arange(size)] @ _hyperplanes(int(size), tables, planes) > 0
            keys[rows] = signs.reshape(len(rows), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * tables), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])


def _compare(table: pa.Table, firsts: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """For each class with near classes the number of vectors in them (a, n), and links that span what is near (a, b)."""
    table = table.combine_chunks()
    ids, copies, at_table = (table[c].to_numpy() for c in ("class_id", "copies", "at_table"))
    keys = np.stack(table["keys"].to_numpy())
    vectors = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    side, low, high = (table[c].to_numpy() for c in ("side", "low", "high"))
    counts, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        split = a if low[a] == high[a] else a + int(np.searchsorted(side[a:b], high[a]))
        left = slice(a, b) if split == a else slice(a, split)
        i, j = np.nonzero(vectors[left] @ vectors[split:b].T >= least)
        i, j = i + a, j + split
        if split == a:
            i, j = i[i < j], j[i < j]
        # A pair counts in the first table in which the two share a key.
        earlier = at_table[a]
        new = ~(keys[i, :earlier] == keys[j, :earlier]).any(axis=1)
        i, j = i[new], j[new]
        np.add.at(counts, i, copies[j])
        np.add.at(counts, j, copies[i])
        labels = merge_labels(labels, i, j)
    near, linked = np.flatnonzero(counts), np.flatnonzero(labels != np.arange(len(labels)))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([ids[near], ids[linked]])),
            pa.array(np.concatenate([ids[near], ids[labels[linked]]])),
            pa.array(np.concatenate([counts[near], np.zeros(len(linked), np.int64)])),
        ],
        ["a", "b", "n"],
    )


def _usable(vector: str) -> Column:
    """Not NULL, not zero, and every component a finite number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_embeddings(vectors: DataFrame, least: float = 0.98, tables: int = 16, planes: int = 16) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link when their ``label`` is equal and their cosine is ``least`` or
    more.  ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks it.  Vectors that are NULL,
    empty or zero, that hold a NULL or a number that isn't finite, or that have
    no label link with nothing.  So do vectors of different lengths with each
    other.  Equal rows are vectors of their own; other columns are not read.
    """
    # Two hashes with different seeds tell vectors apart as one of 128 bits would.
    same = {"h1": F.xxhash64("label", "embedding"), "h2": F.xxhash64("embedding", F.lit(1), "label")}
    marked = vectors.select("vec_id", "label", "embedding").withColumns(same)
    marked = marked.withColumn("usable", _usable("embedding") & F.col("label").isNotNull())
    first = [F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")]
    classes = checkpointed(marked.where("usable").groupBy("h1", "h2").agg(*first))
    kinds = "class_id long, copies long, label long, embedding array<float>, keys array<long>"
    columns = ["class_id", "copies", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding")]
    keyed = classes.select(*columns).mapInArrow(partial(_keys, tables=tables, planes=planes), kinds)
    placed = keyed.select("*", F.posexplode("keys").alias("at_table", "key"))
    bucket = F.xxhash64("label", F.size("embedding"), "at_table", "key").alias("bucket")
    members = placed.select(bucket, "class_id", "copies", "at_table", "keys", "embedding")
    found = checkpointed(compare(slice_pairs(members, "class_id"), partial(_compare, least=least), "a long, b long, n long"))
    near = found.where("n > 0").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("near"))
    groups = connected_components(found.where("a <> b").select("a", "b")).toDF("class_id", "component_id")
    known = classes.select("h1", "h2", "class_id", "copies").join(near, "class_id", "left").join(groups, "class_id", "left")
    named = known.select(
        "h1",
        "h2",
        F.lit(True).alias("usable"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        F.coalesce("component_id", "class_id").alias("component"),
    )
    joined = marked.select("vec_id", "h1", "h2", "usable").join(named, ["h1", "h2", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
