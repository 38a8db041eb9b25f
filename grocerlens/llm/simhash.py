"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint has the bits set in more than half of the document's shingle
hashes.  Fingerprints within a few bits of each other link documents, and
linked documents form components.

Distinct fingerprints are cut into five blocks of bits.  When at most three
bits differ, two blocks at least are equal, so fingerprints only meet in
shards that share two blocks.  Each shard's fingerprints form a BK-tree, whose
children are keyed by their integer Hamming distance to the parent, and a
search follows only the edges whose distance is within the radius.  The trees
stay inside tasks and have a bounded size; they are not broadcast, since all
of them together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.buckets import compare, slice_pairs
from grocerlens.llm.components import connected_components, merge_labels
from grocerlens.llm.word_arrays import slices
from grocerlens.session import checkpointed

#: Bits of each block, from the lowest.
BLOCKS = (13, 13, 13, 13, 12)
_CHUNK = 1 << 15


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lowered, white-space words, XXH64 (seed 42) of the joined shingles.

    A text of fewer words than a shingle is one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        runs = zip(*(words[at + k : min(at + _CHUNK, count) + k] for k in range(size)), strict=True)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row; a NULL text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([text_fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


class BKForest:
    """BK-trees over several groups at once, built and searched level by level."""

    def __init__(self, values: np.ndarray, nodes: np.ndarray, roots: np.ndarray):
        """``nodes``: indexes into ``values``; ``roots``: for each node, the first node of its group."""
        self.values = values
        keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        rest, at = nodes[nodes != roots], roots[nodes != roots]
        while len(rest):
            edge = at * 128 + np.bitwise_count(values[rest] ^ values[at])
            found, first, which = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(found)
            children.append(rest[first])
            below = rest != rest[first][which]
            rest, at = rest[below], rest[first][which][below]
        keys, children = np.concatenate(keys), np.concatenate(children)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def within(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) at most ``radius`` bits apart, each query searching the tree under its root."""
        at = roots
        while len(queries):
            distance = np.bitwise_count(self.values[queries] ^ self.values[at]).astype(np.int64)
            near = distance <= radius
            yield queries[near], at[near]
            low = np.searchsorted(self.keys, at * 128 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, at * 128 + distance + radius, "right")
            edges = high - low  # children in the radius lie together
            queries = np.repeat(queries, edges)
            at = self.children[np.repeat(low - np.cumsum(edges) + edges, edges) + np.arange(len(queries))]


def _link_shards(table: pa.Table, firsts: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """Links that span the near fingerprints of each group (columns a, b)."""
    values = table["fingerprint"].to_numpy().view(np.uint64)
    side, low, high = (table[c].to_numpy() for c in ("side", "low", "high"))
    root = np.repeat(firsts[:-1], np.diff(firsts))
    in_tree = (side == low) & (side[root] == low)
    forest = BKForest(values, np.flatnonzero(in_tree), root[in_tree])
    asking = np.flatnonzero(((side == high) & (side[root] == low)))
    labels = np.arange(len(values))
    for at in range(0, len(asking), 1024):
        part = asking[at : at + 1024]
        for a, b in forest.within(part, root[part], radius):
            labels = merge_labels(labels, a, b)
    linked = labels != np.arange(len(values))
    signed = values.view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])], ["a", "b"])


def _shards(value: Column, blocks: tuple[int, ...], equal: int) -> Column:
    """Keys of the shards a fingerprint belongs to: one for each choice of ``equal`` blocks."""
    parts, shift = [], 0
    for width in blocks:
        parts.append(F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1)))
        shift += width
    keys = []
    for number, chosen in enumerate(combinations(parts, equal)):
        key = F.lit(number).cast("long")
        for part in chosen:
            key = F.shiftleft(key, max(blocks)).bitwiseOR(part)
        keys.append(key)
    return F.array(*keys)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` (0 to
    3) bits; the component is the smallest ``doc_id`` reachable.  Empty, NULL and
    white-space texts have fingerprint zero and link like any other.  A row
    without a ``doc_id`` keeps its place and takes its group's component; a
    repeated row is just another member.  Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    if not 0 <= max_bits <= len(BLOCKS) - 2:
        raise ValueError(f"max_bits must be 0 to {len(BLOCKS) - 2}")
    marked = checkpointed(fingerprints(docs, shingle_words))
    classes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    keys = _shards(F.col("fingerprint"), BLOCKS, 2)
    members = classes.select(F.explode(keys).alias("bucket"), "fingerprint")
    links = compare(slice_pairs(members, "fingerprint"), partial(_link_shards, radius=max_bits), "a long, b long")
    groups = connected_components(links).toDF("fingerprint", "root")
    placed = checkpointed(classes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the near duplicates: of each group, the document with the smallest ``doc_id`` stays.

    Rows without a ``doc_id`` stay.  Exact repeats of a kept row stay too: they share its id.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
