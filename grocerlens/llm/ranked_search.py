"""Rank documents for many queries by weighted terms, reading only as far as needed.

Documents are dealt to shards of bounded size.  In a shard, each query term has a
list of its documents, the highest impact first.  A query reads its lists side by
side; every new document is scored at once by looking it up in the other lists, and
its places there count as seen.  The best position of a list is the end of its run
of seen places.  Documents not seen yet can't reach more than the impacts at these
positions add up to, so reading stops when that is strictly below the lowest score
kept; equal scores are therefore all found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.llm.word_arrays import ALPHANUMERIC, find_words, slices
from grocerlens.session import checkpointed

#: Queries taken together: at most so many bytes of text, and so many queries on average.
BLOCK_BYTES, BLOCK_QUERIES = 8 << 20, 4096
#: Documents of a shard, and the most impacts that a query's table of terms and documents holds.
SHARD_DOCUMENTS, TABLE_CELLS = 8192, 1 << 22
#: Entries read from each list at first; every further step reads twice as many.
FIRST_STEP = 32
_SHARD = "doc_ids array<long>, words binary, document binary, term binary, count binary"


@dataclass
class Queries:
    """Distinct terms of a block of queries by hash, and the terms of each query."""

    terms: np.ndarray
    of_query: list[np.ndarray]

    @property
    def shard_documents(self) -> int:
        return min(SHARD_DOCUMENTS, max(TABLE_CELLS // max((len(t) for t in self.of_query), default=1), 64))


def _queries(texts: list[str | None]) -> Queries:
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    terms, which = np.unique(words.hashes, return_inverse=True)
    return Queries(terms, [np.unique(which[a:b]) for a, b in zip(words.doc_first, words.doc_first[1:], strict=False)])


def _index(batches: Iterator[pa.RecordBatch], queries: Broadcast) -> Iterator[pa.RecordBatch]:
    """Shards of documents: their word counts, and how often each has which query term."""
    terms, most = queries.value.terms, queries.value.shard_documents
    held: list[tuple] = []
    n_held = 0

    def shard() -> pa.RecordBatch:
        ids, *parts = zip(*held, strict=True)
        ids = pa.concat_arrays(ids)
        whole = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        return pa.RecordBatch.from_arrays([whole, *(pa.array([np.concatenate(p).tobytes()], pa.binary()) for p in parts)],
                                          ["doc_ids", "words", "document", "term", "count"])

    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"], ALPHANUMERIC, lower=True)
            at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
            wanted = np.flatnonzero(terms[at] == words.hashes) if len(terms) else np.zeros(0, np.int64)
            document = np.repeat(np.arange(part.num_rows), words.per_document)[wanted]
            pairs, count = np.unique(document * max(len(terms), 1) + at[wanted], return_counts=True)
            document, term = np.divmod(pairs, max(len(terms), 1))
            held.append((part["doc_id"], words.per_document, (document + n_held).astype(np.int32), term.astype(np.int32), count.astype(np.int32)))
            n_held += part.num_rows
            if n_held >= most:
                yield shard()
                held.clear()
                n_held = 0
    if held:
        yield shard()


def _totals(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; term -1 counts the documents with words, term -2 their words."""
    found, documents, words = np.zeros(n_terms, np.int64), 0, 0
    for batch in batches:
        for term, n in zip(batch["term"], batch["words"], strict=True):
            n = np.frombuffer(n.as_buffer(), np.int64)
            found += np.bincount(np.frombuffer(term.as_buffer(), np.int32), minlength=n_terms)
            documents, words = documents + int((n > 0).sum()), words + int(n.sum())
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *held]), pa.array([documents, words, *found[held]])], ["term", "n"])


@dataclass
class ImpactLists:
    """The lists of a shard, one after another: documents and impacts, highest impact first."""

    firsts: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    n_documents: int

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best for ``terms`` and their scores, all of at least ``floor``."""
        terms = terms[self.firsts[terms + 1] > self.firsts[terms]]
        firsts, sizes = self.firsts[terms], self.firsts[terms + 1] - self.firsts[terms]
        lists = np.repeat(np.arange(len(terms)), sizes)
        places = np.arange(len(lists)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        entries = np.repeat(firsts, sizes) + places
        impact = np.zeros((len(terms), self.n_documents), np.int64)
        place = np.full(impact.shape, -1, np.int32)
        impact[lists, self.documents[entries]] = self.impacts[entries]
        place[lists, self.documents[entries]] = places
        seen = np.zeros((len(terms), int(sizes.max(initial=0)) + 1), bool)
        scores = np.full(self.n_documents, -1, np.int64)
        read, step = 0, FIRST_STEP
        while read < sizes.max(initial=0):
            depth = np.arange(read, read + step)
            new = np.unique(self.documents[(firsts[:, None] + depth)[depth < sizes[:, None]]])
            new = new[scores[new] < 0]
            scores[new] = impact[:, new].sum(axis=0)
            found = place[:, new]
            lists, _ = np.nonzero(found >= 0)
            seen[lists, found[found >= 0]] = True
            run = seen.argmin(axis=1)  # places seen without a gap; the last column is never seen
            limit = int(self.impacts[firsts + np.maximum(run - 1, 0)][run < sizes].sum())
            if (scores >= 0).sum() >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            if limit < floor:
                break
            read, step = read + step, step * 2
        kept = np.flatnonzero(scores >= max(floor, 1))
        return kept, scores[kept]


def _search(batches: Iterator[pa.RecordBatch], queries: Broadcast, weights: np.ndarray, documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for each query."""
    empty = np.zeros(0, np.int64)
    best = [(empty, pa.array([], pa.int64()))] * len(queries.value.of_query)
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch["doc_ids"][row].values
            n, document, term, count = (
                np.frombuffer(batch[c][row].as_buffer(), t).astype(np.int64)
                for c, t in (("words", np.int64), ("document", np.int32), ("term", np.int32), ("count", np.int32))
            )
            length = 50 + 50 * n * documents // max(words, 1)
            impacts = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[document]))
            order = np.lexsort((document, -impacts, term))
            firsts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            lists = ImpactLists(firsts, document[order], impacts[order], len(ids))
            for query, terms in enumerate(queries.value.of_query):
                scores, kept = best[query]
                new, new_scores = lists.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
                if len(new):
                    scores, kept = np.concatenate([scores, new_scores]), pa.concat_arrays([kept, ids.take(pa.array(new))])
                    order = np.lexsort((kept.fill_null(np.iinfo(np.int64).min).to_numpy(), -scores))[:k]
                    best[query] = scores[order], kept.take(pa.array(order))
    for query, (scores, kept) in enumerate(best):
        if len(scores):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), query, np.int32)), kept, pa.array(scores)], ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search for a block of queries small enough for every task to hold."""
    spark = docs.sparkSession
    texts: dict = {}
    for row in items.collect():
        texts[row.item_id] = f"{texts.get(row.item_id, '')}\n{row.text or ''}"
    queries = _queries(list(texts.values()))
    shared = spark.sparkContext.broadcast(queries)
    shards = checkpointed(docs.select("doc_id", "text").mapInArrow(partial(_index, queries=shared), _SHARD))
    counted = shards.select("term", "words").mapInArrow(partial(_totals, n_terms=len(queries.terms)), "term long, n long")
    totals = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, words = totals.pop(-1, 0), totals.pop(-2, 0)
    weights = np.zeros(len(queries.terms), np.int64)
    for term, holding in totals.items():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    search = partial(_search, queries=shared, weights=weights, documents=documents, words=words, k=k)
    found = shards.mapInArrow(search, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame(list(enumerate(texts)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for the text of each item.

    Terms are runs of letters, digits and non-ASCII characters in the whole text,
    A-Z lowered.  Rare terms weigh more, repeats in a document add less and less, and
    long documents score lower.  Scores are integers above 0, so they don't depend on
    how rows are dealt; equal ones rank by ``doc_id``, a missing id first.

    NULL and empty texts have no terms: as documents they are never found, as items
    they find nothing.  Items with the same id (a missing one included) are one query
    for all their terms.  Repeated documents are found as often as they occur.  Other
    columns are not read.  Items are taken in blocks that every task can hold.
    """
    wanted = items.select("item_id", "text").distinct()
    size = wanted.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(-(-size.bytes // BLOCK_BYTES), -(-size.n // BLOCK_QUERIES), 1)
    found = None
    for block in range(blocks):
        part = wanted if blocks == 1 else wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        result = _search_block(docs, part, k)
        found = result if found is None else found.unionByName(result)
    return found
