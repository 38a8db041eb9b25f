"""Pack tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full sequences and a rest.  The
pieces are packed by their histogram: lengths are placed longest first, each in
the packs that hold least so far, as many of it as they have room for.  Packs that
hold the same are placed together, so the work on the histogram depends on the
sequence length alone, not on the number of documents.  Every piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grocerlens.llm.word_arrays import find_words, slices
from grocerlens.session import checkpointed

#: Text tokenised at a time inside a task.
_SLICE_BYTES = 4 << 20
#: Words whose ids a worker keeps, about: beyond them it starts anew.
WORDS_KEPT = 1 << 21
_PIECES = "part int, nth long, doc_id long, start long, length long, ids binary, doc_tokens long"


class Run(NamedTuple):
    """Pieces of one length with neighbouring ranks, ``copies`` of them in each of ``packs`` sequences in a row."""

    length: int
    first_rank: int
    copies: int
    packs: int
    first_sequence: int
    offset: int


def lay_out(histogram: dict[int, int], room: int) -> list[Run]:
    """Where the pieces of each length go, for a histogram of lengths up to ``room``.

    The number of runs is bounded by ``room``: a piece fills a pack to within its
    own length, so what is left at least halves each time a pack is used again.
    """
    open_packs: list[tuple[int, int, int]] = []  # tokens held, first sequence, sequences
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        placed, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= room:
                held, first, packs = heapq.heappop(open_packs)
            else:
                held, first, packs = 0, sequences, max(left // (room // length), 1)
                sequences += packs
            used = min(packs, left)
            copies = min((room - held) // length, left // used)
            if used < packs:
                heapq.heappush(open_packs, (held, first + used, packs - used))
            runs.append(Run(length, placed, copies, used, first, held))
            placed, left = placed + copies * used, left - copies * used
            if held + copies * length < room:
                heapq.heappush(open_packs, (held + copies * length, first, used))
    return runs


class WordIds:
    """Ids of the words met so far, found by hash.

    The tokenizer never joins what white space parts, so each distinct word is encoded once.
    """

    def __init__(self, tokenizer: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.array([self.end_id], np.uint32)

    def _learn(self, hashes: np.ndarray, spelled: list[bytes]) -> None:
        """Add new words, sorted by hash."""
        ids, sizes = [self.ids], []
        for at in range(0, len(spelled), 10_000):
            texts = [word.decode("utf-8", "replace") for word in spelled[at : at + 10_000]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        sizes = np.array(sizes, np.int32)
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.hashes = np.insert(self.sizes, at, sizes), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate(ids)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, an end behind each, and how many each text has."""
        words = find_words(texts)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS_KEPT:
            self._forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [words.data[a:b].tobytes() for a, b in spans])
        at = np.searchsorted(self.hashes, distinct)
        begins, sizes = np.append(self.begins[at], 0), np.append(self.sizes[at], 1)
        tokens = np.insert(which, words.doc_first[1:], len(distinct))
        taken = sizes[tokens]
        ends = np.concatenate([[0], np.cumsum(taken, dtype=np.int64)])
        flat = self.ids[np.repeat(begins[tokens] - ends[:-1], taken) + np.arange(ends[-1])]
        return flat, np.diff(ends[words.doc_first + np.arange(len(texts) + 1)])


_known: dict[int, WordIds] = {}


def _words_of(tokenizer: Broadcast, end_id: int) -> WordIds:
    """The worker's words for one tokenizer; they last from task to task."""
    if id(tokenizer.value) not in _known or _known[id(tokenizer.value)].end_id != end_id:
        _known.clear()
        _known[id(tokenizer.value)] = WordIds(tokenizer.value, end_id)
    return _known[id(tokenizer.value)]


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, room: int) -> Iterator[pa.RecordBatch]:
    """Pieces of every document, numbered within the partition by length."""
    words = _words_of(tokenizer, end_id)
    context = TaskContext.get()
    part, seen = context.partitionId() if context else 0, np.zeros(room + 1, np.int64)
    for batch in batches:
        for texts in slices(batch, most_bytes=_SLICE_BYTES):
            ids, tokens = words.of_texts(texts["text"])
            pieces = -(-tokens // room)
            document = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
            length = np.minimum(tokens[document] - start, room)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=room + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
            nth += seen[length]
            seen += counts
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * np.int32(4)
            columns = {
                "part": pa.array(np.full(len(length), part, np.int32)),
                "nth": pa.array(nth),
                "doc_id": texts["doc_id"].take(pa.array(document)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]),
                "doc_tokens": pa.array(tokens[document]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def cut_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, sequence_tokens: int = 4096) -> DataFrame:
    """Every document's tokens in pieces of up to ``sequence_tokens``, saved for :func:`place_pieces`.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers) and ``doc_tokens``;
    ``part`` and ``nth`` number the pieces of each length.

    ``tokenizer_file`` is a file of the tokenizers library whose tokens never span
    white space; it defaults to the word-based one in the folder ``TOKENIZER_DIR``.
    ``end_id`` ends every document.  A NULL or empty text is that end alone.  Every
    row is cut, repeated and missing ids included; other columns are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        tokenizer = docs.sparkSession.sparkContext.broadcast(source.read())
    cut = partial(_cut, tokenizer=tokenizer, end_id=end_id, room=sequence_tokens)
    return checkpointed(docs.select("doc_id", "text").mapInArrow(cut, _PIECES))


def place_pieces(pieces: DataFrame, sequence_tokens: int = 4096) -> DataFrame:
    """Pieces with their ``sequence_id`` (from 0, without gaps) and their ``offset`` in the sequence.

    ``pieces`` come from :func:`cut_documents`; columns may have been added or left
    out but for ``part``, ``nth`` and ``length``.  What isn't carried along isn't
    shuffled.  Pieces of a sequence follow one another without gaps.
    """
    counts = checkpointed(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        lay_out(histogram, sequence_tokens),
        "length long, first_rank long, copies int, packs long, first_sequence long, held int",
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    end_rank = F.col("first_rank") + F.col("copies") * F.col("packs")
    met = ranked.join(F.broadcast(runs), "length").where((F.col("first_rank") < F.col("base") + F.col("n")) & (end_rank > F.col("base")))
    # One struct, so that no column of the pieces can clash with these.
    run = F.struct("base", "first_rank", "copies", "packs", "first_sequence", "held").alias("_run")
    placed = pieces.join(met.select("part", "length", run), ["part", "length"])
    within = F.col("_run.base") + F.col("nth") - F.col("_run.first_rank")
    return placed.where((within >= 0) & (within < F.col("_run.copies") * F.col("_run.packs"))).select(
        *(pieces[c] for c in pieces.columns if c not in ("part", "nth")),
        (F.col("_run.first_sequence") + F.floor(within / F.col("_run.copies"))).cast("long").alias("sequence_id"),
        (F.col("_run.held") + within % F.col("_run.copies") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, sequence_tokens: int = 4096) -> DataFrame:
    """Pieces of :func:`cut_documents`, ids included, where :func:`place_pieces` puts them."""
    return place_pieces(cut_documents(docs, tokenizer_file, end_id, sequence_tokens), sequence_tokens)
