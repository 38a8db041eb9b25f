"""Remove passages that repeat earlier text, window by window of a fixed number of words.

Every window that could repeat gets a Rabin-Karp hash, Spark finds the first
place of each hash, and every later place is removed; overlapping windows merge
into maximal intervals.

Most windows are unique, and need not be shuffled to know it.  Within each
window the smallest hash of its shorter word runs is its anchor; equal windows
have equal anchors, so a window whose anchor is unique in the corpus is unique
itself.  Only windows with repeated anchors are hashed and counted.

A passage shared by a third of all documents stays cheap: each task settles
its own repeats and passes on one row for each distinct hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grocerlens.llm.word_arrays import Words, as_long, complete_runs, find_words, run_hashes, sliding_minimum, slices, text_bytes


def _anchors(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, anchor hash and anchor position of every window that lies in one document."""
    least, at = sliding_minimum(run_hashes(words.hashes, run), window - run + 1)
    starts = np.flatnonzero(complete_runs(words, window)[: len(least)])
    return starts, least[starts], at[starts]


def _document_of(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.doc_first, positions, "right") - 1


def _anchor_rows(batches: Iterator[pa.RecordBatch], window: int, run: int) -> Iterator[pa.RecordBatch]:
    """Anchors of each document; those that a slice repeats have a salt, but for one that stands for all."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"])
            _, hashes, at = _anchors(words, window, run)
            at, first = np.unique(at, return_index=True)
            hashes = hashes[first]
            _, first, copies = np.unique(hashes, return_index=True, return_counts=True)
            salt, times = np.arange(1, len(at) + 1, dtype=np.int32), np.ones(len(at), np.int32)
            salt[first], times[first] = 0, copies
            docs = part["doc_id"].take(pa.array(_document_of(words, at)))
            yield pa.RecordBatch.from_arrays([as_long(hashes), pa.array(salt), docs, pa.array(times)], ["anchor", "salt", "doc_id", "times"])


def _window_rows(batches: Iterator[pa.RecordBatch], window: int, run: int) -> Iterator[pa.RecordBatch]:
    """Windows with repeated anchors: the first of each hash in a slice, and runs of later ones (salted)."""
    for batch in batches:
        for part in slices(batch.filter(batch["anchors"].is_valid())):
            words = find_words(part["text"])
            starts, anchors, _ = _anchors(words, window, run)
            starts = starts[np.isin(anchors, part["anchors"].flatten().to_numpy().view(np.uint64))]
            hashes = run_hashes(words.hashes, window)[starts]
            row = _document_of(words, starts)
            docs, places = part["doc_id"].to_numpy()[row], starts - words.doc_first[row]
            order = np.lexsort((places, docs, hashes))
            new = np.ones(len(order), bool)
            new[1:] = hashes[order][1:] != hashes[order][:-1]
            group = np.cumsum(new) - 1
            head = order[new][group]  # where the hash of each window (in sorted order) comes first
            later = np.zeros(len(order), bool)
            later[order] = (docs[order] != docs[head]) | (places[order] != places[head])
            alone = np.zeros(len(order), bool)
            alone[order[new]] = True
            # Later windows of a document that follow one another are one row.
            runs = np.flatnonzero(later)
            begins = np.ones(len(runs), bool)
            begins[1:] = (np.diff(starts[runs]) != 1) | (row[runs][1:] != row[runs][:-1])
            lengths = np.diff(np.append(np.flatnonzero(begins), len(runs)))
            kept = np.concatenate([np.flatnonzero(alone), runs[begins]])
            salt = np.concatenate([np.zeros(alone.sum(), np.int32), np.arange(1, begins.sum() + 1, dtype=np.int32)])
            count = np.concatenate([np.ones(alone.sum(), np.int32), lengths.astype(np.int32)])
            columns = [as_long(hashes[kept]), pa.array(salt), pa.array(docs[kept]), pa.array(places[kept].astype(np.int32)), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "salt", "doc_id", "start", "windows"])


def _cut(batches: Iterator[pa.RecordBatch], window: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that removed windows cover, the word counts and the intervals."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"])
            total, rows = len(words.starts), part.num_rows
            spans = part["spans"]
            packed = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(rows), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            low = words.doc_first[row] + (packed >> 32)
            high = np.minimum(low + (packed & 0xFFFFFFFF) + window - 1, words.doc_first[row + 1])
            change = np.bincount(low, minlength=total + 1) - np.bincount(high, minlength=total + 1)
            removed = np.cumsum(change)[:total] > 0
            of = np.repeat(np.arange(rows), words.per_document)
            # Maximal intervals: removed words that follow one another in a document.
            joined = np.zeros(total + 1, bool)
            joined[1:total] = removed[1:] & removed[:-1] & (of[1:] == of[:-1])
            begins = np.flatnonzero(removed & ~joined[:-1])
            ends = np.flatnonzero(removed & ~joined[1:]) + 1
            _, offsets = text_bytes(part["text"])
            until = np.where(ends == words.doc_first[of[begins] + 1], offsets[of[begins] + 1], np.append(words.starts, 0)[ends])
            edge = np.zeros(len(words.data) + 1, np.int8)
            np.add.at(edge, words.starts[begins], 1)
            np.add.at(edge, until, -1)
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            left = np.concatenate([[0], np.cumsum(keep)])[offsets]
            text = pa.StringArray.from_buffers(rows, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(words.data[keep].tobytes()))
            counted = np.concatenate([[0], np.cumsum(removed)])
            gone = counted[words.doc_first[1:]] - counted[words.doc_first[:-1]]
            shift = words.doc_first[of[begins]]
            intervals = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(begins, words.doc_first).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((begins - shift).astype(np.int32)), pa.array((ends - shift).astype(np.int32))], ["first", "end"]),
            )
            made = {"text": text, "n_words": pa.array(words.per_document), "n_removed": pa.array(gone), "removed": intervals}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else part[c] for c in columns], columns)


def remove_repeats(docs: DataFrame, window: int = 20, run: int = 10) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_words``, ``n_removed`` and the ``removed`` intervals.

    Words are parted by white space.  A window is ``window`` consecutive words
    of one document; it is removed when the same words also start earlier (a
    smaller ``doc_id``, or an earlier word of the same document).  Windows are
    judged on the input, not on what is left.  ``removed`` holds maximal
    intervals of word numbers, ``first`` included and ``end`` not.  ``run`` is
    the length of the word runs that serve as anchors, below ``window``.

    Texts shorter than a window, empty texts and rows without a ``doc_id`` come
    back whole, a NULL text as an empty one.  Rows that repeat a ``doc_id`` count as one place:
    what repeats between them stays.  Other columns are not read.
    """
    return _remove(docs.select("doc_id", "text"), window, run)


def cut_repeats(docs: DataFrame, window: int = 20, run: int = 10) -> DataFrame:
    """``docs`` with all their columns, the ``text`` as :func:`remove_repeats` leaves it.

    A column ``n_chars`` is set to the new length; all others come back as they were, whatever
    their names.  Texts that lose every word stay as empty texts.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    carried = [F.struct(*(F.col(f"`{c}`") for c in others)).alias("others")] if others else []
    cut = _remove(docs.select("doc_id", "text", *carried), window, run)
    columns = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def _remove(docs: DataFrame, window: int, run: int) -> DataFrame:
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    anchors = known.mapInArrow(partial(_anchor_rows, window=window, run=run), "anchor long, salt int, doc_id long, times int")
    everywhere = F.sum("times").over(Window.partitionBy("anchor", "salt"))
    repeated = anchors.withColumn("n", everywhere).where("salt <> 0 OR n > 1").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # Both joins deal the same columns out alike, so that Spark can use one shuffle of the texts for both.
    made = T.StructType.fromDDL("n_words long, n_removed long, removed array<struct<first: int, end: int>>")
    windows = docs.join(repeated, "doc_id", "left").mapInArrow(
        partial(_window_rows, window=window, run=run), "hash long, salt int, doc_id long, start int, windows int"
    )
    place = F.rank().over(Window.partitionBy("hash", "salt").orderBy("doc_id", "start"))
    later = windows.withColumn("place", place).where("salt <> 0 OR place > 1")
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("windows").cast("long"))
    spans = later.groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))
    fields = [*(T.StructField(f.name, f.dataType) for f in docs.schema), *made]
    return docs.join(spans, "doc_id", "left").mapInArrow(partial(_cut, window=window, columns=[f.name for f in fields]), T.StructType(fields))
