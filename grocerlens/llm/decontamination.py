"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of the short word runs in every sliding
window: two texts that share a whole window share that fingerprint too, so no
sufficiently long shared passage is missed.  Documents and benchmark items join
on fingerprints, and each hit is extended word by word to see whether a whole
window around it agrees.

Benchmark items shorter than a window are one fingerprint each, and match only
as a whole.

Documents send on only the fingerprints that a bitmap of the benchmark's
fingerprints lets through.  The bitmap has a fixed size whatever the benchmark
holds; the join behind it decides, so a full bitmap costs time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.word_arrays import ALPHANUMERIC, Words, as_long, complete_runs, find_words, run_hashes, sliding_minimum, slices
from grocerlens.session import checkpointed

#: The bitmap has this many bits (512 KiB).
BITMAP_BITS = 1 << 22
_MARKS = "array<struct<fingerprint: long, start: int, length: int, before: array<long>, after: array<long>>>"


def _chosen(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word position of the run chosen in each window, every position once."""
    least, at = sliding_minimum(run_hashes(words.hashes, run), window - run + 1)
    whole = complete_runs(words, window)[: len(least)]
    at, first = np.unique(at[whole], return_index=True)
    return least[whole][first], at


def _lists(values: pa.Array, width: int) -> pa.Array:
    """``values`` as lists of ``width`` each."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width, dtype=np.int32)), values)


def _mark(
    batches: Iterator[pa.RecordBatch], key: str, window: int, run: int, short: list[int], bitmap: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Key, word count and fingerprints of each text, each with the word hashes around it.

    Documents have a ``bitmap`` and look for short items of the ``short``
    lengths anywhere; benchmark items have none and give their whole text if it
    is shorter than a window.
    """
    reach = window - run
    around = np.concatenate([-1 - np.arange(reach), run + np.arange(reach)])
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"], ALPHANUMERIC, lower=True)
            counts = words.per_document
            hashes, at = _chosen(words, window, run)
            found = [(hashes, at, np.full(len(at), run))]
            for size in short:
                runs = run_hashes(words.hashes, size)
                at = np.flatnonzero(complete_runs(words, size)[: len(runs)])
                if bitmap is None:
                    at = words.doc_first[:-1][counts == size]
                found.append((runs[at] ^ np.uint64(1), at, np.full(len(at), size)))
            hashes, at, length = (np.concatenate(x) for x in zip(*found, strict=True))
            passed = np.arange(len(at)) if bitmap is None else np.flatnonzero(bitmap[hashes & np.uint64(BITMAP_BITS - 1)])
            is_short = passed >= len(found[0][0])
            order = np.argsort(at[passed], kind="stable")
            passed, is_short = passed[order], is_short[order]
            hashes, at, length = hashes[passed], at[passed], length[passed]
            document = np.searchsorted(words.doc_first, at, "right") - 1
            near = at[:, None] + around
            outside = (near < words.doc_first[document][:, None]) | (near >= words.doc_first[document + 1][:, None]) | is_short[:, None]
            # What lies outside a text differs from everything, also from what lies outside another.
            edge = np.uint64(0 if bitmap is None else 1)
            near = np.where(outside, edge, np.append(words.hashes, edge)[np.clip(near, 0, len(words.hashes))])
            marks = pa.StructArray.from_arrays(
                [
                    as_long(hashes),
                    pa.array((at - words.doc_first[document]).astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                    _lists(as_long(near[:, :reach].ravel()), reach),
                    _lists(as_long(near[:, reach:].ravel()), reach),
                ],
                ["fingerprint", "start", "length", "before", "after"],
            )
            of_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.doc_first).astype(np.int32)), marks)
            yield pa.RecordBatch.from_arrays([part[key], pa.array(counts), of_text], [key, "n_words", "marks"])


def _agreeing(a: str, b: str) -> Column:
    """How many hashes from the first on are equal in two lists of one length."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x != y), True)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _covered(spans: str) -> Column:
    """Number of words in the union of (start, end) spans."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("to"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(done["to"], span["start"]))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["to"], span["end"]).alias("to"))

    return F.aggregate(F.sort_array(spans), start, add)["words"].cast("long")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, run: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and the ``items`` (ids as sorted strings) found in each document.

    ``items`` has ``item_id`` and ``text``.  Words are runs of letters, digits and
    non-ASCII characters, A-Z lowered.  ``n_hit`` counts the document's words
    inside a run of ``window`` words that an item has too; an item of fewer
    words counts as a whole.  ``run`` is the length of the hashed word runs.

    A NULL or empty text has no words and no hits.  Every row is judged by
    itself, repeated and missing ids included; items that repeat an id are one
    item, and an item without an id gives hits but no name.  Other columns are
    not read.
    """
    lengths = list(range(1, window))
    kinds = f"item_id string, n_words long, marks {_MARKS}"
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    marked = texts.mapInArrow(partial(_mark, key="item_id", window=window, run=run, short=lengths, bitmap=None), kinds)
    known = checkpointed(marked.select("item_id", "n_words", F.explode("marks").alias("mark")).select("item_id", "n_words", "mark.*"))
    short = [row.n_words for row in known.where(F.col("n_words") < window).select("n_words").distinct().collect()]
    bitmap = _bitmap(known)
    kinds = f"doc_id long, n_words long, marks {_MARKS}"
    search = partial(_mark, key="doc_id", window=window, run=run, short=short, bitmap=bitmap)
    seen = checkpointed(docs.select("doc_id", "text").mapInArrow(search, kinds)).withColumn("row", F.monotonically_increasing_id())
    hits = seen.select("row", F.explode("marks").alias("mark")).select("row", "mark.*")
    sought = known.select("fingerprint", "item_id", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    met = hits.join(sought, "fingerprint")
    left, right = _agreeing("before", "item_before"), _agreeing("after", "item_after")
    whole = (F.col("left") + F.col("length") + F.col("right") >= window) | (F.col("before")[0] == 1) & (F.col("after")[0] == 1)
    spans = (
        met.withColumns({"left": left, "right": right})
        .where(whole)
        .select("row", "item_id", (F.col("start") - F.col("left")).alias("start"), (F.col("start") + F.col("length") + F.col("right")).alias("end"))
    )
    found = spans.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    return seen.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_covered("spans"), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _bitmap(known: DataFrame) -> np.ndarray:
    """A flag for each value of the low bits that a fingerprint has: at most BITMAP_BITS / 32768 rows to the driver."""
    place = F.col("fingerprint").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = known.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(bits.ravel(), bitorder="little").view(bool)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A twentieth of the words or more are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, run: int = 7) -> DataFrame:
    """``docs`` without those that benchmark text makes up a twentieth of; rows without a ``doc_id`` stay."""
    found = find_benchmark_passages(docs, items, window, run)
    dropped = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
