"""Mine phrases whose words stand together more often than apart.

Every word begins a window of up to four words.  A task sorts the windows of many
documents and builds a weighted acyclic automaton from them: paths are windows,
equal ends are shared, and the count of a phrase is the weight of all paths that go
on from it.  Automata are cut by ranges of their first words.  Those of one range
are united and their weights added up, so a frequent beginning is spread over as many
ranges as it needs; the few phrases that a border cuts are added up afterwards.
Phrases are then composed with the united counts to look up both of their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.llm.word_arrays import mixed, find_words, slices
from grocerlens.session import checkpointed

LONGEST = 4
#: Words that a task sorts at a time, and words of a range, about.
BLOCK_WORDS, RANGE_WORDS = 3 << 18, 1 << 21
#: Documents sampled to lay the borders of ranges; they affect the balance, never a count.
BORDER_DOCUMENTS = 4000
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_IN_WORD = ~_BREAKS & ~np.isin(np.arange(256), [32, 9])
#: How many leading bits of the first three words' hashes make up a place in the order of ranges.
_BITS = (24, 20, 20)
_PARTS = "range int, words binary, sizes array<int>, labels binary, targets binary, degrees binary, langs array<string>, spelled array<string>"
_FOUND = "words array<long>, lang string, text string, n long"


def _from_firsts(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``firsts[i]`` on, for each i."""
    return np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class CountAutomaton:
    """Windows of four labels with counts; label 0 fills up short ones.

    For each depth: the labels and targets of all transitions, and the first
    transition of each state.  A target at the last depth is the count itself.
    """

    labels: list[np.ndarray]
    targets: list[np.ndarray]
    firsts: list[np.ndarray]

    @classmethod
    def build(cls, windows: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From different windows in order, ends first: equal states become one."""
        label, target, rows = windows[:, -1], counts, np.arange(len(windows))
        levels = []
        for depth in range(LONGEST - 1, -1, -1):
            new = np.zeros(len(rows), bool)
            new[:1] = True
            for column in range(depth):
                new[1:] |= windows[rows[1:], column] != windows[rows[:-1], column]
            groups = np.flatnonzero(new)
            steps = mixed((label.astype(np.uint64) << np.uint64(32)) + target.astype(np.uint64) + np.uint64(1))
            _, kept, state = np.unique(np.add.reduceat(steps, groups), return_index=True, return_inverse=True)
            sizes = np.diff(np.append(groups, len(rows)))[kept]
            taken = _from_firsts(groups[kept], sizes)
            levels.append((label[taken], target[taken], np.concatenate([[0], np.cumsum(sizes)])))
            rows, target = rows[groups], state
            label = windows[rows, depth - 1]
        return cls(*(list(x) for x in zip(*reversed(levels), strict=True)))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All windows in order, and their counts."""
        columns, states = [], np.zeros(1, np.int64)
        for label, target, first in zip(self.labels, self.targets, self.firsts, strict=True):
            sizes = first[states + 1] - first[states]
            taken = _from_firsts(first[states], sizes)
            columns = [np.repeat(c, sizes) for c in columns] + [label[taken]]
            states = target[taken]
        return np.stack(columns, axis=1), states.astype(np.int64)

    def packed(self) -> list:
        """Sizes of the levels, and all levels' labels, targets and transitions per state as bytes.

        The last three sizes tell how many bytes the numbers of each take.
        """
        degrees = [np.diff(first) for first in self.firsts]
        arrays = [np.concatenate(x) for x in (self.labels, self.targets, degrees)]
        widths = [2 if x.max(initial=0) < 1 << 16 else 4 for x in arrays]
        sizes = [len(x) for level in (self.labels, degrees) for x in level]
        return [sizes + widths, *(x.astype(f"<u{width}").tobytes() for x, width in zip(arrays, widths, strict=True))]

    @classmethod
    def unpacked(cls, sizes: list[int], *levels: bytes) -> CountAutomaton:
        steps, states = np.cumsum(sizes[: LONGEST - 1]), np.cumsum(sizes[LONGEST : 2 * LONGEST - 1])
        parts = (np.frombuffer(x, f"<u{width}").astype(np.uint32) for x, width in zip(levels, sizes[2 * LONGEST :], strict=True))
        labels, targets, degrees = (np.split(x, at) for x, at in zip(parts, (steps, steps, states), strict=True))
        return cls(labels, targets, [np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in degrees])


def _united(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different windows in order, with the counts of equal ones added up."""
    front, back = (windows[:, c].astype(np.uint64) << np.uint64(32) | windows[:, c + 1].astype(np.uint64) for c in (0, 2))
    order = np.lexsort((back, front))
    front, back = front[order], back[order]
    new = np.ones(len(order), bool)
    new[1:] = (front[1:] != front[:-1]) | (back[1:] != back[:-1])
    firsts = np.flatnonzero(new)
    return windows[order[firsts]], np.add.reduceat(counts[order], firsts) if len(firsts) else counts


def _places(hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where windows lie in the order of ranges; label 0 has hash 0."""
    place = np.zeros(len(windows), np.uint64)
    for column, bits in enumerate(_BITS):
        place = place << np.uint64(bits) | hashes[windows[:, column]] >> np.uint64(64 - bits)
    return place


@dataclass
class _Block:
    """Words of many documents one after another: hash (by language), words to the end of the piece, and spelling."""

    hashes: np.ndarray
    left: np.ndarray
    distinct: np.ndarray
    spelled: pa.Array
    langs: pa.Array

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes by label, and the different windows with their counts."""
        distinct, labels = np.unique(self.hashes, return_inverse=True)
        windows = np.zeros((len(labels), LONGEST), np.uint32)
        for column in range(LONGEST):
            there = np.flatnonzero(self.left > column)
            windows[there, column] = labels[there + column] + 1
        return np.concatenate([np.zeros(1, np.uint64), distinct]), *_united(windows, np.ones(len(windows), np.int64))


def _read(part: pa.RecordBatch) -> _Block:
    words = find_words(part["text"], _IN_WORD, lower=True)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])[words.starts]
    document = np.repeat(np.arange(part.num_rows), words.per_document)
    new = np.ones(len(breaks), bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (document[1:] != document[:-1])
    firsts = np.flatnonzero(new)
    ends = np.repeat(np.append(firsts[1:], len(new)), np.diff(np.append(firsts, len(new)))) if len(new) else firsts
    langs = part["lang"].fill_null("und").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()], np.uint64)
    codes = langs.indices.to_numpy(zero_copy_only=False)[document]
    hashes = mixed(words.hashes ^ salts[codes])
    distinct, first = np.unique(hashes, return_index=True)
    sizes = words.ends[first] - words.starts[first]
    data = words.data[_from_firsts(words.starts[first], sizes)]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    spelled = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return _Block(hashes, np.minimum(ends - np.arange(len(ends)), LONGEST).astype(np.uint8), distinct, spelled, langs.dictionary.take(pa.array(codes[first])))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    held: list[_Block] = []

    def whole() -> _Block:
        distinct, first = np.unique(np.concatenate([b.distinct for b in held]), return_index=True)
        spelled, langs = (pa.concat_arrays(x).take(pa.array(first)) for x in ([b.spelled for b in held], [b.langs for b in held]))
        return _Block(np.concatenate([b.hashes for b in held]), np.concatenate([b.left for b in held]), distinct, spelled, langs)

    for batch in batches:
        for part in slices(batch):
            held.append(_read(part))
            if sum(len(b.hashes) for b in held) >= BLOCK_WORDS:
                held[:] = [whole()]
                yield held.pop()
    if held:
        yield whole()


def _sampled_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every hundredth place of the windows in order, and how many words there are."""
    for block in _blocks(batches):
        hashes, windows, _ = block.windows()
        places = np.sort(_places(hashes, windows))[::100]
        yield pa.RecordBatch.from_arrays([pa.array([places.tobytes()], pa.binary()), pa.array([len(block.hashes)])], ["places", "n"])


def _borders(docs: DataFrame) -> np.ndarray:
    """Places at which ranges begin, but for the first."""
    documents = docs.count()
    share = min(1.0, BORDER_DOCUMENTS / max(documents, 1))
    sampled = docs.sample(share, seed=1).mapInArrow(_sampled_places, "places binary, n long").collect()
    places = np.sort(np.concatenate([np.frombuffer(r.places, np.uint64) for r in sampled] or [np.zeros(0, np.uint64)]))
    ranges = int(sum(r.n for r in sampled) / share / RANGE_WORDS) + 1
    return np.unique(places[np.arange(1, ranges) * len(places) // ranges]) if len(places) else places


def _automata(batches: Iterator[pa.RecordBatch], borders: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One automaton for each range and block of words, with the spelling of the words that begin its windows."""
    for block in _blocks(batches):
        hashes, windows, counts = block.windows()
        ranges = np.searchsorted(borders, _places(hashes, windows), "right")
        order = np.argsort(ranges, kind="stable")
        edges = np.searchsorted(ranges[order], np.arange(len(borders) + 2))
        for number, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            if a == b:
                continue
            there = order[a:b]
            labels, local = np.unique(windows[there], return_inverse=True)
            if labels[0]:  # label 0 always stands for no word
                labels, local = np.append(np.uint32(0), labels), local + 1
            local = local.reshape(-1, LONGEST)
            beginning = pa.array(np.searchsorted(block.distinct, hashes[labels[np.unique(local[:, 0])]]))
            row = [number, hashes[labels].tobytes(), *CountAutomaton.build(local, counts[there]).packed()]
            names = ["range", "words", "sizes", "labels", "targets", "degrees", "langs", "spelled"]
            columns = [pa.array([v], t) for v, t in zip(row, [pa.int32(), pa.binary(), pa.list_(pa.int32()), *[pa.binary()] * 3], strict=True)]
            for texts in (block.langs, block.spelled):
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(beginning)], pa.int32()), texts.take(beginning)))
            yield pa.RecordBatch.from_arrays(columns, names)


def _unite(parts: pa.Table, borders: np.ndarray, least: int) -> pa.Table:
    """Phrases of one range with at least ``least`` windows, those that a border cuts, and each language's words."""
    number = parts["range"][0].as_py()
    dictionaries = [np.frombuffer(x.as_buffer(), np.uint64) for x in parts["words"]]
    hashes = np.unique(np.concatenate(dictionaries))
    windows, counts, beginnings = [], [], []
    for row, words in enumerate(dictionaries):
        packed = [parts[c][row].as_py() for c in ("sizes", "labels", "targets", "degrees")]
        local, n = CountAutomaton.unpacked(*packed).windows()
        known = np.searchsorted(hashes, words).astype(np.uint32)
        windows.append(known[local])
        counts.append(n)
        beginnings.append(known[np.unique(local[:, 0])])
    windows, counts = _united(np.concatenate(windows), np.concatenate(counts))
    low = int(borders[number - 1]) if number else 0
    high = int(borders[number]) if number < len(borders) else 1 << 64
    begins, first = np.unique(np.concatenate(beginnings), return_index=True)
    langs, spelled = (pa.concat_arrays([x.values for x in parts[c]]).take(pa.array(first)) for c in ("langs", "spelled"))
    tables = []
    new, bits = np.zeros(len(windows), bool), 0
    new[:1] = True
    for depth in range(LONGEST):
        new[1:] |= windows[1:, depth] != windows[:-1, depth]
        firsts = np.flatnonzero(new)
        n = np.add.reduceat(counts, firsts)
        phrase = windows[firsts, : depth + 1]
        bits += _BITS[depth] if depth < len(_BITS) else 0
        span = (1 << (64 - bits)) - 1
        from_place = _places(hashes, np.pad(phrase, ((0, 0), (0, LONGEST - depth - 1)))) & np.uint64(~span & (1 << 64) - 1)
        cut = (from_place < low) | (from_place + np.uint64(span) > np.uint64(high - 1))
        kept = (hashes[phrase[:, -1]] > 0) & ((n >= least) | cut)
        if not depth:  # beginnings are in the order of the first words
            totals = pa.table({"lang": langs, "n": n}).group_by("lang").aggregate([("n", "sum")])
            tables.append(_rows(np.zeros((len(totals), 0), np.uint64), totals["n_sum"], totals["lang"], None))
            which = pa.array(np.flatnonzero(kept))
            tables.append(_rows(hashes[phrase[kept]], pa.array(n[kept]), langs.take(which), spelled.take(which)))
        else:
            tables.append(_rows(hashes[phrase[kept]], pa.array(n[kept]), None, None))
    return pa.concat_tables(tables)


def _rows(words: np.ndarray, n: pa.Array, lang: pa.Array | None, text: pa.Array | None) -> pa.Table:
    flat = pa.array(np.ascontiguousarray(words).view(np.int64).ravel())
    lists = pa.ListArray.from_arrays(pa.array((np.arange(len(words) + 1) * words.shape[1]).astype(np.int32)), flat)
    nothing = pa.nulls(len(words), pa.string())
    return pa.table({"words": lists, "lang": nothing if lang is None else lang, "text": nothing if text is None else text, "n": n})


def count_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """``words`` (hashes), ``lang``, ``text`` and ``n`` of all phrases of one to four words that occur ``least`` times.

    ``lang`` and ``text`` are given for single words only.  A row without words
    holds the number of all words of its language.
    """
    texts = docs.select("lang", "text")
    borders = _borders(texts)
    parts = texts.mapInArrow(partial(_automata, borders=borders), _PARTS)

    def unite(group: pa.Table) -> pa.Table:
        return _unite(group, borders, least)

    found = parts.groupBy("range").applyInArrow(unite, _FOUND)
    whole = found.groupBy("words", "lang").agg(F.max("text").alias("text"), F.sum("n").alias("n"))
    return checkpointed(whole.where((F.col("n") >= least) | (F.size("words") == 0)))


def _inner_phrases(words: str) -> F.Column:
    """All phrases of two words and more inside a longer one."""
    parts = [F.slice(words, at, size) for size in range(2, LONGEST) for at in range(1, LONGEST - size + 2)]
    fits = [(F.size(words) > size) & (F.size(words) >= at + size - 1) for size in range(2, LONGEST) for at in range(1, LONGEST - size + 2)]
    return F.explode(F.array_compact(F.array(*(F.when(fit, part) for fit, part in zip(fits, parts, strict=True)))))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases are two to four words in a row, A-Z lowered, without a ``.,;:!?`` or line
    break between them, that occur at least ``least`` times (``a``).  A phrase is cut in
    two where that scores lowest, at the earliest such place; ``l`` and ``r`` count its
    parts and ``n`` all words of the language.  The score is two million times
    ``a / (l + r)``, rounded down: a million if neither part occurs elsewhere.
    A phrase that mostly (four times in five) occurs inside one longer phrase is left out.

    A NULL text is empty, a NULL language is ``und``.  Repeated rows count as often as
    they occur; other columns are not read.  Equal scores rank by ``a``, then by phrase.
    """
    counted = count_phrases(docs, least)
    phrases = counted.where(F.size("words") > 0)
    candidates = phrases.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    counts = phrases.select("words", "n")
    cuts = candidates.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    sides = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.lit(LONGEST)))
    sides = sides.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)")
    scored = sides.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = candidates.select(_inner_phrases("words").alias("words"), F.col("a").alias("inside")).groupBy("words").agg(F.max("inside").alias("inside"))
    kept = scored.join(longer, "words", "left").where(F.coalesce(F.col("inside") * 100 < F.col("a") * 80, F.lit(True)))
    spelling = phrases.where(F.size("words") == 1).select(F.col("words")[0].alias("word"), "lang", "text")
    spelled = (
        kept.select("words", "a", "cut", F.posexplode("words").alias("at", "word"))
        .join(spelling, "word")
        .groupBy("words", "a", "cut")
        .agg(F.first("lang").alias("lang"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "text")))["text"], " ").alias("phrase"))
    )
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("words"), F.lit(64))
    best = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    totals = counted.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
