"""Words of many documents as numpy arrays, straight from an Arrow text column.

Texts stay UTF-8 bytes.  Word boundaries come from a 256-entry byte table, and
every word gets a 64-bit hash from prefix sums (Rabin-Karp modulo 2**64), so no
Python object is made per word.  Runs of words are hashed the same way.
Equal hashes are taken as equal text: with 64 mixed bits, a billion distinct
runs collide with a probability of about three in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time inside a task; bounds the memory of a Python worker.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit integers in which every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64: n of them."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)[:n]


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)

#: Bytes that part words: white space (space, tab to carriage return).
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: Word bytes of the alphanumeric rule: digits, a-z, and every byte of a non-ASCII character.
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a run of documents: byte spans, hashes and the word range of each document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    doc_first: np.ndarray  # document d has words doc_first[d] to doc_first[d + 1]

    @property
    def per_document(self) -> np.ndarray:
        return np.diff(self.doc_first)


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most_bytes`` of text; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` (null: empty) and the offset at which each text begins, plus the end."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(where, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words (longest runs of ``word_bytes``) of every text; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = np.zeros(n + 1, bool)
    finishes[1:] = inside[:-1] & ~inside[1:]
    border = offsets[1:-1]  # a word never runs on into the next document
    border = border[(border > 0) & (border < n)]
    finishes[border] |= inside[border - 1]
    begins[border] |= inside[border]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(data, starts, ends, _span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, from sums of byte values times powers of the base, kept at span ends only."""
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    scales = _powers(pow(_BASE, _BLOCK, 1 << 64), len(data) // _BLOCK + 1)
    total = np.uint64(0)
    for k, low in enumerate(range(0, len(data), _BLOCK)):
        part = data[low : low + _BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)], out=sums[1:])
        sums = sums * scales[k] + total
        for where, out in ((starts, at_start), (ends, at_end)):
            a, b = np.searchsorted(where, (low, low + len(part) + 1))
            out[a:b] = sums[where[a:b] - low]
        total = sums[-1]
    undo = _powers(pow(_BASE_INVERSE, _BLOCK, 1 << 64), len(data) // _BLOCK + 1)
    return mixed((at_end - at_start) * undo[starts // _BLOCK] * _DOWN[starts % _BLOCK] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every run of ``n`` consecutive items: ``len(hashes) - n + 1`` values."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * _powers(_BASE_INVERSE, count) + np.uint64(n))


def complete_runs(words: Words, n: int) -> np.ndarray:
    """Whether the run of ``n`` words from each word on lies in one document: a flag for each word."""
    last = np.repeat(words.doc_first[1:], words.per_document)
    return np.arange(len(words.starts)) + n <= last


def sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimum of each ``width`` neighbours and its leftmost position, by doubling the covered width."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, values.dtype), np.zeros(0, np.int64)
    least, at, covered = values, np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = least[:-step], least[step:]
        right_is_less = right < left
        least = np.where(right_is_less, right, left)
        at = np.where(right_is_less, at[step:], at[:-step])
        covered += step
    return least[:count], at[:count]


def as_long(hashes: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed longs, bit for bit."""
    return pa.array(hashes.view(np.int64))
