"""Byte-level BPE encoding and decoding with a given rank file.

Texts are cut into pieces (contractions, letters, digits, other signs, white
space) without a regular expression.  Every code point has a class, and each
class acts on the state of a small automaton.  These actions compose
associatively, so a blocked scan over arrays finds the state before every
character, and with it the places where pieces begin.  Pieces are then merged
pair by pair, each distinct piece once per worker.  Byte offsets of the tokens
are kept, and decoding copies each token's bytes to its offset.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grocerlens.llm.word_arrays import slices

# Classes of code points.  The last four need the next character: an apostrophe that can begin a
# contraction of one or two letters, a space before a visible character, other white space before one.
LETTER, NUMBER, SIGN, SPACE, SHORT, LONG, JOINING, LAST_SPACE = range(8)
# States, named for the piece that the last character belongs to.  JOINED: a space that the next
# character joins; ENDED: a finished piece; ONE_MORE, TWO_MORE: letters left of a contraction.
(ENDED, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACE, JOINED, ONE_MORE, TWO_MORE) = range(8)

_OPENED = {
    LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS, SPACE: IN_SPACE,
    SHORT: ONE_MORE, LONG: TWO_MORE, JOINING: JOINED, LAST_SPACE: ENDED,
}
_GOES_ON = {IN_LETTERS: {LETTER}, IN_NUMBERS: {NUMBER}, IN_SIGNS: {SIGN, SHORT, LONG}, IN_SPACE: {SPACE}}


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a character of class ``kind`` begins a piece."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return ENDED, False
    if state == JOINED:
        return (IN_SIGNS if kind in (SHORT, LONG) else _OPENED[kind]), False
    if kind in _GOES_ON.get(state, ()):
        return state, False
    return _OPENED[kind], True


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Actions on the state, closed under composition.

    Gives the state after each action (action, state before), the composition
    table, the action of each class (from 8 on: at the start of a text), and
    whether a class begins a piece in each state.
    """
    of_class = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    of_class += [(_OPENED[k],) * 8 for k in range(8)]
    actions = list(dict.fromkeys(of_class))
    for action in actions:  # grows until no composition is new
        actions += [c for c in dict.fromkeys(tuple(g[s] for s in action) for g in of_class) if c not in actions]
    number = {a: i for i, a in enumerate(actions)}
    composed = np.array([[number[tuple(b[s] for s in a)] for b in actions] for a in actions], np.int32)
    begins = np.array([[_step(s, k)[1] for k in range(8)] for s in range(8)])
    return np.array(actions, np.uint8), composed, np.array([number[a] for a in of_class], np.uint16), begins


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point: letters, numbers and white space by Unicode, signs the rest."""
    white = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[list(white)] = SPACE
    return table


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin in the code points of texts that begin at ``text_starts``."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    after, composed, of_class, begins = _automaton()
    kinds = _classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    visible_next = np.zeros(n, bool)
    visible_next[:-1] = (kinds[1:] != SPACE) & ~first[1:n]
    mark = np.flatnonzero(codes == ord("'"))
    one, two = (np.where(mark + k < n, codes[np.minimum(mark + k, n - 1)], 0) for k in (1, 2))
    one = np.where(first[np.minimum(mark + 1, n)], 0, one)
    two = np.where(first[np.minimum(mark + 2, n)] | (one == 0), 0, two)
    kinds[(kinds == SPACE) & visible_next] = LAST_SPACE
    kinds[(codes == 32) & visible_next] = JOINING
    kinds[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = one.astype(np.int64) << 32 | two
    kinds[mark[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    # Blocked scan: actions compose along each row of a matrix, then the rows' totals, then each row
    # gets the state it begins in.
    width = 128
    rows = -(-n // width)
    acts = np.zeros(rows * width, np.uint16)
    acts[:n] = of_class.take(kinds + 8 * first[:n])
    scan = np.ascontiguousarray(acts.reshape(rows, width).T, np.int32)
    for k in range(1, width):
        composed.take(scan[k - 1] * len(after) + scan[k], out=scan[k], mode="clip")
    entry = [0] * rows
    for row, total in enumerate(scan[-1, :-1].tolist()):
        entry[row + 1] = int(after[total, entry[row]])
    states = after.take(scan * 8 + np.array(entry, np.int32)).T.ravel()[:n]
    before = np.concatenate([[ENDED], states[:-1]]).astype(np.uint8)
    return np.flatnonzero(begins.take(before * np.uint8(8) + kinds) | first[:n])


_NONE = 1 << 32
_DECODED = "doc_id long, token_ids binary, token_ends binary, decoded binary"


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of a piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    if len(piece) > 64:
        return _merge_long(piece, ranks)
    bounds = list(range(len(piece) + 1))
    pairs = [ranks.get(piece[i : i + 2], _NONE) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) != _NONE:
        i = pairs.index(least)
        del pairs[i], bounds[i + 1]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[bounds[i] : bounds[i + 2]], _NONE)
        if i:
            pairs[i - 1] = ranks.get(piece[bounds[i - 1] : bounds[i + 1]], _NONE)
    return [piece[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same with a queue, for pieces in which a search for the lowest rank takes long."""
    n = len(piece)
    ends = list(range(1, n + 1))  # of the part that begins at each place; 0 once it is merged away
    previous = list(range(-1, n - 1))
    queue = [(rank, i) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        middle = ends[i]
        if not middle or middle >= n or ranks.get(piece[i : ends[middle]]) != rank:
            continue  # one of the two has merged with another since
        ends[i], ends[middle] = ends[middle], 0
        if ends[i] < n:
            previous[ends[i]] = i
            if (rank := ranks.get(piece[i : ends[ends[i]]])) is not None:
                heapq.heappush(queue, (rank, i))
        if i and (rank := ranks.get(piece[previous[i] : ends[i]])) is not None:
            heapq.heappush(queue, (rank, previous[i]))
    found, i = [], 0
    while i < n:
        found.append(piece[i : ends[i]])
        i = ends[i]
    return found


class PieceTokens(dict):
    """Token ids (little-endian, 32 bits) of pieces met before; starts anew at ``most`` pieces."""

    def __init__(self, ranks: dict[bytes, int], most: int = 250_000):
        super().__init__()
        self.ranks, self.most = ranks, most
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = self.packed.get(data) or b"".join([self.packed[t] for t in merge_pairs(data, self.ranks)])
        if len(data) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = tokens
        return tokens


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


_caches: dict[int, PieceTokens] = {}


def _pieces_of(tokens: Broadcast) -> PieceTokens:
    """The worker's cache for one vocabulary; it lasts from task to task."""
    if tokens.value and id(tokens.value) not in _caches:
        _caches.clear()
        _caches[id(tokens.value)] = PieceTokens({t: i for i, t in enumerate(tokens.value) if t})
    return _caches[id(tokens.value)]


def _encode(batches: Iterator[pa.RecordBatch], tokens: Broadcast) -> Iterator[pa.RecordBatch]:
    known = _pieces_of(tokens)
    lengths = np.array([len(t) for t in tokens.value], np.uint32)
    for batch in batches:
        for part in slices(batch, most_bytes=1 << 20):
            texts = pc.fill_null(part["text"], "")
            joined = "".join(texts.to_pylist())
            text_starts = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())])
            starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_starts)
            places = [*starts.tolist(), len(joined)]
            found = [known[joined[a:b]] for a, b in zip(places, places[1:], strict=False)]
            edges = np.searchsorted(starts, text_starts).tolist()
            ids = [b"".join(found[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            ends = [np.cumsum(lengths[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["doc_id", "token_ids", "token_ends"])


def _decode(batches: Iterator[pa.RecordBatch], tokens: Broadcast) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(t) for t in tokens.value], np.int64)
    begins, held = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens.value), np.uint8)
    for batch in batches:
        for part in slices(batch, "token_ids", most_bytes=1 << 20):
            texts = []
            for ids, ends in zip(part["token_ids"], part["token_ends"], strict=True):
                ids, ends = np.frombuffer(ids.as_buffer(), "<u4"), np.frombuffer(ends.as_buffer(), "<u4").astype(np.int64)
                size = lengths[ids]
                from_vocabulary = np.repeat(begins[ids] - (ends - size), size)
                texts.append(held[from_vocabulary + np.arange(len(from_vocabulary))].tobytes())
            columns = [part[c] for c in ("doc_id", "token_ids", "token_ends")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "token_ends", "decoded"])


def _round_trip(batches: Iterator[pa.RecordBatch], tokens: Broadcast) -> Iterator[pa.RecordBatch]:
    """Encode and decode in one worker, some texts at a time."""
    return _decode(_encode(batches, tokens), tokens)


def _broadcast(spark: SparkSession, rank_file: str | None) -> Broadcast:
    """The vocabulary of one rank file, read where the job is started: below a megabyte for 50,000 tokens."""
    return spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))


def encode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``token_ends`` of every whole text.

    Both are binary columns of little-endian unsigned 32-bit integers: the ids,
    and the byte offset at which each token ends in the UTF-8 text.  A NULL text
    is taken as empty, and an empty one has no tokens.  Special tokens in a text
    are ordinary text.  Rows keep their order and number, repeated and missing
    ids included; other columns are not read.  ``rank_file`` defaults to the
    50,000-token file in the folder ``TOKENIZER_DIR``.
    """
    tokens = _broadcast(docs.sparkSession, rank_file)
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, tokens=tokens), "doc_id long, token_ids binary, token_ends binary")


def encode_and_decode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """What ``decode(encode(docs))`` gives, in one pass."""
    tokens = _broadcast(docs.sparkSession, rank_file)
    return docs.select("doc_id", "text").mapInArrow(partial(_round_trip, tokens=tokens), _DECODED)


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """What :func:`encode` gives, with the ``decoded`` UTF-8 bytes."""
    tokens = _broadcast(encoded.sparkSession, rank_file)
    return encoded.select("doc_id", "token_ids", "token_ends").mapInArrow(partial(_decode, tokens=tokens), _DECODED)


def encode_and_verify(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests per document: of the ids as 32-bit integers, and of the text decoded from them."""
    return encode_and_decode(docs, rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_checked(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Training rows: ``doc_id``, ``n_tokens``, ``token_ids`` and ``text_sha256``, the digest of the text they decode to."""
    return encode_and_decode(docs, rank_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("text_sha256")
    )
