"""Score texts with a gated recurrent language model.

The model predicts each word from a state that a gated recurrent unit carries
through the whole document.  Its output softmax is factored: first the class of
the next word, then the word in its class.  Frequent words have classes of
their own with a softmax over their words.  All others, however many, are classed
by their ending; inside such a class the model goes down a tree, turning left or
right by the state, to the leaf of the word's hash.  Words that share a leaf share
what is learned about them, and the corpus counts tell them apart.

Counts and the recurrent part both learn from every training document.  The
documents are dealt to copies of the model, more of them for a larger corpus;
these learn side by side by truncated backpropagation, and their weights are
averaged after each round.  Every document is read in one of the rounds.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.word_arrays import as_long, find_words, slices
from grocerlens.session import checkpointed

#: Frequent words with outputs of their own, and how many of them share a class.
FREQUENT, PER_CLASS = 512, 32
#: Classes of the other words, by ending, and the turns on the way to a leaf of their trees.
ENDINGS, DEPTH = 16, 8
LEAVES = ENDINGS << DEPTH
#: Words whose counts every task holds; the counts of rarer ones are joined.
COUNTED_IN_TASKS = 1 << 18
#: Tokens that one copy of the model learns from in all rounds, about.
TOKENS_PER_COPY = 1 << 21
HIDDEN, LANES, WINDOW = 8, 256, 32
_CLASSES = FREQUENT // PER_CLASS + ENDINGS
_START = FREQUENT + LEAVES  # the input before the first word
_LEADING = 20
_BEHIND_LEADING = np.uint64(64 - _LEADING)
_LARGEST = np.float32(60)  # outputs beyond it are cut off, so that their exponentials can be added up
_END_WORD = np.uint64(1)  # stands for the end of a text among the hashes of words
# By leaf, the forks on the way down and whether the way turns right there; a tree's forks are numbered from 1, row by row.
_BELOW = (1 << DEPTH) + np.arange(1 << DEPTH)[:, None] >> np.arange(DEPTH, -1, -1)
_FORKS = (np.arange(ENDINGS)[:, None, None] * (1 << DEPTH) + _BELOW[:, :-1]).reshape(LEAVES, DEPTH)
_RIGHT = np.tile(_BELOW[:, 1:] & 1, (ENDINGS, 1)).astype(np.float32)
_WRONG = 1 - 2 * _RIGHT
_LARGEST_TURN = np.float32(80 / DEPTH)  # so that the product of a way's exponentials is finite


# -- the model ---------------------------------------------------------------


def new_weights(seed: int = 5, shares: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Small random weights: inputs, recurrence, classes, words in their classes, and forks of the trees.

    The forks begin with the odds that the ``shares`` of their leaves give, or with even ones.
    """
    rng = np.random.default_rng(seed)
    shapes = {
        "inputs": (_START + 1, 3 * HIDDEN),
        "recurrent": (HIDDEN, 3 * HIDDEN),
        "classes": (HIDDEN, _CLASSES),
        "class_bias": (_CLASSES,),
        "words": (FREQUENT, HIDDEN),
        "word_bias": (FREQUENT,),
        "forks": (LEAVES, HIDDEN),
        "fork_bias": (LEAVES,),
    }
    w = {k: (rng.standard_normal(s) * (0.0 if k.endswith("bias") else 0.15)).astype(np.float32) for k, s in shapes.items()}
    w["forks"] *= 0  # what the counts say holds until more is learned
    if shares is not None:
        right, left = (np.bincount(_FORKS.ravel(), (side * shares[:, None]).ravel(), LEAVES) for side in (_RIGHT, 1 - _RIGHT))
        forks = np.unique(_FORKS)
        w["fork_bias"][forks] = np.log(right[forks] / left[forks])
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _run(w: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each step of a window (steps, lanes, hidden); a start input clears the lane's state first."""
    size, kept = HIDDEN, []
    states = np.empty((*inputs.shape, size), np.float32)
    given = w["inputs"][inputs]
    starts = inputs == _START
    for t in range(len(inputs)):
        if starts[t].any():
            state = state * ~starts[t][:, None]
        through = state @ w["recurrent"]
        gates = _sigmoid(given[t, :, : 2 * size] + through[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[t, :, 2 * size :] + reset * through[:, 2 * size :])
        if keep:
            kept.append((state, update, reset, fresh, through[:, 2 * size :]))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states, kept


def _errors(x: np.ndarray, chosen: np.ndarray) -> float:
    """Turn ``x`` into the gradient of the loss, softmax less the chosen column, and return the loss."""
    at = np.arange(len(x))
    np.clip(x, -_LARGEST, _LARGEST, out=x)
    picked = x[at, chosen]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    x *= (1 / sums)[:, None]
    x[at, chosen] -= 1
    return float((np.log(sums) - picked).sum())


def _by_class(targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The words of each class of frequent words, and the places in ``targets`` that have one of them."""
    order = np.argsort(targets, kind="stable")
    edges = np.searchsorted(targets[order], np.arange(0, FREQUENT + 1, PER_CLASS))
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        if a < b:
            yield slice(k * PER_CLASS, (k + 1) * PER_CLASS), order[a:b]


def _class_of(targets: np.ndarray) -> np.ndarray:
    """Frequent words by rank; the endings' classes follow them."""
    return np.where(targets < FREQUENT, targets // PER_CLASS, (targets - FREQUENT >> DEPTH) + FREQUENT // PER_CLASS)


def _turns(w: dict[str, np.ndarray], states: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """On the way to each leaf: the forks, their weights, their outputs for turning right, and the log probability of the way."""
    forks = _FORKS.take(leaves, 0)
    weights = w["forks"].take(forks, 0)
    outputs = np.einsum("tdh,th->td", weights, states)
    outputs += w["fork_bias"].take(forks)
    np.clip(outputs, -_LARGEST_TURN, _LARGEST_TURN, out=outputs)
    ways = np.exp(outputs * _WRONG.take(leaves, 0))
    ways += 1
    return forks, weights, outputs, -np.log(np.multiply.reduce(ways, axis=1))


def _chosen_logs(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log softmax of each row at its chosen column only; ``x`` is used up."""
    np.clip(x, -_LARGEST, _LARGEST, out=x)
    picked = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    return picked - np.log(x @ np.ones(x.shape[1], x.dtype))


def log_probabilities(w: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target: its class, and in it the frequent word or the leaf."""
    outputs = states @ w["classes"]
    outputs += w["class_bias"]
    found = _chosen_logs(outputs, _class_of(targets)).astype(np.float64)
    for words, places in _by_class(targets):
        outputs = states[places] @ w["words"][words].T + w["word_bias"][words]
        found[places] += _chosen_logs(outputs, targets[places] - words.start)
    places = np.flatnonzero(targets >= FREQUENT)
    found[places] += _turns(w, states[places], targets[places] - FREQUENT)[3]
    return found


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """Gradient of the mean loss over one window, the state after it, and the loss; targets below 0 don't count."""
    states, kept = _run(w, inputs, state, keep=True)
    counted = targets >= 0
    seen, wanted = states[counted], targets[counted]
    n = max(len(wanted), 1)
    g = {k: np.zeros_like(v) for k, v in w.items()}
    error = seen @ w["classes"]
    error += w["class_bias"]
    loss = _errors(error, _class_of(wanted))
    g["classes"], g["class_bias"] = seen.T @ error / n, error.sum(0) / n
    back = error @ w["classes"].T
    for words, places in _by_class(wanted):
        given = seen[places]
        error = given @ w["words"][words].T
        error += w["word_bias"][words]
        loss += _errors(error, wanted[places] - words.start)
        g["words"][words], g["word_bias"][words] = error.T @ given / n, error.sum(0) / n
        back[places] += error @ w["words"][words]
    places = np.flatnonzero(wanted >= FREQUENT)
    given, leaves = seen[places], wanted[places] - FREQUENT
    forks, weights, outputs, logs = _turns(w, given, leaves)
    error = _sigmoid(outputs) - _RIGHT.take(leaves, 0)
    loss -= float(logs.sum())
    back[places] += np.einsum("td,tdh->th", error, weights)
    forks = forks.ravel()
    g["fork_bias"][:] = np.bincount(forks, error.ravel(), LEAVES) / n
    for k in range(HIDDEN):
        g["forks"][:, k] = np.bincount(forks, (error * given[:, k, None]).ravel(), LEAVES) / n
    from_output = np.zeros_like(states)
    from_output[counted] = back / n
    size, carried = HIDDEN, np.zeros_like(state)
    before, update, reset, fresh, through = (np.stack(x) for x in zip(*kept, strict=True))
    to_new = (1 - update) * (1 - fresh * fresh)
    to_update = (before - fresh) * update * (1 - update)
    to_reset = through * reset * (1 - reset)
    goes_on = (inputs != _START)[:, :, None]
    recurrent = np.empty((*inputs.shape, 3 * size), np.float32)
    steps = np.empty_like(recurrent)
    for t in range(len(inputs) - 1, -1, -1):
        total = from_output[t] + carried
        new = np.multiply(total, to_new[t], out=steps[t, :, 2 * size :])
        np.multiply(total, to_update[t], out=recurrent[t, :, :size])
        np.multiply(new, to_reset[t], out=recurrent[t, :, size : 2 * size])
        np.multiply(new, reset[t], out=recurrent[t, :, 2 * size :])
        carried = (total * update[t] + recurrent[t] @ w["recurrent"].T) * goes_on[t]
    steps[:, :, : 2 * size] = recurrent[:, :, : 2 * size]
    g["recurrent"] = before.reshape(-1, size).T @ recurrent.reshape(-1, 3 * size)
    order = np.argsort(inputs, axis=None, kind="stable")
    given = inputs.ravel()[order]
    firsts = np.flatnonzero(np.diff(given, prepend=-1))
    g["inputs"][given[firsts]] = np.add.reduceat(steps.reshape(-1, 3 * size)[order], firsts)
    return g, states[-1], loss / n


@dataclass
class Lanes:
    """Documents dealt to lanes that end at about the same time, longest lane first."""

    order: np.ndarray  # documents, lane by lane
    firsts: np.ndarray  # tokens before each lane
    filled: np.ndarray  # tokens of each lane

    @classmethod
    def deal(cls, lengths: np.ndarray, lanes: int) -> Lanes:
        lanes = max(1, min(lanes, len(lengths)))
        filled = [(0, lane) for lane in range(lanes)]
        dealt: list[list[int]] = [[] for _ in range(lanes)]
        for document in np.argsort(-lengths, kind="stable").tolist():
            tokens, lane = filled[0]
            dealt[lane].append(document)
            heapq.heapreplace(filled, (tokens + int(lengths[document]), lane))
        longest = sorted(filled, reverse=True)
        order = np.array([d for _, lane in longest for d in dealt[lane]], np.int64)
        sizes = np.array([tokens for tokens, _ in longest])
        return cls(order, np.cumsum(sizes) - sizes, sizes)

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Window by window: the tokens' numbers (steps, lanes that go on), and which of them there are."""
        for at in range(0, int(self.filled[0]), WINDOW):
            active = int(np.searchsorted(-self.filled, -at))
            steps = np.arange(at, min(at + WINDOW, int(self.filled[0])))[:, None]
            there = steps < self.filled[:active]
            yield np.where(there, self.firsts[:active] + steps, 0), there


def _in_order(tokens: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The tokens of documents put in another order."""
    firsts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    return tokens[np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(tokens))]


def train(w: dict[str, np.ndarray], tokens: np.ndarray, lengths: np.ndarray, rate: float = 0.02, lanes: int = 128, steps: int = 128) -> dict[str, np.ndarray]:
    """One pass over documents by truncated backpropagation, with Adam; the state goes on from window to window.

    Few tokens are read in fewer than ``lanes`` lanes, for about ``steps`` steps at least.
    """
    dealt = Lanes.deal(lengths, min(lanes, len(tokens) // (WINDOW * steps) + 1))
    tokens = _in_order(tokens, lengths, dealt.order)
    inputs = _inputs(tokens, lengths[dealt.order])
    w = {k: v.copy() for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    state = np.zeros((len(dealt.filled), HIDDEN), np.float32)
    for turn, (part, there) in enumerate(dealt.windows(), 1):
        state = state[: part.shape[1]]
        g, state, _ = gradients(w, np.where(there, inputs[part], _START), np.where(there, tokens[part], -1), state)
        for k, step in g.items():  # in place, since the tables are large
            step *= 0.1
            first[k] *= 0.9
            first[k] += step
            step *= step
            second[k] *= 0.99
            second[k] += step
            np.sqrt(second[k], out=step)
            step *= (1 - 0.99**turn) ** -0.5
            step += 1e-6
            np.divide(first[k], step, out=step)
            step *= rate / (1 - 0.9**turn)
            w[k] -= step
    return w


def _inputs(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the model sees before each token: the token before it, or a start."""
    inputs = np.concatenate([[_START], tokens[:-1]]) if len(tokens) else tokens
    inputs[np.cumsum(lengths)[:-1]] = _START
    return inputs


def document_scores(w: dict[str, np.ndarray], tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of whole documents, each read from start to end."""
    dealt = Lanes.deal(lengths, LANES)
    tokens, sizes = _in_order(tokens, lengths, dealt.order), lengths[dealt.order]
    inputs = _inputs(tokens, sizes)
    found = np.zeros(len(tokens))
    state = np.zeros((len(dealt.filled), HIDDEN), np.float32)
    for part, there in dealt.windows():
        states, _ = _run(w, np.where(there, inputs[part], _START), state[: part.shape[1]])
        state = states[-1]
        found[part[there]] = log_probabilities(w, states[there], tokens[part[there]])
    scores = np.empty(len(lengths))
    scores[dealt.order] = np.add.reduceat(found, np.cumsum(sizes) - sizes)
    return scores


# -- words, counts and documents ---------------------------------------------


@dataclass
class Vocabulary:
    """Counts of the most frequent words (sorted by hash) and totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    total: int
    distinct: int
    by_leaf: np.ndarray  # tokens and distinct words of each leaf, without the frequent words

    @property
    def shares(self) -> np.ndarray:
        """Smoothed tokens of each leaf."""
        return self.by_leaf[:, 0] + 0.5 * (self.by_leaf[:, 1] + 1)

    def __post_init__(self) -> None:
        #: Where the words with the same leading bits begin: a few at most, since hashes are spread evenly.
        self.firsts = np.searchsorted(self.words >> _BEHIND_LEADING, np.arange((1 << _LEADING) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the words, or -1."""
        bucket = (hashes >> _BEHIND_LEADING).astype(np.int32)
        at, end = self.firsts[bucket], self.firsts[bucket + 1]
        found = np.full(len(hashes), -1, np.int32)
        open_, wanted = np.flatnonzero(at < end), hashes
        at, end, wanted = at[open_], end[open_], wanted[open_]
        while len(open_):
            same = self.words[at] == wanted
            found[open_[same]] = at[same]
            at = at + 1
            more = np.flatnonzero(~same & (at < end))
            open_, at, end, wanted = open_[more], at[more], end[more], wanted[more]
        return found


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token (an end behind each text), and the token count of each text."""
    words = find_words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.int64)
    but_last = np.where(words.ends - words.starts > 1, words.data[words.ends - 2].astype(np.int64), 0)
    endings = (last * 31 + but_last * 17) * 2654435761 % (1 << 32) * ENDINGS >> 32
    hashes = np.where(words.hashes == _END_WORD, np.uint64(0), words.hashes)
    behind = words.doc_first[1:]
    return np.insert(hashes, behind, _END_WORD), np.insert(endings, behind, 0), words.per_document + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, added up over as much of a partition as two million distinct words allow."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merge() -> None:
        words, endings, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        words, first, which = np.unique(words, return_index=True, return_inverse=True)
        held[:] = [(words, endings[first], np.bincount(which, counts, len(words)).astype(np.int64))]

    def rows() -> pa.RecordBatch:
        words, endings, counts = held.pop()
        return pa.RecordBatch.from_arrays([as_long(words), pa.array(endings.astype(np.int32)), pa.array(counts)], ["word", "ending", "n"])

    for batch in batches:
        for part in slices(batch):
            words, endings, _ = _tokens(part["text"])
            words, first, counts = np.unique(words, return_index=True, return_counts=True)
            held.append((words, endings[first], counts))
            if sum(len(x) for x, *_ in held) > 3_000_000:
                merge()
                if len(held[0][0]) > 2_000_000:
                    yield rows()
    if held:
        merge()
        yield rows()


def _leaves(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The leaf of each word: its ending's tree, and in that the leading bits of its hash."""
    return endings.astype(np.int64) << DEPTH | (hashes >> np.uint64(64 - DEPTH)).astype(np.int64)


def _numbered(vocabulary: Vocabulary, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Model tokens (rank of a frequent word, or any other word's leaf) and each token's place in the vocabulary (-1: not held here)."""
    at = vocabulary.find(hashes)
    ranks = np.where(at >= 0, vocabulary.ranks[at], FREQUENT)
    return np.where(ranks < FREQUENT, ranks, FREQUENT + _leaves(hashes, endings)), at


def _packed(w: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **w)
    return out.getvalue()


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, rounds: int) -> Iterator[pa.RecordBatch]:
    """Model tokens of each text, two bytes each, and the round that reads it."""
    row = 0
    for batch in batches:
        for part in slices(batch):
            hashes, endings, lengths = _tokens(part["text"])
            data = _numbered(vocabulary, hashes, endings)[0].astype("<u2").tobytes()
            ends = np.cumsum(lengths) * 2
            texts = pa.array([data[a:b] for a, b in zip(ends - lengths * 2, ends, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([texts, pa.array(((row + np.arange(len(lengths))) % rounds).astype(np.int32))], ["tokens", "turn"])
            row += len(lengths)


def _train_copy(batches: Iterator[pa.RecordBatch], w: dict[str, np.ndarray], rate: float) -> Iterator[pa.RecordBatch]:
    """Weights of one copy after its share of the documents."""
    texts = [np.frombuffer(text, "<u2") for batch in batches for text in batch["tokens"].to_pylist()]
    if texts:
        learned = train(w, np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts]), rate)
        yield pa.RecordBatch.from_arrays([pa.array([_packed(learned)], pa.binary()), pa.array([1])], ["weights", "copies"])


def _add_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the weights of several copies, and how many they are."""
    total, copies = None, 0
    for batch in batches:
        for packed, n in zip(batch["weights"], batch["copies"].to_pylist(), strict=True):
            w = np.load(io.BytesIO(packed.as_py()))
            total = {k: w[k] + (total[k] if total else 0) for k in w}
            copies += n
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([_packed(total)], pa.binary()), pa.array([copies])], ["weights", "copies"])


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, w: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Scores of each text but for the words whose counts are not held here, which come along as ``rare``."""
    context = TaskContext.get()
    row = (context.partitionId() if context else 0) << 40
    # By place in the vocabulary, with a nought at the end for words that are not held here.
    logs = np.append(np.log10(vocabulary.counts + 0.5), 0.0)
    known = np.append(vocabulary.counts > 0, False)
    # By model token: frequent words need no share in a leaf.
    smoothed = np.concatenate([np.zeros(FREQUENT), np.log10(vocabulary.shares)])
    for batch in batches:
        for part in slices(batch, most_bytes=8 << 20):
            hashes, endings, lengths = _tokens(part["text"])
            tokens, at = _numbered(vocabulary, hashes, endings)
            firsts = np.cumsum(lengths) - lengths
            counted = logs[at]
            in_leaf = np.where(tokens >= FREQUENT, counted - smoothed[tokens], 0.0)
            scores = document_scores(w, tokens, lengths) / np.log(10) + np.add.reduceat(in_leaf, firsts)
            base = np.add.reduceat(counted, firsts) - lengths * np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))
            rare = np.flatnonzero(at < 0)
            offsets = np.searchsorted(rare, np.append(firsts, len(hashes)))
            columns = {
                "row": pa.array(row + np.arange(len(lengths))),
                "doc_id": part["doc_id"],
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(np.add.reduceat(known[at], firsts, dtype=np.int64)),
                "base_score": pa.array(base),
                "score": pa.array(scores),
                "rare": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), as_long(hashes[rare])),
            }
            row += len(lengths)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The words held in tasks (a bounded number) and the totals, by one row for each leaf."""
    # Words by size of their count, sixteen steps for each doubling: only those that can be among the top are sorted.
    steps = F.floor(F.log2("n") * 16).cast("int")
    sizes = sorted(((r.step, r.words) for r in counts.groupBy(steps.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect()), reverse=True)
    least, found = 0, 0
    for least, words in sizes:
        found += words
        if found >= COUNTED_IN_TASKS:
            break
    top = counts.where(steps >= least).orderBy(F.desc("n"), "word").limit(COUNTED_IN_TASKS).select("word", "ending", "n").toArrow()
    words, endings, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    leaf = F.col("ending") * (1 << DEPTH) + F.shiftrightunsigned("word", 64 - DEPTH)
    totals = counts.groupBy(leaf.cast("int").alias("leaf")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    by_leaf = np.zeros((LEAVES, 2))
    for row in totals:
        by_leaf[row.leaf] = row.n, row.words
    total, distinct = (int(x) for x in by_leaf.sum(axis=0))
    words = words.view(np.uint64)
    frequent = _leaves(words[:FREQUENT], endings[:FREQUENT])
    np.subtract.at(by_leaf[:, 0], frequent, n[:FREQUENT])
    np.subtract.at(by_leaf[:, 1], frequent, 1)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], order, total, distinct, by_leaf)


def score_documents(docs: DataFrame, teaches: Column, copies: int = 4, rounds: int = 2) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every whole text.

    Tokens are white-space words, A-Z lowered, and an end behind each text.
    Counts and recurrent weights come from all rows for which ``teaches`` holds.
    The weights are learned in ``rounds`` rounds, each over its share of them, by
    ``copies`` models side by side, or more where these would get over ``TOKENS_PER_COPY``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    its words one by one by smoothed counts, ``n_known`` the tokens with a count,
    ``train_tokens`` all tokens counted.  A NULL text is taken as empty, and an
    empty one is an end alone.  Every row is scored by itself; other columns are
    not read.  Without any row to learn from, no token is known.
    """
    texts = docs.select("doc_id", "text", F.coalesce(teaches, F.lit(False)).alias("teaches"))
    counted = texts.where("teaches").select("text").mapInArrow(_count, "word long, ending int, n long")
    counts = checkpointed(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    vocabulary = _vocabulary(counts)
    if not len(vocabulary.words):
        vocabulary = Vocabulary(np.array([_END_WORD]), np.array([0]), np.array([0]), 0, 0, vocabulary.by_leaf)
    spark = docs.sparkSession
    weights = new_weights(shares=vocabulary.shares)
    copies = max(copies, -(-vocabulary.total // TOKENS_PER_COPY))
    encoded = texts.where("teaches").select("text").mapInArrow(partial(_encode, vocabulary=vocabulary, rounds=rounds), "tokens binary, turn int")
    lessons = checkpointed(encoded.repartition(copies))
    for turn in range(rounds):
        lesson = lessons.where(F.col("turn") == turn).select("tokens")
        learned = lesson.mapInArrow(partial(_train_copy, w=weights, rate=0.02 / (1 + turn)), "weights binary, copies long")
        sums = learned.repartition(math.isqrt(copies)).mapInArrow(_add_copies, "weights binary, copies long").collect()
        if sums:
            loaded = [np.load(io.BytesIO(r.weights)) for r in sums]
            weights = {k: sum(x[k] for x in loaded) / np.float32(sum(r.copies for r in sums)) for k in weights}
    kinds = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    shared = spark.sparkContext.broadcast((vocabulary, weights))
    scored = checkpointed(texts.select("doc_id", "text").mapInArrow(lambda batches: _score(batches, *shared.value), kinds))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    logs = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    added = rare.groupBy("row").agg(F.sum(logs).alias("logs"), F.count("n").alias("found"))
    joined = scored.drop("rare").join(added, "row", "left").fillna(0, ["logs", "found"])
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("found")).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("logs")).alias("base_score"),
        (F.col("score") + F.col("logs")).alias("score"),
    )
