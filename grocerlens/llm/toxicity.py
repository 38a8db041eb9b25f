"""Toxicity of documents from a weighted finite-state grammar over their clauses.

Words become symbols (insult, threat, target, negation, report), and small
transducers read the symbols of a clause side by side: one weighs insults up
once somebody is addressed, one completes a threat when it has a target, one
weakens what is negated, one what is reported speech.  Composed, they are one
automaton whose arcs carry the product of the weights, so "you are an idiot"
counts for more than "he is no idiot".  The sum over a text's clauses becomes a
probability.

Insults are learned: word beginnings that occur in far more toxic than clean
documents, each weighted by its log-odds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.word_arrays import slices

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

#: Words that are addressed, negate, report or threaten, in English, German, French and Spanish.
SYMBOL_WORDS = {
    TARGET: "you your yours yourself he she they them him her du dich dir ihr euch tu toi vous ils elles tú usted ustedes ellos ellas",
    NEGATION: "not no never isn't aren't don't doesn't won't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote called claimed quoted sagte schrieb nannte écrit déclaré dijo escribió llamó",
    THREAT: "kill murder hurt destroy strangle stab töten umbringen tuer frapper matar golpear",
}
THREAT_WEIGHT = 3.0
_PUNCTUATION = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»“”„‘’…¡¿"
_CLAUSE_ENDS = (".", "!", "?", ";", ":")

#: Arcs of a transducer: (state, symbol) to (next state, weight of what the symbol says).
Step = Callable[[int, int], tuple[int, float]]


def _addressed(state: int, symbol: int) -> tuple[int, float]:
    """Insults weigh more once the clause has a target."""
    return (1 if symbol == TARGET else state), (1.5 if state and symbol == INSULT else 1.0)


def _threatening(state: int, symbol: int) -> tuple[int, float]:
    """A threat counts when it has a target, before it (state 1) or after it (state 2)."""
    if symbol == THREAT:
        return (1, 1.0) if state == 1 else (2, 0.0)
    if symbol == TARGET:
        return 1, float(state == 2)
    return state, 1.0


def _negated(state: int, symbol: int) -> tuple[int, float]:
    """What follows a negation within three words weighs a quarter."""
    return (3 if symbol == NEGATION else max(state - 1, 0)), (0.25 if state else 1.0)


def _reported(state: int, symbol: int) -> tuple[int, float]:
    """What follows a verb of saying in its clause weighs half."""
    return (1 if symbol == REPORT else state), (0.5 if state else 1.0)


@lru_cache(1)
def composed() -> tuple[list[list[int]], list[list[float]]]:
    """The transducers read side by side: next state and weight for each state and symbol; END goes back to 0."""
    parts: list[tuple[Step, int]] = [(_addressed, 2), (_threatening, 3), (_negated, 4), (_reported, 2)]
    states = list(product(*(range(n) for _, n in parts)))
    number = {s: i for i, s in enumerate(states)}
    following, weights = [], []
    for state in states:
        arcs = [[step(s, symbol) for (step, _), s in zip(parts, state, strict=True)] for symbol in range(END)]
        following.append([number[tuple(to for to, _ in arc)] for arc in arcs] + [0])
        weights.append([math.prod(w for _, w in arc) for arc in arcs] + [0.0])
    return following, weights


class Lexicon(dict):
    """Symbol, weight and whether the clause ends, for words met before."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults
        self.lengths = sorted({len(p) for p in insults}, reverse=True)
        self.fixed = {word: symbol for symbol, words in SYMBOL_WORDS.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[int, float, bool]:
        bare = word.strip(_PUNCTUATION)
        beginning = next((bare[:n] for n in self.lengths if bare[:n] in self.insults), None)
        if beginning is not None:
            found = INSULT, self.insults[beginning]
        else:
            symbol = self.fixed.get(bare, OTHER)
            found = symbol, THREAT_WEIGHT if symbol in (THREAT, TARGET) else 0.0
        if len(self) >= 100_000:
            self.clear()
        entry = self[word] = (*found, word.endswith(_CLAUSE_ENDS))
        return entry


def clause_scores(text: str, lexicon: Lexicon) -> tuple[int, list[float]]:
    """Number of words, and the score of every clause in which the grammar matches."""
    words = text.lower().split()
    read = [lexicon[w] for w in words]
    if not any(symbol in (INSULT, THREAT) for symbol, _, _ in read):
        return len(words), []
    following, weights = composed()
    scores, state, score = [], 0, 0.0
    for symbol, weight, ends in read:
        if symbol in (INSULT, THREAT) or symbol == TARGET and weights[state][TARGET] and _awaits_target(state):
            score += weight * weights[state][symbol]
        state = following[state][symbol]
        if ends:
            state = 0
            if score:
                scores.append(score)
            score = 0.0
    return len(words), scores + [score] * bool(score)


@lru_cache(64)
def _awaits_target(state: int) -> bool:
    """Whether the state has a threat without a target: the second part of a composed state is 2."""
    return state // 8 % 3 == 2


def _features(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    n, scores = clause_scores(text or "", lexicon)
    total = sum(scores)
    return math.log1p(total), math.log1p(max(scores, default=0.0)), math.log1p(len(scores)), 10 * total / (n + 20)


@dataclass
class Grammar:
    """A fitted model: insults by word beginning, and the weights that make a probability of clause scores."""

    insults: dict[str, float]
    weights: list[float]


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word beginning of four to eight letters, the toxic and clean texts that have it."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            bare = {w.strip(_PUNCTUATION) for w in (text or "").lower().split()}
            counts[toxic].update({w[:n] for w in bare for n in range(4, 9) if len(w) >= n})
        keys = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["beginning", "clean", "toxic"])


def _learn_insults(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    seen = sample.mapInArrow(_beginnings, "beginning string, clean long, toxic long")
    counted = seen.groupBy("beginning").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    marked = counted.withColumn("weight", odds).where((F.col("toxic") >= max(4, n_toxic / 200)) & (F.col("weight") >= 2))
    rows = marked.orderBy(F.desc("weight"), "beginning").limit(5000).collect()
    weight = {r.beginning: r.weight for r in rows}
    # A longer beginning stays only where it says clearly more than a shorter one.
    return {p: w for p, w in weight.items() if all(weight.get(p[:n], -9.0) < w - 0.7 for n in range(4, len(p)))}


def _scored(batches: Iterator[pa.RecordBatch], insults: dict[str, float], keep: str) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(insults)
    for batch in batches:
        for part in slices(batch):
            rows = [_features(t, lexicon) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part[keep], pa.array(rows, pa.list_(pa.float64()))], [keep, "features"])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> Grammar:
    """Learn a grammar from labelled documents: at most ``most_rows``, half of them toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with anything else are left
    out).  The rows are chosen by a hash of their id.  Without toxic and clean
    rows nothing is learned, and only threats count.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Grammar({}, [-3.0, 1.0, 0.0, 0.0, 0.0])
    half = most_rows // 2
    clean, toxic = (known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for t in (0, 1))
    chosen = clean.unionByName(toxic)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    insults = _learn_insults(sample, min(half, sizes[1]), min(half, sizes[0]))
    rows = sample.mapInArrow(partial(_scored, insults=insults, keep="toxic"), "toxic int, features array<double>").collect()
    if len({r.toxic for r in rows}) < 2:
        return Grammar(insults, [-3.0, 1.0, 0.0, 0.0, 0.0])
    x, y = np.array([r.features for r in rows]), np.array([r.toxic for r in rows], float)
    # Rows count as often as their label is in all labelled rows.
    share = np.where(y == 1, sizes[1] / max(y.sum(), 1), sizes[0] / max((1 - y).sum(), 1))
    return Grammar(insults, _logistic(x, y, share / share.mean()).tolist())


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the constant first), by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + penalty @ w
        w -= np.linalg.solve(x.T * (share * p * (1 - p) + 1e-9) @ x + penalty, gradient)
    return w


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL and empty texts score as texts without a match."""
    constant, *weights = grammar.weights
    kinds = "doc_id long, features array<double>"
    found = docs.select("doc_id", "text").mapInArrow(partial(_scored, insults=grammar.insults, keep="doc_id"), kinds)
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(constant))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def held_out(doc_id: Column | str) -> Column:
    """Documents that never teach: the CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, most_rows: int = 8000) -> DataFrame:
    """``docs`` that score below ``threshold``, by a grammar learned from the labels of documents not held out."""
    grammar = fit(docs, labels.where(~held_out("doc_id")), most_rows)
    toxic = score(docs, grammar).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")
