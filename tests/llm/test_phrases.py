"""Phrase mining against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from grocerlens.llm import phrases
from tests.llm.test_text_operators import DOCS, made_up_texts


def plain_collocations(docs: list[tuple], least: int, most: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for p, n in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], n)
        rows = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)}
    return found


def speech(rng: random.Random) -> str:
    """Skewed words with set phrases and breaks between them."""
    phrases_ = ["New  York City", "as soon as possible", "über alles", "the the the", "a b"]
    words = [rng.choice(phrases_) if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(80))]
    return "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n"]) for w in words)


@pytest.mark.parametrize(("block", "size", "most"), [(1 << 21, 1 << 21, 2000), (500, 300, 25)])
def test_same_phrases_as_plain_counting(spark, monkeypatch, block, size, most):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "RANGE_WORDS", size)
    rng = random.Random(4)
    texts = made_up_texts() + [(i, speech(rng), rng.choice(["en", "en", "de", None, "und"]), 1) for i in range(400)]
    docs = spark.createDataFrame(texts, DOCS).repartition(4)
    found = [tuple(r) for r in phrases.collocations(docs, least=5, most=most).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(texts, 5, most)


def test_automaton_gives_back_its_windows_and_shares_ends():
    rng = np.random.default_rng(1)
    windows, counts = phrases._united(rng.integers(0, 6, (5000, 4)), np.ones(5000, np.int64))
    automaton = phrases.CountAutomaton.build(windows, np.minimum(counts, 2))
    again, weights = phrases.CountAutomaton.unpacked(*automaton.packed()).windows()
    assert (again == windows).all() and (weights == np.minimum(counts, 2)).all()
    assert len(automaton.labels[3]) < len(windows) / 3


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, 1), (2, " . ", "en", 1)], DOCS)).count() == 0
