"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grocerlens.llm import ranked_search
from tests.llm.test_text_operators import DOCS, made_up_texts, word_soup


def terms_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    held = [(i, Counter(terms_of(t))) for i, t, *_ in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_words = len(held), sum(n for *_, n in held)
    found = set()
    for item, text in items.items():
        scores = []
        weights = {}
        for term in set(terms_of(text)):
            df = sum(term in c for _, c, _ in held)
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for i, c, n in held:
            m = 50 + 50 * n * n_docs // n_words
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        found |= {(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def skewed_text(rng: random.Random) -> str:
    return " ".join(f"T{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(1, 80)))


@pytest.mark.parametrize(("shard", "step", "queries"), [(8192, 32, 4096), (64, 1, 3)])
def test_same_ranking_as_scoring_every_document(spark, monkeypatch, shard, step, queries):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", step)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", queries)
    rng = random.Random(7)
    texts = made_up_texts() + [(1000 + i, skewed_text(rng), "en", 0) for i in range(600)]
    texts += [(5000 - i, "t1 t2 t3", None, None) for i in range(40)]  # many equal scores
    items = {i: skewed_text(rng) for i in range(8)} | {8: word_soup(1, 60), 9: None, 10: "", 11: "t1 T1 t2", 12: "nowhere"}
    rows = [(i, t, 1.0) for i, t in items.items()]
    docs = spark.createDataFrame(texts, DOCS).repartition(3).withColumn("query", F.lit("x")).withColumn("score", F.lit(2))
    table = spark.createDataFrame(rows + rows[:3], "item_id long, text string, rank double")
    found = [tuple(r) for r in ranked_search.search(docs, table, k=10).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranking(texts, items, 10)


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    some_docs = spark.createDataFrame(made_up_texts(), DOCS)
    assert ranked_search.search(no_docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert ranked_search.search(some_docs, no_items).count() == 0
