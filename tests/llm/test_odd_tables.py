"""Columns with clashing names, empty tables, pages without marks, and the whole corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from grocerlens.llm import byte_bpe, embedding_neighbours, html_text, repeated_spans, sharding


def soup(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_cut_repeats_keeps_columns_of_any_name(spark):
    shared = soup(1, 40)
    rows = [(1, f"{soup(2, 30)} {shared}", "a", 7, 8, 9, 10, "s"), (2, f"{shared} {soup(3, 30)}", None, 1, 2, 3, 4, None), (None, None, "c", 1, 1, 1, 1, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, n_words int, n_removed int, spans int, anchors int, `a.b` string")
    found = {r.doc_id: tuple(r) for r in repeated_spans.cut_repeats(docs).collect()}
    assert found == {1: rows[0], 2: (2, soup(3, 30), *rows[1][2:]), None: (None, "", *rows[2][2:])}
    assert repeated_spans.cut_repeats(docs.select("text", "doc_id")).columns == ["text", "doc_id"]


def test_shards_replace_columns_of_their_names(spark):
    records = spark.range(50).select("id", F.lit("old").alias("shard"), F.lit(1).alias("part"), F.lit(2).alias("key"), F.lit(3).alias("before"))
    found = sharding.assign_shards(records, "id", [1.0, 1.0])
    assert found.columns == ["id", "part", "key", "before", "shard", "slot", "grown_shard"]
    plain = sharding.assign_shards(records.select("id"), "id", [1.0, 1.0])
    assert {(r.id, r.shard) for r in found.collect()} == {(r.id, r.shard) for r in plain.collect()}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(docs, "doc_id", [1.0, 1.0]).count() == 0
    assert byte_bpe.encode_checked(docs).count() == 0
    assert repeated_spans.cut_repeats(docs).count() == 0
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert embedding_neighbours.near_embeddings(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_path_ratios_find_an_article_that_nothing_marks(monkeypatch):
    # A page made up for the test: more text in teasers than in the article, no names, no links.
    story = "Apples are red, green, and sometimes yellow; pears, as a rule, are not. " * 12
    page = f"<body><section>{'<div><div>Eleven more</div></div>' * 150}</section><div><p>{story}</p></div></body>"
    assert html_text.main_text(page) == story.strip()
    monkeypatch.setattr(html_text, "_score", lambda pieces: [setattr(p, "score", 1.0) for p in pieces])
    assert "Eleven more" in html_text.main_text(page)


def test_time_for_unclosed_tags_grows_with_the_page_alone():
    # With time growing by the square of open tags, these would take hours.
    for page in ("<font>x</b>" * 100_000, "<ul>" + "<font>" * 50_000 + "<li>a</li>" * 50_000):
        assert html_text.main_text(page)


def test_the_pipeline_on_made_up_documents(spark, tmp_path):
    question, passage = soup(10, 30), soup(11, 60)
    insult = "you are a worthless blockhead and I hate you"  # made up, as are its labels
    texts = {i: soup(100 + i, 120) for i in range(40)}
    texts |= {50: texts[3], 51: f"{soup(12, 80)} {passage}", 52: f"{passage} {soup(13, 80)}", 53: f"{soup(14, 100)} {question}", 54: "", 55: None}
    texts |= {i: f"{soup(i, 20)}. {insult}. {soup(i + 500, 20)}." for i in range(60, 100)}
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(40), 51, 52, 54}  # 55 is as empty as 54
    assert all(r.n_tokens > 0 for i, r in found.items() if i != 54)
    assert found[52].n_tokens < 0.7 * found[51].n_tokens  # its passage is cut
