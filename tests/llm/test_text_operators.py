"""Text operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from grocerlens.llm import byte_bpe, decontamination, html_text, recurrent_lm, repeated_spans, separator_scan, sharding, simhash, toxicity
from grocerlens.llm.recurrent_lm import score_documents

DOCS = "doc_id long, text string, lang string, n_chars long"


def word_soup(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def made_up_texts() -> list[tuple]:
    """Shared passages, near and exact copies, a periodic text, odd white space, non-ASCII, empty, NULL and very long ones."""
    shared, long = word_soup(1, 60), word_soup(2, 30_000, 5000)
    texts = [
        word_soup(3, 100) + " " + shared,
        shared + "\n" + word_soup(4, 50),
        "Äpfel  und\tBirnen, " + shared.upper(),
        "of " * 45,
        word_soup(3, 100) + " " + shared,
        long,
        long.replace("w17 ", "x "),
        "",
        None,
        " \n\t ",
        "one two",
        "no\x1cbreak here\x85nor here",
    ]
    return [(i * 3, t, "en", None) for i, t in enumerate(texts)] + [(None, shared, None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeats_are_removed_as_by_comparing_all_windows(docs, nothing):
    found, seen, window = by_id(repeated_spans.remove_repeats(docs)), set(), 20
    for doc_id, text, *_ in sorted((d for d in made_up_texts() if d[0] is not None), key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            gone[at : at + window] |= run in seen
            seen.add(run)
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), gone.sum())
        assert row.text.encode().split() == [w for w, g in zip(words, gone, strict=True) if not g]
        assert sum(r.end - r.first for r in row.removed) == gone.sum()
    assert found[None].n_removed == 0
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_cut_texts_keep_the_other_columns(docs):
    cut = repeated_spans.cut_repeats(docs.withColumn("removed", F.lit("x")).drop("removed"))
    assert cut.columns == docs.columns
    assert all(r.n_chars == len(r.text) for r in cut.collect())


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_all_pairs(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in made_up_texts() if i is not None}
    parent = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows if r.doc_id is not None} == {
        i: (prints[i], parent[i]) for i in prints
    }
    assert simhash.keep_one_per_group(docs).count() == len(set(parent.values())) + 1  # the row without an id stays
    assert simhash.near_duplicates(nothing).count() == 0


def test_tree_search_finds_every_near_value():
    rng = np.random.default_rng(0)
    values = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64))
    nodes = np.arange(len(values))
    forest = simhash.BKForest(values, nodes, np.zeros(len(values), np.int64))
    found = {(int(a), int(b)) for x, y in forest.within(nodes, np.zeros(len(values), np.int64), 2) for a, b in zip(x, y, strict=True)}
    near = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    assert found == set(zip(near[0].tolist(), near[1].tolist(), strict=True))


def test_benchmark_words_match_a_search_for_every_window(spark, docs, nothing):
    shared = word_soup(1, 60).split()
    items = [(1, " ".join(shared[5:30]).title()), (2, "one-two"), (10, " ".join(shared[40:52])), (3, None), (4, "!"), (None, "w1 w2"), (1, "birnen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rule = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def words_of(text: str | None) -> list[str]:
        return rule.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    found = by_id(decontamination.find_benchmark_passages(docs, benchmark))
    for doc_id, text, *_ in made_up_texts():
        words, hit, ids = words_of(text), set(), set()
        for item, passage in items:
            sought = words_of(passage)
            size = min(13, len(sought))
            runs = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if sought else set()
            places = [i for i in range(len(words) - size + 1) if size and tuple(words[i : i + size]) in runs]
            hit.update(i + k for i in places for k in range(size))
            ids |= {str(item)} if places and item is not None else set()
        assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id].items) == (len(words), len(hit), sorted(ids)), doc_id
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_tokens_match_the_public_tokenizer_and_decode_to_the_text(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(byte_bpe.default_rank_file())) if t}
    public = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    odd = ["".join(rng.choices("abstrevlmdT'''  \n\t\r\x1c\x85\xa0 12½.,!-é漢🙂́ ", k=rng.randrange(60))) for _ in range(400)]
    texts = [*odd, "x" * 5000 + " " * 300, "'s't're 'll I'll", *(t for _, t, *_ in made_up_texts())]
    rows = byte_bpe.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == public.encode_ordinary(text), repr(text[:80])
        assert row.decoded == text.encode()
        assert np.frombuffer(row.token_ends, "<u4").tolist() == np.cumsum([len(public.decode_single_token_bytes(i)) for i in ids]).tolist()
    checked = {r.doc_id: r.decoded_sha256 for r in byte_bpe.encode_and_verify(docs).collect()}
    assert checked[21] == checked[24] == hashlib.sha256(b"").hexdigest()


def test_a_new_shard_takes_rows_only_into_itself(spark):
    records = spark.range(5000).toDF("key").unionByName(spark.createDataFrame([(None,), (7,)], "key long"))
    rows = sharding.assign_shards(records, "key", [1.0, 2.0, 0.0, 1.0]).collect()
    sizes = np.bincount([r.shard for r in rows], minlength=4)
    assert sizes[2] == 0 and abs(sizes[1] / len(rows) - 0.5) < 0.05
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert 0.15 < np.mean([r.grown_shard == 4 for r in rows]) < 0.25
    for shard, size in enumerate(sizes):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    again = {r.key: r.grown_shard for r in rows}
    grown = sharding.assign_shards(records, "key", [1.0, 2.0, 0.0, 1.0, 1.0]).collect()
    assert all(again[r.key] == r.shard for r in grown)


@pytest.mark.parametrize("block", [2, 6, 64, 1 << 20])
def test_separator_scan_stitches_blocks(spark, tmp_path, block):
    rng = np.random.default_rng(block)
    expected = set()
    for name in ("a", "b", "empty"):
        tokens = rng.choice([5, 6, 7, 9], 0 if name == "empty" else 300 + len(name)).astype("<u2")
        (tmp_path / f"{name}.bin").write_bytes(tokens.tobytes())
        ends = [-1, *np.flatnonzero(tokens == 9).tolist()]
        spans = [(a + 1, b - a - 1, True) for a, b in zip(ends, ends[1:], strict=False)]
        if len(tokens) > ends[-1] + 1:
            spans.append((ends[-1] + 1, len(tokens) - ends[-1] - 1, False))
        expected |= {(f"{name}.bin", i, *s) for i, s in enumerate(spans)}
    rows = separator_scan.count_document_tokens(spark, str(tmp_path), 9, block_bytes=block).collect()
    assert {(r.path.rsplit("/", 1)[1], r.document, r.first_token, r.n_tokens, r.ended) for r in rows} == expected
    assert len(rows) == len(expected)


def test_clauses_weigh_targets_negations_and_reports():
    lexicon = toxicity.Lexicon({"idio": 4.0})

    def score(text: str) -> float:
        return sum(toxicity.clause_scores(text, lexicon)[1])

    assert score("what a nice day") == 0 == score("") == score("i could kill for this cake")
    assert score("you are an idiot!") > score("an idiot") > score("he said an idiot came") > score("this is not an idiot")
    assert score("i will kill you") > 0 and score("you, i will kill") > 0
    assert score("not today. idiots") == 4.0


def test_main_text_leaves_out_parts_with_compound_names():
    # Pages made up for the test.
    article = "<article><p>Apples are red, green, and sometimes yellow.</p></article>"
    for name in ("ad-slot", "promo-box", "cookie-banner", "comment-list", "site-header", "site_footer", "top-ad wide"):
        other = f"<div class='{name}'>" + "<p>This is long, it has signs, and it isn't the article.</p>" * 5 + "</div>"
        for page in (f"<body>{other}{article}</body>", f"<body>{article}{other}</body>", f"<main>{article}{other}</main>"):
            assert html_text.main_text(page) == "Apples are red, green, and sometimes yellow."
    inside = article.replace("<p>", "<div class=comments-on><p>").replace("</article>", "</div></article>")
    assert html_text.main_text(inside) == "Apples are red, green, and sometimes yellow."


def test_main_text_has_the_heading_beside_the_article():
    page = "<body><h1>Site</h1><main><h1>Fruit</h1><article><p>Apples are red, green, and sometimes yellow.</p></article></main></body>"
    assert html_text.main_text(page) == "Fruit Apples are red, green, and sometimes yellow."


def test_toxicity_on_held_out_labels(spark, nothing):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    grammar = toxicity.fit(docs, labels.where(~toxicity.held_out("doc_id")))
    rows = toxicity.score(docs, grammar).join(labels.where(toxicity.held_out("doc_id") & F.col("toxic").isNotNull()), "doc_id").collect()
    toxic, clean = (np.array([r.score for r in rows if r.toxic == t]) for t in (1, 0))
    ranked = (np.sign(toxic[:, None] - clean) + 1) / 2  # the area under the ROC curve; a tie is half right
    assert ranked.mean() > 0.94
    assert np.mean(toxic >= 0.7) > 0.88 and np.mean(clean >= 0.7) < 0.01
    assert toxicity.score(nothing, grammar).count() == 0
    assert toxicity.fit(docs, labels.limit(0)).insults == {}


def test_main_text_leaves_out_what_is_not_the_article(spark):
    # A page made up for the test.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class="ad">Buy now, or else!</div>
      <div id=main-text><h1>Apples &amp; pears</h1><p>They are <b>re</b>d, green, and sometimes yellow.<p>Short.
      <ul><li>one thing<li>another</ul><form>Mail <input name=m></form></div>
      <div class="comments"><p>I liked this text, it was long, and good, and it had many words.</p></div><footer>&copy; us</footer>"""
    expected = "Apples & pears They are red, green, and sometimes yellow. Short. one thing another"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <b"), (1, "u", page), (None, "u", "a < b & c")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == [expected, "", "", "cut off", expected, "a < b & c"]


def test_language_model_beats_word_counts_on_held_out_texts(spark, nothing):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    rows = score_documents(docs, ~held_out).collect()
    unseen = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 1]
    assert len(rows) == docs.count()
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    empty = score_documents(nothing, held_out)
    assert empty.count() == 0


def test_empty_texts_score_as_an_end_alone(docs):
    rows = by_id(score_documents(docs, F.lit(True), copies=1, rounds=1))
    assert rows[21].n_tokens == rows[24].n_tokens == 1
    assert rows[21].score == pytest.approx(rows[24].score)
    assert rows[0].n_known == rows[0].n_tokens


def test_language_model_learns_from_every_document(spark):
    # Many short texts in random order, and fewer long ones, last by the hash of their ids, in a fixed order.
    ids = [r.id for r in spark.range(2600).orderBy(F.xxhash64("id")).collect()]
    ordered = " ".join(f"w{i % 10}" for i in range(400))
    texts = [(i, word_soup(i, 40, 10) if at < 2000 else ordered) for at, i in enumerate(ids)]
    row = by_id(score_documents(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True)))[ids[-1]]
    assert row.score > 0.8 * row.base_score


def test_main_text_judges_each_list_by_itself():
    # A page made up for the test.
    links = "".join(f"<li><a href=/{i}>Another story, number {i}</a></li>" for i in range(9))
    for n in (1, 9):
        page = f"<article><p>Apples are red, green, and sometimes yellow.</p><ul>{'<li>one thing</li>' * n}</ul><ul>{links}</ul></article>"
        assert html_text.main_text(page) == "Apples are red, green, and sometimes yellow." + " one thing" * n


def test_main_text_keeps_articles_in_elements_named_after_asides():
    # Pages made up for the test.
    body = "<article><div class=article-header><h1>Fruit</h1></div><p>Apples are red, green, and sometimes yellow.</p></article>"
    for wrapper in ("class='content with-sidebar'", "id=page class=has-sidebar", "class=overlay"):
        page = f"<body><div {wrapper}>{body}<div class='box sidebar'><p>Buy now, or else!</p></div></div></body>"
        assert html_text.main_text(page) == "Fruit Apples are red, green, and sometimes yellow."
    assert html_text.main_text("<body><div class=ad>Buy now, or else, or later!</div><article><p>Short.</p></article></body>") == "Short."


def test_main_text_keeps_whole_articles():
    # Pages made up for the test.
    long = "Apples are red, green, and sometimes yellow; pears are not. " * 20
    text = " ".join(long.split())
    nested = f"<body><article><h1>Fruit</h1><p>Intro.</p><div><p>{long}</p></div></article></body>"
    assert html_text.main_text(nested) == f"Fruit Intro. {text}"
    assert html_text.main_text(nested.replace("article", "div")) == f"Fruit Intro. {text}"
    quote = "<article>" + "<p>A paragraph, not long.</p>" * 10 + f"<blockquote><p>{long}</p></blockquote></article>"
    assert html_text.main_text(quote) == "A paragraph, not long. " * 10 + text


def test_rows_of_a_frequent_key_are_numbered_in_many_parts(spark):
    records = spark.range(4000).select(F.when(F.col("id") < 2000, F.col("id")).alias("key"), "id")
    rows = sharding.assign_shards(records, "key", [1.0]).collect()
    assert sorted(r.slot for r in rows) == list(range(4000))
    slots = [r.slot for r in rows if r.key is None]
    assert max(slots) - min(slots) >= 3000


def test_language_model_base_score_and_counts(spark):
    texts = made_up_texts() + [(100 + i, word_soup(i, 30, 60).replace("w1", "W1"), "en", 0) for i in range(60)]
    teaches = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    found = by_id(score_documents(spark.createDataFrame(texts, DOCS), teaches))

    def tokens(text: str | None) -> list[str | None]:
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    counts = Counter(t for i, text, *_ in texts if i is not None and i % 2 == 0 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text, *_ in texts:
        words = tokens(text)
        row = found[i]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[t] > 0 for t in words), total)
        assert row.base_score == pytest.approx(base)


def test_language_model_without_training_rows_knows_nothing(docs):
    rows = score_documents(docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)} and all(math.isfinite(r.score) for r in rows)


def test_language_model_gradients_match_small_steps():
    weights = {k: v.astype(np.float64) for k, v in recurrent_lm.new_weights(1).items()}
    rng = np.random.default_rng(2)
    targets = rng.integers(0, recurrent_lm.FREQUENT + recurrent_lm.ENDINGS, (6, 3))
    inputs, state = np.roll(targets, 1, axis=0), rng.standard_normal((3, recurrent_lm.HIDDEN)) / 2
    found, _, _ = recurrent_lm.gradients(weights, inputs, targets, state)
    for name, values in weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), values.shape)
        losses = []
        for step in (0.01, -0.01):
            moved = {**weights, name: values.copy()}
            moved[name][at] += step
            losses.append(recurrent_lm.gradients(moved, inputs, targets, state)[2])
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def test_language_model_learns_which_rare_word_follows_another():
    words = np.sort(np.random.default_rng(3).integers(2, 1 << 63, 2000).astype(np.uint64) * np.uint64(2))
    vocabulary = recurrent_lm.Vocabulary(words, np.ones(2000, np.int64), np.arange(2000), 2000, 2000, np.ones((recurrent_lm.LEAVES, 2)))
    rare = words[recurrent_lm.FREQUENT :]
    tokens, _ = recurrent_lm._numbered(vocabulary, rare, np.full(len(rare), 5))
    numbers = np.unique(tokens)
    assert len(numbers) > 100  # though all have one ending

    # Either of two words comes first, and each has its own word after it.
    pairs = numbers[[3, 60, 90, 120]].reshape(2, 2)
    lengths = np.full(4000, 2)
    weights = recurrent_lm.train(recurrent_lm.new_weights(), np.tile(pairs.ravel(), 2000), lengths)
    right, wrong = (recurrent_lm.document_scores(weights, np.array(text), np.array([2]))[0] for text in (pairs[0], [pairs[0, 0], pairs[1, 1]]))
    assert right > wrong + 2


def test_a_very_long_text_costs_memory_by_its_own_length():
    lengths = np.array([1_000_000, *[50] * 300])
    tracemalloc.start()
    dealt = recurrent_lm.Lanes.deal(lengths, 256)
    windows = sum(int(there.sum()) for _, there in dealt.windows())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert windows == lengths.sum() and peak < 10e6
