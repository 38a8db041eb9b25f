"""Runnable jobs over a folder of ``<table>.parquet`` datasets.

Texts come from ``documents`` (``doc_id``, ``text``), passages to keep out of
training from ``benchmark``, labels from ``labels``, web pages from ``pages`` and
vectors from ``embeddings``.  Each job reads its
tables whole and returns one row per record with counts and digests that can
be compared between runs; the operators behind them return texts, spans and
ids.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import grocerlens
from grocerlens.llm import (
    byte_bpe,
    decontamination,
    embedding_neighbours,
    html_text,
    packing,
    phrases,
    ranked_search,
    recurrent_lm,
    repeated_spans,
    sharding,
    simhash,
    toxicity,
)
from grocerlens.sources.tables import read_table

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Give this package to the executors of the session's application, once."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    import zipfile

    package = Path(grocerlens.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="grocerlens-")) / "grocerlens.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_library(spark)
    return read_table(spark, data_dir, "documents")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a recurrent model that learns from four fifths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = recurrent_lm.score_documents(read_documents(spark, data_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal shards of all documents, by key, and each document's shard were there one more."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    dealt = sharding.assign_shards(sized, "doc_id", [1.0] * 40)
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of all documents: token counts, and digests of the ids and of the text decoded from them."""
    return byte_bpe.encode_and_verify(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages of 13 words, and the items they come from."""
    found = decontamination.find_benchmark_passages(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages of 20 words that also start earlier, and a digest of the words kept."""
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    found = repeated_spans.remove_repeats(read_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs, labels = read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    grammar = toxicity.fit(docs, labels.where(~toxicity.held_out("doc_id")))
    return toxicity.score(docs, grammar).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to those of its label at a cosine of 0.98 or more, and their components."""
    ship_library(spark)
    return embedding_neighbours.near_embeddings(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    ship_library(spark)
    found = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(read_documents(spark, data_dir))
    packed = packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return phrases.collocations(read_documents(spark, data_dir))
