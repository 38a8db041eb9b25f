"""Turn raw documents into training tokens, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
passages that repeat earlier text are cut out, documents with benchmark text
go, and the rest is encoded to token ids.  Each stage works on all that the one
before it kept.  ``run`` writes every stage to the folder in
``spark.checkpoint.dir`` and reads it again, so a lost executor costs a stage
at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from grocerlens.llm import byte_bpe, decontamination, repeated_spans, simhash, toxicity
from grocerlens.llm.jobs import ship_library
from grocerlens.session import work_root
from grocerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar finds toxic go; it learns from the labels of documents not held out."""
    ship_library(spark)
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints link up, the one with the smallest id stays."""
    ship_library(spark)
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 20 words and more that also start earlier are cut out of the texts."""
    ship_library(spark)
    return repeated_spans.cut_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are a twentieth benchmark text or more go."""
    ship_library(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with their count and whether decoding them gives the text again."""
    ship_library(spark)
    return byte_bpe.encode_checked(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; the last one's rows, read back."""
    folder = f"{work_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
