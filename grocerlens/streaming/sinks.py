"""Idempotent micro-batch sinks and readers for their output.

Aggregating streams run in ``update`` mode: each micro-batch emits the keys
whose aggregate changed, with their new values.  :func:`batch_log_writer`
writes those rows to ``<path>/batch_id=<n>``, replacing that folder, so a
batch that is re-run after a failure rewrites the same rows instead of
adding a second copy.  The current table is then the newest row per key
across the log (see :func:`newest_per_key`).  With the checkpoint holding
source offsets and aggregation state, a restart resumes exactly after the
last committed batch.

A log that has grown long is summed up with :func:`compact_batch_log`; readers
then skip the batches that the summary covers, which may be archived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a batch log with their ``batch_id``: its latest summary, if any, and the batches after that.

    Empty if the log's folder isn't there yet, an error if it can't be read.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = _read_if_there(spark, path, full)
    summaries = _read_if_there(spark, f"{path}_compacted/published", T.StructType([T.StructField("through", T.LongType())]))
    through = summaries.agg(F.max("through")).first()[0]
    if through is None:
        return log
    summary = spark.read.schema(full).parquet(f"{path}_compacted/rows").where(F.col("batch_id") == through)
    return summary.unionByName(log.where(F.col("batch_id") > through))


def compact_batch_log(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Write the newest row for each key of all batches but the last, which may still be in the making.

    The summary counts once it is complete: a run that fails leaves readers with
    what they had.  No batch is deleted.
    """
    log = read_batch_log(spark, path, schema)
    newest = log.agg(F.max("batch_id")).first()[0]
    if not newest:
        return
    through = newest - 1
    rows = newest_per_key(log.where(F.col("batch_id") <= through), keys)
    rows.write.mode("overwrite").parquet(f"{path}_compacted/rows/batch_id={through}")
    published = spark.range(through, through + 1, numPartitions=1).toDF("through")
    published.write.mode("append").parquet(f"{path}_compacted/published")


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key (key columns may be NULL)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed everything available, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
