"""Read order CSV files from storage into typed orders.

For order exports that land as files rather than as the line table of
:mod:`grocerlens.sources.feed`.  Spark's CSV reader, with quoting switched
off and one column, only splits the files into lines: it divides large files
across tasks and drops the header row of each file and blank lines.  Each line
is then parsed and typed by the same rules as the feed
(:func:`grocerlens.sources.feed.classify_lines`), so both ``""`` and ``\\"``
stand for a quote inside a quoted field -- no single-escape CSV setting reads
both, and a mismatched one passes the raw quoted text through as a value --
and a value that does not fit its column is caught instead of silently
becoming NULL.

Files carry the eleven order fields, by position, after one header row.
Empty fields and ``\\N`` are NULL.  Lines holding only spaces count as blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grocerlens.sources.feed import DATE_FORMAT, classify_lines
from grocerlens.sources.tables import BASE_COLUMNS

_CORRUPT = "_corrupt_record"
_LINES = T.StructType([T.StructField("line", T.StringType()), T.StructField(_CORRUPT, T.StringType())])
ON_ERROR = ("fail", "flag")


def read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``source_file`` and ``line`` for every data line of the CSV files at ``path``, headers and blanks left out."""
    raw = (
        spark.read.schema(_LINES)
        .option("header", True)
        .option("sep", "\u0000")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
    )
    # A line holding the separator character is split; the corrupt-record
    # column then carries it whole (and the parser rejects it).
    line = F.coalesce(F.col(_CORRUPT), F.col("line"))
    return raw.select(F.col("_metadata.file_path").alias("source_file"), line.alias("line"))


def read_order_csv(
    spark: SparkSession,
    path: str | list[str],
    date_format: str = DATE_FORMAT,
    on_error: str = "fail",
) -> DataFrame:
    """Typed orders from the CSV files at ``path`` (a file, folder, glob or list of them).

    ``on_error="fail"`` stops the job at the first bad line, naming the file
    and the rule it breaks; ``"flag"`` keeps every line, with ``error`` (NULL
    for a good line, otherwise the rule, as in the feed's quarantine) and
    ``source_file``, and the order fields NULL on a rejected line.  The check
    runs inside the tasks that read the files.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    lines = read_csv_lines(spark, path)
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line")
    )
    parsed = classify_lines(lines, text, ["source_file"], date_format)
    if on_error == "flag":
        return parsed.select(*BASE_COLUMNS, F.col("reason").alias("error"), "source_file")
    message = F.concat(F.lit("bad order line in "), F.col("source_file"), F.lit(": "), F.col("reason"))
    # A filter, unlike an unused column, is never pruned from the plan, so
    # the check runs even when the caller only counts rows.
    ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    return parsed.where(ok).select(*BASE_COLUMNS)
