"""Token counts of the documents in flat token files that have no index.

Such a file is one run of fixed-width token ids, each document ended by a
separator id.  Files are read in blocks, each block is searched for separators
as one array, and a prefix scan over the blocks of a file carries on the
document that a block boundary cuts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _find(batches: Iterator[pa.RecordBatch], separator: int, width: int, block: int) -> Iterator[pa.RecordBatch]:
    """Token positions of the separators in each block."""
    for batch in batches:
        for path, start, length in zip(*(batch[c].to_pylist() for c in ("path", "start", "length")), strict=True):
            system, name = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
            with system.open_input_file(name) as file:
                data = file.read_at(min(block, length - start), start)
            tokens = np.frombuffer(data, f"<u{width}", len(data) // width)
            ends = np.flatnonzero(tokens == separator) + start // width
            columns = [[path], [start], [start // width + len(tokens)]]
            lists = pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), lists], ["path", "start", "to", "ends"])


def count_document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """``path``, ``document`` (number in the file), ``first_token``, ``n_tokens`` and ``ended`` of every document.

    ``folder`` holds the files, ids of ``width`` bytes (1, 2, 4 or 8, little-endian)
    each.  Separators are not counted.  Two in a row make an empty document.
    Tokens behind the last separator are a document that has not ``ended``; bytes
    that do not fill a token are left out.  An empty file has no documents.
    The storage must be one that pyarrow reads too: a shared mount, HDFS, S3 or GCS.
    """
    block = max(block_bytes // width, 1) * width
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block).cast("long")))
    blocks = files.select("path", "length", starts.alias("start")).repartition("path", "start")
    kinds = "path string, start long, to long, ends array<long>"
    found = blocks.mapInArrow(partial(_find, separator=separator, width=width, block=block), kinds)
    # The scan: where the document begun before a block starts, and how many have ended by then.
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.lead("to").over(Window.partitionBy("path").orderBy("start")).isNull()
    carried = found.select(
        "path",
        "ends",
        (F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)) + 1).alias("open"),
        F.coalesce(F.sum(F.size("ends").cast("long")).over(earlier), F.lit(0)).alias("done"),
        F.when(last, F.col("to")).alias("to"),
    )
    since = F.coalesce(F.array_max("ends") + 1, "open")
    rest = F.when(F.col("to") > since, F.array(F.col("to"))).otherwise(F.array().cast("array<long>"))
    spans = carried.select(
        "path",
        "done",
        F.size("ends").alias("complete"),
        F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)).alias("begin"),
        F.concat("ends", rest).alias("end"),
    )
    documents = spans.select("path", "done", "complete", F.posexplode(F.arrays_zip("begin", "end")).alias("at", "span"))
    return documents.where("span.end IS NOT NULL").select(
        "path",
        (F.col("done") + F.col("at")).alias("document"),
        F.col("span.begin").alias("first_token"),
        (F.col("span.end") - F.col("span.begin")).alias("n_tokens"),
        (F.col("at") < F.col("complete")).alias("ended"),
    )
