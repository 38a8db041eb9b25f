"""Session settings and the shared work folder.

Jobs that write (published tables, exports, streaming sinks and their
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage that every executor and
a restarted driver can reach.  Only a local session without that setting gets
a fresh scratch folder, so tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for; clusters should size shuffle partitions to the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app_name: str = "grocerlens", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, the UI off, plus any overrides."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local master a
    new scratch folder is created and recorded there (and as the context's
    checkpoint folder); on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running grocerlens jobs")
    root = tempfile.mkdtemp(prefix="grocerlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder, lineage cut.

    Used where two branches of a plan must see exactly the same rows in the
    same partitions (recomputing could, for example, sample different range
    bounds).  The context's checkpoint folder comes from ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    return df.checkpoint(eager=True)
