"""Session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


ARROW_ROWS = 1_000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep the batches sent to Python small.

    Every time in the data is UTC and every rendered time ends in ``Z``; the
    formatting and parsing functions depend on this setting.  Rows can hold
    whole documents, of which the default 10,000 a batch take too much memory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app: str = "trendspark", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None,
                  streaming_state: str | None = None) -> SparkSession:
    """A session with the settings these jobs expect (UTC, adaptive execution, no UI).

    ``streaming_state='rocksdb'`` keeps streaming state (running totals,
    message ids seen, early-firing flags) in RocksDB on local disk instead of
    the executor heap, which long-running live jobs need.
    """
    builder = (SparkSession.builder.appName(app)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if streaming_state == "rocksdb":
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is only read here.
    A local session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="trendspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


#: Makes Spark remove the shuffle files of a frame as soon as its action has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df):
    """Write ``df`` once to the checkpoint folder and return a frame reading it.

    Used where one narrow intermediate feeds several branches of a plan: the
    branches read the stored rows instead of recomputing them (and parsing
    the JSON again), and the lineage is cut, so a lost executor cannot make
    the branches see different rows.

    The shuffle files behind the stored rows go at once, as nothing reads them
    again; else a job of many passes would hold those of every pass on disk.
    """
    conf = df.sparkSession.conf
    checkpoint_dir(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a frame of its own: the caller may run ``df`` again
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
