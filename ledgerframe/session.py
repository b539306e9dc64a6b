"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: JSON objects may repeat a key; its last value counts.
REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str = "local[*]", app_name: str = "ledgerframe",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Day and hour buckets are computed from epoch microseconds and do not
    depend on the session time zone, but UTC keeps displayed timestamps
    equal to the stored instants.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(REPEATED_JSON_KEYS, "true")
        # Streams keep a row per transaction; RocksDB holds them on disk rather than on the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment to a folder every
    executor can reach.  Only a local-mode session without the setting gets
    a fresh private folder, so that tests and laptops work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running ledger jobs")
    folder = tempfile.mkdtemp(prefix="ledgerframe-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    base = checkpoint_dir(spark)
    path = os.path.join(base.rstrip("/"), "ledgerframe-out", job, uuid.uuid4().hex)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage of iterative jobs like ``checkpoint()``, survives
    lost executors like a reliable checkpoint (unlike a local one), and
    computes the plan once: an RDD checkpoint of an unpersisted Dataset
    runs the plan a second time to write it.  The folder is fresh per call
    and belongs to the shared checkpoint area.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark).rstrip("/"), "ledgerframe-stage", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Stored copies that one job makes for itself in the shared folder.

    ``store`` writes a DataFrame as Parquet and reads it back, like
    ``checkpointed``; ``drop`` removes a copy that this workspace wrote once
    no later step reads it, so long iterations keep only their last state.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = work_dir(spark, job)
        self._paths: dict[int, str] = {}

    def path(self, name: str) -> str:
        """A path for an output of this run."""
        return f"{self._root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        path = self._paths.pop(id(stored), None)
        if path is not None:
            jvm = self._spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
