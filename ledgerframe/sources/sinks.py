"""Writing job results.

Parquet files are never changed in place: a job that changes a table
writes the new version (and any rows it returns or moves) to a fresh folder
under the shared work folder, and callers read the result back from there.
Each output is one ``DataFrameWriter`` job, so a lost executor only re-runs
its own tasks and a failed job leaves no ``_SUCCESS`` marker behind.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.session import work_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_outputs(spark: SparkSession, job: str, frames: Mapping[str, DataFrame],
                  out_dir: str | None = None) -> dict[str, str]:
    """Write each named DataFrame as Parquet under one folder for ``job``.

    Returns the path of every output.  An output whose ``_SUCCESS`` marker
    already exists is not written again, so re-running a job on the same
    ``out_dir`` after a failure finishes the missing outputs only.
    """
    base = out_dir or work_dir(spark, job)
    paths = {}
    for name, df in frames.items():
        path = os.path.join(base, name)
        if not path_exists(spark, os.path.join(path, "_SUCCESS")):
            df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def read_output(spark: SparkSession, paths: Mapping[str, str], name: str) -> DataFrame:
    return spark.read.parquet(paths[name])
