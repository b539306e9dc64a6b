"""Named tables and views in the Spark catalog.

Tables are Parquet tables managed by the catalog (``saveAsTable``); views
are temporary views, re-evaluated on every read.  A materialised report is a
table rebuilt as a whole from its defining query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, rows: Iterable[tuple] = (),
                 location: str | None = None) -> DataFrame:
    """Declare a typed table and load literal rows into it."""
    return create_table_as(spark, name, spark.createDataFrame(list(rows), schema), location)


def create_table_as(spark: SparkSession, name: str, df: DataFrame, location: str | None = None) -> DataFrame:
    """Store a query result as a new table (fails if the name exists)."""
    w = df.write.format("parquet").mode("errorifexists")
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query; every read re-runs it against the current inputs."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Rebuild a stored report as a whole from ``df``.

    ``df`` must not read the table it replaces; Spark refuses to overwrite a
    table that the same plan reads.
    """
    df.write.format("parquet").mode("overwrite").saveAsTable(name)
    return spark.table(name)


def replace_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Drop ``name`` if it exists; with ``schema``, recreate it empty."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        return None
    return create_table(spark, name, schema)
