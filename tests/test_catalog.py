"""Catalog tables, views and materialised reports."""

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.sources import catalog


def test_table_view_and_materialize(spark, tmp_path):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{tmp_path}'")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    t = catalog.create_table(spark, f"{ns}.people", schema, [(1, "a"), (2, None)])
    assert t.schema == schema and t.count() == 2
    view = catalog.create_view(spark.table(f"{ns}.people").where(F.col("name").isNotNull()), f"{ns}_named")
    assert view.count() == 1
    rep = catalog.materialize(spark, f"{ns}.report", spark.table(f"{ns}.people").groupBy().count())
    assert rep.first()[0] == 2
    rep = catalog.materialize(spark, f"{ns}.report", spark.table(f"{ns}.people").where("id = 1").groupBy().count())
    assert rep.first()[0] == 1
    empty = catalog.replace_table(spark, f"{ns}.people", schema)
    assert empty.count() == 0
    assert catalog.replace_table(spark, f"{ns}.people") is None
    spark.sql(f"DROP DATABASE {ns} CASCADE")
