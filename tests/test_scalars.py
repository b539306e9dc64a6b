"""Money and JSON helpers on hand-derived values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.functions.scalars import exact_product, is_json, percent


def test_percent_rounds_once(spark):
    rows = [("123449999.60", "1000000000.00", "12.34"), ("-1.00", "8.00", "-12.50"), ("0.01", "-0.08", "-12.50"),
            ("1.00", "0.00", None), ("100000000000000.00", "3.00", "3333333333333333.33")]
    df = spark.createDataFrame(rows, "p string, w string, want string").select(
        percent(F.col("p").cast("decimal(28,2)"), F.col("w").cast("decimal(28,2)")).alias("got"), "want")
    for r in df.collect():
        assert r.got == (None if r.want is None else Decimal(r.want))


def test_product_rounds_once(spark):
    rows = [("1.00", "1.0049996", "1.00"), ("1.00", "1.005", "1.01"), ("9999999999.99", "512.3456789012345678", None)]
    df = spark.createDataFrame(rows, "a string, r string, want string").select(
        "a", "r", "want", exact_product(F.col("a").cast("decimal(18,2)"), F.col("r").cast("decimal(38,16)"), 28).alias("got"))
    for r in df.collect():
        exact = (Decimal(r.a) * Decimal(r.r[:r.r.index(".") + 17])).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        assert r.got == exact and (r.want is None or r.got == Decimal(r.want))


def test_only_whole_texts_are_json(spark):
    good = ["{}", "[1]", ' {"a": 5000.00} ', "null", "12", '"x"', '{"a":1,"a":2}']
    bad = ["", " ", "[1] x", '{"a":1} junk', '1,"b":2', "1,2", "{", '{"a":1}]']
    df = spark.createDataFrame([(t,) for t in good + bad + [None]], "t string").select("t", is_json("t").alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == dict.fromkeys(good, True) | dict.fromkeys(bad, False) | {None: None}
