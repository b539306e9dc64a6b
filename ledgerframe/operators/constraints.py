"""Declarative table rules checked as Spark jobs.

A rule is a name and a boolean column that is TRUE for a violating row.
All rules of one table are evaluated in a single scan: each row gets the
array of the rule names it breaks, and only rows with a non-empty array are
exploded, so the cost is one pass over the table whatever the number of
rules.  Key-based rules (uniqueness, foreign keys) are aggregations and
anti joins that shuffle on the key only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(column: str) -> tuple[str, Column]:
    return f"not_null:{column}", F.col(column).isNull()


def check(name: str, predicate: Column) -> tuple[str, Column]:
    """A CHECK rule: the row violates it when ``predicate`` is FALSE; NULL passes."""
    return name, F.coalesce(~predicate, F.lit(False))


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of ``rules`` that a row breaks (possibly empty)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def rule_violations(table_name: str, df: DataFrame, key: str,
                    rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (table_name, row_key, rule) broken by a row of ``df``.

    ``row_key`` is ``key`` rendered as text.  Repeated rows give one row.
    """
    return (df.select(F.col(key).cast("string").alias("row_key"), broken_rules(rules).alias("_r"))
            .where(F.size("_r") > 0)
            .select(F.lit(table_name).alias("table_name"), "row_key", F.explode("_r").alias("rule"))
            .distinct())


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def too_long(table_name: str, df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """Values longer than their declared length in characters."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"))
                      for c in limits])
    limit_of = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(cells).alias("_c"))
            .select("row_key", "_c.*")
            .where(F.col("length") > F.element_at(limit_of, F.col("column_name")))
            .select(F.lit(table_name).alias("table_name"), "row_key", "column_name",
                    F.col("length").cast("int").alias("length"))
            .distinct())


def repeated_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def key_violations(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values that are repeated, and one row for all NULL keys."""
    return (df.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | F.col("key_value").isNull())
            .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences"))


def orphans(relation: str, child: DataFrame, child_key: str, ref: str,
            parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``ref`` has no parent row.

    The distinct references are checked first: their aggregation runs
    partially on every map task, so a reference held by a large share of
    the child rows (one hot account) costs one row per task, and only the
    distinct values are shuffled against the parent keys.  The child rows
    are then matched to the (usually few) missing values; Spark broadcasts
    that set when its measured size allows and shuffles otherwise.
    """
    refs = child.where(F.col(ref).isNotNull()).select(F.col(ref).alias("_ref")).distinct()
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    missing = refs.join(keys, F.col("_ref") == F.col("_pk"), "left_anti")
    return (child.join(missing, F.col(ref) == F.col("_ref"), "left_semi")
            .select(F.lit(relation).alias("relation"), F.col(child_key).cast("long").alias("child_key"),
                    F.col(ref).cast("long").alias("missing_value"))
            .distinct())
