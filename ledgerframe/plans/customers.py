"""Jobs that find the customers behind account holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerframe.operators.components import connected_components
from ledgerframe.session import Workspace
from ledgerframe.sources.tables import read_table


def link_duplicate_holders(holders: DataFrame, space: Workspace) -> DataFrame:
    """Group holders that share an identifier, email or phone, directly or through others.

    Identifiers need 12 digits and phones at least ten, of which the last ten
    count; emails ignore case and outer spaces.  Every value links its
    holders to the smallest of them, so a value that very many holders share makes one link each.
    """
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    iin, email, phone = digits("iin"), F.lower(F.trim("email")), digits("phone")
    keys = F.array(F.when(F.length(iin) == 12, F.concat(F.lit("iin:"), iin)),
                   F.when(email != "", F.concat(F.lit("email:"), email)),
                   F.when(F.length(phone) >= 10, F.concat(F.lit("phone:"), F.right(phone, F.lit(10)))))
    named = holders.select("holder_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())
    first = space.store(named.groupBy("key").agg(F.min("holder_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    groups = connected_components(named.join(first, "key"), "holder_id", "first", space)
    grouped = holders.join(groups, holders.holder_id == groups.node, "left").select(
        "holder_id", F.coalesce("component", "holder_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("holder_id", "group_id", "group_size")


def run_link_duplicate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders that are probably the same customer."""
    return link_duplicate_holders(read_table(spark, data_dir, "holders"), Workspace(spark, "link_duplicate_holders"))
