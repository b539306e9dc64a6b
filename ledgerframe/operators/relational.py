"""Relational operators that Spark does not offer directly, or offers only
in a form that runs in a single task at scale.

* ``global_rank``: SQL ``RANK() OVER (ORDER BY x DESC)`` without an
  unpartitioned window.  Values are first collapsed to one row per distinct
  value (partial aggregation, so a value held by a third of all rows costs
  nothing), the distinct values are cut into buckets at approximate
  quantiles, ranks are computed per bucket and offset by the row counts of
  the buckets before it.
* ``assign_ids``: dense surrogate keys ``last_id + position`` in a total
  order, by the same bucketing.
* ``prefix_sum``: running totals per key in a total order, split into time
  buckets so a hot key is spread over many tasks.
* ``top_per_group``: one best row per group through partial aggregation.
* ``not_in`` / ``greater_than_any``: SQL's null-aware ``NOT IN (subquery)``
  and ``> ANY (subquery)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Number of boundaries strictly below ``value`` (ties share a bucket)."""
    return F.size(F.filter(bounds, lambda b: b < value))


def global_rank(df: DataFrame, value: str, out: str = "rank", descending: bool = True,
                nulls_first: bool = True, buckets: int = 64) -> DataFrame:
    """Add ``out`` = rank with gaps of ``value`` over the whole DataFrame.

    Equal values share a rank; NULLs rank first (or last) as one tie group.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    nonnull = counts.where(F.col(value).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    # Order-preserving numeric key, so boundaries can be computed for any
    # orderable numeric type.
    key = F.col(value).cast("double")
    bounds = nonnull.agg(F.percentile_approx(key, probs, 10000).alias("_bounds"))
    nulls = counts.where(F.col(value).isNull()).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_nulls"))
    b = (nonnull.crossJoin(F.broadcast(bounds)).crossJoin(F.broadcast(nulls))
         .withColumn("_bucket", _bucket_of(key, F.col("_bounds"))).drop("_bounds"))
    # Buckets in rank order: for a descending rank the highest bucket comes first.
    order_bucket = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    order_value = F.col(value).desc() if descending else F.col(value).asc()
    per_bucket = b.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    before = per_bucket.withColumn(
        "_before", F.coalesce(F.sum("_bn").over(
            Window.orderBy(order_bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    in_bucket = Window.partitionBy("_bucket").orderBy(order_value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (b.join(F.broadcast(before.select("_bucket", "_before")), "_bucket")
              .withColumn("_greater", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
              .withColumn(out, (F.lit(1) + F.col("_before") + F.col("_greater")
                                + (F.col("_nulls") if nulls_first else F.lit(0))).cast("int"))
              .select(value, out))
    nonnull_rows = nonnull.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_nn"))
    null_rank = nulls.crossJoin(nonnull_rows).select(
        F.lit(None).cast(df.schema[value].dataType).alias(value),
        (F.lit(1) if nulls_first else F.lit(1) + F.col("_nn")).cast("int").alias(out))
    ranks = ranked.unionByName(null_rank)
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def assign_ids(df: DataFrame, order: str | Sequence[str], last_id: Column | int, out: str,
               buckets: int = 64) -> DataFrame:
    """Add ``out`` = last_id + 1-based position of the row in ``order``.

    ``order`` is one column or a list of columns that together are unique
    and non-NULL; the first must be numeric.  Buckets are cut on the first
    column, so rows sharing its value stay in one bucket (keep that group
    bounded, e.g. the items of one batch).  Ids are dense and do not depend
    on partitioning (unlike ``monotonically_increasing_id``).
    """
    cols = [order] if isinstance(order, str) else list(order)
    lead = cols[0]
    start = F.lit(last_id) if isinstance(last_id, int) else last_id
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(lead).cast("double"), probs, 10000).alias("_bounds"))
    b = df.crossJoin(F.broadcast(bounds)).withColumn(
        "_bucket", _bucket_of(F.col(lead).cast("double"), F.col("_bounds"))).drop("_bounds")
    per_bucket = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = per_bucket.withColumn("_before", F.coalesce(F.sum("_bn").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    pos = F.row_number().over(Window.partitionBy("_bucket").orderBy(*cols))
    return (b.join(F.broadcast(before.select("_bucket", "_before")), "_bucket")
            .withColumn(out, (start + F.col("_before") + pos).cast("long"))
            .drop("_bucket", "_before"))


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | Sequence[str],
               bucket: Column, out: str | Sequence[str], inclusive: bool = False) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same key.

    ``order`` must be a total order within a key and ``bucket`` a coarse,
    monotone function of it (for example the UTC hour of a timestamp).
    Totals per (key, bucket) come from a partial aggregation; the running
    sum inside a bucket is a window over (key, bucket), so no single task
    ever holds all rows of a hot key.  What earlier buckets sum to enters
    each bucket as a row before its first, so the rows are shuffled once.
    ``value`` and ``out`` may be lists, which are summed together.
    """
    keys = list(keys)
    values, outs = ([value], [out]) if isinstance(value, str) else (list(value), list(out))
    d = df.withColumn("_pb", bucket)
    carried = [f"_carried_{i}" for i in range(len(values))]
    totals = d.groupBy(*keys, "_pb").agg(*[F.sum(v).alias(c) for v, c in zip(values, carried)])
    before = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (totals.select(*keys, "_pb", *[F.sum(c).over(before).alias(c) for c in carried])
               .dropna("all", subset=carried))
    lines = d.withColumn("_own", F.lit(True)).unionByName(earlier.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_pb").orderBy("_own", *order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    sums = {o: F.coalesce(F.sum(F.coalesce(c, v)).over(so_far), F.lit(0)) for v, c, o in zip(values, carried, outs)}
    return lines.withColumns(sums).where("_own").drop("_own", "_pb", *carried)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per group, via ``max_by``.

    ``max_by`` aggregates partially before the shuffle, so a hot group is
    reduced on every map task rather than sorted in one.
    """
    picked = F.max_by(F.struct(*cols), order).alias("_top")
    return df.groupBy(*keys).agg(picked).select(*keys, "_top.*")


def not_in(df: DataFrame, value: Column, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows where ``value NOT IN (SELECT sub_col FROM sub)`` is TRUE.

    A NULL in the subquery makes every comparison unknown, so nothing
    survives; a NULL ``value`` survives only an empty subquery.
    """
    return df.where(~value.isin(sub.select(sub_col)))


def greater_than_any(df: DataFrame, value: Column, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows where ``value > ANY (SELECT sub_col FROM sub)`` is TRUE.

    Equivalent to ``value > min(non-NULL sub_col)``; an empty or all-NULL
    subquery yields no rows.
    """
    low = sub.agg(F.min(sub_col).alias("_min"))
    return df.crossJoin(F.broadcast(low)).where(value > F.col("_min")).drop("_min")
