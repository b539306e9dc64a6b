"""As-of (valid-time) lookups against an interval dimension.

A valid-time table holds rows valid over a closed window ``[start, end]``;
windows may overlap, and a priority order decides which row applies.  A
naive interval join matches every fact to every window of its key and then
needs a per-fact aggregation (a shuffle of the fact table) to pick one.

Instead the dimension is first reduced to *winner segments*: for each key,
the time line is cut at every window start and every window end, and each
elementary piece keeps only its winning row.  Segments do not overlap, so a
fact matches at most one of them.  Segments are then replicated to every
UTC day they touch and listed by day.  Facts meet their day's list in one
broadcast hash join, without a shuffle, and keep what is valid at their time;
any number of lookups for different keys then search that short list.

The lists are broadcast, so only use them when the dimension is bounded in
keys and changes (exchange-rate quotes are).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.scalars import MICROS_PER_DAY


def winner_segments(dim: DataFrame, keys: Sequence[str], start: str, end: str,
                    priority: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """Non-overlapping ``[seg_start, seg_end)`` pieces with the winning payload.

    ``priority`` orders the rows valid at the same instant, best first.
    Windows are closed, so a row stops applying one microsecond after ``end``.
    Empty windows (end = start) apply at that single instant; reversed
    windows never apply.
    """
    keys = list(keys)
    rows = (dim.withColumn("_s", F.unix_micros(start))
            .withColumn("_e", F.unix_micros(end) + 1)
            .where(F.col("_e") > F.col("_s")))
    cuts = (rows.select(*keys, F.col("_s").alias("b"))
            .unionByName(rows.select(*keys, F.col("_e").alias("b")))
            .distinct())
    by_key = Window.partitionBy(*keys).orderBy("b")
    pieces = (cuts.withColumn("b_next", F.lead("b").over(by_key))
              .where(F.col("b_next").isNotNull()))
    covering = pieces.alias("p").join(
        rows.alias("r"),
        [F.col(f"p.{k}") == F.col(f"r.{k}") for k in keys]
        + [F.col("r._s") <= F.col("p.b"), F.col("r._e") >= F.col("p.b_next")],
        "inner")
    best = Window.partitionBy(*[F.col(f"p.{k}") for k in keys], F.col("p.b")).orderBy(*priority)
    return (covering.withColumn("_rn", F.row_number().over(best))
            .where(F.col("_rn") == 1)
            .select(*[F.col(f"p.{k}").alias(k) for k in keys],
                    F.col("p.b").alias("seg_start_us"), F.col("p.b_next").alias("seg_end_us"),
                    *[F.col(f"r.{c}").alias(c) for c in payload]))


def by_day(segments: DataFrame) -> DataFrame:
    """Replicate each segment to every UTC day number it overlaps."""
    first = F.floor(F.col("seg_start_us") / MICROS_PER_DAY)
    last = F.floor((F.col("seg_end_us") - 1) / MICROS_PER_DAY)
    return segments.withColumn("day_no", F.explode(F.sequence(first, last)))


def with_valid_segments(facts: DataFrame, day_segments: DataFrame, ts: Column, out: str) -> DataFrame:
    """Add ``out``, the list of the segments of all keys that are valid at ``ts``, for ``segment_of``."""
    listed = day_segments.groupBy(F.col("day_no").alias("_day_no")).agg(
        F.collect_list(F.struct(*[c for c in day_segments.columns if c != "day_no"])).alias(out))
    t_us = F.unix_micros(ts)
    return (facts.join(F.broadcast(listed), F.floor(t_us / MICROS_PER_DAY) == F.col("_day_no"), "left").drop("_day_no")
            .withColumn(out, F.filter(out, lambda s: (s["seg_start_us"] <= t_us) & (t_us < s["seg_end_us"]))))


def segment_of(segments: Column, on: Sequence[tuple[Column, str]]) -> Column:
    """The segment of one key in a list of valid segments.

    ``on`` pairs a fact-side expression with a segment key column.  Facts
    with a NULL key or no valid segment get NULL.
    """
    return F.get(F.filter(segments, lambda s: reduce(and_, [s[key] == value for value, key in on])), F.lit(0))
