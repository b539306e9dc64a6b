"""Daily totals that stay right however late and in whatever order ledger rows are delivered.

Spark's state store keeps one row per transaction: its latest delivery and
when it first arrived.  A delivery that changes a transaction takes its old
figures back and adds the new ones, so each batch costs as much as what it
brings.  Totals are written as a new version per batch, made from the version
before it; a batch that runs again after a stop makes the same version again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerframe.functions.scalars import MICROS_PER_HOUR, utc_date
from ledgerframe.session import Workspace, work_dir
from ledgerframe.sources.sinks import path_exists
from ledgerframe.streaming.ledger_streams import table_stream

LATE_AFTER = 72 * MICROS_PER_HOUR
_DELIVERY = ["arrived", "arrival_id", "created", "type", "status", "cents"]
_STATE = "arrived long, arrival_id long, created long, type string, status string, cents long, first long"
_CHANGES = "txn_id long, sign int, created long, type string, cents long, delay long"
_TOTALS = "dt date, type string, tx_count long, total_kzt decimal(28,2), late_count long, late_total_kzt decimal(28,2)"
_LATE = "txn_id long, created_at timestamp, type string, amount_kzt decimal(18,2), delay_seconds double, late boolean, batch_id long"


def _revise(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one transaction up to date and return what that changes in the totals."""
    old = state.get if state.exists else None
    rows = [row for batch in deliveries for row in zip(*[batch[c].tolist() for c in _DELIVERY])]
    first = min([row[0] for row in rows] + ([old[-1]] if old else []))
    new = (*max(rows + ([old[:-1]] if old else []), key=lambda row: row[:2]), first)
    state.update(new)

    def figures(known: tuple | None) -> tuple | None:
        if known is None or known[4] != "completed":
            return None
        _, _, created, kind, _, cents, first = known
        return created, kind, cents, first - created

    before, after = figures(old), figures(new)
    if before != after:
        changes = [(key[0], sign, *f) for sign, f in ((-1, before), (1, after)) if f is not None]
        yield pd.DataFrame(changes, columns=["txn_id", "sign", "created", "type", "cents", "delay"])


def _versions(spark: SparkSession, out: str) -> list[int]:
    """Numbers of the complete versions of the totals, ascending."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(os.path.join(out, "totals"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    return sorted(int(n) for n in names if n.isdigit() and path_exists(spark, os.path.join(out, "totals", n, "_SUCCESS")))


def _totals(spark: SparkSession, out: str, before: float = float("inf")) -> DataFrame:
    """The latest version of the totals, of those made before a batch."""
    made = [v for v in _versions(spark, out) if v < before]
    return spark.read.schema(_TOTALS).parquet(os.path.join(out, "totals", str(made[-1]))) if made else spark.createDataFrame([], _TOTALS)


def late_transactions(spark: SparkSession, out: str) -> DataFrame:
    """Transactions that count as late now, each with its delay.

    A later delivery can change the time of a transaction and with it its delay, so the latest entry of each counts.
    """
    path = os.path.join(out, "late")
    entries = spark.read.schema(_LATE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LATE)
    entry = F.max_by(F.struct("created_at", "type", "amount_kzt", "delay_seconds", "late"), "batch_id")
    return entries.groupBy("txn_id").agg(entry.alias("e")).where("e.late").select("txn_id", "e.*").drop("late")


def stream_late_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Totals per UTC day and type of completed transactions, and of those that came over 72 hours late.

    Reads ``ledger_feed`` as a stream.  The delivery that arrived last counts,
    the highest arrival_id among equals; a transaction is late by its first
    arrival.  Nothing is dropped for being late.  ``out_dir`` keeps the totals,
    the late transactions and the checkpoint; started again on it, the stream goes on where it stopped.
    """
    out = out_dir or work_dir(spark, "stream_late_postings")
    feed = table_stream(spark, data_dir, "ledger_feed", max_files_per_trigger).select(
        "txn_id", F.unix_micros("arrived_at").alias("arrived"), "arrival_id", F.unix_micros("created_at").alias("created"),
        "type", "status", (F.col("amount_kzt") * 100).cast("long").alias("cents"))
    changes = feed.groupBy("txn_id").applyInPandasWithState(_revise, _CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout)
    space = Workspace(spark, "late_postings")

    def apply(batch: DataFrame, batch_id: int) -> None:
        made = space.store(batch)
        sums = [F.sum(F.when(c, v).otherwise(0)) for c in (F.lit(True), F.col("delay") > LATE_AFTER)
                for v in (F.col("sign").cast("long"), (F.col("sign") * F.col("cents")).cast("decimal(28,0)"))]
        kzt = lambda cents: (cents / 100).cast("decimal(28,2)")
        new = made.groupBy(utc_date(F.timestamp_micros("created")).alias("dt"), "type").agg(
            sums[0].alias("tx_count"), kzt(sums[1]).alias("total_kzt"), sums[2].alias("late_count"), kzt(sums[3]).alias("late_total_kzt"))
        (_totals(spark, out, batch_id).unionByName(new).groupBy("dt", "type")
         .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in map(str.split, _TOTALS.split(", ")[2:])]).where("tx_count > 0")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "totals", str(batch_id))))
        latest = made.groupBy("txn_id").agg(F.max_by(F.struct("*"), "sign").alias("m"), F.max(F.col("delay") > LATE_AFTER).alias("told"))
        (latest.where("told").select(
            "txn_id", F.timestamp_micros("m.created").alias("created_at"), "m.type", kzt(F.col("m.cents")).cast("decimal(18,2)").alias("amount_kzt"),
            (F.col("m.delay") / 1_000_000).alias("delay_seconds"), ((F.col("m.sign") > 0) & (F.col("m.delay") > LATE_AFTER)).alias("late"))
         .write.mode("overwrite").parquet(os.path.join(out, "late", f"batch_id={batch_id}")))
        space.drop(made)

    (changes.writeStream.foreachBatch(apply).outputMode("update").option("checkpointLocation", os.path.join(out, "_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return _totals(spark, out)


STREAM_LATE_POSTINGS_SQL = """
WITH t AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY txn_id) > created_at + INTERVAL 72 HOUR AS late FROM ledger_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)
SELECT created_at::DATE AS dt, type, count(*) AS tx_count, sum(amount_kzt) AS total_kzt,
       count(*) FILTER (late) AS late_count, coalesce(sum(amount_kzt) FILTER (late), 0) AS late_total_kzt
FROM t WHERE status = 'completed' GROUP BY 1, 2
"""


def run_stream_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the delivered ledger rows, with what came more than three days late."""
    return stream_late_postings(spark, data_dir)
