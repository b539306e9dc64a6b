"""Structured Streaming jobs over the ledger, transfer and payroll feeds.

Sources are Parquet folders read as file streams (new files are new
arrivals, in arrival order); a single table file is read by naming its
folder and a file-name filter.  Every job writes through ``foreachBatch``
into per-batch folders ``<out>/batches/<batch_id>`` that are written whole
and marked done last, so

* a restart from the checkpoint re-runs at most the unfinished batch, and a
  batch already marked done is skipped -- nothing is lost or applied twice;
* the final state is read by combining the per-batch folders.

Repeated arrivals are removed by Spark's streaming de-duplication within an
event-time watermark (state stays bounded by the lateness allowed), or, for
the settlement streams, against the set of keys already settled.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import MICROS_PER_HOUR, utc_date
from ledgerframe.plans import ledger_reports, payroll, transfers
from ledgerframe.session import work_dir
from ledgerframe.sources.sinks import path_exists
from ledgerframe.sources.tables import SCHEMAS, read_table

DONE = "_DONE"
LARGE_COLUMNS = ("txn_id", "from_account_id", "to_account_id", "amount", "currency", "amount_kzt", "created_at")
#: Marks a batch that settled everything received anew; what earlier batches posted no longer counts.
ANEW = "_ANEW"


#: Parts of a batch that hold what arrived, not what was made of it.
RECEIVED = ("requests", "rows")


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream: every Parquet file of ``data_dir`` named
    ``<name>.parquet`` or ``<name>-*.parquet`` is an arrival."""
    r = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}{{.parquet,-*.parquet}}")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(data_dir)


def _batch_dir(out: str, batch_id: int) -> str:
    return os.path.join(out, "batches", f"{batch_id:012d}")


def _mark(spark: SparkSession, path: str, mark: str = DONE) -> None:
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").parquet(os.path.join(path, mark))


def done_batches(spark: SparkSession, out: str) -> list[int]:
    """Ids of the batches whose folders are complete, ascending."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(os.path.join(out, "batches"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    ids = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), f"{DONE}/_SUCCESS")):
            ids.append(int(name))
    return sorted(ids)


def _read_batches(spark: SparkSession, out: str, part: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Union of ``part`` over all complete batches, with their ``batch_id``.

    Received rows count from the start; results and postings count from the
    last batch that settled everything anew, which replaces them as a whole.
    """
    frames, done = [], done_batches(spark, out)
    if part not in RECEIVED:
        anew = [b for b in done if path_exists(spark, os.path.join(_batch_dir(out, b), ANEW, "_SUCCESS"))]
        done = [b for b in done if b >= max(anew, default=0)]
    for b in done:
        path = os.path.join(_batch_dir(out, b), part)
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            r = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
            frames.append(r.withColumn("batch_id", F.lit(b).cast("long")))
    if not frames:
        return None
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def _run(stream: DataFrame, out: str, checkpoint: str | None,
         handle: Callable[[DataFrame, int, str], None]) -> None:
    """Run ``stream`` to the end of the available input with an idempotent
    ``foreachBatch`` handler writing under ``out``."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        path = _batch_dir(out, batch_id)
        if path_exists(spark, os.path.join(path, DONE, "_SUCCESS")):
            return
        handle(batch, batch_id, path)
        _mark(spark, path)

    q = (stream.writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint or os.path.join(out, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _store_new(spark: SparkSession, out: str, path: str, rows: DataFrame, span: str) -> DataFrame:
    """Store each ``txn_id`` of a batch that no earlier batch stored, by time span.

    Repeats are exact copies, so they lie in the same span, and only the
    stored spans that the batch touches are compared.
    """
    new = rows.dropDuplicates(["txn_id"])
    seen = _read_batches(spark, out, "rows")
    if seen is not None:
        new = new.join(seen.select("txn_id", span), ["txn_id", span], "left_anti")
    stored = os.path.join(path, "rows")
    new.write.mode("overwrite").parquet(stored)
    return spark.read.schema(new.schema).parquet(stored)


# --------------------------------------------------------------------------
# Daily totals
# --------------------------------------------------------------------------

def stream_daily_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per (UTC day, type) counts and totals of completed rows.

    Each batch appends its per-key deltas; the state is their sum.  A txn_id
    counts once however late it repeats: each batch leaves out rows that an
    earlier batch stored, comparing only the days that it touches.
    """
    out = out_dir or work_dir(spark, "stream_daily_totals")
    src = (table_stream(spark, data_dir, "ledger", max_files_per_trigger)
           .where(F.col("status") == "completed"))

    def handle(batch: DataFrame, batch_id: int, path: str) -> None:
        rows = batch.select("txn_id", utc_date("created_at").alias("dt"), "type", "amount_kzt")
        new = _store_new(spark, out, path, rows, "dt")
        (new.groupBy("dt", "type")
         .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_kzt").cast(T.DecimalType(28, 2)).alias("total_kzt"))
         .write.mode("overwrite").parquet(os.path.join(path, "deltas")))

    _run(src, out, None, handle)
    return daily_totals_state(spark, out)


def daily_totals_state(spark: SparkSession, out: str) -> DataFrame:
    deltas = _read_batches(spark, out, "deltas")
    if deltas is None:
        return spark.createDataFrame([], "dt date, type string, tx_count long, total_kzt decimal(28,2)")
    return deltas.groupBy("dt", "type").agg(F.sum("tx_count").cast("long").alias("tx_count"),
                                            F.sum("total_kzt").cast(T.DecimalType(28, 2)).alias("total_kzt"))


# --------------------------------------------------------------------------
# Suspicious activity
# --------------------------------------------------------------------------

def _hour(c: str) -> F.Column:
    m = F.unix_micros(F.col(c))
    return m - F.pmod(m, F.lit(MICROS_PER_HOUR))


def stream_suspicious_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag suspicious rows as they arrive, late rows included.

    A new row can only change flags in its own UTC hour (hourly bursts)
    and of rows up to a minute after it (rapid sequences), which lie in its
    hour or the next.  Each batch stores its new rows, then re-evaluates the
    rules on the stored rows of the touched hours (plus the minute before
    each, so every row's predecessor is present) and records the flags of
    rows in those hours.  Flags only ever grow as rows arrive, so the latest
    record per txn_id is the final one.
    """
    out = out_dir or work_dir(spark, "stream_suspicious_activity")
    accounts = read_table(spark, data_dir, "accounts")
    src = (table_stream(spark, data_dir, "ledger", max_files_per_trigger)
           .where(F.col("status") == "completed"))

    def handle(batch: DataFrame, batch_id: int, path: str) -> None:
        new = _store_new(spark, out, path, batch.withColumn("hour", _hour("created_at")), "hour")
        touched = new.select(F.col("hour").alias("h")).distinct()
        hours = touched.unionByName(touched.select((F.col("h") + MICROS_PER_HOUR).alias("h"))).distinct()
        seen = _read_batches(spark, out, "rows")
        seen = new if seen is None else seen.drop("batch_id").unionByName(new)
        # Of the hour before a touched one only the last minute matters.
        needed = (hours.select("h", F.lit(True).alias("whole"))
                  .unionByName(hours.select((F.col("h") - MICROS_PER_HOUR).alias("h"), F.lit(False).alias("whole")))
                  .groupBy("h").agg(F.max("whole").alias("whole")))
        last_minute = F.unix_micros("created_at") - F.col("hour") >= MICROS_PER_HOUR - 60_000_000
        near = (seen.join(needed, F.col("hour") == F.col("h")).where(F.col("whole") | last_minute)
                .drop("hour", "h", "whole"))
        flags = ledger_reports.suspicious_activity(near, accounts)
        flags.join(hours, _hour("created_at") == F.col("h"), "left_semi").write.mode(
            "overwrite").parquet(os.path.join(path, "flags"))

    _run(src, out, None, handle)
    return suspicious_state(spark, out)


def suspicious_state(spark: SparkSession, out: str) -> DataFrame:
    flags = _read_batches(spark, out, "flags")
    if flags is None:
        return spark.createDataFrame([], ledger_reports.suspicious_activity(
            spark.createDataFrame([], SCHEMAS["ledger"]), spark.createDataFrame([], SCHEMAS["accounts"])).schema)
    latest = flags.groupBy("txn_id").agg(F.max_by(F.struct(*[c for c in flags.columns if c != "batch_id"]),
                                                  F.col("batch_id")).alias("r"))
    return latest.select("r.*")


# --------------------------------------------------------------------------
# Ordered settlement streams
# --------------------------------------------------------------------------

def _latest_state(spark: SparkSession, out: str, part: str, before: int) -> str | None:
    ids = [b for b in done_batches(spark, out) if b < before]
    for b in reversed(ids):
        p = os.path.join(_batch_dir(out, b), part)
        if path_exists(spark, os.path.join(p, "_SUCCESS")):
            return p
    return None


def stream_transfer_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle transfer requests as they arrive, in seq order.

    State after each batch: account balances, the settled KZT spend per
    (holder, UTC day) and the last txn id posted.  New
    requests above the highest settled seq are settled on top of that state.
    A request arriving below it cannot be settled in order on top of later
    ones, so that batch re-settles everything received from the opening
    state (rare; the result supersedes earlier outcomes).
    """
    out = out_dir or work_dir(spark, "stream_transfer_requests")
    t = {n: read_table(spark, data_dir, n) for n in ("accounts", "holders", "ledger", "fx_rates")}
    src = table_stream(spark, data_dir, "transfer_requests", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int, path: str) -> None:
        prev_acc = _latest_state(spark, out, "accounts", batch_id)
        received = _read_batches(spark, out, "requests", SCHEMAS["transfer_requests"])
        fresh = batch.dropDuplicates(["seq"])
        if received is not None:
            fresh = fresh.join(received.select("seq"), "seq", "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(path, "requests"))
        fresh = spark.read.schema(SCHEMAS["transfer_requests"]).parquet(os.path.join(path, "requests"))
        lo = fresh.agg(F.min("seq")).first()[0]
        if lo is None:
            return
        top = received.agg(F.max("seq")).first()[0] if received is not None else None
        if prev_acc is not None and (top is None or lo > top):
            todo = fresh
            accounts = spark.read.schema(SCHEMAS["accounts"]).parquet(prev_acc)
            spend = spark.read.parquet(_latest_state(spark, out, "spend", batch_id))
            last = spark.read.parquet(_latest_state(spark, out, "last_txn", batch_id))
        else:
            _mark(spark, path, ANEW)
            todo = fresh if received is None else received.drop("batch_id").unionByName(fresh)
            accounts, spend = t["accounts"], None
            last = t["ledger"].agg(F.coalesce(F.max("txn_id"), F.lit(0)).alias("_last"))
        outcomes = transfers.process_transfers(todo, accounts, t["holders"], t["ledger"], t["fx_rates"],
                                               prior_spend=spend, last_txn_id=last)
        outcomes.write.mode("overwrite").parquet(os.path.join(path, "outcomes"))
        o = spark.read.parquet(os.path.join(path, "outcomes"))
        transfers.settled_balances(accounts, o).write.mode("overwrite").parquet(os.path.join(path, "accounts"))
        ok = o.where(F.col("status") == "completed")
        new_spend = ok.groupBy("from_holder_id", utc_date("requested_at").alias("day")).agg(
            F.sum("amount_kzt").alias("prior_spend"))
        if spend is not None:
            new_spend = spend.unionByName(new_spend).groupBy("from_holder_id", "day").agg(
                F.sum("prior_spend").alias("prior_spend"))
        (new_spend.select("from_holder_id", "day", F.col("prior_spend").cast(transfers.SPEND).alias("prior_spend"))
         .write.mode("overwrite").parquet(os.path.join(path, "spend")))
        (o.agg(F.max("txn_id").alias("_m")).crossJoin(last)
         .select(F.greatest(F.coalesce("_m", F.lit(0)), "_last").alias("_last"))
         .write.mode("overwrite").parquet(os.path.join(path, "last_txn")))
        transfers.posted_ledger_rows(o).write.mode("overwrite").parquet(os.path.join(path, "ledger_posted"))
        transfers.transfer_audit_rows(o).write.mode("overwrite").parquet(os.path.join(path, "audit_rows"))

    _run(src, out, None, handle)
    return transfer_stream_state(spark, out)


def posted_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """The ledger rows that a settlement stream has posted, each once; None before the first."""
    return _read_batches(spark, out, "ledger_posted")


def audit_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """The audit rows of a settlement stream, one for each event; None before the first."""
    return _read_batches(spark, out, "audit_rows")


def transfer_stream_state(spark: SparkSession, out: str) -> DataFrame:
    o = _read_batches(spark, out, "outcomes")
    cols = transfers.OUTCOME_COLUMNS
    if o is None:
        return spark.createDataFrame([], "seq long, status string, error_code string, error_message string, "
                                         "amount_from decimal(18,2), amount_to decimal(18,2), "
                                         "amount_kzt decimal(18,2), txn_id long")
    latest = o.groupBy("seq").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select("r.*")


def stream_payroll_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run salary batches as they arrive, in seq order, on top of the
    balances left by earlier batches (re-settling from the opening state if
    a batch arrives below the highest settled seq).  Each batch appends its
    salary ledger rows, batch records and audit rows; the last txn and batch
    ids carry over, so ids stay unique across batches."""
    out = out_dir or work_dir(spark, "stream_payroll_requests")
    t = {n: read_table(spark, data_dir, n) for n in ("accounts", "holders", "fx_rates", "ledger")}
    src = table_stream(spark, data_dir, "payroll_requests", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int, path: str) -> None:
        prev_acc = _latest_state(spark, out, "accounts", batch_id)
        received = _read_batches(spark, out, "requests", SCHEMAS["payroll_requests"])
        fresh = batch.dropDuplicates(["seq"])
        if received is not None:
            fresh = fresh.join(received.select("seq"), "seq", "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(path, "requests"))
        fresh = spark.read.schema(SCHEMAS["payroll_requests"]).parquet(os.path.join(path, "requests"))
        lo = fresh.agg(F.min("seq")).first()[0]
        if lo is None:
            return
        top = received.agg(F.max("seq")).first()[0] if received is not None else None
        if prev_acc is not None and (top is None or lo > top):
            todo, accounts = fresh, spark.read.schema(SCHEMAS["accounts"]).parquet(prev_acc)
            last = spark.read.parquet(_latest_state(spark, out, "last_ids", batch_id))
        else:
            _mark(spark, path, ANEW)
            todo = fresh if received is None else received.drop("batch_id").unionByName(fresh)
            accounts = t["accounts"]
            last = t["ledger"].agg(F.coalesce(F.max("txn_id"), F.lit(0)).alias("_last"),
                                   F.lit(0).cast("long").alias("_last_batch"))
        outcome, judged = payroll.settle_payroll(todo, t["holders"], accounts, t["fx_rates"])
        payroll.batch_results(outcome, judged).write.mode("overwrite").parquet(os.path.join(path, "results"))
        judged.write.mode("overwrite").parquet(os.path.join(path, "items"))
        res = spark.read.parquet(os.path.join(path, "results"))
        items = spark.read.parquet(os.path.join(path, "items"))
        payroll.settled_balances(accounts, res, items).write.mode("overwrite").parquet(os.path.join(path, "accounts"))
        payroll.salary_ledger_rows(res, items.crossJoin(F.broadcast(last.select("_last"))), F.col("_last")).drop(
            "_last").write.mode("overwrite").parquet(os.path.join(path, "ledger_posted"))
        batches = payroll.batch_summary(res.crossJoin(F.broadcast(last.select("_last_batch"))),
                                        F.col("_last_batch"))
        batches.write.mode("overwrite").parquet(os.path.join(path, "salary_batches"))
        batch_ids = spark.read.parquet(os.path.join(path, "salary_batches"))
        (payroll.item_failure_audit(res, items).drop("item_pos")
         .unionByName(payroll.batch_audit(res, batch_ids))
         .write.mode("overwrite").parquet(os.path.join(path, "audit_rows")))
        posted = spark.read.parquet(os.path.join(path, "ledger_posted"))
        (posted.agg(F.max("txn_id").alias("_m")).crossJoin(batch_ids.agg(F.max("batch_id").alias("_b")))
         .crossJoin(last)
         .select(F.greatest(F.coalesce("_m", F.lit(0)), "_last").alias("_last"),
                 F.greatest(F.coalesce("_b", F.lit(0)), "_last_batch").cast("long").alias("_last_batch"))
         .write.mode("overwrite").parquet(os.path.join(path, "last_ids")))

    _run(src, out, None, handle)
    return payroll_stream_state(spark, out)


def payroll_stream_state(spark: SparkSession, out: str) -> DataFrame:
    r = _read_batches(spark, out, "results")
    cols = payroll.RESULT_COLUMNS
    if r is None:
        return spark.createDataFrame([], "seq long, company_account_number string, status string, error_code string, "
                                         "successful_count int, failed_count int, failed_details string")
    return r.groupBy("seq").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")).select("r.*")


def stream_flag_large_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed rows above the large-amount limit, each judged alone as it arrives.

    The file sink commits every batch once, so a restart neither loses nor repeats rows.
    """
    out = out_dir or work_dir(spark, "stream_flag_large_transactions")
    rows = table_stream(spark, data_dir, "ledger", max_files_per_trigger).where(F.col("status") == "completed")
    flagged = ledger_reports.large_rows(rows).select(*LARGE_COLUMNS)
    query = (flagged.writeStream.format("parquet").option("path", os.path.join(out, "flagged"))
             .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(flagged.schema).parquet(os.path.join(out, "flagged"))


def run_stream_flag_large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_flag_large_transactions(spark, data_dir)


def run_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_daily_totals(spark, data_dir)


def run_stream_suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_suspicious_activity(spark, data_dir)


def run_stream_transfer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_transfer_requests(spark, data_dir)


def run_stream_payroll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_payroll_requests(spark, data_dir)
