"""Transfer requests: validation, limit checks and ordered settlement.

A transfer request moves money between two accounts identified by their
account numbers.  Its outcome is the first failing check:

====  ==========================================  =====  ===========================
step  fails when                                   code   message
====  ==========================================  =====  ===========================
1     amount NULL or <= 0                          P0001  amount_must_be_positive
2     currency set but not an allowed currency     P0001  unsupported_currency
3     sender account missing or not active         P0002  from_account_not_found_or_inactive
4     receiver account missing or not active       P0003  to_account_not_found_or_inactive
5     sender's holder missing or not active        P0004  customer_not_active
6     a conversion rate is missing                 P0100  FX rate not found for A -> B
7     today's spend + amount in KZT > daily limit  P0005  daily_limit_exceeded
8     sender balance < debited amount              P0006  insufficient_funds
9     amount or KZT amount rounds to 0.00          23514  check_violation
====  ==========================================  =====  ===========================

Steps 1-6 do not depend on other requests.  Steps 7-9 do: an accepted
request moves balances and uses up the holder's daily limit, and rejected
requests change nothing.  ``settle_transfers`` finds the outcome that
processing the requests one at a time in ``seq`` order would give, as a
fixed point of parallel rounds (see its docstring).
"""

from __future__ import annotations

import decimal
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import MICROS_PER_HOUR, dec, utc_date
from ledgerframe.operators.relational import assign_ids, prefix_sum
from ledgerframe.operators.rounds import Round, settle_in_rounds
from ledgerframe.plans import fx
from ledgerframe.plans.fx import (
    ALLOWED_CURRENCIES, BASE_CURRENCY, rate_segments, requests_with_accounts,
    with_request_amounts, with_request_rates)
from ledgerframe.session import Workspace, checkpointed, work_dir
from ledgerframe.sources.sinks import path_exists, write_outputs
from ledgerframe.sources.tables import completed_ledger, read_table

MONEY = T.DecimalType(18, 2)
SPEND = T.DecimalType(28, 2)
SEQ_BLOCK = 10_000_000


def _rate_message(a: Column, b: Column) -> Column:
    """PostgreSQL renders a NULL argument of RAISE as <NULL>."""
    return F.concat(F.lit("FX rate not found for "), F.coalesce(a, F.lit("<NULL>")), F.lit(" -> "),
                    F.coalesce(b, F.lit("<NULL>")))


def stateless_checks(requests: DataFrame, accounts: DataFrame, holders: DataFrame,
                     fx_rates: DataFrame | None = None) -> DataFrame:
    """Requests (once per seq) with accounts, holder, rates and amounts, and
    the first failing stateless check in ``error_code`` / ``error_message``.

    Without ``fx_rates`` only steps 1-5 are applied and no rates are added.
    """
    r = requests_with_accounts(requests, accounts)
    h = holders.select(F.col("holder_id").alias("_hid"), F.col("status").alias("holder_status"),
                       "daily_limit_kzt")
    r = r.join(h, F.col("from_holder_id") == F.col("_hid"), "left").drop("_hid")
    amt, cur = F.col("amount"), F.col("currency")
    checks = [
        (amt.isNull() | (amt <= 0), "P0001", F.lit("amount_must_be_positive")),
        (cur.isNotNull() & ~cur.isin(*ALLOWED_CURRENCIES), "P0001", F.lit("unsupported_currency")),
        (F.col("from_account_id").isNull() | ~F.coalesce(F.col("from_active"), F.lit(False)),
         "P0002", F.lit("from_account_not_found_or_inactive")),
        (F.col("to_account_id").isNull() | ~F.coalesce(F.col("to_active"), F.lit(False)),
         "P0003", F.lit("to_account_not_found_or_inactive")),
        (~F.coalesce(F.col("holder_status") == "active", F.lit(False)), "P0004",
         F.lit("customer_not_active")),
    ]
    if fx_rates is not None:
        r = with_request_amounts(with_request_rates(r, rate_segments(fx_rates)))
        checks += [
            (F.col("rate_from").isNull(), "P0100", _rate_message(cur, F.col("from_currency"))),
            (F.col("rate_to").isNull(), "P0100", _rate_message(cur, F.col("to_currency"))),
            (F.col("rate_kzt").isNull(), "P0100", _rate_message(cur, F.lit(BASE_CURRENCY))),
        ]
    code: Column = F.lit(None).cast("string")
    msg: Column = F.lit(None).cast("string")
    for cond, c, m in reversed(checks):
        code = F.when(cond, F.lit(c)).otherwise(code)
        msg = F.when(cond, m).otherwise(msg)
    return r.withColumn("error_code", code).withColumn("error_message", msg)


def validate_transfers(requests: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """First failing check among steps 1-5, or NULL, per distinct seq."""
    return stateless_checks(requests, accounts, holders).select("seq", "error_code", "error_message")


VALIDATE_TRANSFERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM transfer_requests),
x AS (
  SELECT r.*, fa.account_id AS fa_id, fa.is_active AS fa_active, ta.account_id AS ta_id,
         ta.is_active AS ta_active, h.status AS h_status
  FROM r LEFT JOIN accounts fa ON fa.account_number = r.from_account_number
  LEFT JOIN accounts ta ON ta.account_number = r.to_account_number
  LEFT JOIN holders h ON h.holder_id = fa.holder_id)
SELECT seq,
  CASE WHEN amount IS NULL OR amount <= 0 THEN 'P0001'
       WHEN currency IS NOT NULL AND currency NOT IN ('KZT', 'USD', 'EUR', 'RUB') THEN 'P0001'
       WHEN fa_id IS NULL OR fa_active IS DISTINCT FROM true THEN 'P0002'
       WHEN ta_id IS NULL OR ta_active IS DISTINCT FROM true THEN 'P0003'
       WHEN h_status IS DISTINCT FROM 'active' THEN 'P0004' END AS error_code,
  CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount_must_be_positive'
       WHEN currency IS NOT NULL AND currency NOT IN ('KZT', 'USD', 'EUR', 'RUB') THEN 'unsupported_currency'
       WHEN fa_id IS NULL OR fa_active IS DISTINCT FROM true THEN 'from_account_not_found_or_inactive'
       WHEN ta_id IS NULL OR ta_active IS DISTINCT FROM true THEN 'to_account_not_found_or_inactive'
       WHEN h_status IS DISTINCT FROM 'active' THEN 'customer_not_active' END AS error_message
FROM x
"""


def ledger_spend_before(probes: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``ledger_spend``: completed ledger amounts (KZT) sent from any
    account of the probe's holder earlier on the same UTC date, up to and
    including the probe time.

    ``probes`` needs seq, from_holder_id and requested_at.  Ledger rows and
    probes are merged into one time line per (holder, date) and summed in
    hour pieces, so a busy holder is spread over many tasks.
    """
    acc = accounts.select(F.col("account_id").alias("_aid"), F.col("holder_id").alias("_h"))
    spent = (completed_ledger(ledger).join(acc, F.col("from_account_id") == F.col("_aid"), "inner")
             .select(F.col("_h").alias("holder"), F.col("created_at").alias("ts"),
                     F.lit(0).alias("kind"), F.lit(None).cast("long").alias("pseq"),
                     F.col("amount_kzt").cast(SPEND).alias("v")))
    p = probes.where(F.col("from_holder_id").isNotNull()).select(
        F.col("from_holder_id").alias("holder"), F.col("requested_at").alias("ts"),
        F.lit(1).alias("kind"), F.col("seq").alias("pseq"), dec("0", 28, 2).alias("v"))
    line = spent.unionByName(p).withColumn("day", utc_date("ts"))
    m = F.unix_micros("ts")
    summed = prefix_sum(line, ["holder", "day"], ["ts", "kind", "pseq"], "v",
                        m - F.pmod(m, F.lit(MICROS_PER_HOUR)), "ledger_spend", inclusive=True)
    spend = summed.where(F.col("kind") == 1).select(F.col("pseq").alias("seq"), "ledger_spend")
    return (probes.join(spend, "seq", "left")
            .withColumn("ledger_spend", F.coalesce("ledger_spend", dec("0", 28, 2)).cast(SPEND)))


def check_transfer_limits(requests: DataFrame, accounts: DataFrame, holders: DataFrame,
                          ledger: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Steps 6-9 for each request passing steps 1-5, each against the
    opening state alone (no other request is applied)."""
    r = stateless_checks(requests, accounts, holders, fx_rates)
    valid = r.where(~F.col("error_code").isin("P0001", "P0002", "P0003", "P0004")
                    | F.col("error_code").isNull())
    valid = ledger_spend_before(valid, ledger, accounts)
    spend = F.col("ledger_spend")
    code = (F.when(F.col("error_code").isNotNull(), F.col("error_code"))
            .when(spend + F.col("amount_kzt") > F.col("daily_limit_kzt"), "P0005")
            .when(F.col("from_balance") < F.col("amount_from"), "P0006")
            .when((F.col("amount") == 0) | (F.col("amount_kzt") == 0), "23514"))
    msg = (F.when(F.col("error_code").isNotNull(), F.col("error_message"))
           .when(spend + F.col("amount_kzt") > F.col("daily_limit_kzt"), "daily_limit_exceeded")
           .when(F.col("from_balance") < F.col("amount_from"), "insufficient_funds")
           .when((F.col("amount") == 0) | (F.col("amount_kzt") == 0), "check_violation"))
    return valid.select("seq", spend.alias("today_spend_kzt"), "amount_kzt",
                        code.alias("error_code"), msg.alias("error_message"))


CHECK_TRANSFER_LIMITS_SQL = f"""
WITH rates AS ({fx.RESOLVE_REQUEST_RATES_SQL}),
v AS ({VALIDATE_TRANSFERS_SQL}),
r AS (SELECT DISTINCT * FROM transfer_requests),
x AS (
  SELECT r.seq, r.requested_at, r.amount, r.currency, fa.currency AS fcur, ta.currency AS tcur,
         fa.holder_id, fa.balance, h.daily_limit_kzt, rates.rate_from, rates.rate_to, rates.rate_kzt,
         round(r.amount * rates.rate_from, 2) AS amount_from, round(r.amount * rates.rate_kzt, 2) AS amount_kzt
  FROM r JOIN v ON v.seq = r.seq AND v.error_code IS NULL
  JOIN rates ON rates.seq = r.seq
  LEFT JOIN accounts fa ON fa.account_number = r.from_account_number
  LEFT JOIN accounts ta ON ta.account_number = r.to_account_number
  LEFT JOIN holders h ON h.holder_id = fa.holder_id),
lg AS (SELECT DISTINCT l.txn_id, l.amount_kzt, l.created_at, a.holder_id
       FROM ledger l JOIN accounts a ON a.account_id = l.from_account_id WHERE l.status = 'completed'),
s AS (
  SELECT x.*, coalesce((SELECT sum(lg.amount_kzt) FROM lg WHERE lg.holder_id = x.holder_id
      AND (lg.created_at AT TIME ZONE 'UTC')::DATE = (x.requested_at AT TIME ZONE 'UTC')::DATE
      AND lg.created_at <= x.requested_at), 0) AS spend
  FROM x)
SELECT seq, spend AS today_spend_kzt, amount_kzt,
  CASE WHEN rate_from IS NULL OR rate_to IS NULL OR rate_kzt IS NULL THEN 'P0100'
       WHEN spend + amount_kzt > daily_limit_kzt THEN 'P0005'
       WHEN balance < amount_from THEN 'P0006'
       WHEN amount = 0 OR amount_kzt = 0 THEN '23514' END AS error_code,
  CASE WHEN rate_from IS NULL THEN 'FX rate not found for ' || coalesce(currency, '<NULL>') || ' -> '
                                   || coalesce(fcur, '<NULL>')
       WHEN rate_to IS NULL THEN 'FX rate not found for ' || coalesce(currency, '<NULL>') || ' -> '
                                 || coalesce(tcur, '<NULL>')
       WHEN rate_kzt IS NULL THEN 'FX rate not found for ' || coalesce(currency, '<NULL>') || ' -> KZT'
       WHEN spend + amount_kzt > daily_limit_kzt THEN 'daily_limit_exceeded'
       WHEN balance < amount_from THEN 'insufficient_funds'
       WHEN amount = 0 OR amount_kzt = 0 THEN 'check_violation' END AS error_message
FROM s
"""


# --------------------------------------------------------------------------
# Ordered settlement
# --------------------------------------------------------------------------

_WALK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


def _walk_sorted(batches):
    """Decide requests unit by unit, in seq order.

    Rows arrive sorted by (holder, blk, seq) within a partition; the
    walk keeps only the current unit's sums per account and per day and
    starts afresh when the unit changes, so memory does not grow with the
    number of rows in a partition.  Each row carries the state its request would see from the
    previous round's decisions (``bal_prev``, ``spend_prev``); the walk
    removes this unit's previous-round effects and applies its fresh
    decisions instead.
    """
    key = None
    zero = decimal.Decimal(0)
    old_delta: dict = {}
    new_delta: dict = {}
    old_spend: dict = {}
    new_spend: dict = {}
    for pdf in batches:
        out_acc, out_code, out_msg = [], [], []
        for row in pdf.itertuples(index=False):
            k = (row.from_holder_id, row.blk)
            if k != key:
                key = k
                old_delta, new_delta, old_spend, new_spend = {}, {}, {}, {}
            src, dst, day = row.from_account_id, row.to_account_id, row.day
            bal = row.bal_prev - old_delta.get(src, zero) + new_delta.get(src, zero)
            spend = row.ledger_spend + row.spend_prev - old_spend.get(day, zero) + new_spend.get(day, zero)
            if spend + row.amount_kzt > row.daily_limit_kzt:
                ok, code, msg = False, "P0005", "daily_limit_exceeded"
            elif bal < row.amount_from:
                ok, code, msg = False, "P0006", "insufficient_funds"
            elif row.amount == 0 or row.amount_kzt == 0:
                ok, code, msg = False, "23514", "check_violation"
            else:
                ok, code, msg = True, None, None
            if row.prev_accepted:
                old_delta[src] = old_delta.get(src, zero) - row.amount_from
                old_delta[dst] = old_delta.get(dst, zero) + row.amount_to
                old_spend[day] = old_spend.get(day, zero) + row.amount_kzt
            if ok:
                new_delta[src] = new_delta.get(src, zero) - row.amount_from
                new_delta[dst] = new_delta.get(dst, zero) + row.amount_to
                new_spend[day] = new_spend.get(day, zero) + row.amount_kzt
            out_acc.append(ok)
            out_code.append(code)
            out_msg.append(msg)
        yield pd.DataFrame({"seq": pdf["seq"].values, "accepted": out_acc,
                            "error_code": out_code, "error_message": out_msg})


def _walk(rows: DataFrame, units: DataFrame | None) -> DataFrame:
    """Every unit of ``units`` (all if None) walks its requests again, against
    the decisions so far on all requests of other units with a lower seq.
    Each request brings its account's ``opening`` balance."""
    acc, todo = rows.where("accepted"), rows.withColumnRenamed("accepted", "prev_accepted")
    if units is not None:
        todo = todo.join(units, ["from_holder_id", "blk"], "left_semi")
    bucket = F.col("seq") - F.pmod(F.col("seq"), F.lit(SEQ_BLOCK))
    # Balance moves on each sending account from acceptances so far.
    moves = (acc.select(F.col("from_account_id").alias("acct"), "seq", (-F.col("amount_from")).cast(SPEND).alias("v"))
             .unionByName(acc.select(F.col("to_account_id").alias("acct"), "seq", F.col("amount_to").cast(SPEND).alias("v"))))
    # KZT spend of the same holder and date from acceptances so far.
    spends = acc.select("from_holder_id", "day", "seq", F.col("amount_kzt").cast(SPEND).alias("v"))
    if units is not None:
        moves = moves.join(todo.select(F.col("from_account_id").alias("acct")), "acct", "left_semi")
        spends = spends.join(units, "from_holder_id", "left_semi")
    asked = [F.lit(0).alias("kind"), dec("0", 28, 2).alias("v")]
    bal = (prefix_sum(moves.withColumn("kind", F.lit(1)).unionByName(
        todo.select(F.col("from_account_id").alias("acct"), "seq", *asked)), ["acct"], ["seq", "kind"], "v", bucket,
        "moved", inclusive=True).where(F.col("kind") == 0).select("seq", "moved"))
    sp = (prefix_sum(spends.withColumn("kind", F.lit(1)).unionByName(todo.select("from_holder_id", "day", "seq", *asked)),
                     ["from_holder_id", "day"], ["seq", "kind"], "v", bucket, "spent", inclusive=True)
          .where(F.col("kind") == 0).select("seq", "spent"))
    state = (todo.join(bal, "seq").join(sp, "seq")
             .withColumn("bal_prev", (F.coalesce("opening", dec("0")) + F.col("moved")).cast(SPEND))
             .withColumn("spend_prev", F.col("spent").cast(SPEND)))
    cols = ["seq", "from_account_id", "to_account_id", "amount", "amount_from", "amount_to",
            "amount_kzt", "daily_limit_kzt", "ledger_spend", "prev_accepted", "bal_prev", "spend_prev"]
    unit = ["from_holder_id", "blk"]
    return (state.select(*cols, "from_holder_id", "day", "blk")
            .repartition(*unit).sortWithinPartitions(*unit, "seq")
            .mapInPandas(_walk_sorted, _WALK_SCHEMA))


def _reached(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Units with a request that a changed one can affect: by a credit to
    its account, or as an earlier request of the same holder in another unit."""
    own = ["from_holder_id", "blk"]
    earlier = lambda *keys: changed.groupBy(*keys, F.struct(*own).alias("by")).agg(F.min("seq").alias("since"))
    after = (F.col("seq") > F.col("since")) & (F.struct(*own) != F.col("by"))
    credited = rows.join(earlier(F.col("to_account_id").alias("from_account_id")), "from_account_id").where(after)
    followed = rows.join(earlier("from_holder_id"), "from_holder_id").where(after)
    return credited.select(*own).unionByName(followed.select(*own)).distinct()


def settle_transfers(requests: DataFrame, accounts: DataFrame, holders: DataFrame,
                     ledger: DataFrame, fx_rates: DataFrame, seq_block: int = SEQ_BLOCK,
                     prior_spend: DataFrame | None = None) -> DataFrame:
    """Outcome of every request as if processed one at a time in seq order."""
    return transfer_rounds(requests, accounts, holders, ledger, fx_rates, seq_block, prior_spend)[0]


def transfer_rounds(requests: DataFrame, accounts: DataFrame, holders: DataFrame,
                    ledger: DataFrame, fx_rates: DataFrame, seq_block: int = SEQ_BLOCK,
                    prior_spend: DataFrame | None = None) -> tuple[DataFrame, list[Round]]:
    """The outcome of every request, and the rounds that it took to find it.

    Requests failing steps 1-6 are decided at once.  The others are split
    into *units* -- (sending holder, seq block): a unit holds every account
    and every day of one holder, so the chain of balances and daily spends
    of a busy holder is walked serially in one pass, and only credits
    between holders need further rounds.  All requests count as accepted at first.  Each round walks
    the units that the last round's changes can reach, in seq order (rows
    sorted by unit and seq inside each partition, walked by an Arrow-batched
    ``mapInPandas`` that holds one unit's state at a time), using the previous round's decisions
    for requests outside the unit; the state a request sees (balance of its
    account, today's spend of its holder) comes from prefix sums over those
    decisions.  A decision depends only on decisions with a lower seq, so
    each round fixes at least the earliest wrong decision, so the rounds end,
    and a round that changes nothing is the serial answer.  Rounds are checkpointed.

    ``accounts`` gives the opening balances.  ``prior_spend`` (from_holder_id,
    day, prior_spend) adds the KZT spend of requests settled before these
    ones, so a stream can settle request by request on top of earlier state.
    """
    r = stateless_checks(requests, accounts, holders, fx_rates).withColumn("day", utc_date("requested_at"))
    r = checkpointed(r)
    failed_now = r.where(F.col("error_code").isNotNull())
    cands = ledger_spend_before(r.where(F.col("error_code").isNull()), ledger, accounts)
    if prior_spend is not None:
        cands = (cands.join(prior_spend, ["from_holder_id", "day"], "left")
                 .withColumn("ledger_spend", (F.col("ledger_spend") + F.coalesce("prior_spend", dec("0", 28, 2)))
                             .cast(SPEND)).drop("prior_spend"))
    blk = F.col("seq") - F.pmod(F.col("seq"), F.lit(seq_block))
    start = cands.select("seq", "from_account_id", "to_account_id", "from_holder_id", "day", "amount",
                         "amount_from", "amount_to", "amount_kzt", "daily_limit_kzt", "ledger_spend", blk.alias("blk"),
                         F.col("from_balance").alias("opening"),
                         ((F.col("amount") != 0) & (F.col("amount_kzt") != 0)).alias("accepted"))
    decided, rounds = settle_in_rounds(start, _walk, _reached,
                                       Workspace(requests.sparkSession, "settle_transfers"))
    out_cols = ["seq", "requested_at", "from_account_number", "to_account_number", "amount", "currency",
                "description", "from_account_id", "to_account_id", "from_holder_id", "rate_kzt",
                "amount_from", "amount_to", "amount_kzt"]
    ok_fail = r.where(F.col("error_code").isNull()).select(*out_cols).join(decided, "seq")
    early = failed_now.select(*out_cols, F.lit(False).alias("accepted"), "error_code", "error_message")
    return ok_fail.unionByName(early), rounds


def _outcome_columns(settled: DataFrame, last_txn_id: Column) -> DataFrame:
    acc = assign_ids(settled.where("accepted"), "seq", last_txn_id, "txn_id")
    rej = settled.where(~F.col("accepted")).withColumn("txn_id", F.lit(None).cast("long"))
    return acc.unionByName(rej).withColumn(
        "status", F.when(F.col("accepted"), "completed").otherwise("failed"))


def process_transfers(requests: DataFrame, accounts: DataFrame, holders: DataFrame,
                      ledger: DataFrame, fx_rates: DataFrame, seq_block: int = SEQ_BLOCK,
                      prior_spend: DataFrame | None = None, last_txn_id: DataFrame | None = None) -> DataFrame:
    """Settled outcome rows with new txn ids for accepted requests.

    The result keeps the request and amount columns needed to post the
    ledger rows, balances and audit records.
    """
    settled = settle_transfers(requests, accounts, holders, ledger, fx_rates, seq_block,
                               prior_spend=prior_spend)
    last = last_txn_id if last_txn_id is not None else ledger.agg(
        F.coalesce(F.max("txn_id"), F.lit(0)).alias("_last"))
    settled = settled.crossJoin(F.broadcast(last))
    return _outcome_columns(settled, F.col("_last")).drop("_last")


def transfer_audit_rows(outcomes: DataFrame) -> DataFrame:
    """Audit record of every settled request; JSON keeps NULL fields."""
    ok = F.col("status") == "completed"
    success = F.to_json(F.struct(
        F.col("from_account_number").alias("from_account"), F.col("to_account_number").alias("to_account"),
        "amount", "currency", "amount_kzt", F.lit("completed").alias("status")),
        {"ignoreNullFields": "false"})
    failure = F.to_json(F.struct(
        F.col("from_account_number").alias("from_account"), F.col("to_account_number").alias("to_account"),
        "amount", "currency", "description", F.col("error_code").alias("error_sqlstate"),
        "error_message"), {"ignoreNullFields": "false"})
    return outcomes.select(
        "seq", F.lit("transactions").alias("table_name"),
        F.when(ok, F.col("txn_id")).alias("record_id"), F.lit("INSERT").alias("action"),
        F.lit(None).cast("string").alias("old_values"),
        F.when(ok, success).otherwise(failure).alias("new_values"),
        F.current_user().alias("changed_by"), F.current_timestamp().alias("changed_at"))


def posted_ledger_rows(outcomes: DataFrame) -> DataFrame:
    """One completed transfer row per accepted request."""
    return outcomes.where(F.col("status") == "completed").select(
        "txn_id", "from_account_id", "to_account_id", "amount", "currency",
        F.col("rate_kzt").cast(T.DecimalType(18, 8)).alias("exchange_rate"), "amount_kzt",
        F.lit("transfer").alias("type"), F.lit("completed").alias("status"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("completed_at"),
        "description")


def settled_balances(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts with every accepted request's debit and credit applied."""
    ok = outcomes.where(F.col("status") == "completed")
    moves = (ok.select(F.col("from_account_id").alias("account_id"), (-F.col("amount_from")).alias("d"))
             .unionByName(ok.select(F.col("to_account_id").alias("account_id"), F.col("amount_to").alias("d")))
             .groupBy("account_id").agg(F.sum("d").alias("_d")))
    return (accounts.join(moves, "account_id", "left")
            .withColumn("balance", (F.col("balance") + F.coalesce("_d", dec("0"))).cast(MONEY))
            .select(*accounts.columns))


OUTCOME_COLUMNS = ["seq", "status", "error_code", "error_message", "amount_from", "amount_to",
                   "amount_kzt", "txn_id"]


def run_transfer_settlement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Settle all transfer requests and write outcomes, the new accounts
    table, the posted ledger rows and the audit rows under ``out_dir``.

    The outcomes are written first and every other output is derived from
    the stored outcomes; outputs already complete are not written again.
    A run resumed on the same folder therefore finishes the missing outputs
    from the same decisions and txn ids, and never posts a seq twice.
    """
    out = out_dir or work_dir(spark, "process_transfers")
    t = {n: read_table(spark, data_dir, n)
         for n in ("transfer_requests", "accounts", "holders", "ledger", "fx_rates")}
    if not path_exists(spark, os.path.join(out, "outcomes", "_SUCCESS")):
        write_outputs(spark, "process_transfers", {"outcomes": process_transfers(
            t["transfer_requests"], t["accounts"], t["holders"], t["ledger"], t["fx_rates"])}, out)
    outcomes = spark.read.parquet(os.path.join(out, "outcomes"))
    write_outputs(spark, "process_transfers", {
        "accounts": settled_balances(t["accounts"], outcomes),
        "ledger_posted": posted_ledger_rows(outcomes),
        "audit_rows": transfer_audit_rows(outcomes),
    }, out)
    return out


def run_validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing stateless check of each transfer request."""
    return validate_transfers(*(read_table(spark, data_dir, n)
                                for n in ("transfer_requests", "accounts", "holders")))


def run_check_transfer_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate, limit, funds and zero-amount checks of each valid request alone."""
    return check_transfer_limits(*(read_table(spark, data_dir, n)
                                   for n in ("transfer_requests", "accounts", "holders", "ledger",
                                             "fx_rates")))


def run_process_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle all transfer requests in seq order; one outcome row per seq."""
    out = run_transfer_settlement(spark, data_dir)
    return spark.read.parquet(os.path.join(out, "outcomes")).select(*OUTCOME_COLUMNS)


def run_transfer_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records of all settled transfer requests."""
    out = run_transfer_settlement(spark, data_dir)
    return spark.read.parquet(os.path.join(out, "audit_rows"))
