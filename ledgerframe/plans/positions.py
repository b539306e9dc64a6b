"""What all accounts hold in each currency, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerframe.functions.scalars import MICROS_PER_DAY, exact_product, utc_date
from ledgerframe.plans.fx import BASE_CURRENCY, QUOTES_SQL, RATE_LOOKUP_SQL, rate_segments, with_rate
from ledgerframe.sources.tables import completed_ledger, read_table

_TOTAL = "decimal(28,2)"


def _valued(balance: Column, rate: Column) -> Column:
    """``balance * rate`` in cents; the rate may be negative, as a change of rates is."""
    return F.when(rate < 0, -exact_product(balance, -rate, 28)).otherwise(exact_product(balance, rate, 28))


def daily_currency_position(accounts: DataFrame, ledger: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Closing balance per currency and UTC day, its value in KZT, and what the day's change of rates brought.

    Days run from the first to the last completed movement without gaps; a day
    without movements keeps the balance of the day before.  Movements count on
    accounts of their own currency.  They are summed per account and day
    before accounts are looked up, so a busy account is one row a day by then.
    """
    moved = completed_ledger(ledger).select(utc_date("created_at").alias("dt"), "currency", F.explode(F.array(
        F.struct(F.col("to_account_id").alias("account_id"), F.col("amount").alias("amount")),
        F.struct(F.col("from_account_id").alias("account_id"), (-F.col("amount")).alias("amount")))).alias("side"))
    daily = moved.where("side.account_id IS NOT NULL").groupBy("dt", "currency", F.col("side.account_id").alias("account_id")).agg(
        F.sum("side.amount").alias("amount"))
    moves = (daily.join(accounts.select("account_id", "currency"), ["account_id", "currency"])
             .groupBy("dt", "currency").agg(F.sum("amount").alias("moved")))
    span = ledger.where("status = 'completed'").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    days = span.select(F.explode(F.sequence(utc_date("first"), utc_date("last"))).alias("dt"))
    opening = accounts.groupBy("currency").agg(F.sum("balance").alias("opening"))
    # One row per currency beside one row per day: the calendar's length for each currency.
    grid = opening.crossJoin(days).join(moves, ["dt", "currency"], "left")
    by_day = Window.partitionBy("currency").orderBy("dt")
    closing = (F.col("opening") + F.coalesce(F.sum("moved").over(by_day), F.lit(0))).cast(_TOTAL)
    day_end = F.timestamp_micros((F.unix_date("dt").cast("long") + 1) * MICROS_PER_DAY - 1)
    held = with_rate(grid.select("dt", "currency", closing.alias("closing_balance")), rate_segments(fx_rates),
                     F.col("currency"), F.lit(BASE_CURRENCY), day_end, "rate_kzt")
    before = lambda c: F.lag(c).over(by_day)
    return held.select("dt", "currency", "closing_balance", "rate_kzt",
                       _valued(F.col("closing_balance"), F.col("rate_kzt")).alias("value_kzt"),
                       before("closing_balance").alias("_held"), (F.col("rate_kzt") - before("rate_kzt")).alias("_change")).select(
        "dt", "currency", "closing_balance", "rate_kzt", "value_kzt", _valued(F.col("_held"), F.col("_change")).alias("revaluation_kzt"))


DAILY_CURRENCY_POSITION_SQL = f"""
WITH {QUOTES_SQL},
t AS (SELECT DISTINCT * FROM ledger WHERE status = 'completed'),
days AS (SELECT unnest(range(min(created_at)::DATE, max(created_at)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS dt FROM t),
moves AS (
  SELECT a.currency, t.created_at::DATE AS dt, CASE WHEN t.to_account_id = a.account_id THEN t.amount ELSE 0 END
           - CASE WHEN t.from_account_id = a.account_id THEN t.amount ELSE 0 END AS amount
  FROM t JOIN accounts a ON a.currency = t.currency AND a.account_id IN (t.to_account_id, t.from_account_id)),
held AS (
  SELECT c.currency, d.dt, (c.opening + coalesce((SELECT sum(m.amount) FROM moves m
           WHERE m.currency = c.currency AND m.dt <= d.dt), 0))::DECIMAL(22,2) AS closing_balance
  FROM days d, (SELECT currency, sum(balance) AS opening FROM accounts GROUP BY currency) c),
pairs AS (SELECT currency AS id, dt AS k, currency AS a, 'KZT' AS b,
                 (dt + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)::TIMESTAMPTZ AS t FROM held),
{RATE_LOOKUP_SQL},
rated AS (SELECT held.*, v.rate::DECIMAL(16,8) AS rate_kzt FROM held JOIN v ON v.id = held.currency AND v.k = held.dt)
SELECT dt, currency, closing_balance, rate_kzt, round(closing_balance * rate_kzt, 2) AS value_kzt,
       round(lag(closing_balance) OVER w * (rate_kzt - lag(rate_kzt) OVER w)::DECIMAL(16,8), 2) AS revaluation_kzt
FROM rated WINDOW w AS (PARTITION BY currency ORDER BY dt)
"""


def run_daily_currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of all accounts per day and currency, valued in KZT."""
    return daily_currency_position(*[read_table(spark, data_dir, name) for name in ("accounts", "ledger", "fx_rates")])
