"""Exchange rates: reciprocal quotes, point-in-time resolution, conversion.

Rules for ``rate(a, b, t)``:

* ``a = b`` gives exactly 1 with no lookup;
* otherwise the quote ``a -> b`` whose closed window holds ``t``; among
  several, the latest ``valid_from``, then the highest source rate id, then
  the original over the reciprocal;
* otherwise, when neither side is the base currency, the product of the
  direct ``a -> base`` and ``base -> b`` quotes (rounded to 8 decimals for
  transfers, kept whole for payroll);
* otherwise NULL.  A quote is never inverted at lookup time; reciprocals
  exist only as rows produced by ``inverse_rates``.

Quotes are a fixed-size dimension, so they are reduced to winner segments
(``operators.asof``) and broadcast; facts are never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import dec, round_half_up
from ledgerframe.operators.asof import by_day, segment_of, winner_segments, with_valid_segments
from ledgerframe.session import checkpointed
from ledgerframe.sources.tables import read_table

BASE_CURRENCY = "KZT"
# Currencies the bank accepts, compared as exact text.
ALLOWED_CURRENCIES = ("KZT", "USD", "EUR", "RUB")
RATE_TYPE = T.DecimalType(18, 8)
FULL_CROSS_TYPE = T.DecimalType(38, 16)


def inverse_rates(fx_rates: DataFrame) -> DataFrame:
    """Every quote plus its reciprocal (1 / rate at 8 decimals), same window.

    Nothing is dropped or merged: the output has exactly twice the rows.
    """
    original = fx_rates.select(
        F.col("rate_id").alias("source_rate_id"), F.lit(False).alias("is_inverse"),
        "from_currency", "to_currency", F.col("rate").cast(RATE_TYPE).alias("rate"),
        "valid_from", "valid_to")
    reciprocal = fx_rates.select(
        F.col("rate_id").alias("source_rate_id"), F.lit(True).alias("is_inverse"),
        F.col("to_currency").alias("from_currency"), F.col("from_currency").alias("to_currency"),
        round_half_up(dec("1", 1, 0) / F.col("rate"), 8).alias("rate"),
        "valid_from", "valid_to")
    return original.unionByName(reciprocal)


def rate_segments(fx_rates: DataFrame) -> DataFrame:
    """Winner segments of all quotes (originals and reciprocals), by UTC day.

    The result is stored once and read back: a conversion looks rates up
    several times (direct quote, both cross legs, for each target), and
    without the stored copy every lookup would rebuild the segments.  The
    quote table has a fixed size, so the stored copy does too.
    """
    quotes = inverse_rates(fx_rates)
    segs = winner_segments(
        quotes, ["from_currency", "to_currency"], "valid_from", "valid_to",
        priority=[F.col("r.valid_from").desc(), F.col("r.source_rate_id").desc(),
                  F.col("r.is_inverse").asc()],
        payload=["rate"])
    return checkpointed(by_day(segs))


def with_rates(df: DataFrame, segments: DataFrame, ts: Column, pairs: dict[str, tuple[Column, Column]],
               cross_rounded: bool = True, base: str = BASE_CURRENCY) -> DataFrame:
    """Add a column ``out`` = rate(src, dst, ts) by the rules of this module for each ``out: (src, dst)``."""
    def quote(a: Column, b: Column) -> Column:
        return segment_of(F.col("_quotes"), [(a, "from_currency"), (b, "to_currency")])["rate"]

    def rate(src: Column, dst: Column) -> Column:
        product = quote(src, F.lit(base)) * quote(F.lit(base), dst)
        if cross_rounded:
            cross, out_type = round_half_up(product, 8), RATE_TYPE
        else:
            cross, out_type = product, FULL_CROSS_TYPE
        return F.when(src == dst, F.lit(1).cast(out_type)).otherwise(F.coalesce(
            quote(src, dst).cast(out_type),
            F.when((src != F.lit(base)) & (dst != F.lit(base)), cross.cast(out_type))))

    return (with_valid_segments(df, segments, ts, "_quotes")
            .withColumns({out: rate(src, dst) for out, (src, dst) in pairs.items()}).drop("_quotes"))


def with_rate(df: DataFrame, segments: DataFrame, src: Column, dst: Column, ts: Column,
              out: str, cross_rounded: bool = True, base: str = BASE_CURRENCY) -> DataFrame:
    """Add column ``out`` = rate(src, dst, ts) by the rules of this module."""
    return with_rates(df, segments, ts, {out: (src, dst)}, cross_rounded, base)


def accounts_by_number(accounts: DataFrame) -> DataFrame:
    """One account per account_number (the lowest account_id if a number repeats)."""
    best = F.min_by(F.struct("account_id", "holder_id", "currency", "balance", "is_active"),
                    F.col("account_id"))
    return (accounts.where(F.col("account_number").isNotNull())
            .groupBy("account_number").agg(best.alias("a"))
            .select("account_number", "a.*"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Transfer requests once per seq; resubmitted copies are identical."""
    return requests.dropDuplicates(["seq"])


def requests_with_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests (once per seq) with sender and receiver account attributes."""
    acc = accounts_by_number(accounts)
    sender = acc.select(F.col("account_number").alias("_fn"),
                        F.col("account_id").alias("from_account_id"),
                        F.col("holder_id").alias("from_holder_id"),
                        F.col("currency").alias("from_currency"),
                        F.col("balance").alias("from_balance"),
                        F.col("is_active").alias("from_active"))
    receiver = acc.select(F.col("account_number").alias("_tn"),
                          F.col("account_id").alias("to_account_id"),
                          F.col("holder_id").alias("to_holder_id"),
                          F.col("currency").alias("to_currency"),
                          F.col("is_active").alias("to_active"))
    r = distinct_requests(requests)
    r = r.join(sender, r.from_account_number == sender._fn, "left").drop("_fn")
    r = r.join(receiver, r.to_account_number == receiver._tn, "left").drop("_tn")
    return r


def with_request_rates(r: DataFrame, segments: DataFrame) -> DataFrame:
    """Add rate_from, rate_to and rate_kzt at the request time."""
    cur = F.col("currency")
    return with_rates(r, segments, F.col("requested_at"), {
        "rate_from": (cur, F.col("from_currency")), "rate_to": (cur, F.col("to_currency")),
        "rate_kzt": (cur, F.lit(BASE_CURRENCY))})


def with_request_amounts(r: DataFrame) -> DataFrame:
    """Debit, credit and base amounts, each rounded half away from zero to cents."""
    amt = F.col("amount")
    return (r.withColumn("amount_from", round_half_up(amt * F.col("rate_from"), 2))
            .withColumn("amount_to", round_half_up(amt * F.col("rate_to"), 2))
            .withColumn("amount_kzt", round_half_up(amt * F.col("rate_kzt"), 2)))


def resolve_request_rates(requests: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    r = with_request_rates(requests_with_accounts(requests, accounts), rate_segments(fx_rates))
    return r.select("seq", "rate_from", "rate_to", "rate_kzt")


def convert_request_amounts(requests: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    r = with_request_rates(requests_with_accounts(requests, accounts), rate_segments(fx_rates))
    return with_request_amounts(r).select("seq", "amount_from", "amount_to", "amount_kzt")


def run_inverse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes extended with their reciprocals (two rows per quote)."""
    return inverse_rates(read_table(spark, data_dir, "fx_rates"))


def run_resolve_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender, receiver and base rates of each transfer request at its time."""
    return resolve_request_rates(read_table(spark, data_dir, "transfer_requests"),
                                 read_table(spark, data_dir, "accounts"),
                                 read_table(spark, data_dir, "fx_rates"))


def run_convert_request_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit, credit and base amounts of each transfer request."""
    return convert_request_amounts(read_table(spark, data_dir, "transfer_requests"),
                                   read_table(spark, data_dir, "accounts"),
                                   read_table(spark, data_dir, "fx_rates"))


# Reference SQL (DuckDB) used by the tests.  ``QUOTES_SQL`` is the quote
# table with reciprocals; ``RATE_LOOKUP_SQL`` resolves rate(a, b, t) for a
# relation ``pairs(id, k, a, b, t)``.
QUOTES_SQL = """
q AS (
  SELECT rate_id AS source_rate_id, false AS is_inverse, from_currency, to_currency,
         rate::DOUBLE AS rate, valid_from, valid_to FROM fx_rates
  UNION ALL
  SELECT rate_id, true, to_currency, from_currency, round(1 / rate::DOUBLE, 8), valid_from, valid_to
  FROM fx_rates)
"""

_PICK = ("ORDER BY q.valid_from DESC, q.source_rate_id DESC, q.is_inverse LIMIT 1")

RATE_LOOKUP_SQL = f"""
d AS (
  SELECT p.*,
    (SELECT rate FROM q WHERE q.from_currency = p.a AND q.to_currency = p.b
       AND p.t BETWEEN q.valid_from AND q.valid_to {_PICK}) AS direct,
    (SELECT rate FROM q WHERE q.from_currency = p.a AND q.to_currency = 'KZT'
       AND p.t BETWEEN q.valid_from AND q.valid_to {_PICK}) AS leg1,
    (SELECT rate FROM q WHERE q.from_currency = 'KZT' AND q.to_currency = p.b
       AND p.t BETWEEN q.valid_from AND q.valid_to {_PICK}) AS leg2
  FROM pairs p),
v AS (
  SELECT d.*, CASE WHEN a = b THEN 1.0 WHEN direct IS NOT NULL THEN direct
                   WHEN a <> 'KZT' AND b <> 'KZT' THEN round(leg1 * leg2, 8) END AS rate
  FROM d)
"""

RESOLVE_REQUEST_RATES_SQL = f"""
WITH {QUOTES_SQL},
r AS (SELECT DISTINCT * FROM transfer_requests),
x AS (
  SELECT r.seq, r.currency AS a, fa.currency AS bf, ta.currency AS bt, r.requested_at AS t
  FROM r LEFT JOIN accounts fa ON fa.account_number = r.from_account_number
         LEFT JOIN accounts ta ON ta.account_number = r.to_account_number),
pairs AS (
  SELECT seq AS id, 'from' AS k, a, bf AS b, t FROM x
  UNION ALL SELECT seq, 'to', a, bt, t FROM x
  UNION ALL SELECT seq, 'kzt', a, 'KZT', t FROM x),
{RATE_LOOKUP_SQL}
SELECT id AS seq, max(rate) FILTER (WHERE k = 'from') AS rate_from,
       max(rate) FILTER (WHERE k = 'to') AS rate_to,
       max(rate) FILTER (WHERE k = 'kzt') AS rate_kzt
FROM v GROUP BY id
"""

CONVERT_REQUEST_AMOUNTS_SQL = f"""
WITH rates AS ({RESOLVE_REQUEST_RATES_SQL}),
r AS (SELECT DISTINCT * FROM transfer_requests)
SELECT r.seq, round(r.amount * rates.rate_from, 2) AS amount_from,
       round(r.amount * rates.rate_to, 2) AS amount_to,
       round(r.amount * rates.rate_kzt, 2) AS amount_kzt
FROM r JOIN rates ON rates.seq = r.seq
"""

INVERSE_RATES_SQL = f"""
WITH {QUOTES_SQL}
SELECT * FROM q
"""
