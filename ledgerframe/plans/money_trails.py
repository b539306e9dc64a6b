"""Jobs that follow money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerframe.functions.scalars import MICROS_PER_DAY, dec
from ledgerframe.plans.ledger_reports import LARGE_KZT
from ledgerframe.session import Workspace
from ledgerframe.sources.tables import completed_ledger, read_table

RETURN_DAYS = 7
SPLIT_DAYS = 7


def _account_triangles(pairs: DataFrame) -> DataFrame:
    """Every circle of three accounts that pay one another within a period, once, as ``a``, ``b``, ``c``.

    Each circle is looked for at its least busy account only.  An account has
    few partners that are at least as busy as itself, however many it has
    in all, so an account that everyone pays costs no more than others.
    """
    ends = pairs.select("period", F.explode(F.array("payer", "payee")).alias("account"))
    busy = ends.groupBy("period", "account").agg(F.count("*").alias("partners"))
    of = lambda name: busy.select("period", F.col("account").alias(name), F.struct("partners", "account").alias(f"{name}_rank"))
    ranked = pairs.join(of("payer"), ["period", "payer"]).join(of("payee"), ["period", "payee"])
    into = ranked.where("payee_rank < payer_rank").select("period", F.col("payee").alias("b"), F.col("payer").alias("a"))
    out = ranked.where("payer_rank < payee_rank").select("period", F.col("payer").alias("b"), F.col("payee").alias("c"))
    closing = pairs.select("period", F.col("payer").alias("c"), F.col("payee").alias("a"))
    return into.join(out, ["period", "b"]).where("a != c").join(closing, ["period", "a", "c"]).select("period", "a", "b", "c")


def find_round_trips(ledger: DataFrame, space: Workspace, days: int = RETURN_DAYS) -> DataFrame:
    """Three transfers that take money from an account over two others back to it within ``days``.

    The accounts differ and each transfer is later than the one before.  Time
    is cut into periods of ``days``; a round trip that starts in one ends in it
    or the next.  Circles of accounts are found first, on one row per pair of
    accounts and period, and only their transfers are then put in order.
    """
    length = days * MICROS_PER_DAY
    transfers = (completed_ledger(ledger.where("type = 'transfer'")).where("from_account_id != to_account_id")
                 .select("txn_id", F.col("from_account_id").alias("payer"), F.col("to_account_id").alias("payee"),
                         F.unix_micros("created_at").alias("at"), "amount_kzt"))
    transfers = space.store(transfers.withColumn("own", F.floor(F.col("at") / length)))
    seen = transfers.withColumn("period", F.explode(F.array(F.col("own") - 1, F.col("own"))))
    circles = space.store(_account_triangles(space.store(seen.select("period", "payer", "payee").distinct())))
    # The money may start at any of the three accounts.
    start = lambda a, b, c: F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"))
    turned = circles.select("period", F.explode(F.array(start("a", "b", "c"), start("b", "c", "a"), start("c", "a", "b"))).alias("way"))

    def step(name: str, payer: str, payee: str) -> DataFrame:
        return seen.select("period", F.col("payer").alias(payer), F.col("payee").alias(payee), F.struct(
            "txn_id", "at", "amount_kzt", "own").alias(name))

    later = lambda this, before: (F.col(f"{this}.at") > F.col(f"{before}.at")) & (F.col(f"{this}.at") <= F.col("first.at") + length)
    trips = (turned.select("period", "way.*")
             .join(step("first", "a", "b").where("first.own = period"), ["period", "a", "b"])
             .join(step("second", "b", "c"), ["period", "b", "c"]).where(later("second", "first"))
             .join(step("third", "c", "a"), ["period", "c", "a"]).where(later("third", "second")))
    return trips.select(*[F.col(f"{n}.txn_id").alias(f"{n}_txn_id") for n in ("first", "second", "third")],
                        F.col("a").alias("account_id"), F.col("first.amount_kzt").alias("sent_kzt"),
                        F.col("third.amount_kzt").alias("returned_kzt"))


FIND_ROUND_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, from_account_id AS payer, to_account_id AS payee, created_at, amount_kzt
           FROM ledger WHERE status = 'completed' AND type = 'transfer')
SELECT x.txn_id AS first_txn_id, y.txn_id AS second_txn_id, z.txn_id AS third_txn_id, x.payer AS account_id,
       x.amount_kzt AS sent_kzt, z.amount_kzt AS returned_kzt
FROM t x JOIN t y ON y.payer = x.payee AND y.created_at > x.created_at
JOIN t z ON z.payer = y.payee AND z.payee = x.payer AND z.created_at > y.created_at
WHERE x.payer <> x.payee AND y.payer <> y.payee AND z.payer <> z.payee
  AND z.created_at <= x.created_at + INTERVAL 7 DAY
"""


def run_find_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returns to its sender within seven days by way of two other accounts."""
    return find_round_trips(read_table(spark, data_dir, "ledger"), Workspace(spark, "find_round_trips"))


def find_split_payments(ledger: DataFrame, space: Workspace | None = None, days: int = SPLIT_DAYS, limit: str = LARGE_KZT) -> DataFrame:
    """Payments of at most ``limit`` to one account that exceed it together with those of the last ``days``.

    Time is cut into periods of ``days``.  A payment raises its account's
    figures in its own period and lowers them in the next, when it leaves
    the window, so each period starts with the payments of the one before
    and needs no others, and a busy account is spread over many tasks.
    A sender counts from a payment until the window holds none of its own.
    Nothing is stored on the way; ``space`` is accepted for callers that pass one.
    """
    length = days * MICROS_PER_DAY
    pieces = (completed_ledger(ledger).where(F.col("to_account_id").isNotNull() & (F.col("amount_kzt") <= dec(limit)))
              .select("txn_id", "from_account_id", "to_account_id", "created_at", "amount_kzt"))
    at, leaves = F.unix_micros("created_at"), F.col("leaves")
    moment = at + F.when(leaves, length).otherwise(0)
    changes = (pieces.withColumn("leaves", F.explode(F.array(F.lit(False), F.lit(True))))
               .withColumn("period", F.floor(moment / length)).repartition("to_account_id", "period"))
    of_sender = Window.partitionBy("to_account_id", "period", "from_account_id").orderBy("created_at", "txn_id")
    changes = changes.withColumns({"_previous": F.lag(at).over(of_sender), "_next": F.lead(at).over(of_sender), "_moment": moment})
    sender = F.col("from_account_id").isNotNull()
    comes = sender & ~leaves & F.coalesce(F.col("_previous") <= at - length, F.lit(True))
    goes = sender & leaves & F.coalesce(F.col("_next") >= at + length, F.lit(True))
    held = sender & leaves & F.col("_previous").isNull()
    so_far = Window.partitionBy("to_account_id", "period").orderBy("_moment")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    amount = F.col("amount_kzt")
    figures = changes.withColumns({
        "piece_count": F.count_if(leaves).over(whole) + F.sum(F.when(leaves, -1).otherwise(1)).over(so_far),
        "sender_count": F.count_if(held).over(whole) + F.sum(comes.cast("int") - goes.cast("int")).over(so_far),
        "total_kzt": (F.sum(F.when(leaves, amount).otherwise(dec("0"))).over(whole)
                      + F.sum(F.when(leaves, -amount).otherwise(amount)).over(so_far)).cast("decimal(28,2)")})
    return (figures.where(~leaves & (F.col("total_kzt") > dec(limit)))
            .select("txn_id", "to_account_id", "created_at", "piece_count", "sender_count", "total_kzt"))


FIND_SPLIT_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT txn_id, from_account_id, to_account_id, created_at, amount_kzt FROM ledger
           WHERE status = 'completed' AND to_account_id IS NOT NULL AND amount_kzt <= 5000000)
SELECT p.txn_id, p.to_account_id, p.created_at, count(*) AS piece_count,
       count(DISTINCT w.from_account_id) AS sender_count, sum(w.amount_kzt) AS total_kzt
FROM p JOIN p w ON w.to_account_id = p.to_account_id AND w.created_at <= p.created_at
               AND w.created_at > p.created_at - INTERVAL 7 DAY
GROUP BY ALL HAVING sum(w.amount_kzt) > 5000000
"""


def run_find_split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money paid to one account in pieces that together exceed the limit for large transactions."""
    return find_split_payments(read_table(spark, data_dir, "ledger"))
