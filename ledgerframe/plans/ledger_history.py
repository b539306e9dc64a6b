"""The ledger over time: later deliveries and account statements."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import dec, utc_date
from ledgerframe.operators.relational import prefix_sum
from ledgerframe.session import checkpointed, work_dir
from ledgerframe.sources.tables import completed_ledger, distinct_ledger, read_table


def merge_ledger_feed(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """The ledger with each transaction's latest delivery in place of the stored row.

    ``change`` tells whether the transaction was inserted, updated or unchanged.
    """
    row = F.struct(*ledger.columns)
    latest = feed.groupBy("txn_id").agg(F.max_by(row, F.struct("arrived_at", "arrival_id")).alias("new"))
    both = distinct_ledger(ledger).select("txn_id", row.alias("old")).join(latest, "txn_id", "full")
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")), "updated")
              .otherwise("unchanged"))
    return both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")


MERGE_LEDGER_FEED_SQL = """
WITH old AS (SELECT DISTINCT * FROM ledger),
new AS (
  SELECT * EXCLUDE (arrival_id, arrived_at) FROM ledger_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)
SELECT new.*, CASE WHEN old.txn_id IS NULL THEN 'inserted'
                   WHEN EXISTS (SELECT new.* INTERSECT SELECT old.*) THEN 'unchanged' ELSE 'updated' END AS change
FROM new LEFT JOIN old ON old.txn_id = new.txn_id
UNION ALL
SELECT old.*, 'unchanged' FROM old WHERE txn_id NOT IN (SELECT txn_id FROM new)
"""


def account_statements(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each account's completed movements in its own currency, numbered, with the balance after each.

    Opening balances are summed up like movements, so accounts need no join.
    Running sums are cut into months, so no task holds all movements of a busy account.
    """
    def side(account: str, other: str, amount: F.Column) -> F.Column:
        return F.struct(F.col(account).alias("account_id"), F.col(other).alias("counterparty_id"),
                        amount.cast(T.DecimalType(18, 2)).alias("movement"))

    received = side("to_account_id", "from_account_id", F.col("amount"))
    sent = side("from_account_id", "to_account_id", -F.col("amount"))
    to_itself = side("to_account_id", "from_account_id", dec("0"))
    sides = F.when(F.col("from_account_id") == F.col("to_account_id"), F.array(to_itself)).otherwise(
        F.array(received, sent))
    moves = (completed_ledger(ledger).select("txn_id", "created_at", "currency", F.explode(sides).alias("side"))
             .select("txn_id", "created_at", "currency", "side.*", F.lit(1).alias("_line"), F.lit(0).alias("_opened"))
             .dropna(subset=["account_id", "currency"]))
    # An opening balance has no time, so it comes before all movements.
    opening = accounts.select("account_id", "currency", F.col("balance").alias("movement"),
                              F.lit(0).alias("_line"), F.lit(1).alias("_opened"))
    lines = prefix_sum(moves.unionByName(opening, allowMissingColumns=True), ["account_id", "currency"], ["created_at", "txn_id"],
                       ["_line", "movement", "_opened"], F.trunc(utc_date("created_at"), "month"),
                       ["line_no", "balance_after", "_known"], inclusive=True)
    return lines.where("_line = 1 AND _known > 0").select(
        "account_id", "txn_id", "line_no", "created_at", "counterparty_id",
        "movement", F.col("balance_after").cast(T.DecimalType(28, 2)).alias("balance_after"))


ACCOUNT_STATEMENTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ledger WHERE status = 'completed'),
m AS (
  SELECT a.account_id, t.txn_id, t.created_at, a.balance,
         CASE WHEN t.to_account_id = a.account_id THEN t.from_account_id ELSE t.to_account_id END AS counterparty_id,
         CASE WHEN t.to_account_id = a.account_id THEN t.amount ELSE 0 END
           - CASE WHEN t.from_account_id = a.account_id THEN t.amount ELSE 0 END AS movement
  FROM accounts a JOIN (SELECT txn_id, from_account_id AS side FROM t UNION SELECT txn_id, to_account_id FROM t) s
    ON s.side = a.account_id
  JOIN t ON t.txn_id = s.txn_id AND t.currency = a.currency)
SELECT account_id, txn_id, row_number() OVER w AS line_no, created_at, counterparty_id, movement,
       balance + sum(movement) OVER w AS balance_after
FROM m WINDOW w AS (PARTITION BY account_id ORDER BY created_at, txn_id)
"""


def run_merge_ledger_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the ledger merged with its later deliveries and return it with each row's change."""
    ledger = read_table(spark, data_dir, "ledger")
    merged = checkpointed(merge_ledger_feed(ledger, read_table(spark, data_dir, "ledger_feed")))
    out = out_dir or work_dir(spark, "merge_ledger_feed")
    merged.select(ledger.columns).write.mode("overwrite").parquet(os.path.join(out, "ledger.parquet"))
    return merged


def run_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of every account with the balance after each line."""
    return account_statements(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "ledger"))
