"""Shop reports over orders, order lines, customers and products.

Plain inner equi-joins: Spark broadcasts a side when its measured size is
under the broadcast threshold and otherwise shuffles both sides on the key;
AQE re-plans at run time from the real sizes, so no side is broadcast on a
guess.  Payments are aggregated before any join so that only one row per
(order, method) crosses the shuffle to the order and customer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import round_half_up
from ledgerframe.sources.tables import read_table

PAYMENT = T.DecimalType(28, 2)


def orders_with_customers(orders: DataFrame, customer: DataFrame) -> DataFrame:
    c = customer.select("c_custkey", "c_name")
    return orders.join(c, orders.o_custkey == c.c_custkey, "inner").select(
        "o_orderkey", "c_name", "o_totalprice", "o_orderdate")


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.o_orderkey, c.c_name, o.o_totalprice, o.o_orderdate
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
"""


def order_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    p = part.select("p_partkey", "p_name")
    return lineitem.join(p, lineitem.l_partkey == p.p_partkey, "inner").select(
        "l_orderkey", "l_linenumber", "p_name", "l_quantity", "l_extendedprice")


ORDER_LINES_SQL = """
SELECT l.l_orderkey, l.l_linenumber, p.p_name, l.l_quantity, l.l_extendedprice
FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
"""


def payments_from_lines(lineitem: DataFrame) -> DataFrame:
    """One payment per (order, return flag): the cent-rounded line prices summed.

    Each price is rounded once, half away from zero to cents, and summed as
    exact decimal, so the total does not depend on float summation order.
    """
    cents = round_half_up("l_extendedprice", 2, 20)
    return lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey"),
                            F.col("l_returnflag").alias("method")).agg(
        F.sum(cents).cast(PAYMENT).alias("amount"))


def order_payments(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    pay = payments_from_lines(lineitem)
    o = orders.select(F.col("o_orderkey").alias("_ok"), "o_custkey")
    c = customer.select("c_custkey", "c_name")
    return (pay.join(o, pay.o_orderkey == o._ok, "inner")
            .join(c, F.col("o_custkey") == c.c_custkey, "inner")
            .select("o_orderkey", "method", "c_name", "amount"))


ORDER_PAYMENTS_SQL = """
WITH pay AS (
  SELECT l_orderkey AS o_orderkey, l_returnflag AS method, sum(round(l_extendedprice::DECIMAL(34,14), 2)) AS amount
  FROM lineitem GROUP BY l_orderkey, l_returnflag)
SELECT p.o_orderkey, p.method, c.c_name, p.amount
FROM pay p JOIN orders o ON o.o_orderkey = p.o_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
"""


def run_orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_customers(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "customer"))


def run_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"))


def run_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payments(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders"),
                          read_table(spark, data_dir, "customer"))
