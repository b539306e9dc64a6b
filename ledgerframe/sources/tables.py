"""Declared schemas of the ledger, workforce and shop tables, and readers.

Tables are read with their declared schema rather than an inferred one, so a
file that drifts from the declaration fails loudly (see ``read_checked``).
Integer ids are 64-bit, money is decimal and timestamps are UTC instants.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerframe.session import REPEATED_JSON_KEYS

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_D = T.DateType()
_B = T.BooleanType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "holders": _schema(
        ("holder_id", _L), ("iin", _S), ("full_name", _S), ("phone", _S),
        ("email", _S), ("status", _S), ("created_at", _TS),
        ("daily_limit_kzt", MONEY)),
    "accounts": _schema(
        ("account_id", _L), ("holder_id", _L), ("account_number", _S),
        ("currency", _S), ("balance", MONEY), ("is_active", _B),
        ("opened_at", _TS), ("closed_at", _TS)),
    "fx_rates": _schema(
        ("rate_id", _L), ("from_currency", _S), ("to_currency", _S),
        ("rate", RATE), ("valid_from", _TS), ("valid_to", _TS)),
    "ledger": _schema(
        ("txn_id", _L), ("from_account_id", _L), ("to_account_id", _L),
        ("amount", MONEY), ("currency", _S), ("exchange_rate", RATE),
        ("amount_kzt", MONEY), ("type", _S), ("status", _S),
        ("created_at", _TS), ("completed_at", _TS), ("description", _S)),
    "ledger_feed": _schema(
        ("arrival_id", _L), ("arrived_at", _TS),
        ("txn_id", _L), ("from_account_id", _L), ("to_account_id", _L),
        ("amount", MONEY), ("currency", _S), ("exchange_rate", RATE),
        ("amount_kzt", MONEY), ("type", _S), ("status", _S),
        ("created_at", _TS), ("completed_at", _TS), ("description", _S)),
    "audit_log": _schema(
        ("log_id", _L), ("table_name", _S), ("record_id", _L), ("action", _S),
        ("old_values", _S), ("new_values", _S), ("changed_by", _S),
        ("changed_at", _TS), ("ip_address", _S)),
    "transfer_requests": _schema(
        ("seq", _L), ("requested_at", _TS), ("from_account_number", _S),
        ("to_account_number", _S), ("amount", MONEY), ("currency", _S),
        ("description", _S)),
    "payroll_requests": _schema(
        ("seq", _L), ("requested_at", _TS), ("company_account_number", _S),
        ("payments", _S)),
    "departments": _schema(
        ("dept_id", _L), ("dept_name", _S), ("location", _S),
        ("budget", T.DecimalType(12, 2)), ("manager_id", _L)),
    "employees": _schema(
        ("employee_id", _L), ("first_name", _S), ("last_name", _S),
        ("department", _S), ("dept_id", _L), ("salary", T.DecimalType(10, 2)),
        ("hire_date", _D), ("manager_id", _L), ("email", _S), ("status", _S)),
    "projects": _schema(
        ("project_id", _L), ("project_name", _S), ("dept_id", _L),
        ("budget", T.DecimalType(12, 2)), ("start_date", _D), ("end_date", _D),
        ("status", _S)),
    "assignments": _schema(
        ("assignment_id", _L), ("employee_id", _L), ("project_id", _L),
        ("hours_worked", T.DecimalType(5, 1)), ("assignment_date", _D)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", T.IntegerType()),
        ("c_acctbal", T.DoubleType()), ("c_mktsegment", _S)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
        ("o_totalprice", T.DoubleType()), ("o_orderdate", T.TimestampNTZType()),
        ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
        ("l_linenumber", T.IntegerType()), ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()),
        ("l_tax", T.DoubleType()), ("l_returnflag", _S), ("l_linestatus", _S),
        ("l_shipdate", T.TimestampNTZType())),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
        ("p_size", T.IntegerType()), ("p_retailprice", T.DoubleType())),
}

LEDGER_TABLES = ("holders", "accounts", "fx_rates", "ledger", "audit_log",
                 "transfer_requests", "payroll_requests")
WORKFORCE_TABLES = ("departments", "employees", "projects", "assignments")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema.

    The session is set to accept JSON objects that repeat a key, as the tables' texts may hold some.
    """
    spark.conf.set(REPEATED_JSON_KEYS, "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_checked(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table and fail if the file's own schema differs from the declaration.

    Only the Parquet footer is consulted; no data is scanned.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(table_path(base_dir, name)).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        raise ValueError(f"schema mismatch for {name}: declared {want}, file has {got}")
    return read_table(spark, base_dir, name)


def completed_ledger(ledger: DataFrame) -> DataFrame:
    """Completed ledger rows, each txn_id once.

    Rows sharing a txn_id are exact copies (replays), so keeping any one of
    them is exact.  The status filter runs first so it reaches the scan and
    shrinks the shuffle that the de-duplication needs.
    """
    return ledger.where(ledger.status == "completed").dropDuplicates(["txn_id"])


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """All ledger rows, each txn_id once."""
    return ledger.dropDuplicates(["txn_id"])
