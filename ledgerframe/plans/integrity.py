"""Integrity of the ledger and workforce tables.

The tables are stored as plain Parquet, which enforces no constraints, so
the declared rules -- NOT NULL, CHECK, declared text lengths, UNIQUE,
PRIMARY KEY and FOREIGN KEY -- are checked here as jobs that list every
violation, and the referential deletes (RESTRICT and CASCADE) are jobs that
write the tables that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.scalars import is_json, is_twelve_digits
from ledgerframe.operators.constraints import (
    broken_rules, check, key_violations, not_null, orphans, repeated_values, rule_violations,
    too_long, union_all)
from ledgerframe.plans.fx import ALLOWED_CURRENCIES
from ledgerframe.session import checkpointed
from ledgerframe.sources.sinks import write_outputs
from ledgerframe.sources.tables import LEDGER_TABLES, SCHEMAS, WORKFORCE_TABLES, read_table

# Allowed values of the ledger's enumerated text columns.
HOLDER_STATUSES = ("active", "blocked", "frozen")
LEDGER_TYPES = ("transfer", "deposit", "withdrawal", "salary")
LEDGER_STATUSES = ("pending", "completed", "failed", "reversed")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")

# Required (NOT NULL) columns of the ledger tables, besides their keys.
REQUIRED = {
    "holders": ("iin", "full_name", "status", "created_at", "daily_limit_kzt"),
    "accounts": ("holder_id", "account_number", "currency", "balance", "is_active", "opened_at"),
    "fx_rates": ("rate_id", "from_currency", "to_currency", "rate", "valid_from", "valid_to"),
    "ledger": ("amount", "currency", "amount_kzt", "type", "status", "created_at"),
    "audit_log": ("table_name", "action", "changed_by", "changed_at"),
    "transfer_requests": ("requested_at",),
    "payroll_requests": ("requested_at", "company_account_number", "payments"),
}

# Declared text lengths in characters.
TEXT_LIMITS = {
    "holders": {"iin": 12},
    "employees": {"first_name": 50, "last_name": 50, "department": 50, "email": 100, "status": 20},
    "departments": {"dept_name": 50, "location": 50},
    "projects": {"project_name": 100, "status": 20},
}

# Declared unique columns.
UNIQUE = (("holders", "iin"), ("accounts", "account_number"))

# Foreign keys: relation, child table, child column, parent table, parent key.
FOREIGN_KEYS = (
    ("account_holder", "accounts", "holder_id", "holders", "holder_id"),
    ("ledger_from", "ledger", "from_account_id", "accounts", "account_id"),
    ("ledger_to", "ledger", "to_account_id", "accounts", "account_id"),
    ("employee_dept", "employees", "dept_id", "departments", "dept_id"),
    ("project_dept", "projects", "dept_id", "departments", "dept_id"),
    ("employee_manager", "employees", "manager_id", "employees", "employee_id"),
    ("dept_manager", "departments", "manager_id", "employees", "employee_id"),
    ("assignment_employee", "assignments", "employee_id", "employees", "employee_id"),
    ("assignment_project", "assignments", "project_id", "projects", "project_id"),
)


def key_of(table: str) -> str:
    """A table's key is its first declared column."""
    return SCHEMAS[table].fieldNames()[0]


def check_rules(table: str) -> list[tuple[str, Column]]:
    """CHECK rules of a ledger table; a NULL value passes."""
    def cur(c: str) -> Column:
        return F.col(c).isin(*ALLOWED_CURRENCIES)

    rules = {
        "holders": [check("iin_format", is_twelve_digits("iin")),
                    check("status_allowed", F.col("status").isin(*HOLDER_STATUSES)),
                    check("limit_nonnegative", F.col("daily_limit_kzt") >= 0)],
        "accounts": [check("currency_allowed", cur("currency")),
                     check("balance_nonnegative", F.col("balance") >= 0)],
        "fx_rates": [check("from_allowed", cur("from_currency")),
                     check("to_allowed", cur("to_currency")),
                     check("rate_positive", F.col("rate") > 0),
                     check("window_valid", F.col("valid_to") > F.col("valid_from"))],
        "ledger": [check("amount_positive", F.col("amount") > 0),
                   check("currency_allowed", cur("currency")),
                   check("amount_kzt_positive", F.col("amount_kzt") > 0),
                   check("type_allowed", F.col("type").isin(*LEDGER_TYPES)),
                   check("status_allowed", F.col("status").isin(*LEDGER_STATUSES))],
        "audit_log": [check("action_allowed", F.col("action").isin(*AUDIT_ACTIONS)),
                      check("old_values_json", F.when(F.col("old_values").isNotNull(), is_json("old_values"))),
                      check("new_values_json", F.when(F.col("new_values").isNotNull(), is_json("new_values")))],
    }
    return rules.get(table, [])


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [not_null(c) for c in REQUIRED.get(table, ())]


# --------------------------------------------------------------------------
# Violation lists
# --------------------------------------------------------------------------

def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([rule_violations(t, tables[t], key_of(t), not_null_rules(t)) for t in REQUIRED])


def check_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    names = ("holders", "accounts", "fx_rates", "ledger", "audit_log")
    return union_all([rule_violations(t, tables[t], key_of(t), check_rules(t)) for t in names])


def type_fit_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([too_long(t, tables[t], key_of(t), lim) for t, lim in TEXT_LIMITS.items()])


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([repeated_values(t, tables[t], c) for t, c in UNIQUE])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    names = LEDGER_TABLES + WORKFORCE_TABLES
    return union_all([key_violations(t, tables[t], key_of(t)) for t in names])


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([orphans(rel, tables[c], key_of(c), ref, tables[p], pk)
                      for rel, c, ref, p, pk in FOREIGN_KEYS])


def _rules_sql(table: str, key: str, cases: list[tuple[str, str]]) -> str:
    arms = " UNION ".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{name}' AS rule "
        f"FROM {table} WHERE {cond}" for name, cond in cases)
    return arms


NOT_NULL_VIOLATIONS_SQL = " UNION ".join(
    _rules_sql(t, key_of(t), [(f"not_null:{c}", f"{c} IS NULL") for c in cols])
    for t, cols in REQUIRED.items())

_CUR = "('KZT', 'USD', 'EUR', 'RUB')"
# The CHECK rules as DuckDB conditions that are TRUE for a violating row.
CHECK_SQL_CONDITIONS = {
    "holders": [
        ("iin_format", "NOT regexp_full_match(iin, '[0-9]{12}')"),
        ("status_allowed", "status NOT IN ('active', 'blocked', 'frozen')"),
        ("limit_nonnegative", "NOT daily_limit_kzt >= 0")],
    "accounts": [
        ("currency_allowed", f"currency NOT IN {_CUR}"), ("balance_nonnegative", "NOT balance >= 0")],
    "fx_rates": [
        ("from_allowed", f"from_currency NOT IN {_CUR}"), ("to_allowed", f"to_currency NOT IN {_CUR}"),
        ("rate_positive", "NOT rate > 0"), ("window_valid", "NOT valid_to > valid_from")],
    "ledger": [
        ("amount_positive", "NOT amount > 0"), ("currency_allowed", f"currency NOT IN {_CUR}"),
        ("amount_kzt_positive", "NOT amount_kzt > 0"),
        ("type_allowed", "type NOT IN ('transfer', 'deposit', 'withdrawal', 'salary')"),
        ("status_allowed", "status NOT IN ('pending', 'completed', 'failed', 'reversed')")],
    "audit_log": [
        ("action_allowed", "action NOT IN ('INSERT', 'UPDATE', 'DELETE')"),
        ("old_values_json", "NOT json_valid(old_values)"),
        ("new_values_json", "NOT json_valid(new_values)")],
}
CHECK_RULE_VIOLATIONS_SQL = " UNION ".join(
    _rules_sql(t, key_of(t), conds) for t, conds in CHECK_SQL_CONDITIONS.items())

TYPE_FIT_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, CAST({key_of(t)} AS VARCHAR) AS row_key, '{c}' AS column_name, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t, lim in TEXT_LIMITS.items() for c, n in lim.items())

UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in UNIQUE)

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({key_of(t)} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} GROUP BY {key_of(t)} HAVING count(*) > 1 OR {key_of(t)} IS NULL"
    for t in LEDGER_TABLES + WORKFORCE_TABLES)

FOREIGN_KEY_ORPHANS_SQL = " UNION ".join(
    f"SELECT '{rel}' AS relation, CAST(c.{key_of(ct)} AS BIGINT) AS child_key, "
    f"CAST(c.{ref} AS BIGINT) AS missing_value FROM {ct} c "
    f"WHERE c.{ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = c.{ref})"
    for rel, ct, ref, pt, pk in FOREIGN_KEYS)


# --------------------------------------------------------------------------
# Referential deletes
# --------------------------------------------------------------------------

def _refs(ledger: DataFrame) -> DataFrame:
    """(account_id, txn_id) for both sides of every ledger row."""
    return (ledger.select(F.col("from_account_id").alias("account_id"), "txn_id")
            .unionByName(ledger.select(F.col("to_account_id").alias("account_id"), "txn_id"))
            .where(F.col("account_id").isNotNull()))


def delete_restrict_blockers(accounts: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inactive accounts still referenced by the ledger, and the accounts
    table after deleting the unreferenced inactive ones.

    Ledger references are semi-joined to the (small) target set first, so
    only references to targets are de-duplicated and counted.
    """
    targets = accounts.where(~F.col("is_active")).select("account_id").distinct()
    refs = _refs(ledger).join(targets, "account_id", "left_semi").distinct()
    blockers = refs.groupBy("account_id").agg(F.count(F.lit(1)).alias("referencing_rows"))
    deletable = targets.join(blockers, "account_id", "left_anti")
    remaining = accounts.join(deletable, "account_id", "left_anti")
    return blockers, remaining


DELETE_RESTRICT_BLOCKERS_SQL = """
SELECT a.account_id, count(DISTINCT l.txn_id) AS referencing_rows
FROM accounts a JOIN ledger l ON l.from_account_id = a.account_id OR l.to_account_id = a.account_id
WHERE NOT a.is_active
GROUP BY a.account_id
"""


def delete_cascade_holders(holders: DataFrame, accounts: DataFrame, ledger: DataFrame,
                           status: str = "closed") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deleted entities and the three tables that remain.

    Holders with ``status`` go first, then their accounts, then every ledger
    row touching one of those accounts (on either side), so no remaining
    row refers to a deleted one.
    """
    gone_h = holders.where(F.col("status") == status).select("holder_id").distinct()
    gone_a = accounts.join(gone_h, "holder_id", "left_semi").select("account_id").distinct()
    gone_t = _refs(ledger).join(gone_a, "account_id", "left_semi").select("txn_id").distinct()
    deleted = (gone_h.select(F.lit("holders").alias("table_name"), F.col("holder_id").alias("row_key"))
               .unionByName(gone_a.select(F.lit("accounts").alias("table_name"),
                                          F.col("account_id").alias("row_key")))
               .unionByName(gone_t.select(F.lit("ledger").alias("table_name"),
                                          F.col("txn_id").alias("row_key"))))
    remaining = {
        "holders": holders.join(gone_h, "holder_id", "left_anti"),
        "accounts": accounts.join(gone_a, "account_id", "left_anti"),
        "ledger": ledger.join(gone_t, "txn_id", "left_anti"),
    }
    return deleted, remaining


DELETE_CASCADE_HOLDERS_SQL = """
WITH h AS (SELECT DISTINCT holder_id FROM holders WHERE status = 'closed'),
a AS (SELECT DISTINCT account_id FROM accounts WHERE holder_id IN (SELECT holder_id FROM h)),
t AS (SELECT DISTINCT txn_id FROM ledger
      WHERE from_account_id IN (SELECT account_id FROM a) OR to_account_id IN (SELECT account_id FROM a))
SELECT 'holders' AS table_name, holder_id AS row_key FROM h
UNION ALL SELECT 'accounts', account_id FROM a
UNION ALL SELECT 'ledger', txn_id FROM t
"""


# --------------------------------------------------------------------------
# Enforcement and key profiling
# --------------------------------------------------------------------------

def account_rule_marks(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Accounts with ``rules``: sorted, distinct names of the account rules
    each row breaks, and ``quarantined``."""
    counts = (accounts.where(F.col("account_number").isNotNull())
              .groupBy(F.col("account_number").alias("_an")).agg(F.count(F.lit(1)).alias("_an_n")))
    known = holders.select(F.col("holder_id").alias("_hid")).distinct().withColumn("_known", F.lit(True))
    j = (accounts.join(counts, accounts.account_number == counts._an, "left")
         .join(known, accounts.holder_id == known._hid, "left"))
    rules = not_null_rules("accounts") + check_rules("accounts") + [
        ("unique_account_number", F.coalesce(F.col("_an_n") > 1, F.lit(False))),
        ("account_holder", F.col("holder_id").isNotNull() & F.col("_known").isNull()),
    ]
    marks = F.array_sort(F.array_distinct(broken_rules(rules)))
    return j.select(*accounts.columns, marks.alias("rules")).withColumn(
        "quarantined", F.size("rules") > 0)


def enforce_and_quarantine(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    return account_rule_marks(accounts, holders).select("account_id", "quarantined", "rules")


ENFORCE_AND_QUARANTINE_SQL = """
WITH c AS (SELECT account_number, count(*) AS n FROM accounts WHERE account_number IS NOT NULL
           GROUP BY account_number),
x AS (
  SELECT a.account_id, list_sort(list_distinct(list_filter([
    CASE WHEN a.holder_id IS NULL THEN 'not_null:holder_id' END,
    CASE WHEN a.account_number IS NULL THEN 'not_null:account_number' END,
    CASE WHEN a.currency IS NULL THEN 'not_null:currency' END,
    CASE WHEN a.balance IS NULL THEN 'not_null:balance' END,
    CASE WHEN a.is_active IS NULL THEN 'not_null:is_active' END,
    CASE WHEN a.opened_at IS NULL THEN 'not_null:opened_at' END,
    CASE WHEN a.currency NOT IN ('KZT', 'USD', 'EUR', 'RUB') THEN 'currency_allowed' END,
    CASE WHEN a.balance < 0 THEN 'balance_nonnegative' END,
    CASE WHEN c.n > 1 THEN 'unique_account_number' END,
    CASE WHEN a.holder_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM holders h WHERE h.holder_id = a.holder_id)
         THEN 'account_holder' END], lambda r: r IS NOT NULL))) AS rules
  FROM accounts a LEFT JOIN c ON c.account_number = a.account_number)
SELECT account_id, len(rules) > 0 AS quarantined, rules FROM x
"""


def write_enforced(spark: SparkSession, accounts: DataFrame, holders: DataFrame,
                   raise_on_quarantine: bool = False, out_dir: str | None = None) -> dict[str, str]:
    """Write kept accounts and quarantined accounts (with their rules).

    In raise mode the job fails, writing nothing, if any row breaks a rule.
    """
    marked = checkpointed(account_rule_marks(accounts, holders))
    if raise_on_quarantine:
        bad = marked.where("quarantined").limit(5).collect()
        if bad:
            raise ValueError(f"accounts break their rules, e.g. {[(r.account_id, r.rules) for r in bad]}")
    return write_outputs(spark, "enforce_and_quarantine", {
        "accounts": marked.where(~F.col("quarantined")).select(*accounts.columns),
        "accounts_quarantine": marked.where("quarantined").drop("quarantined"),
    }, out_dir)


# Candidate keys of holders, each a list of columns in order.
HOLDER_KEY_CANDIDATES = (("holder_id",), ("iin",), ("email",), ("phone",), ("holder_id", "iin"),
                         ("full_name", "phone"))


def profile_keys(df: DataFrame, candidates=HOLDER_KEY_CANDIDATES) -> DataFrame:
    """Which candidate column sets identify rows, and which are minimal.

    All counts come from one aggregation; minimality is decided from the
    statically known subset relation between the listed sets, so the
    result is built without collecting anything.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, cols in enumerate(candidates):
        any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) if len(cols) > 1 \
            else F.col(cols[0]).isNull().cast("int")
        aggs.append(F.sum(any_null).alias(f"n{i}"))
        aggs.append(F.count_distinct(*[F.col(c) for c in cols]).alias(f"d{i}"))
    one = df.agg(*aggs)
    sk = [(F.coalesce(F.col(f"n{i}"), F.lit(0)) == 0) & (F.col(f"d{i}") == F.col("rows"))
          for i in range(len(candidates))]
    rows = []
    for i, cols in enumerate(candidates):
        subs = [j for j, other in enumerate(candidates)
                if j != i and set(other) < set(cols)]
        minimal = sk[i]
        for j in subs:
            minimal = minimal & ~sk[j]
        rows.append(F.struct(F.lit("+".join(cols)).alias("column_set"), F.col("rows").alias("rows"),
                             F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("null_rows"),
                             F.col(f"d{i}").cast("long").alias("distinct_values"),
                             sk[i].alias("is_superkey"), minimal.alias("is_minimal")))
    return one.select(F.inline(F.array(*rows)))


PROFILE_KEYS_SQL = """
WITH s AS (
  SELECT 'holder_id' AS column_set, count(*) AS rows, count(*) FILTER (WHERE holder_id IS NULL) AS null_rows,
         count(DISTINCT holder_id) AS distinct_values FROM holders
  UNION ALL SELECT 'iin', count(*), count(*) FILTER (WHERE iin IS NULL), count(DISTINCT iin) FROM holders
  UNION ALL SELECT 'email', count(*), count(*) FILTER (WHERE email IS NULL), count(DISTINCT email) FROM holders
  UNION ALL SELECT 'phone', count(*), count(*) FILTER (WHERE phone IS NULL), count(DISTINCT phone) FROM holders
  UNION ALL SELECT 'holder_id+iin', count(*), count(*) FILTER (WHERE holder_id IS NULL OR iin IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT holder_id, iin FROM holders
                                WHERE holder_id IS NOT NULL AND iin IS NOT NULL)) FROM holders
  UNION ALL SELECT 'full_name+phone', count(*), count(*) FILTER (WHERE full_name IS NULL OR phone IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT full_name, phone FROM holders
                                WHERE full_name IS NOT NULL AND phone IS NOT NULL)) FROM holders),
k AS (SELECT *, null_rows = 0 AND distinct_values = rows AS is_superkey FROM s)
SELECT k.*, is_superkey AND NOT EXISTS (
  SELECT 1 FROM k o WHERE o.is_superkey AND o.column_set <> k.column_set
    AND list_has_all(string_split(k.column_set, '+'), string_split(o.column_set, '+'))) AS is_minimal
FROM k
"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def run_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_null_violations(_tables(spark, data_dir, REQUIRED))


def run_check_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_rule_violations(_tables(spark, data_dir, ("holders", "accounts", "fx_rates", "ledger",
                                                           "audit_log")))


def run_type_fit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_fit_violations(_tables(spark, data_dir, TEXT_LIMITS))


def run_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_violations(_tables(spark, data_dir, ("holders", "accounts")))


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_key_violations(_tables(spark, data_dir, LEDGER_TABLES + WORKFORCE_TABLES))


def run_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {t for fk in FOREIGN_KEYS for t in (fk[1], fk[3])}
    return foreign_key_orphans(_tables(spark, data_dir, names))


def run_delete_restrict_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocked deletions and write accounts without the deletable ones."""
    blockers, remaining = delete_restrict_blockers(read_table(spark, data_dir, "accounts"),
                                                   read_table(spark, data_dir, "ledger"))
    paths = write_outputs(spark, "delete_restrict_blockers", {"blockers": blockers, "accounts": remaining})
    return spark.read.parquet(paths["blockers"])


def run_delete_cascade_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed holders with their accounts and ledger rows; write the rest."""
    t = _tables(spark, data_dir, ("holders", "accounts", "ledger"))
    deleted, remaining = delete_cascade_holders(t["holders"], t["accounts"], t["ledger"])
    paths = write_outputs(spark, "delete_cascade_holders", {"deleted": deleted, **remaining})
    return spark.read.parquet(paths["deleted"])


def run_enforce_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accounts into kept and quarantined rows; one row per account."""
    paths = write_enforced(spark, read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "holders"))
    kept = spark.read.parquet(paths["accounts"]).select(
        "account_id", F.lit(False).alias("quarantined"), F.array().cast("array<string>").alias("rules"))
    bad = spark.read.parquet(paths["accounts_quarantine"]).select(
        "account_id", F.lit(True).alias("quarantined"), "rules")
    return kept.unionByName(bad)


def run_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_keys(read_table(spark, data_dir, "holders"))
