"""Salary batches: parsing, prechecks, item validation and ordered settlement.

A payroll request names a company account and carries its payments as a
JSON array of items ``{iin, amount, currency?, description?}``.  Batches
run one at a time in ``seq`` order:

* the batch as a whole is prechecked -- payload is an array (P1001), the
  company account exists and is active (P1002), no item has a non-numeric
  amount (22P02) or a positive amount without a rate (P0100), and the
  company balance covers the batch total (P1003);
* each item of an accepted batch is then judged on its own (P1101-P1105)
  and paid or listed as failed; the company is debited only for paid items.

Only P1003 depends on earlier batches, and only through the balance of the
company account (debits of its own earlier batches, credits when it is the
recipient of another batch).  Item outcomes are stateless.  Settlement
therefore uses the same fixed-point rounds as transfers, on one row per
batch: units are (company account, seq block), each round walks the units that
changed decisions can reach, in seq order and against the previous round's
decisions elsewhere, and a round that changes nothing is the serial answer.
"""

from __future__ import annotations

import decimal
import os
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import (
    dec, exact_product, is_json, is_twelve_digits, plain_numbers, quoted_numbers)
from ledgerframe.operators.relational import assign_ids, prefix_sum
from ledgerframe.operators.rounds import Round, settle_in_rounds
from ledgerframe.plans.fx import ALLOWED_CURRENCIES, BASE_CURRENCY, accounts_by_number, rate_segments, with_rate
from ledgerframe.session import Workspace, checkpoint_dir, checkpointed, work_dir
from ledgerframe.sources.sinks import path_exists, write_outputs
from ledgerframe.sources.tables import read_table

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
SEQ_BLOCK = 10_000_000

# Item failure codes and messages, in the order they are checked.
ITEM_ERRORS = {
    "P1101": "invalid_iin",
    "P1102": "invalid_amount",
    "P1103": "invalid_currency",
    "P1104": "recipient_not_active_or_missing",
    "P1105": "recipient_account_missing_for_currency",
}
SALARY_PREFIX = "SALARY BATCH: "
DEFAULT_SALARY_TEXT = "salary payment"


# --------------------------------------------------------------------------
# Parsing
# --------------------------------------------------------------------------

ITEM_FIELDS = "struct<iin:string,amount:string,currency:string,description:string>"


def parse_batches(payroll_requests: DataFrame) -> DataFrame:
    """Requests once per seq with ``is_array`` and, for array payloads, the
    elements both as VARIANT (for their JSON type) and as raw JSON text."""
    v = F.when(is_json("payments"), F.try_parse_json(F.col("payments")))
    is_array = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    elems = F.arrays_zip(F.try_variant_get(v, "$", "array<variant>").alias("v"),
                         F.from_json(quoted_numbers("payments"), "array<string>").alias("t"))
    return (payroll_requests.dropDuplicates(["seq"])
            .withColumn("is_array", is_array)
            .withColumn("_items", F.when(is_array, elems)))


def flatten_items(batches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per element of each array payload.

    A number keeps the digits it is written with; a string is unquoted; a
    missing field or JSON null is NULL.  ``amount`` is the amount as
    decimal(18,2), rounded half away from zero; NULL when missing, JSON null
    or not numeric.  Non-object elements have no fields.
    """
    keep = keep or []
    e = batches.where("is_array").select("seq", *keep, F.posexplode("_items").alias("item_pos", "_e"))
    is_object = F.coalesce(F.schema_of_variant(F.col("_e.v")).startswith("OBJECT"), F.lit(False))
    e = e.withColumn("_o", is_object).withColumn(
        "_f", F.when(F.col("_o"), F.from_json(F.col("_e.t"), ITEM_FIELDS)))
    field = lambda name: plain_numbers(f"_f.{name}")
    return e.select(
        "seq", *keep, F.col("item_pos").cast("int").alias("item_pos"), F.col("_o").alias("is_object"),
        field("iin").alias("iin"), field("amount").alias("amount_text"),
        field("amount").try_cast(MONEY).alias("amount"),
        field("currency").alias("currency"), field("description").alias("description"),
        F.when(F.col("_o"), plain_numbers("_e.t")).otherwise(
            F.coalesce(F.to_json(F.col("_e.v")), F.lit("null"))).alias("item_json"))


def payroll_items_flat(payroll_requests: DataFrame) -> DataFrame:
    return flatten_items(parse_batches(payroll_requests)).drop("item_json")


PAYROLL_ITEMS_FLAT_SQL = """
WITH r AS (SELECT DISTINCT * FROM payroll_requests
           WHERE json_valid(payments) AND json_type(payments) = 'ARRAY'),
e AS (SELECT r.seq, i AS item_pos, json_extract(r.payments, '$[' || i || ']') AS elem
      FROM r, LATERAL (SELECT unnest(range(0, json_array_length(r.payments)::BIGINT)) AS i)),
f AS (SELECT seq, CAST(item_pos AS INTEGER) AS item_pos, json_type(elem) = 'OBJECT' AS is_object,
        CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.iin') END AS iin,
        CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.amount') END AS amount_text,
        CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.currency') END AS currency,
        CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.description') END AS description
      FROM e)
SELECT seq, item_pos, is_object, iin, amount_text,
       CAST(round(TRY_CAST(amount_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount, currency, description
FROM f
"""


# --------------------------------------------------------------------------
# Stateless checks
# --------------------------------------------------------------------------

def batch_items(payroll_requests: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batches with their company account, and their items with the item
    currency (defaulting to the company's) and the full-precision rate from
    it to the company currency at request time."""
    b = parse_batches(payroll_requests)
    acc = accounts_by_number(accounts).select(
        F.col("account_number").alias("_cn"), F.col("account_id").alias("company_account_id"),
        F.col("currency").alias("company_currency"), F.col("balance").alias("company_balance"),
        F.col("is_active").alias("company_active"))
    b = b.join(acc, b.company_account_number == acc._cn, "left").drop("_cn")
    company_ok = F.col("company_account_id").isNotNull() & F.coalesce(F.col("company_active"), F.lit(False))
    b = b.withColumn("company_ok", company_ok)
    items = flatten_items(b.where("company_ok"), ["requested_at", "company_currency", "company_account_id"])
    items = items.withColumn("item_currency", F.coalesce("currency", "company_currency"))
    segs = rate_segments(fx_rates)
    items = with_rate(items, segs, F.col("item_currency"), F.col("company_currency"), F.col("requested_at"),
                      "rate", cross_rounded=False)
    return b, items


def batch_prechecks(batches: DataFrame, items: DataFrame) -> DataFrame:
    """Per batch: stateless failure code (P1001, P1002, 22P02, P0100) and
    ``batch_total``; P1003 is left to the caller, which knows the balance."""
    amt = F.col("amount")
    non_numeric = F.col("amount_text").isNotNull() & amt.isNull()
    no_rate = (amt > 0) & F.col("rate").isNull()
    item_code = F.when(non_numeric, "22P02").when(no_rate, "P0100")
    paid_part = F.when(amt > 0, exact_product(amt, "rate", 28))
    per_batch = items.groupBy(F.col("seq").alias("_s")).agg(
        F.min_by(item_code, F.when(item_code.isNotNull(), F.col("item_pos"))).alias("item_code"),
        F.sum(paid_part).cast(TOTAL).alias("_total"),
        F.count(F.lit(1)).alias("item_count"))
    b = batches.join(per_batch, batches.seq == per_batch._s, "left").drop("_s")
    code = (F.when(~F.col("is_array"), "P1001")
            .when(~F.col("company_ok"), "P1002")
            .otherwise(F.col("item_code")))
    return (b.withColumn("pre_code", code)
            .withColumn("batch_total", F.when(F.col("pre_code").isNull(),
                                              F.coalesce("_total", dec("0", 28, 2)))))


def precheck_payroll(payroll_requests: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each batch alone against the stored balances."""
    b, items = batch_items(payroll_requests, accounts, fx_rates)
    p = batch_prechecks(b, items)
    code = F.coalesce(F.col("pre_code"),
                      F.when(F.col("company_balance") < F.col("batch_total"), F.lit("P1003")))
    return p.select("seq", "batch_total", code.alias("error_code"))


PRECHECK_ITEMS_SQL = """
r AS (SELECT DISTINCT * FROM payroll_requests),
b AS (
  SELECT r.seq, r.requested_at, r.payments, coalesce(json_valid(r.payments) AND json_type(r.payments) = 'ARRAY', false) AS is_array,
         a.account_id AS company_account_id, a.currency AS company_currency, a.balance AS company_balance,
         coalesce(a.is_active, false) AS company_active
  FROM r LEFT JOIN accounts a ON a.account_number = r.company_account_number),
e AS (SELECT b.seq, i AS item_pos, json_extract(b.payments, '$[' || i || ']') AS elem, b.requested_at,
             b.company_currency
      FROM b, LATERAL (SELECT unnest(range(0, json_array_length(b.payments)::BIGINT)) AS i)
      WHERE b.is_array AND b.company_account_id IS NOT NULL AND b.company_active),
it AS (SELECT e.*, CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.amount') END AS amount_text,
              coalesce(CASE WHEN json_type(elem) = 'OBJECT' THEN json_extract_string(elem, '$.currency') END,
                       company_currency) AS item_currency
       FROM e),
it2 AS (SELECT it.*, CAST(round(TRY_CAST(amount_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount FROM it),
pairs AS (SELECT seq * 100000 + item_pos AS id, 'c' AS k, item_currency AS a, company_currency AS b,
                 requested_at AS t FROM it2),
"""


def _precheck_sql(final: str) -> str:
    from ledgerframe.plans.fx import QUOTES_SQL
    rate_sql = f"""
d AS (
  SELECT p.*,
    (SELECT rate FROM q WHERE q.from_currency = p.a AND q.to_currency = p.b
       AND p.t BETWEEN q.valid_from AND q.valid_to ORDER BY q.valid_from DESC, q.source_rate_id DESC, q.is_inverse LIMIT 1) AS direct,
    (SELECT rate FROM q WHERE q.from_currency = p.a AND q.to_currency = 'KZT'
       AND p.t BETWEEN q.valid_from AND q.valid_to ORDER BY q.valid_from DESC, q.source_rate_id DESC, q.is_inverse LIMIT 1) AS leg1,
    (SELECT rate FROM q WHERE q.from_currency = 'KZT' AND q.to_currency = p.b
       AND p.t BETWEEN q.valid_from AND q.valid_to ORDER BY q.valid_from DESC, q.source_rate_id DESC, q.is_inverse LIMIT 1) AS leg2
  FROM pairs p),
v AS (SELECT d.*, CASE WHEN a = b THEN 1.0 WHEN direct IS NOT NULL THEN direct
                        WHEN a <> 'KZT' AND b <> 'KZT' THEN leg1 * leg2 END AS rate FROM d),
ir AS (SELECT it2.*, v.rate FROM it2 JOIN v ON v.id = it2.seq * 100000 + it2.item_pos),
fi AS (SELECT seq, arg_min(CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN '22P02' ELSE 'P0100' END, item_pos) AS item_code
       FROM ir WHERE (amount_text IS NOT NULL AND amount IS NULL) OR (amount > 0 AND rate IS NULL) GROUP BY seq),
tot AS (SELECT seq, coalesce(sum(CASE WHEN amount > 0 THEN round(amount * rate, 2) END), 0) AS total FROM ir GROUP BY seq),
pc AS (
  SELECT b.seq, b.company_balance,
    CASE WHEN NOT b.is_array THEN 'P1001'
         WHEN b.company_account_id IS NULL OR NOT b.company_active THEN 'P1002'
         ELSE fi.item_code END AS pre_code,
    coalesce(tot.total, 0) AS total
  FROM b LEFT JOIN fi ON fi.seq = b.seq LEFT JOIN tot ON tot.seq = b.seq)
{final}
"""
    return f"WITH {QUOTES_SQL}, {PRECHECK_ITEMS_SQL} {rate_sql}"


PRECHECK_PAYROLL_SQL = _precheck_sql("""
SELECT seq, CASE WHEN pre_code IS NULL THEN total END AS batch_total,
       coalesce(pre_code, CASE WHEN company_balance < total THEN 'P1003' END) AS error_code
FROM pc
""")


def judge_items(items: DataFrame, holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Item outcome (first failing P1101-P1105), recipient account and the
    company and base amounts; stateless, so it can run for every batch at
    once.  Holders are reduced to one per iin (the lowest id) and active
    accounts to one per (holder, currency) before the joins."""
    h = (holders.where(F.col("iin").isNotNull()).groupBy(F.col("iin").alias("_iin"))
         .agg(F.min_by(F.col("holder_id"), F.col("holder_id")).alias("_hid"),
              F.min_by(F.col("status"), F.col("holder_id")).alias("_hstatus")))
    acc = (accounts.where(F.col("is_active")).groupBy(F.col("holder_id").alias("_ahid"),
                                                      F.col("currency").alias("_acur"))
           .agg(F.min("account_id").alias("_to")))
    j = (items.join(h, items.iin == h._iin, "left")
         .join(acc, (F.col("_hid") == F.col("_ahid")) & (F.col("item_currency") == F.col("_acur")), "left"))
    segs = rate_segments(fx_rates)
    j = with_rate(j, segs, F.col("item_currency"), F.lit(BASE_CURRENCY), F.col("requested_at"), "rate_kzt",
                  cross_rounded=False)
    code = (F.when(~F.coalesce(is_twelve_digits("iin"), F.lit(False)), "P1101")
            .when(F.col("amount").isNull() | (F.col("amount") <= 0), "P1102")
            .when(~F.col("item_currency").isin(*ALLOWED_CURRENCIES), "P1103")
            .when(~F.coalesce(F.col("_hstatus") == "active", F.lit(False)), "P1104")
            .when(F.col("_to").isNull(), "P1105"))
    msg = F.create_map(*[x for k, v in ITEM_ERRORS.items() for x in (F.lit(k), F.lit(v))])
    ok = code.isNull()
    return j.select(
        "seq", "item_pos", "iin", "amount", F.col("item_currency").alias("currency"), "description",
        "item_json", "company_account_id", "requested_at",
        F.when(ok, F.col("_to")).alias("to_account_id"),
        F.when(ok, exact_product("amount", "rate")).alias("amount_company"),
        F.when(ok, exact_product("amount", "rate_kzt")).alias("amount_kzt"),
        F.when(ok, F.col("rate_kzt").cast(T.DecimalType(18, 8))).alias("rate_kzt"),
        code.alias("error_code"), F.element_at(msg, code).alias("error_message"))


def resolve_payroll_items(payroll_requests: DataFrame, holders: DataFrame, accounts: DataFrame,
                          fx_rates: DataFrame) -> DataFrame:
    """Items of the batches that the precheck accepts against stored balances."""
    b, items = batch_items(payroll_requests, accounts, fx_rates)
    p = batch_prechecks(b, items)
    accepted = p.where(F.col("pre_code").isNull() & (F.col("company_balance") >= F.col("batch_total")))
    judged = judge_items(items.join(accepted.select("seq"), "seq", "left_semi"), holders, accounts, fx_rates)
    return judged.select("seq", "item_pos", "iin", "amount", "currency", "to_account_id", "amount_company",
                         "amount_kzt", "error_code")


# --------------------------------------------------------------------------
# Ordered settlement
# --------------------------------------------------------------------------

_WALK_SCHEMA = "seq long, accepted boolean, error_code string, error_message string"


def _walk_sorted(batches):
    """Decide batches unit by unit, in seq order.

    Rows arrive sorted by (company account, blk, seq) within a partition and
    only the current unit's running effect is kept.  ``bal_prev`` is the
    company balance before the batch under the previous round's decisions;
    this unit's own previous effects are replaced by the fresh ones.
    """
    key = None
    zero = decimal.Decimal(0)
    old = new = zero
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            k = (row.company_account_id, row.blk)
            if k != key:
                key, old, new = k, zero, zero
            ok = bool(row.bal_prev - old + new >= row.batch_total)
            if row.prev_accepted:
                old = old + row.self_effect
            if ok:
                new = new + row.self_effect
            out.append(ok)
        yield pd.DataFrame({"seq": pdf["seq"].values, "accepted": out, "error_code": None, "error_message": None})


def _effects(cands: DataFrame, paid: DataFrame) -> DataFrame:
    """(account, seq, delta) of every candidate batch if it is accepted:
    the company debit and each recipient credit."""
    debit = cands.select(F.col("company_account_id").alias("acct"), "seq", (-F.col("debit")).cast(TOTAL).alias("v"))
    credit = paid.select(F.col("to_account_id").alias("acct"), "seq", F.col("amount").cast(TOTAL).alias("v"))
    return debit.unionByName(credit)


def _walk(eff: DataFrame, rows: DataFrame, units: DataFrame | None) -> DataFrame:
    """Every unit of ``units`` (all if None) decides its batches again,
    against the decisions so far on all batches of other units."""
    todo = rows.withColumnRenamed("accepted", "prev_accepted")
    acc_eff = eff.join(rows.where("accepted").select("seq"), "seq", "left_semi")
    if units is not None:
        todo = todo.join(units, ["company_account_id", "blk"], "left_semi")
        acc_eff = acc_eff.join(units.select(F.col("company_account_id").alias("acct")), "acct", "left_semi")
    line = (acc_eff.select("acct", "seq", F.lit(1).alias("kind"), "v")
            .unionByName(todo.select(F.col("company_account_id").alias("acct"), "seq",
                                     F.lit(0).alias("kind"), dec("0", 28, 2).alias("v"))))
    bucket = F.col("seq") - F.pmod(F.col("seq"), F.lit(SEQ_BLOCK))
    moved = (prefix_sum(line, ["acct"], ["seq", "kind"], "v", bucket, "moved", inclusive=True)
             .where(F.col("kind") == 0).select("seq", "moved"))
    state = todo.join(moved, "seq").withColumn("bal_prev", (F.coalesce("opening", dec("0")) + F.col("moved")).cast(TOTAL))
    return (state.select("seq", "batch_total", "self_effect", "prev_accepted", "bal_prev", "company_account_id", "blk")
            .repartition("company_account_id", "blk")
            .sortWithinPartitions("company_account_id", "blk", "seq")
            .mapInPandas(_walk_sorted, _WALK_SCHEMA))


def _reached(eff: DataFrame, rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Units with a batch whose company account a changed batch of another unit debits or credits earlier."""
    own = ["company_account_id", "blk"]
    made = changed.select("seq", F.struct(*own).alias("by"))
    touched = eff.join(made, "seq").groupBy(F.col("acct").alias("company_account_id"), "by").agg(F.min("seq").alias("since"))
    return (rows.join(touched, "company_account_id").where((F.col("seq") > F.col("since")) & (F.struct(*own) != F.col("by")))
            .select(*own).distinct())


def settle_payroll(payroll_requests: DataFrame, holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                   seq_block: int = SEQ_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Batch outcomes (seq, accepted, error_code, ...) and judged items of
    the stateless-valid batches, as if batches ran one at a time by seq."""
    return payroll_rounds(payroll_requests, holders, accounts, fx_rates, seq_block)[:2]


def payroll_rounds(payroll_requests: DataFrame, holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                   seq_block: int = SEQ_BLOCK) -> tuple[DataFrame, DataFrame, list[Round]]:
    """Batch outcomes, judged items, and the rounds that it took to settle the batches.

    All batches count as accepted at first; each round walks the company
    accounts that the last round's changes can reach, each in seq order.
    """
    b, items = batch_items(payroll_requests, accounts, fx_rates)
    pre = checkpointed(batch_prechecks(b, items))
    judged = checkpointed(judge_items(items.join(pre.where(F.col("pre_code").isNull()).select("seq"),
                                                 "seq", "left_semi"), holders, accounts, fx_rates))
    paid = judged.where(F.col("error_code").isNull())
    debit = paid.groupBy(F.col("seq").alias("_s")).agg(F.sum("amount_company").cast(TOTAL).alias("debit"))
    cands = pre.where(F.col("pre_code").isNull()).join(debit, F.col("seq") == F.col("_s"), "left").select(
        "seq", "company_account_id", "batch_total", F.coalesce("debit", dec("0", 28, 2)).alias("debit"))
    eff = _effects(cands, paid)
    own = (eff.join(cands.select(F.col("seq").alias("_s2"), F.col("company_account_id").alias("_c")),
                    (F.col("seq") == F.col("_s2")) & (F.col("acct") == F.col("_c")))
           .groupBy(F.col("_s2").alias("_s3")).agg(F.sum("v").alias("self_effect")))
    opening = accounts.select(F.col("account_id").alias("_oa"), F.col("balance").alias("opening"))
    cands = (
        cands.join(own, F.col("seq") == F.col("_s3"), "left").drop("_s3")
        .join(opening, F.col("company_account_id") == F.col("_oa"), "left").drop("_oa")
        .withColumn("self_effect", F.coalesce("self_effect", dec("0", 28, 2)))
        .withColumn("blk", F.col("seq") - F.pmod(F.col("seq"), F.lit(seq_block))))
    eff = checkpointed(eff)
    decided, rounds = settle_in_rounds(cands.withColumn("accepted", F.lit(True)), partial(_walk, eff),
                                       partial(_reached, eff), Workspace(payroll_requests.sparkSession, "settle_payroll"))
    decided = decided.select("seq", "accepted")
    outcome = (pre.join(decided, "seq", "left")
               .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
               .withColumn("error_code", F.when(F.col("pre_code").isNotNull(), F.col("pre_code"))
                           .when(~F.col("accepted"), F.lit("P1003"))))
    return outcome, judged, rounds


def _with_item(*fields: str | Column) -> Column:
    """A JSON object of ``fields`` and the item as it was written."""
    head = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"item":'), F.col("item_json"), F.lit("}"))


def batch_results(outcome: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per batch: status, error, counts and the ordered failures.

    Failures are collected per batch, which is bounded by the size of one
    payload, and ordered by item position before rendering.
    """
    processed = judged.join(outcome.where("accepted").select("seq"), "seq", "left_semi")
    failure = _with_item("iin", F.col("error_code").alias("error_sqlstate"), "error_message")
    per = processed.groupBy(F.col("seq").alias("_s")).agg(
        F.count(F.when(F.col("error_code").isNull(), 1)).cast("int").alias("_ok"),
        F.count(F.when(F.col("error_code").isNotNull(), 1)).cast("int").alias("_bad"),
        F.sort_array(F.collect_list(F.when(F.col("error_code").isNotNull(),
                                           F.struct(F.col("item_pos"), failure.alias("f"))))).alias("_fails"))
    o = outcome.join(per, outcome.seq == per._s, "left")
    acc = F.col("accepted")
    details = F.concat(F.lit("["), F.array_join(F.transform(F.coalesce("_fails", F.array()), lambda x: x["f"]), ","),
                       F.lit("]"))
    return o.select(
        "seq", "company_account_number", "company_account_id", "requested_at", "accepted",
        F.when(acc, "processed").otherwise("rejected").alias("status"), "error_code",
        F.when(acc, F.coalesce("_ok", F.lit(0))).otherwise(0).cast("int").alias("successful_count"),
        F.when(acc, F.coalesce("_bad", F.lit(0))).otherwise(0).cast("int").alias("failed_count"),
        F.when(acc, details).alias("failed_details"))


def item_failure_audit(results: DataFrame, judged: DataFrame) -> DataFrame:
    """Audit records of the failed items of processed batches."""
    failed = judged.where(F.col("error_code").isNotNull()).join(
        results.where("accepted").select("seq", "company_account_number"), "seq")
    new_values = _with_item(F.col("company_account_number").alias("batch_company"),
                            F.col("error_code").alias("error_sqlstate"), "error_message")
    return failed.select("seq", "item_pos", F.lit("transactions").alias("table_name"),
                         F.lit(None).cast("long").alias("record_id"), F.lit("INSERT").alias("action"),
                         F.lit(None).cast("string").alias("old_values"), new_values.alias("new_values"))


def batch_audit(results: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Audit record of every finished (processed) batch."""
    r = results.where("accepted").join(batch_ids.select("seq", "batch_id"), "seq")
    new_values = F.to_json(F.struct(F.col("company_account_number").alias("company"),
                                    F.col("successful_count").alias("successful"),
                                    F.col("failed_count").alias("failed")), {"ignoreNullFields": "false"})
    return r.select("seq", F.lit("salary_batches").alias("table_name"), F.col("batch_id").alias("record_id"),
                    F.lit("INSERT").alias("action"), F.lit(None).cast("string").alias("old_values"),
                    new_values.alias("new_values"))


def batch_summary(results: DataFrame, last_batch_id: Column | int = 0) -> DataFrame:
    """Processed batches with a new unique batch_id, newest first."""
    r = results.where("accepted")
    ids = assign_ids(r, "seq", last_batch_id, "batch_id")
    return ids.select("seq", "batch_id", "company_account_id", "company_account_number",
                      F.col("requested_at").alias("created_at"), "successful_count", "failed_count").orderBy(
        F.col("created_at").desc(), F.col("seq").desc())


def salary_ledger_rows(results: DataFrame, judged: DataFrame, last_txn_id: Column) -> DataFrame:
    """One completed salary ledger row per paid item of a processed batch."""
    paid = judged.where(F.col("error_code").isNull()).join(results.where("accepted").select("seq"), "seq",
                                                           "left_semi")
    numbered = assign_ids(paid, ["seq", "item_pos"], last_txn_id, "txn_id")
    return numbered.select(
        "txn_id", F.col("company_account_id").alias("from_account_id"), "to_account_id", "amount", "currency",
        F.col("rate_kzt").alias("exchange_rate"), "amount_kzt", F.lit("salary").alias("type"),
        F.lit("completed").alias("status"), F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("completed_at"),
        F.concat(F.lit(SALARY_PREFIX), F.coalesce("description", F.lit(DEFAULT_SALARY_TEXT))).alias("description"))


def settled_balances(accounts: DataFrame, results: DataFrame, judged: DataFrame) -> DataFrame:
    """Accounts after the company debits and recipient credits of processed batches."""
    paid = judged.where(F.col("error_code").isNull()).join(results.where("accepted").select("seq"), "seq",
                                                           "left_semi")
    moves = (paid.select(F.col("company_account_id").alias("account_id"), (-F.col("amount_company")).alias("d"))
             .unionByName(paid.select(F.col("to_account_id").alias("account_id"), F.col("amount").alias("d")))
             .groupBy("account_id").agg(F.sum("d").alias("_d")))
    return (accounts.join(moves, "account_id", "left")
            .withColumn("balance", (F.col("balance") + F.coalesce("_d", dec("0"))).cast(MONEY))
            .select(*accounts.columns))


RESULT_COLUMNS = ["seq", "company_account_number", "status", "error_code", "successful_count", "failed_count",
                  "failed_details"]


def run_payroll(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Settle all salary batches and write every output under one folder.

    Outputs already written (with their ``_SUCCESS`` marker) in ``out_dir``
    are kept, so a resumed run never pays a batch twice: the results are
    written first and every later output is derived from them.
    """
    t = {n: read_table(spark, data_dir, n) for n in ("payroll_requests", "holders", "accounts", "ledger", "fx_rates")}
    base = out_dir or work_dir(spark, "process_payroll")
    if not path_exists(spark, os.path.join(base, "batch_results", "_SUCCESS")):
        outcome, judged = settle_payroll(t["payroll_requests"], t["holders"], t["accounts"], t["fx_rates"])
        write_outputs(spark, "process_payroll", {"items": judged, "batch_results": batch_results(outcome, judged)},
                      base)
    paths = {n: os.path.join(base, n) for n in ("items", "batch_results")}
    results = spark.read.parquet(paths["batch_results"])
    judged = spark.read.parquet(paths["items"])
    last_txn = t["ledger"].agg(F.coalesce(F.max("txn_id"), F.lit(0)).alias("_last"))
    paths.update(write_outputs(spark, "process_payroll", {
        "salary_batches": batch_summary(results),
        "accounts": settled_balances(t["accounts"], results, judged),
        "ledger_posted": salary_ledger_rows(results, judged.crossJoin(F.broadcast(last_txn)),
                                            F.col("_last")).drop("_last"),
    }, base))
    batch_ids = spark.read.parquet(paths["salary_batches"])
    paths.update(write_outputs(spark, "process_payroll", {
        "audit_rows": item_failure_audit(results, judged).drop("item_pos").unionByName(
            batch_audit(results, batch_ids)),
    }, base))
    return paths


def run_payroll_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll_items_flat(read_table(spark, data_dir, "payroll_requests"))


def run_precheck_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return precheck_payroll(*(read_table(spark, data_dir, n) for n in ("payroll_requests", "accounts", "fx_rates")))


def run_resolve_payroll_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_payroll_items(*(read_table(spark, data_dir, n)
                                   for n in ("payroll_requests", "holders", "accounts", "fx_rates")))


def run_process_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all salary batches in seq order; one result row per batch."""
    return spark.read.parquet(run_payroll(spark, data_dir)["batch_results"]).select(*RESULT_COLUMNS)


def run_payroll_item_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_payroll(spark, data_dir)
    return item_failure_audit(spark.read.parquet(paths["batch_results"]), spark.read.parquet(paths["items"]))


def run_salary_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored summary of processed batches as a whole and return it, newest first."""
    stored = os.path.join(checkpoint_dir(spark), "ledgerframe-tables", "salary_batch_summary")
    spark.read.parquet(run_payroll(spark, data_dir)["salary_batches"]).write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored).orderBy(
        F.col("created_at").desc(), F.col("seq").desc())
