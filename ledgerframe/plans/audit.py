"""Audit log search.

Each audit record carries its new values as a JSON object.  The terms job
turns the objects into (log_id, key, value-as-text) rows, an index-like
table that can be joined or filtered by key and value.  The search job
tests the same condition directly on each record in one pass, without
exploding or shuffling anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.scalars import is_json, plain_numbers, quoted_numbers
from ledgerframe.sources.tables import read_table


def json_object_entries(text: Column) -> Column:
    """The top-level entries of a JSON object text as map<string, string>.

    Values are text: strings unquoted, numbers and booleans as JSON text,
    objects and arrays as compact JSON in their original key order, JSON
    null as NULL.  NULL, invalid or non-object text gives NULL.  Of a
    repeated key the last value counts.
    """
    is_object = F.coalesce(F.schema_of_variant(F.when(is_json(text), F.try_parse_json(text))).startswith("OBJECT"), F.lit(False))
    backward = F.reverse(F.map_entries(F.from_json(quoted_numbers(text), "map<string,string>")))
    last = F.filter(backward, lambda e, i: F.array_position(backward["key"], e["key"]) == i + 1)
    entries = F.map_from_entries(F.reverse(last))
    return F.when(is_object, F.transform_values(entries, lambda _, v: plain_numbers(v)))


def audit_json_terms(audit_log: DataFrame, column: str = "new_values") -> DataFrame:
    return audit_log.select("log_id", F.explode(json_object_entries(F.col(column))).alias("term_key", "term_value"))


AUDIT_JSON_TERMS_SQL = """
SELECT a.log_id, j.key AS term_key,
  CASE WHEN j.type = 'NULL' THEN NULL
       WHEN j.type = 'VARCHAR' THEN j.value ->> '$'
       ELSE j.value::VARCHAR END AS term_value
FROM audit_log a, json_each(a.new_values) j
WHERE json_valid(a.new_values) AND json_type(a.new_values) = 'OBJECT'
"""


def audit_term_search(audit_log: DataFrame, key: str = "to", value: str = "KZT",
                      column: str = "new_values") -> DataFrame:
    """Records whose JSON object holds ``key`` with text value ``value``."""
    hit = F.element_at(json_object_entries(F.col(column)), F.lit(key)) == F.lit(value)
    return audit_log.where(F.coalesce(hit, F.lit(False))).select("log_id", "table_name", "changed_at")


AUDIT_TERM_SEARCH_SQL = f"""
WITH t AS ({AUDIT_JSON_TERMS_SQL})
SELECT a.log_id, a.table_name, a.changed_at FROM audit_log a
WHERE a.log_id IN (SELECT log_id FROM t WHERE term_key = 'to' AND term_value = 'KZT')
"""


def audit_field_history(audit_log: DataFrame) -> DataFrame:
    """The periods in which each field of each audited record held one value.

    A deletion ends all fields of its record, so a record's log is cut into
    lives at its deletions, and values are compared within one life only.
    """
    record = Window.partitionBy("table_name", "record_id")
    onward = record.orderBy("changed_at", "log_id").rowsBetween(Window.unboundedPreceding, -1)
    backward = record.orderBy(F.desc("changed_at"), F.desc("log_id")).rowsBetween(Window.unboundedPreceding, -1)
    deleted = F.col("action") == "DELETE"
    lives = (audit_log.where(F.col("record_id").isNotNull())
             .withColumn("life", F.count(F.when(deleted, 1)).over(onward))
             .withColumn("deleted_at", F.last(F.when(deleted, F.col("changed_at")), ignorenulls=True).over(backward))
             .where(~deleted))
    keys = ["table_name", "record_id", "life", "field_name"]
    values = lives.select("log_id", "table_name", "record_id", "life", "deleted_at", "changed_at",
                          F.explode(json_object_entries(F.col("new_values"))).alias("field_name", "field_value"))
    field = Window.partitionBy(*keys).orderBy("changed_at", "log_id")
    held = F.lag(F.struct("field_value")).over(field)
    changes = values.withColumn("held", held).where(
        F.col("held").isNull() | ~F.col("held.field_value").eqNullSafe(F.col("field_value")))
    return changes.select(
        "log_id", "field_name", "table_name", "record_id", "field_value", F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(field), "deleted_at").alias("valid_to"))


def run_audit_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each field of each audited record held, and from when to when."""
    return audit_field_history(read_table(spark, data_dir, "audit_log"))


def run_audit_json_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_json_terms(read_table(spark, data_dir, "audit_log"))


def run_audit_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_term_search(read_table(spark, data_dir, "audit_log"))
