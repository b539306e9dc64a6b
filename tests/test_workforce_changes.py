"""Workforce table changes against independent DuckDB SQL, plus edge cases."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from ledgerframe.plans import workforce_changes as wc
from ledgerframe.sources.tables import read_table

NAMES = [
    "insert_employees_with_ids", "raise_salaries_returning", "reclassify_by_salary_band",
    "reset_department_default", "budget_from_mean_salary", "raise_by_department_budget",
    "extend_busy_projects", "delete_low_paid_unassigned", "delete_unreferenced_departments",
    "archive_inactive_employees", "evolve_employee_schema", "narrow_salary_type",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_changes_match_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job = getattr(wc, f"run_{name}")
    assert_matches_sql(job(spark, data_dir), data_dir, getattr(wc, f"{name.upper()}_SQL"))


def test_delete_and_archive_partition_the_input(spark, odd_dir):
    emp = read_table(spark, odd_dir, "employees")
    for m in (wc.delete_low_paid_unassigned(emp), wc.archive_inactive_employees(emp)):
        kept = {r.employee_id for r in m.table.collect()}
        gone = {r.employee_id for r in m.affected.collect()}
        assert not kept & gone
        assert len(kept) + len(gone) == emp.count()


def test_delete_keeps_rows_with_unknown_predicate(spark):
    emp = spark.createDataFrame(
        [(1, None, "2024-01-01", None), (2, 100.0, "2024-01-01", None), (3, 100.0, None, None)],
        "employee_id long, salary double, hire_date string, department string").withColumn(
        "hire_date", F.to_date("hire_date"))
    m = wc.delete_low_paid_unassigned(emp)
    assert [r.employee_id for r in m.affected.collect()] == [2]


def test_unreferenced_null_name_only_when_no_labels(spark):
    depts = spark.createDataFrame([(1, None), (2, "IT")], "dept_id long, dept_name string")
    none = spark.createDataFrame([(1, None)], "employee_id long, department string")
    some = spark.createDataFrame([(1, "HR")], "employee_id long, department string")
    assert sorted(r.dept_id for r in wc.delete_unreferenced_departments(depts, none).affected.collect()) == [1, 2]
    assert sorted(r.dept_id for r in wc.delete_unreferenced_departments(depts, some).affected.collect()) == [2]


def test_narrow_fails_on_overflow(spark):
    emp = spark.createDataFrame([(1, 3_000_000_000.0)], "employee_id long, salary double")
    with pytest.raises(ArithmeticError):
        wc.narrow_to_int(emp, "salary")


def test_inserted_ids_are_fresh(spark, sf_mid):
    emp = read_table(spark, sf_mid, "employees")
    m = wc.insert_employees_with_ids(emp, read_table(spark, sf_mid, "departments"))
    ids = [r.employee_id for r in m.table.collect()]
    assert len(ids) == len(set(ids))
