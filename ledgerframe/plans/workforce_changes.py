"""Changes to the workforce tables: inserts, updates, deletes, archiving and
schema evolution.

Every change is a transform returning the new table and the rows it
inserted, changed, deleted or moved (see ``operators.mutations``).  The
``run_*`` jobs write the new table -- and the returned rows -- to a fresh
folder and answer with the returned rows read back from it.

SQL semantics are kept: an update's expressions see the old row, a delete
removes a row only where its predicate is TRUE (a NULL part keeps the row),
text is compared exactly, and omitted insert columns take their default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalars import dec, round_half_up
from ledgerframe.operators.mutations import Mutation, delete, insert, update
from ledgerframe.operators.relational import assign_ids
from ledgerframe.sources.sinks import write_outputs
from ledgerframe.sources.tables import read_table

SALARY = T.DecimalType(10, 2)

# Column defaults of the employees table; other columns have none (NULL).
EMPLOYEE_DEFAULTS = {"salary": "40000.00", "status": "Active"}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _written(spark: SparkSession, job: str, frames: dict[str, DataFrame], answer: str) -> DataFrame:
    paths = write_outputs(spark, job, frames)
    return spark.read.parquet(paths[answer])


# --------------------------------------------------------------------------
# Inserts
# --------------------------------------------------------------------------

def vacancy_rows(departments: DataFrame) -> DataFrame:
    """One placeholder employee per department; salary, status and
    hire_date are left out so they take their defaults, email is an
    explicit NULL."""
    return departments.select(
        F.lit("Vacancy").alias("first_name"), F.col("dept_name").alias("last_name"),
        F.col("dept_name").alias("department"), "dept_id",
        F.lit(None).cast("string").alias("email"))


def insert_with_ids(employees: DataFrame, rows: DataFrame, order: str) -> Mutation:
    """Insert ``rows`` with ``employee_id`` = largest existing id + position
    of the row in ``order`` (1-based), so ids are fresh and never reused.

    The largest id is a one-row aggregate joined by broadcast; positions
    come from ``assign_ids``, which never collects the batch in one task.
    """
    last = employees.agg(F.coalesce(F.max("employee_id"), F.lit(0)).cast("long").alias("_last"))
    numbered = assign_ids(rows.crossJoin(F.broadcast(last)), order, F.col("_last"), "employee_id")
    return insert(employees, numbered.drop("_last"), EMPLOYEE_DEFAULTS)


def insert_employees_with_ids(employees: DataFrame, departments: DataFrame) -> Mutation:
    return insert_with_ids(employees, vacancy_rows(departments), "dept_id")


INSERT_EMPLOYEES_WITH_IDS_SQL = """
SELECT (SELECT coalesce(max(employee_id), 0) FROM employees)
         + row_number() OVER (ORDER BY dept_id) AS employee_id,
       'Vacancy' AS first_name, dept_name AS last_name, dept_name AS department, dept_id,
       CAST(40000.00 AS DECIMAL(10,2)) AS salary, CAST(NULL AS DATE) AS hire_date,
       CAST(NULL AS BIGINT) AS manager_id, CAST(NULL AS VARCHAR) AS email, 'Active' AS status
FROM departments
"""


# --------------------------------------------------------------------------
# Updates
# --------------------------------------------------------------------------

def raise_salaries_returning(employees: DataFrame, department: str = "IT",
                             amount: str = "5000.00") -> tuple[DataFrame, DataFrame]:
    """Add ``amount`` to the salary of employees of exactly ``department``.

    Returns the new table (salary keeps its declared type) and, per changed
    employee, the old and the new salary at full precision.
    """
    hit = F.col("department") == department
    new = F.col("salary") + dec(amount, 10, 2)
    returned = employees.where(hit).select(
        "employee_id", F.col("salary").alias("old_salary"),
        new.cast(T.DecimalType(11, 2)).alias("new_salary"))
    return update(employees, {"salary": new}, hit).table, returned


RAISE_SALARIES_RETURNING_SQL = """
SELECT employee_id, salary AS old_salary, salary + 5000.00 AS new_salary
FROM employees WHERE department = 'IT'
"""


def salary_band(salary: F.Column) -> F.Column:
    return (F.when(salary > 80000, "Management")
            .when(salary.between(50000, 80000), "Senior")
            .otherwise("Junior"))


def reclassify_by_salary_band(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set every department label from the salary band; NULL salary is Junior."""
    band = salary_band(F.col("salary"))
    report = employees.select("employee_id", "salary", F.col("department").alias("department_before"),
                              band.alias("department_after"))
    return update(employees, {"department": band}).table, report


RECLASSIFY_BY_SALARY_BAND_SQL = """
SELECT employee_id, salary, department AS department_before,
       CASE WHEN salary > 80000 THEN 'Management'
            WHEN salary BETWEEN 50000 AND 80000 THEN 'Senior'
            ELSE 'Junior' END AS department_after
FROM employees
"""


def reset_department_default(employees: DataFrame, status: str = "Inactive") -> DataFrame:
    """Department back to its default (NULL) where status is exactly ``status``."""
    return update(employees, {"department": F.lit(None).cast("string")},
                  F.col("status") == status).table


RESET_DEPARTMENT_DEFAULT_SQL = """
SELECT employee_id, status, CASE WHEN status = 'Inactive' THEN NULL ELSE department END AS department
FROM employees
"""


def budget_from_mean_salary(departments: DataFrame, employees: DataFrame,
                            factor: str = "1.20") -> tuple[DataFrame, DataFrame]:
    """Budget = ``factor`` x mean salary of employees carrying the name.

    The mean is exact (sum over count) before the single rounding to cents.
    Salaries are reduced to one row per name before the join, so the join
    input is as small as the set of names.
    """
    per_name = employees.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.sum("salary").alias("_s"), F.count("salary").alias("_n"))
    new_budget = F.when(F.col("_n") > 0, round_half_up(
        F.col("_s") * dec(factor, 3, 2) / F.col("_n"), 2, 12))
    j = departments.join(per_name, departments.dept_name == per_name.department, "left")
    report = j.select("dept_id", "dept_name", F.col("budget").alias("old_budget"),
                      new_budget.alias("new_budget"))
    table = j.withColumn("budget", new_budget.cast(T.DecimalType(12, 2))).select(*departments.columns)
    return table, report


BUDGET_FROM_MEAN_SALARY_SQL = """
SELECT d.dept_id, d.dept_name, d.budget AS old_budget,
       (SELECT round(sum(e.salary) * 1.20 / count(e.salary), 2)
        FROM employees e WHERE e.department = d.dept_name) AS new_budget
FROM departments d
"""


def raise_by_department_budget(employees: DataFrame, departments: DataFrame,
                               threshold: str = "100000.00") -> tuple[DataFrame, DataFrame]:
    """Salary x 1.10 where the department (by id) has budget above
    ``threshold``, else x 1.05; rounded half away from zero to cents."""
    d = departments.select(F.col("dept_id").alias("_did"), F.col("budget").alias("_budget"))
    factor = F.when(F.col("_budget") > dec(threshold, 12, 2), dec("1.10", 3, 2)).otherwise(dec("1.05", 3, 2))
    new = round_half_up(F.col("salary") * factor, 2, 12)
    j = employees.join(d, employees.dept_id == d._did, "left")
    report = j.select("employee_id", F.col("salary").alias("old_salary"), new.alias("new_salary"))
    table = j.withColumn("salary", new.cast(SALARY)).select(*employees.columns)
    return table, report


RAISE_BY_DEPARTMENT_BUDGET_SQL = """
SELECT e.employee_id, e.salary AS old_salary,
       round(e.salary * CASE WHEN d.budget > 100000.00 THEN 1.10 ELSE 1.05 END, 2) AS new_salary
FROM employees e LEFT JOIN departments d ON d.dept_id = e.dept_id
"""


def extend_busy_projects(projects: DataFrame, employees: DataFrame, days: int = 30,
                         min_budget: str = "50000.00", min_staff: int = 3) -> tuple[DataFrame, DataFrame]:
    """End date + ``days`` for projects with budget above ``min_budget``
    whose department (by id) has more than ``min_staff`` employees."""
    staff = employees.where(F.col("dept_id").isNotNull()).groupBy(
        F.col("dept_id").alias("_did")).agg(F.count(F.lit(1)).alias("_staff"))
    j = projects.join(staff, projects.dept_id == staff._did, "left")
    matched = F.coalesce((F.col("budget") > dec(min_budget, 12, 2)) & (F.col("_staff") > min_staff),
                         F.lit(False))
    after = F.when(matched, F.date_add("end_date", days)).otherwise(F.col("end_date"))
    report = j.select("project_id", F.col("end_date").alias("end_date_before"),
                      after.alias("end_date_after"), matched.alias("matched"))
    table = j.withColumn("end_date", after).select(*projects.columns)
    return table, report


EXTEND_BUSY_PROJECTS_SQL = """
SELECT p.project_id, p.end_date AS end_date_before,
       CASE WHEN m THEN p.end_date + INTERVAL 30 DAY ELSE p.end_date END::DATE AS end_date_after, m AS matched
FROM (SELECT p.*, coalesce(p.budget > 50000.00
        AND (SELECT count(*) FROM employees e WHERE e.dept_id = p.dept_id) > 3, false) AS m
      FROM projects p) p
"""


# --------------------------------------------------------------------------
# Deletes and moves
# --------------------------------------------------------------------------

def delete_low_paid_unassigned(employees: DataFrame, below: str = "40000.00",
                               hired_after: str = "2023-01-01") -> Mutation:
    cond = ((F.col("salary") < dec(below, 10, 2))
            & (F.col("hire_date") > F.lit(hired_after).cast("date"))
            & F.col("department").isNull())
    return delete(employees, cond)


DELETE_LOW_PAID_UNASSIGNED_SQL = """
SELECT * FROM employees
WHERE salary < 40000.00 AND hire_date > DATE '2023-01-01' AND department IS NULL
"""


def delete_unreferenced_departments(departments: DataFrame, employees: DataFrame) -> Mutation:
    """Delete departments whose name is ``NOT IN`` the employees' labels.

    Written as an equi anti join on the distinct non-NULL labels plus a
    one-row count, instead of a null-aware anti join that Spark can only
    run as a broadcast or a nested loop: a NULL name is deleted only when
    no label exists at all.
    """
    names = employees.where(F.col("department").isNotNull()).select(
        F.col("department").alias("_name")).distinct()
    n = names.agg(F.count(F.lit(1)).alias("_names"))
    unmatched = departments.join(names, departments.dept_name == names._name, "left_anti")
    gone = unmatched.crossJoin(F.broadcast(n)).where(
        F.col("dept_name").isNotNull() | (F.col("_names") == 0)).select("dept_id")
    marked = departments.join(gone.withColumn("_gone", F.lit(True)), "dept_id", "left")
    hit = F.coalesce(F.col("_gone"), F.lit(False))
    return Mutation(marked.where(~hit).select(*departments.columns),
                    marked.where(hit).select(*departments.columns))


DELETE_UNREFERENCED_DEPARTMENTS_SQL = """
SELECT dept_id, dept_name FROM departments
WHERE dept_name NOT IN (SELECT department FROM employees WHERE department IS NOT NULL)
"""


def archive_inactive_employees(employees: DataFrame, status: str = "Inactive") -> Mutation:
    """Rows with status exactly ``status`` move to the archive (``affected``)."""
    return delete(employees, F.col("status") == status)


ARCHIVE_INACTIVE_EMPLOYEES_SQL = "SELECT * FROM employees WHERE status = 'Inactive'"


# --------------------------------------------------------------------------
# Schema evolution
# --------------------------------------------------------------------------

def add_column(df: DataFrame, name: str, dtype: T.DataType, default: object = None) -> DataFrame:
    """Existing rows get ``default`` (or NULL); a default set later would
    apply to later inserts only."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def evolve_employee_schema(employees: DataFrame) -> DataFrame:
    return add_column(employees, "bonus_pct", T.DecimalType(5, 2), "0.00").drop("email")


EVOLVE_EMPLOYEE_SCHEMA_SQL = """
SELECT employee_id, first_name, last_name, department, dept_id, salary, hire_date, manager_id, status,
       CAST(0.00 AS DECIMAL(5,2)) AS bonus_pct
FROM employees
"""


def narrow_to_int(df: DataFrame, column: str) -> DataFrame:
    """Round ``column`` half away from zero and cast it to a 32-bit int.

    The range is checked first with one aggregate over the column, so an
    overflow fails the job before anything is written; the ANSI cast would
    also raise, but only once a write had started.
    """
    rounded = F.round(F.col(column), 0)
    lo, hi = df.agg(F.min(rounded), F.max(rounded)).first()
    if (lo is not None and lo < -(2 ** 31)) or (hi is not None and hi > 2 ** 31 - 1):
        raise ArithmeticError(f"{column} does not fit a 32-bit integer after rounding: [{lo}, {hi}]")
    return df.withColumn(column, rounded.cast("int"))


NARROW_SALARY_TYPE_SQL = "SELECT employee_id, CAST(round(salary, 0) AS INTEGER) AS salary FROM employees"


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def run_insert_employees_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one placeholder employee per department with fresh ids."""
    m = insert_employees_with_ids(_t(spark, data_dir, "employees"), _t(spark, data_dir, "departments"))
    return _written(spark, "insert_employees_with_ids", {"inserted": m.affected, "employees": m.table},
                    "inserted")


def run_raise_salaries_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise IT salaries by 5000 and return old and new salary."""
    table, returned = raise_salaries_returning(_t(spark, data_dir, "employees"))
    return _written(spark, "raise_salaries_returning", {"returned": returned, "employees": table},
                    "returned")


def run_reclassify_by_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reclassify_by_salary_band(_t(spark, data_dir, "employees"))[1]


def run_reset_department_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return reset_department_default(_t(spark, data_dir, "employees")).select(
        "employee_id", "status", "department")


def run_budget_from_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_from_mean_salary(_t(spark, data_dir, "departments"), _t(spark, data_dir, "employees"))[1]


def run_raise_by_department_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return raise_by_department_budget(_t(spark, data_dir, "employees"), _t(spark, data_dir, "departments"))[1]


def run_extend_busy_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return extend_busy_projects(_t(spark, data_dir, "projects"), _t(spark, data_dir, "employees"))[1]


def run_delete_low_paid_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete recent low-paid employees without a department; return them."""
    m = delete_low_paid_unassigned(_t(spark, data_dir, "employees"))
    return _written(spark, "delete_low_paid_unassigned", {"deleted": m.affected, "employees": m.table},
                    "deleted")


def run_delete_unreferenced_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete departments no employee names; return (dept_id, dept_name)."""
    m = delete_unreferenced_departments(_t(spark, data_dir, "departments"), _t(spark, data_dir, "employees"))
    return _written(spark, "delete_unreferenced_departments",
                    {"deleted": m.affected, "departments": m.table}, "deleted").select("dept_id", "dept_name")


def run_archive_inactive_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Inactive employees to an archive table; return the moved rows."""
    m = archive_inactive_employees(_t(spark, data_dir, "employees"))
    return _written(spark, "archive_inactive_employees",
                    {"employees_archive": m.affected, "employees": m.table}, "employees_archive")


def run_evolve_employee_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employees with bonus_pct added and email dropped."""
    return _written(spark, "evolve_employee_schema",
                    {"employees": evolve_employee_schema(_t(spark, data_dir, "employees"))}, "employees")


def run_narrow_salary_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employees with salary as a whole number; fails on overflow."""
    narrowed = narrow_to_int(_t(spark, data_dir, "employees"), "salary")
    return _written(spark, "narrow_salary_type", {"employees": narrowed}, "employees").select(
        "employee_id", "salary")
