"""Totals over everyone who works below a manager, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerframe.operators.components import connected_components
from ledgerframe.session import Workspace
from ledgerframe.sources.tables import read_table

_PAY = "decimal(28,2)"


def _circles(links: DataFrame, space: Workspace) -> DataFrame:
    """Employees who manage one another in a circle: ``node`` and ``component``, the smallest of the circle.

    After enough steps up, everyone who is still on a way stands in a circle,
    and every member of a circle is stood on.  Each round doubles the steps;
    once as many places are taken as before, only circles are left.
    """
    ahead, places = links.select("employee_id", F.col("manager_id").alias("at")), -1
    while (taken := ahead.select("at").distinct().count()) != places:
        places = taken
        further = space.store(ahead.join(ahead.select(F.col("employee_id").alias("at"), F.col("at").alias("next")), "at")
                              .select("employee_id", F.col("next").alias("at")))
        space.drop(ahead)
        ahead = further
    round_about = links.join(ahead.select(F.col("at").alias("employee_id")).distinct(), "employee_id", "left_semi")
    return connected_components(round_about, "employee_id", "manager_id", space)


def _totals(nodes: DataFrame, space: Workspace) -> DataFrame:
    """Sums of ``staff`` and ``pay`` over each node of a forest and all below it.

    After each round a node knows the sums down to twice the depth, taken from
    the nodes at the edge of what it knew, so a chain needs a logarithmic
    number of rounds and no pair of manager and employee is listed.
    """
    state = space.store(nodes)
    while not (climbing := state.where("above IS NOT NULL")).isEmpty():
        below = climbing.groupBy(F.col("above").alias("node")).agg(F.sum("staff").alias("more"), F.sum("pay").alias("more_pay"))
        above = climbing.join(state.select(F.col("node").alias("above"), F.col("above").alias("next")), "above").select("node", "next")
        following = space.store(
            state.join(below, "node", "left").join(above, "node", "left")
            .select("node", F.col("next").alias("above"), (F.col("staff") + F.coalesce("more", F.lit(0))).alias("staff"),
                    (F.col("pay") + F.coalesce("more_pay", F.lit(0))).cast(_PAY).alias("pay")))
        space.drop(state)
        state = following
    return state


def manager_team_cost(employees: DataFrame, space: Workspace) -> DataFrame:
    """Head count and salaries of everyone below each manager.

    A manager is named by another employee.  Managers don't count in their own
    teams, also where employees manage one another in a circle; each of them
    then has the others of the circle and everyone below it.  A manager_id that
    names no employee is ignored, and a NULL salary counts as 0.
    """
    staff = space.store(employees.select("employee_id", "manager_id", F.coalesce("salary", F.lit(0)).cast(_PAY).alias("pay")))
    links = space.store(staff.where("manager_id != employee_id").join(
        staff.select(F.col("employee_id").alias("manager_id")), "manager_id", "left_semi").select("employee_id", "manager_id"))
    circles = space.store(_circles(links, space))
    # A circle is one node, without anything above it.
    placed = space.store(staff.join(circles, staff.employee_id == circles.node, "left").select(
        "employee_id", "pay", F.coalesce("component", "employee_id").alias("node"), F.col("component").isNotNull().alias("circling")))
    up = links.join(placed.where("NOT circling").select("employee_id"), "employee_id", "left_semi").join(
        placed.select(F.col("employee_id").alias("manager_id"), F.col("node").alias("above")), "manager_id").select("employee_id", "above")
    nodes = placed.join(up, "employee_id", "left").groupBy("node").agg(
        F.max("above").alias("above"), F.count("*").alias("staff"), F.sum("pay").cast(_PAY).alias("pay"))
    totals = _totals(nodes, space).select("node", "staff", F.col("pay").alias("team_pay"))
    reports = links.groupBy(F.col("manager_id").alias("employee_id")).agg(F.count("*").alias("direct_reports"))
    return placed.join(reports, "employee_id").join(totals, "node").select(
        "employee_id", "direct_reports", (F.col("staff") - 1).alias("team_size"),
        (F.col("team_pay") - F.col("pay")).cast(_PAY).alias("team_salary"))


MANAGER_TEAM_COST_SQL = """
WITH RECURSIVE links AS (
  SELECT e.employee_id, e.manager_id FROM employees e JOIN employees m ON m.employee_id = e.manager_id
  WHERE e.employee_id <> e.manager_id),
below(top, employee_id) AS (
  SELECT manager_id, employee_id FROM links
  UNION SELECT b.top, l.employee_id FROM below b JOIN links l ON l.manager_id = b.employee_id)
SELECT b.top AS employee_id, (SELECT count(*) FROM links l WHERE l.manager_id = b.top) AS direct_reports,
       count(*) AS team_size, coalesce(sum(e.salary), 0) AS team_salary
FROM below b JOIN employees e ON e.employee_id = b.employee_id
WHERE b.top <> b.employee_id GROUP BY b.top
"""


def run_manager_team_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and total salary of everyone below each manager."""
    return manager_team_cost(read_table(spark, data_dir, "employees"), Workspace(spark, "manager_team_cost"))
