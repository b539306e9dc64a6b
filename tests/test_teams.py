"""Totals over whole teams against DuckDB SQL and known chains and circles."""

from __future__ import annotations

import random

import pytest

from conftest import assert_matches_sql
from ledgerframe.plans import teams
from ledgerframe.session import Workspace


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_team_cost_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(teams.run_manager_team_cost(spark, d), d, teams.MANAGER_TEAM_COST_SQL)


def _teams(spark, boss):
    staff = spark.createDataFrame([(i, m, i) for i, m in boss.items()], "employee_id long, manager_id long, salary int")
    rows = teams.manager_team_cost(staff, Workspace(spark, "test")).collect()
    return {r.employee_id: (r.direct_reports, r.team_size, int(r.team_salary)) for r in rows}


def test_long_chain(spark):
    boss = {i: i - 1 for i in range(1, 10_001)}  # 0 names no employee
    assert _teams(spark, boss) == {i: (1, 10_000 - i, sum(range(i + 1, 10_001))) for i in range(1, 10_000)}


def test_circles_with_people_below(spark):
    rng = random.Random(3)
    boss = {1: 2, 2: 3, 3: 1, 4: 4, 5: 6, 6: 5, 7: None, 8: 4}  # circles of three, one and two
    for i in range(9, 150):
        boss[i] = rng.choice(list(boss))
    want = {}
    for i in boss:
        above, at = set(), boss[i]
        while at is not None and at not in above:
            above.add(at)
            at = boss[at]
        for m in above - {i}:
            direct, size, pay = want.get(m, (0, 0, 0))
            want[m] = direct + (boss[i] == m), size + 1, pay + i
    assert _teams(spark, boss) == want


def test_no_managers(spark):
    assert _teams(spark, {1: None, 2: 2, 3: 99}) == {} == _teams(spark, {})
