"""Round trips of money against DuckDB SQL and a plain search."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from conftest import assert_matches_sql
from ledgerframe.plans import money_trails as mt
from ledgerframe.session import Workspace

DAY = dt.timedelta(days=1)
COLUMNS = ("txn_id long, from_account_id long, to_account_id long, amount_kzt decimal(18,2), type string, status string, "
           "created_at timestamp")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_round_trips_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(mt.run_find_round_trips(spark, d), d, mt.FIND_ROUND_TRIPS_SQL)


def _trips(spark, rows):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(i, a, b, Decimal(i), "transfer", "completed", start + at) for i, (a, b, at) in enumerate(rows)], COLUMNS)
    got = [tuple(r)[:4] for r in mt.find_round_trips(table.union(table), Workspace(spark, "test")).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_one_account_in_a_third_of_all_transfers(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(1500):
        a, b = rng.randint(2, 60), rng.randint(2, 60)
        a, b = rng.choice([(1, b), (a, 1), (a, b), (a, b), (a, b), (a, b)])
        rows.append((a, b, rng.randint(0, 2000) * dt.timedelta(minutes=30)))
    leaving = {}
    for i, (a, b, at) in enumerate(rows):
        if a != b:
            leaving.setdefault(a, []).append((i, b, at))
    want = {(i, j, k, a) for a in leaving for i, b, x in leaving[a] for j, c, y in leaving.get(b, []) if c != a and x < y
            for k, end, z in leaving.get(c, []) if end == a and y < z <= x + 7 * DAY}
    assert want and _trips(spark, rows) == want


def test_edges_of_the_time_limit(spark):
    second = dt.timedelta(microseconds=1)
    rows = [(1, 2, 6 * DAY), (2, 3, 8 * DAY), (3, 1, 13 * DAY), (3, 1, 13 * DAY + second),  # exactly seven days, and just over
            (4, 5, DAY), (5, 6, DAY), (6, 4, 2 * DAY),  # two at the same instant
            (7, 8, DAY), (8, 7, 2 * DAY), (7, 7, 3 * DAY)]  # only two accounts
    assert _trips(spark, rows) == {(0, 1, 2, 1)}
