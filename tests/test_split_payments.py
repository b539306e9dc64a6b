"""Split payments against DuckDB SQL and hand-made windows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_matches_sql, shuffles
from ledgerframe.plans import money_trails as mt
from ledgerframe.session import Workspace

WEEK = dt.timedelta(days=7)
TICK = dt.timedelta(microseconds=1)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_split_payments_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(mt.run_find_split_payments(spark, d), d, mt.FIND_SPLIT_PAYMENTS_SQL)


def test_windows_end_after_seven_days(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 5, 9, "3000000.00", WEEK * 0), (2, 5, 9, "2000000.00", TICK), (3, None, 9, "0.01", WEEK - TICK),
            (4, 6, 9, "2999999.99", WEEK), (5, 6, 9, "0.01", WEEK), (6, 6, 9, "5000000.01", WEEK), (7, 5, None, "4000000.00", TICK)]
    ledger = spark.createDataFrame(
        [(i, a, b, Decimal(kzt), "completed", start + at) for i, a, b, kzt, at in rows],
        "txn_id long, from_account_id long, to_account_id long, amount_kzt decimal(18,2), status string, created_at timestamp")
    got = {tuple(r)[:1] + tuple(r)[3:] for r in mt.find_split_payments(ledger.union(ledger), Workspace(spark, "test")).collect()}
    # The last two pieces stand at the same instant, when the first has just left: 2,000,000 + 0.01 + 3,000,000.
    assert got == {(3, 3, 1, Decimal("5000000.01")), (4, 4, 2, Decimal("5000000.01")), (5, 4, 2, Decimal("5000000.01"))}


def test_payments_are_moved_to_their_account_only_once(spark, sf_small):
    # The other shuffle finds repeated transactions.
    assert shuffles(mt.run_find_split_payments(spark, sf_small)) == 2
