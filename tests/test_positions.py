"""Daily positions against DuckDB SQL and a plain loop over all days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_matches_sql
from ledgerframe.plans import positions


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_positions_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(positions.run_daily_currency_position(spark, d), d, positions.DAILY_CURRENCY_POSITION_SQL)


def test_gaps_keep_the_balance_and_rates_move_its_value(spark):
    day = lambda n, hour=12: dt.datetime(2025, 1, n, hour, tzinfo=dt.timezone.utc)
    accounts = spark.createDataFrame([(1, "USD", Decimal("100.05")), (2, "EUR", Decimal("-1.00"))],
                                     "account_id long, currency string, balance decimal(18,2)")
    ledger = spark.createDataFrame(
        [(1, None, 1, Decimal("10.00"), "USD", "completed", day(1)), (2, 1, None, Decimal("0.05"), "USD", "completed", day(5)),
         (3, None, 1, Decimal("7.00"), "EUR", "completed", day(2)), (4, None, 1, Decimal("9.00"), "USD", "failed", day(9))],
        "txn_id long, from_account_id long, to_account_id long, amount decimal(18,2), currency string, status string, created_at timestamp")
    rates = spark.createDataFrame(
        [(1, "USD", "KZT", Decimal("500.1"), day(1, 0), day(3, 0)), (2, "USD", "KZT", Decimal("499.9"), day(3, 0), day(4, 0))],
        "rate_id long, from_currency string, to_currency string, rate decimal(18,8), valid_from timestamp, valid_to timestamp")
    rows = positions.daily_currency_position(accounts, ledger, rates).orderBy("dt").collect()
    usd = [[None if v is None else str(v) for v in tuple(r)[2:]] for r in rows if r.currency == "USD"]
    assert usd == [["110.05", "500.10000000", "55036.01", None], ["110.05", "500.10000000", "55036.01", "0.00"],
                   ["110.05", "499.90000000", "55014.00", "-22.01"], ["110.05", None, None, None], ["110.00", None, None, None]]
    assert [str(r.closing_balance) for r in rows if r.currency == "EUR"] == ["-1.00"] * 5
    assert positions.daily_currency_position(accounts, ledger.where("false"), rates).count() == 0
