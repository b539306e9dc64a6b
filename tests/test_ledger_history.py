"""Merged ledger deliveries and account statements against DuckDB SQL."""

import pytest

from conftest import assert_matches_sql, shuffles
from ledgerframe.plans import ledger_history as lh
from ledgerframe.sources.tables import read_table


@pytest.mark.parametrize("name", ["merge_ledger_feed", "account_statements"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_matches_sql(getattr(lh, f"run_{name}")(spark, d), d, getattr(lh, f"{name.upper()}_SQL"))


def test_merging_the_same_feed_again_changes_nothing(spark, sf_small, tmp_path):
    lh.run_merge_ledger_feed(spark, sf_small, str(tmp_path))
    again = lh.merge_ledger_feed(read_table(spark, str(tmp_path), "ledger"), read_table(spark, sf_small, "ledger_feed"))
    assert {r.change for r in again.select("change").distinct().collect()} == {"unchanged"}


def test_movements_are_moved_to_their_account_only_once(spark, sf_small):
    # Two more shuffles sum up each account's months, and one, used twice, finds repeated transactions.
    assert shuffles(lh.run_account_statements(spark, sf_small)) == 5
