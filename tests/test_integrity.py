"""Rule checks and referential deletes against independent DuckDB SQL."""

import pytest

from conftest import assert_matches_sql
from ledgerframe.plans import integrity as ig
from ledgerframe.sources.tables import read_table

NAMES = [
    "not_null_violations", "check_rule_violations", "type_fit_violations", "unique_violations",
    "primary_key_violations", "foreign_key_orphans", "delete_restrict_blockers",
    "delete_cascade_holders", "enforce_and_quarantine", "profile_keys",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_integrity_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job = getattr(ig, f"run_{name}")
    assert_matches_sql(job(spark, data_dir), data_dir, getattr(ig, f"{name.upper()}_SQL"))


def test_cascade_leaves_no_orphans(spark, odd_dir):
    t = {n: read_table(spark, odd_dir, n) for n in ("holders", "accounts", "ledger")}
    _, rest = ig.delete_cascade_holders(t["holders"], t["accounts"], t["ledger"])
    gone_accounts = t["accounts"].join(rest["accounts"], "account_id", "left_anti").select("account_id")
    hits = rest["ledger"].join(gone_accounts, (rest["ledger"].from_account_id == gone_accounts.account_id)
                               | (rest["ledger"].to_account_id == gone_accounts.account_id))
    assert hits.count() == 0


def test_enforce_raise_mode(spark, odd_dir):
    with pytest.raises(ValueError):
        ig.write_enforced(spark, read_table(spark, odd_dir, "accounts"), read_table(spark, odd_dir, "holders"),
                          raise_on_quarantine=True)


def test_profile_minimality(spark):
    df = spark.createDataFrame(
        [(1, "a", "x", None, "n1"), (2, "a", "y", "p", "n1"), (3, "b", "z", "q", "n2")],
        "holder_id long, iin string, email string, phone string, full_name string")
    got = {r.column_set: (r.is_superkey, r.is_minimal) for r in ig.profile_keys(df).collect()}
    assert got["holder_id"] == (True, True)
    assert got["email"] == (True, True)
    assert got["holder_id+iin"] == (True, False)
    assert got["iin"] == (False, False)
    assert got["phone"] == (False, False)
