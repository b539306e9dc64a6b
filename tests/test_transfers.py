"""Transfer validation and settlement.

Settlement is checked against a plain serial loop that applies the requests
one at a time in seq order, starting from the same stateless inputs.
"""

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from ledgerframe.plans import fx
from ledgerframe.plans import transfers as tr
from ledgerframe.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_validate_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(tr.run_validate_transfers(spark, d), d, tr.VALIDATE_TRANSFERS_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["inverse_rates", "resolve_request_rates", "convert_request_amounts"])
def test_fx_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_matches_sql(getattr(fx, f"run_{name}")(spark, d), d, getattr(fx, f"{name.upper()}_SQL"))


def _serial(spark, d):
    t = {n: read_table(spark, d, n) for n in ("transfer_requests", "accounts", "holders", "ledger", "fx_rates")}
    r = tr.stateless_checks(t["transfer_requests"], t["accounts"], t["holders"], t["fx_rates"])
    r = tr.ledger_spend_before(r.withColumn("day", F.to_date("requested_at")), t["ledger"], t["accounts"])
    rows = sorted(r.collect(), key=lambda x: x.seq)
    bal = {a.account_id: a.balance for a in t["accounts"].collect()}
    spent = {}
    out = {}
    for x in rows:
        if x.error_code is not None:
            out[x.seq] = (False, x.error_code)
            continue
        key = (x.from_holder_id, x.day)
        s = x.ledger_spend + spent.get(key, 0)
        if s + x.amount_kzt > x.daily_limit_kzt:
            out[x.seq] = (False, "P0005")
        elif bal[x.from_account_id] < x.amount_from:
            out[x.seq] = (False, "P0006")
        elif x.amount == 0 or x.amount_kzt == 0:
            out[x.seq] = (False, "23514")
        else:
            out[x.seq] = (True, None)
            bal[x.from_account_id] -= x.amount_from
            bal[x.to_account_id] = bal.get(x.to_account_id, 0) + x.amount_to
            spent[key] = spent.get(key, 0) + x.amount_kzt
    return out, bal


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
@pytest.mark.parametrize("block", [tr.SEQ_BLOCK, 700])
def test_settlement_equals_serial_loop(spark, request, which, block):
    d = request.getfixturevalue(which)
    want, want_bal = _serial(spark, d)
    t = {n: read_table(spark, d, n) for n in ("transfer_requests", "accounts", "holders", "ledger", "fx_rates")}
    got = {r.seq: (r.accepted, r.error_code) for r in tr.settle_transfers(
        t["transfer_requests"], t["accounts"], t["holders"], t["ledger"], t["fx_rates"], seq_block=block).collect()}
    assert got == want
    outcomes = tr.process_transfers(t["transfer_requests"], t["accounts"], t["holders"], t["ledger"],
                                    t["fx_rates"], seq_block=block)
    new_bal = {a.account_id: a.balance for a in tr.settled_balances(t["accounts"], outcomes).collect()}
    assert new_bal == want_bal
    ids = [r.txn_id for r in outcomes.where("status = 'completed'").collect()]
    assert len(ids) == len(set(ids))
    last = t["ledger"].agg(F.max("txn_id")).first()[0]
    assert sorted(ids) == list(range(last + 1, last + 1 + len(ids)))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_limits_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(tr.run_check_transfer_limits(spark, d), d, tr.CHECK_TRANSFER_LIMITS_SQL)


def test_settlement_run_resumes_without_reposting(spark, sf_small, tmp_path):
    out = str(tmp_path / "run")
    tr.run_transfer_settlement(spark, sf_small, out)
    tr.run_transfer_settlement(spark, sf_small, out)
    outcomes = spark.read.parquet(f"{out}/outcomes")
    posted = spark.read.parquet(f"{out}/ledger_posted")
    audit = spark.read.parquet(f"{out}/audit_rows")
    ids = [r.txn_id for r in posted.select("txn_id").collect()]
    assert len(ids) == len(set(ids)) == outcomes.where("status = 'completed'").count()
    assert audit.count() == outcomes.count() == outcomes.select("seq").distinct().count()


def test_all_rates_of_a_request_come_from_one_join(spark, sf_small):
    requests = spark.range(3).selectExpr("'USD' AS currency", "'EUR' AS from_currency", "'RUB' AS to_currency", "timestamp_seconds(id) AS requested_at")
    rated = fx.with_request_rates(requests, fx.rate_segments(read_table(spark, sf_small, "fx_rates")))
    assert rated._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") == 1


def test_a_round_needs_only_the_requests(spark):
    """Requests bring their opening balance, so a round doesn't read the accounts again."""
    rows = spark.sql("""
        SELECT id AS seq, 1L AS from_account_id, 2L AS to_account_id, 7L AS from_holder_id, DATE '2025-01-01' AS day, 6.00BD AS amount,
               6.00BD AS amount_from, 6.00BD AS amount_to, 6.00BD AS amount_kzt, 100.00BD AS daily_limit_kzt, 0.00BD AS ledger_spend,
               0L AS blk, 10.00BD AS opening, true AS accepted FROM range(1, 3)""")
    assert {(r.seq, r.accepted, r.error_code) for r in tr._walk(rows, None).collect()} == {(1, True, None), (2, False, "P0006")}
