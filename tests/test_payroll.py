"""Salary batches: parsing and prechecks against DuckDB SQL, settlement
against a plain serial loop over the same stateless inputs."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from ledgerframe.plans import payroll as pr
from ledgerframe.sources.tables import read_table


@pytest.mark.parametrize("name", ["payroll_items_flat", "precheck_payroll"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_payroll_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_matches_sql(getattr(pr, f"run_{name}")(spark, d), d, getattr(pr, f"{name.upper()}_SQL"))


def _tables(spark, d):
    return {n: read_table(spark, d, n) for n in ("payroll_requests", "holders", "accounts", "ledger", "fx_rates")}


def _serial(spark, t):
    b, items = pr.batch_items(t["payroll_requests"], t["accounts"], t["fx_rates"])
    pre = {r.seq: r for r in pr.batch_prechecks(b, items).collect()}
    judged = pr.judge_items(items, t["holders"], t["accounts"], t["fx_rates"]).collect()
    paid = {}
    for r in judged:
        if r.error_code is None:
            paid.setdefault(r.seq, []).append(r)
    bal = {a.account_id: a.balance for a in t["accounts"].collect()}
    out = {}
    for seq in sorted(pre):
        p = pre[seq]
        if p.pre_code is not None:
            out[seq] = (False, p.pre_code)
        elif bal[p.company_account_id] < p.batch_total:
            out[seq] = (False, "P1003")
        else:
            out[seq] = (True, None)
            for it in paid.get(seq, []):
                bal[p.company_account_id] -= it.amount_company
                bal[it.to_account_id] = bal.get(it.to_account_id, 0) + it.amount
    return out, bal


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
@pytest.mark.parametrize("block", [pr.SEQ_BLOCK, 3])
def test_settlement_equals_serial_loop(spark, request, which, block):
    d = request.getfixturevalue(which)
    t = _tables(spark, d)
    want, want_bal = _serial(spark, t)
    outcome, judged = pr.settle_payroll(t["payroll_requests"], t["holders"], t["accounts"], t["fx_rates"],
                                        seq_block=block)
    got = {r.seq: (r.accepted, r.error_code) for r in outcome.collect()}
    assert got == want
    results = pr.batch_results(outcome, judged)
    bal = {r.account_id: r.balance for r in pr.settled_balances(t["accounts"], results, judged).collect()}
    assert bal == want_bal
    assert min(bal.values()) >= min(min(want_bal.values()), 0)


def test_results_and_audit_shapes(spark, odd_dir):
    t = _tables(spark, odd_dir)
    outcome, judged = pr.settle_payroll(t["payroll_requests"], t["holders"], t["accounts"], t["fx_rates"])
    res = pr.batch_results(outcome, judged).collect()
    for r in res:
        if r.status == "rejected":
            assert r.failed_details is None and r.successful_count == 0 and r.failed_count == 0
        else:
            details = json.loads(r.failed_details)
            assert len(details) == r.failed_count
            assert all(set(x) == {"iin", "error_sqlstate", "error_message", "item"} for x in details)
    audit = pr.item_failure_audit(pr.batch_results(outcome, judged), judged).collect()
    assert sum(r.failed_count for r in res if r.status == "processed") == len(audit)
    for a in audit:
        assert set(json.loads(a.new_values)) == {"batch_company", "error_sqlstate", "error_message", "item"}


def test_full_run_posts_each_item_once(spark, sf_mid, tmp_path):
    paths = pr.run_payroll(spark, sf_mid, str(tmp_path / "run"))
    again = pr.run_payroll(spark, sf_mid, str(tmp_path / "run"))
    assert paths == again
    posted = spark.read.parquet(paths["ledger_posted"])
    ids = [r.txn_id for r in posted.select("txn_id").collect()]
    assert len(ids) == len(set(ids))
    res = spark.read.parquet(paths["batch_results"])
    assert posted.count() == res.agg(F.sum("successful_count")).first()[0]
    assert all(r.description.startswith("SALARY BATCH: ") for r in posted.select("description").collect())
