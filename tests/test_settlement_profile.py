"""Rounds of the settlement against a plain loop that decides everything anew in each round."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import payroll as pr, transfers as tr
from ledgerframe.plans.settlement_profile import run_settlement_round_profile
from ledgerframe.sources.tables import read_table


def _plain_rounds(rows, effects, decide, start):
    """``rows`` are (seq, sender) in order; ``effects`` of a seq are changes that it makes when accepted."""
    before, profile = start, []
    while True:
        now, seen = {}, defaultdict(lambda: defaultdict(int))
        total = defaultdict(int)
        own = defaultdict(lambda: defaultdict(int))  # what each sender's own rows did in the last round
        for seq, sender in rows:
            view = lambda key: total[key] - own[sender][key] + seen[sender][key]
            now[seq] = decide(seq, view)
            for key, value in effects[seq]:
                if before[seq]:
                    total[key] += value
                    own[sender][key] += value
                if now[seq]:
                    seen[sender][key] += value
        profile.append((sum(now.values()), sum(now[s] != before[s] for s in now)))
        if not profile[-1][1]:
            return profile
        before = now


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_rounds_equal_a_plain_loop(spark, request, which):
    d = request.getfixturevalue(which)
    t = {n: read_table(spark, d, n) for n in ("transfer_requests", "payroll_requests", "accounts", "holders", "ledger", "fx_rates")}
    opening = {a.account_id: a.balance for a in t["accounts"].collect()}

    r = tr.stateless_checks(t["transfer_requests"], t["accounts"], t["holders"], t["fx_rates"]).where("error_code IS NULL")
    sent = {x.seq: x for x in tr.ledger_spend_before(r.withColumn("day", F.to_date("requested_at")), t["ledger"], t["accounts"]).collect()}
    effects = {s: [(x.from_account_id, -x.amount_from), (x.to_account_id, x.amount_to), ((x.from_holder_id, x.day), x.amount_kzt)]
               for s, x in sent.items()}
    whole = {s: x.amount != 0 and x.amount_kzt != 0 for s, x in sent.items()}

    def transfer(seq, view):
        x = sent[seq]
        return (x.ledger_spend + view((x.from_holder_id, x.day)) + x.amount_kzt <= x.daily_limit_kzt
                and opening[x.from_account_id] + view(x.from_account_id) >= x.amount_from and whole[seq])

    want = {"transfers": _plain_rounds([(s, sent[s].from_holder_id) for s in sorted(sent)], effects, transfer, whole)}

    b, items = pr.batch_items(t["payroll_requests"], t["accounts"], t["fx_rates"])
    batches = {p.seq: p for p in pr.batch_prechecks(b, items).where("pre_code IS NULL").collect()}
    paid = defaultdict(list)
    for i in pr.judge_items(items, t["holders"], t["accounts"], t["fx_rates"]).where("error_code IS NULL").collect():
        if i.seq in batches:
            paid[i.seq] += [(batches[i.seq].company_account_id, -i.amount_company), (i.to_account_id, i.amount)]
    company = {s: p.company_account_id for s, p in batches.items()}
    want["payroll"] = _plain_rounds(
        [(s, company[s]) for s in sorted(batches)], paid,
        lambda s, view: opening[company[s]] + view(company[s]) >= batches[s].batch_total, dict.fromkeys(batches, True))
    got = defaultdict(list)
    for row in run_settlement_round_profile(spark, d).orderBy("round").collect():
        got[row.settlement].append((row.accepted, row.changed_decisions))
    assert got == want


def test_later_rounds_walk_fewer_requests(spark, sf_mid):
    t = [read_table(spark, sf_mid, n) for n in ("transfer_requests", "accounts", "holders", "ledger", "fx_rates")]
    walked = [r.walked for r in tr.transfer_rounds(*t)[1]]
    assert len(walked) > 1 and all(later < earlier for earlier, later in zip(walked, walked[1:]))
