"""Linked holders against a plain search."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from ledgerframe.plans.customers import link_duplicate_holders
from ledgerframe.session import Workspace

#: Made-up holders: 1, 2 and 3 are linked by phone and then by email, 4 and 5 by identifier, 6 to 8 by nothing.
HOLDERS = [(-1, "1", " A@x.kz", "+7 (701) 000-11-22"), (-2, None, "b@X.kz ", "8 701 000 11 22"), (-3, "", "B@x.kz", None),
           (-4, "1234 5678 9012", None, None), (-5, "123456789012\n", "", "12345"), (-6, "12345678901", "", "12345"),
           (-7, None, None, None), (-8, None, " ", "x")]


def test_groups_equal_a_plain_search(spark, odd_dir):
    made_up = spark.createDataFrame(HOLDERS, "holder_id long, iin string, email string, phone string")
    holders = spark.read.parquet(os.path.join(odd_dir, "holders.parquet")).select(made_up.columns).union(made_up)
    rows = holders.collect()
    sharing = defaultdict(list)
    for r in rows:
        iin, phone = (re.sub("[^0-9]", "", v or "") for v in (r.iin, r.phone))
        email = (r.email or "").strip(" ").lower()
        for key, good in ((("iin", iin), len(iin) == 12), (("email", email), email), (("phone", phone[-10:]), len(phone) > 9)):
            if good:
                sharing[key].append(r.holder_id)
    group = {r.holder_id: r.holder_id for r in rows}
    changed = True
    while changed:
        changed = False
        for ids in sharing.values():
            low = min(group[i] for i in ids)
            for i in ids:
                changed |= group[i] != low
                group[i] = low
    sizes = Counter(group[r.holder_id] for r in rows)
    got = {tuple(r) for r in link_duplicate_holders(holders, Workspace(spark, "test")).collect()}
    assert got == {(i, g, sizes[g]) for i, g in group.items()}
    assert sizes[-3] == 3 and sizes[-5] == 2
