"""Totals of late deliveries end the same in any order and split of arrivals, also after a restart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import assert_matches_sql, assert_same_rows, duck, rows_of_spark
from ledgerframe.streaming import late_postings as lp

LATE_SQL = """
SELECT txn_id, created_at, type, amount_kzt, epoch_us(first_at) / 1e6 - epoch_us(created_at) / 1e6 AS delay_seconds FROM (
  SELECT *, min(arrived_at) OVER (PARTITION BY txn_id) AS first_at FROM ledger_feed
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)
WHERE status = 'completed' AND first_at > created_at + INTERVAL 72 HOUR
"""


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_one_delivery_of_everything(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(lp.run_stream_late_postings(spark, d), d, lp.STREAM_LATE_POSTINGS_SQL)


def _deliver(folder, table, number):
    path = os.path.join(folder, f"ledger_feed-{number:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


def test_reversed_deliveries_with_a_restart_between(spark, sf_small, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    table = pq.read_table(os.path.join(sf_small, "ledger_feed.parquet"))
    backwards = table.take(pa.array(range(table.num_rows - 1, -1, -1)))
    cut = [table.num_rows * i // 4 for i in range(5)]
    parts = [backwards.slice(a, b - a) for a, b in zip(cut, cut[1:])]
    for i in range(2):
        _deliver(feed, parts[i], i)
    first = rows_of_spark(lp.stream_late_postings(spark, str(feed), out, 1))
    for i in range(2, 4):
        _deliver(feed, parts[i], i)
    got = lp.stream_late_postings(spark, str(feed), out, 1)
    assert_matches_sql(got, sf_small, lp.STREAM_LATE_POSTINGS_SQL)
    assert rows_of_spark(got) != first
    late = lp.late_transactions(spark, out)
    want = duck(sf_small).sql(LATE_SQL).fetchall()
    assert {r[0] for r in late.collect()} == {r[0] for r in want} and late.count() == len(want)
    assert sum(r.delay_seconds for r in late.collect()) == pytest.approx(sum(r[4] for r in want))
    again = lp.stream_late_postings(spark, str(feed), out, 1)
    assert_same_rows(rows_of_spark(again), rows_of_spark(got))
