"""Streaming jobs end in the same state as the batch jobs, also when the
feed arrives in several files, out of order, with repeats and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, rows_of_spark
from ledgerframe.plans import payroll, transfers
from ledgerframe.streaming import ledger_streams as ls

TABLES = ("holders", "accounts", "fx_rates", "ledger", "transfer_requests", "payroll_requests")


def _split_feed(src_dir, dst, name, parts, reverse_last=False):
    """Copy the static tables and cut ``name`` into ``parts`` files in file
    order; with ``reverse_last`` the last two files arrive swapped."""
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        if t != name:
            os.symlink(os.path.join(src_dir, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    order = list(range(parts))
    if reverse_last:
        order[-2], order[-1] = order[-1], order[-2]
    for k, i in enumerate(order):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(dst, f"{name}-{k:03d}.parquet"))
        os.utime(os.path.join(dst, f"{name}-{k:03d}.parquet"), (1_000_000 + k, 1_000_000 + k))
    return dst


@pytest.mark.parametrize("reverse_last", [False, True])
def test_transfer_stream(spark, sf_small, tmp_path, reverse_last):
    feed = _split_feed(sf_small, str(tmp_path / "feed"), "transfer_requests", 3, reverse_last)
    got = ls.stream_transfer_requests(spark, feed, str(tmp_path / "out"), max_files_per_trigger=1)
    want = transfers.run_process_transfers(spark, sf_small)
    cols = [c for c in transfers.OUTCOME_COLUMNS if c != "txn_id"]
    assert_same_rows(rows_of_spark(got.select(*cols)), rows_of_spark(want.select(*cols)))
    out = str(tmp_path / "out")
    ids = [r.txn_id for r in ls.posted_rows(spark, out).select("txn_id").collect()]
    assert len(ids) == len(set(ids)) == want.where("status = 'completed'").count()
    assert ls.audit_rows(spark, out).count() == want.count()


@pytest.mark.parametrize("reverse_last", [False, True])
def test_payroll_stream(spark, sf_mid, tmp_path, reverse_last):
    feed = _split_feed(sf_mid, str(tmp_path / "feed"), "payroll_requests", 3, reverse_last)
    got = ls.stream_payroll_requests(spark, feed, str(tmp_path / "out"), max_files_per_trigger=1)
    want = payroll.run_process_payroll(spark, sf_mid)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    ids = [r.txn_id for r in ls.posted_rows(spark, str(tmp_path / "out")).select("txn_id").collect()]
    assert len(ids) == len(set(ids))
    assert len(ids) == sum(r.successful_count for r in want.collect())


def test_transfer_stream_restart_after_stop(spark, sf_small, tmp_path):
    feed = str(tmp_path / "feed")
    _split_feed(sf_small, feed, "transfer_requests", 3)
    late = os.path.join(feed, "transfer_requests-002.parquet")
    held = str(tmp_path / "held.parquet")
    os.rename(late, held)
    out = str(tmp_path / "out")
    ls.stream_transfer_requests(spark, feed, out, max_files_per_trigger=1)
    os.rename(held, late)
    got = ls.stream_transfer_requests(spark, feed, out, max_files_per_trigger=1)
    want = transfers.run_process_transfers(spark, sf_small)
    cols = [c for c in transfers.OUTCOME_COLUMNS if c != "txn_id"]
    assert_same_rows(rows_of_spark(got.select(*cols)), rows_of_spark(want.select(*cols)))
    posted = ls._read_batches(spark, out, "ledger_posted")
    ids = [r.txn_id for r in posted.select("txn_id").collect()]
    assert len(ids) == len(set(ids))


def test_large_rows_stream_resumes_without_repeats(spark, sf_mid, tmp_path):
    feed = _split_feed(sf_mid, str(tmp_path / "feed"), "ledger", 3)
    late, held = os.path.join(feed, "ledger-002.parquet"), str(tmp_path / "held.parquet")
    os.rename(late, held)
    ls.stream_flag_large_transactions(spark, feed, str(tmp_path / "out"), max_files_per_trigger=1)
    os.rename(held, late)
    got = ls.stream_flag_large_transactions(spark, feed, str(tmp_path / "out"), max_files_per_trigger=1)
    ledger = spark.read.parquet(os.path.join(sf_mid, "ledger.parquet"))
    want = ledger.where("status = 'completed' and amount_kzt > 5000000").select(*got.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
