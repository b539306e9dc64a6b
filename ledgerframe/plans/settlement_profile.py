"""How fast the parallel settlement of transfers and salary batches comes to rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.plans.payroll import payroll_rounds
from ledgerframe.plans.transfers import transfer_rounds
from ledgerframe.sources.tables import read_table

#: Longer than any range of seq, so that each sender is one unit.
_WHOLE_SENDER = 1 << 62


def settlement_round_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Accepted and changed decisions after each round, for transfers and for salary batches.

    Each settlement starts from the tables as given, with everything accepted
    that only funds or a daily limit could stop, and ends with the first round that changes nothing.
    """
    t = tables
    rounds = {
        "transfers": transfer_rounds(t["transfer_requests"], t["accounts"], t["holders"], t["ledger"], t["fx_rates"], _WHOLE_SENDER)[-1],
        "payroll": payroll_rounds(t["payroll_requests"], t["holders"], t["accounts"], t["fx_rates"], _WHOLE_SENDER)[-1]}
    rows = [(name, i, r.accepted, r.changed) for name, each in rounds.items() for i, r in enumerate(each, 1)]
    return t["accounts"].sparkSession.createDataFrame(rows, "settlement string, round int, accepted long, changed_decisions long")


def run_settlement_round_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and changed decisions per settlement round."""
    return settlement_round_profile({name: read_table(spark, data_dir, name) for name in (
        "transfer_requests", "payroll_requests", "accounts", "holders", "ledger", "fx_rates")})
