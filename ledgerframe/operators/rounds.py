"""Decisions that must come out as if taken one at a time, found in parallel rounds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ledgerframe.session import Workspace


@dataclass(frozen=True)
class Round:
    """How many rows a round decided anew, how many are accepted after it, and how many it changed."""

    walked: int
    accepted: int
    changed: int


def settle_in_rounds(start: DataFrame, walk: Callable[[DataFrame, DataFrame | None], DataFrame],
                     reached: Callable[[DataFrame, DataFrame], DataFrame], space: Workspace) -> tuple[DataFrame, list[Round]]:
    """Repeat ``walk`` until no decision changes.

    ``start`` holds ``seq``, the first guess ``accepted`` and what ``walk``
    needs.  ``walk`` takes all rows with the decisions so far and the units to decide again
    (None for all), and returns ``seq``, ``accepted``, ``error_code`` and ``error_message`` of their rows.
    ``reached`` takes all rows and the changed ones and names the units that those can affect; what no
    change can reach would come out the same, so it is left as it is.
    """
    none = F.lit(None).cast("string")
    rows = space.store(start.withColumns({"error_code": none, "error_message": none}))
    decision, units, rounds = ("accepted", "error_code", "error_message"), None, []
    given = [c for c in start.columns if c != "accepted"]
    while True:
        walked = walk(rows, units).select("seq", F.struct(*decision).alias("new"))
        following = space.store(rows.join(walked, "seq", "left").select(
            *given, F.coalesce("new", F.struct(*decision)).alias("now"), F.col("new").isNotNull().alias("_walked"),
            F.col("accepted").alias("_before")).select(*given, "now.*", "_walked", "_before"))
        changed = F.col("_before") != F.col("accepted")
        rounds.append(Round(*following.agg(F.count_if("_walked"), F.count_if("accepted"), F.count_if(changed)).first()))
        space.drop(rows)
        rows = following
        if not rounds[-1].changed:
            return rows.select("seq", *decision), rounds
        units = space.store(reached(rows, rows.where(changed)))
