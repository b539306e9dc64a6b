"""Table mutations as DataFrame transforms.

Parquet files cannot be updated in place, so every mutation returns the new
table together with the affected rows (SQL's ``RETURNING``); the caller
writes the new table to a fresh location.  Semantics follow SQL:

* an UPDATE's expressions all see the *old* row;
* a DELETE removes a row only where its predicate is TRUE -- a NULL
  (unknown) predicate keeps the row;
* an INSERT fills omitted columns with their declared default (or NULL),
  while an explicit NULL stays NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Mutation:
    """Result of a mutation: the new table and the affected rows."""

    table: DataFrame
    affected: DataFrame


def apply_defaults(rows: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Shape ``rows`` to ``schema``: omitted columns take their default or NULL.

    Columns present in ``rows`` keep their values, NULLs included.
    """
    out = []
    for f in schema.fields:
        if f.name in rows.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            out.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*out)


def insert(table: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None) -> Mutation:
    """Append ``rows`` (by column name) to ``table``."""
    shaped = apply_defaults(rows, table.schema, defaults or {})
    return Mutation(table.unionByName(shaped), shaped)


def update(table: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> Mutation:
    """Set columns on rows where ``where`` is TRUE; expressions see the old row.

    ``affected`` holds the changed rows with ``old_<c>`` columns for every
    assigned column followed by the new row.
    """
    hit = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    marked = table.withColumn("_hit", hit)
    new_cols = []
    for f in table.schema.fields:
        if f.name in assignments:
            new_cols.append(F.when(F.col("_hit"), assignments[f.name].cast(f.dataType))
                            .otherwise(F.col(f.name)).alias(f.name))
        else:
            new_cols.append(F.col(f.name))
    olds = [F.col(c).alias(f"old_{c}") for c in assignments]
    both = marked.select(*olds, *new_cols, "_hit")
    return Mutation(both.select(*table.columns), both.where("_hit").drop("_hit"))


def delete(table: DataFrame, where: Column) -> Mutation:
    """Remove rows where ``where`` is TRUE; NULL keeps the row."""
    hit = F.coalesce(where, F.lit(False))
    return Mutation(table.where(~hit), table.where(hit))


def insert_if_absent(store: DataFrame, rows: DataFrame, keys: list[str]) -> Mutation:
    """Insert each key once, only if the store does not hold it already.

    Rows repeating a key within the batch are reduced to one (they are
    copies in an idempotent reload).
    """
    fresh = rows.dropDuplicates(keys).join(store.select(*keys), keys, "left_anti")
    fresh = fresh.select(*store.columns)
    return Mutation(store.unionByName(fresh), fresh)


def archive(table: DataFrame, where: Column) -> Mutation:
    """Split ``table`` into rows kept and rows moved to an archive."""
    return delete(table, where)
