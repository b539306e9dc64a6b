"""A full random shuffle of a table into shards, in two passes over storage.

The first pass scatters rows uniformly into buckets small enough for memory,
by a seeded hash of the row's number.  The second shuffles each bucket with
Fisher-Yates (Spark's ``shuffle`` function) and writes it.  The buckets in
order are one random order of the whole table, which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerframe.session import Workspace

SHARDS = 24
BUCKET_BYTES = 16_000_000
SEED = 20_011


def shuffle_into_shards(rows: DataFrame, size_col: str, path: str, shards: int = SHARDS, seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``rows`` to ``path`` in random order, one folder for each shard, and read them back.

    Adds ``shard`` (0 to ``shards - 1``, row counts at most one apart) and ``slot``
    (the place in the shard, gapless from 0); existing columns of these names are replaced.  ``size_col`` estimates
    a row's bytes.  Repeated rows count one by one and spread like others, so no value can
    fill a bucket.  ``rows`` must come in a repeatable order, as from stored tables.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total, n = rows.agg(F.sum(size_col), F.count("*")).first()
    buckets = max(1, -(-int(total or 0) // bucket_bytes))
    numbered = rows.select(F.monotonically_increasing_id().alias("_n"), *columns)
    scattered = numbered.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), "_n"), F.lit(buckets)))
    counts = scattered.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")
    begins = counts.select("_bucket", before.alias("_begin"))
    shuffled = (scattered.groupBy("_bucket").agg(F.collect_list(F.struct("_n", *columns)).alias("_held"))
                .select("_bucket", F.shuffle(F.sort_array("_held"), F.lit(seed)).alias("_held")))
    at = F.col("_begin") + F.col("_at")
    placed = shuffled.join(begins, "_bucket").select("_begin", F.posexplode("_held").alias("_at", "_row"))
    shard = F.expr(f"int((_begin + _at) * {shards} div {max(n, 1)})")
    first = F.expr(f"(shard * {max(n, 1)}L + {shards - 1}) div {shards}")
    (placed.select(at.alias("_place"), shard.alias("shard"), "_row.*").drop("_n")
     .withColumn("slot", F.col("_place") - first).drop("_place")
     .write.partitionBy("shard").parquet(path))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.select(columns).schema)}"
    schema = f"{schema}, slot long, shard int" if columns else "slot long, shard int"
    return rows.sparkSession.read.schema(schema).parquet(path)


def run_shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", size.alias("size"))
    placed = shuffle_into_shards(docs, "size", Workspace(spark, "shards").path("shards"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
