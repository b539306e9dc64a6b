"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with its changes made; the last returns the packed token pieces.
Between stages the documents are stored, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerframe.llm import bpe, language, packing, passages, secrets, simhash
from ledgerframe.session import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in a missing language.

    It stays null where no known language fits better than another.
    """
    model = language.learn(docs, "doc_id", "text", "lang")
    found = language.identify(docs.where(F.col("text").rlike(r"\p{L}")), "text", model, "_lang", "_score")
    return found.withColumn("lang", F.coalesce("lang", F.when(F.col("_score") > 0, F.col("_lang")))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, "doc_id", "text", Workspace(spark, "simhash"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and documents that hold nothing else."""
    found = passages.repeated_passages(docs, "doc_id", "text", Workspace(spark, "passages"))
    return _counted(passages.remove_passages(docs, "doc_id", "text", found))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    found = secrets.scan_versions(docs, "text", Workspace(spark, "secrets").path("ledger"))
    return _counted(found.withColumn("text", secrets.redacted(F.col("text"), F.col("spans"))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and place their tokens in sequences of fixed length.

    The tokens are in ``ids``, so the sequences can be built from the result alone.
    """
    space = Workspace(spark, "packing")
    packed = packing.packed_documents(docs, "doc_id", "text", bpe.tokenizer_path(), space, with_ids=True)
    return packed.withColumnRenamed("id", "doc_id")


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, space = spark.read.parquet(f"{data_dir}/documents.parquet"), Workspace(spark, "corpus")
    for _, stage in STAGES:
        following = space.store(stage(spark, docs, data_dir))
        space.drop(docs)
        docs = following
    return docs
