"""Order MinHash fingerprints of texts, in column functions.

A text is a sequence of word pieces.  Each k-mer of pieces is numbered among
its equals, so repeats count, and gets a hash.  The hashes are dealt into bins; each
bin keeps its two smallest, in the order in which they stand in the text, and hashes
that pair.  Two texts share a bin's value if they have the same k-mers there in the same
order, which makes the share of equal bins follow edit distance rather than word overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

BINS_LOG2 = 6
KMER = 3
#: Longest piece of a word, so that text without spaces has k-mers as well.
PIECE_CHARS = 8
_POSITION_BITS = 24
_LOW = (1 << _POSITION_BITS) - 1
_FIRST_ID = -2**63


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _marked(hashed: Column, at: Column) -> Column:
    """A hash whose low bits are replaced by a position."""
    return hashed.bitwiseAND(F.lit(~_LOW)).bitwiseOR(F.least(at, F.lit(_LOW)).cast("long"))


def _numbered(marks: Column) -> Column:
    """From sorted k-mer marks, marks whose hash also depends on the number among equal k-mers."""
    kmer = lambda x: F.shiftright(x, _POSITION_BITS)
    position = lambda x: x.bitwiseAND(F.lit(_LOW))
    begins = F.filter(F.transform(marks, lambda x, i: F.when((i == 0) | (kmer(x) != kmer(F.get(marks, i - 1))), i)),
                      lambda i: i.isNotNull())
    runs = _let(begins, lambda b: F.transform(b, lambda i, j: F.transform(
        F.slice(marks, i + 1, F.coalesce(F.get(b, j + 1), F.size(marks)) - i),
        lambda x, n: _marked(F.xxhash64(kmer(x), n), position(x)))))
    return F.flatten(runs)


def _pairs(marks: Column) -> Column:
    """One value per filled bin from sorted marks: the bin's number and the hash of its ordered pair."""
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BINS_LOG2)
    kmer = lambda x: F.shiftright(x, _POSITION_BITS)
    position = lambda x: x.bitwiseAND(F.lit(_LOW))

    def value(x: Column, i: Column) -> Column:
        following = F.get(marks, i + 1)
        paired = following.isNotNull() & (bin_of(following) == bin_of(x))
        ordered = F.when(~paired, F.xxhash64(kmer(x))).when(
            position(x) <= position(following), F.xxhash64(kmer(x), kmer(following))).otherwise(
            F.xxhash64(kmer(following), kmer(x)))
        opens = (i == 0) | (bin_of(x) != bin_of(F.get(marks, i - 1)))
        return F.when(opens, F.shiftleft(bin_of(x), 32 - BINS_LOG2).bitwiseOR(
            F.shiftrightunsigned(ordered, 32 + BINS_LOG2)).cast("long"))

    return F.filter(F.transform(marks, value), lambda v: v.isNotNull())


def order_minhash(text: Column) -> Column:
    """The fingerprint as an array of longs below 2**32, one for each filled bin.

    Null, empty and blank texts have an empty array.  Texts of fewer pieces
    than a k-mer use the k-mers that they have.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\s]{1,%d}" % PIECE_CHARS), F.lit(0))
    marks = _let(pieces, lambda p: F.transform(p, lambda w, i: _marked(
        F.xxhash64(w, *[F.get(p, i + n) for n in range(1, KMER)]), i)))
    numbered = _let(F.sort_array(marks), _numbered)
    return _let(F.sort_array(numbered), _pairs)


def likeness(a: Column, b: Column) -> Column:
    """Equal bins over the filled bins of the fuller fingerprint: 1 for equal texts, 1 for two empty ones."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each filled bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def with_next(rows: DataFrame, id_col: str, carried: list[str]) -> DataFrame:
    """``rows`` with ``next_`` columns from the row with the next larger id; the last row gets the first.

    Rows are dealt into ranges of ids, and the first of each range is also
    delivered at the end of the range before, so each range is sorted alone.  A null id
    comes first; rows with equal ids are ordered by the carried columns.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST_ID))
    cuts = rows.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    part = F.size(F.filter(bounds, lambda b: b < key))
    firsts = rows.groupBy(part.alias("part")).agg(F.min(key).alias("low")).orderBy("part").collect()
    before = {r.low: firsts[i - 1].part for i, r in enumerate(firsts)}
    lows = F.array(*[F.lit(low).cast("long") for low in before])
    earlier = F.get(F.array(*[F.lit(p) for p in before.values()]), (F.array_position(lows, key) - 1).cast("int"))
    own = F.struct(part.alias("part"), F.lit(0).alias("copy"))
    copies = F.when(F.array_contains(lows, key), F.array(own, F.struct(earlier.alias("part"), F.lit(1).alias("copy"))))
    dealt = rows.withColumn("_to", F.explode(F.coalesce(copies, F.array(own)))) if before else rows.withColumn("_to", own)
    order = Window.partitionBy("_to.part").orderBy("_to.copy", key, *carried)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried])
            .where("_to.copy = 0").drop("_to"))


def run_edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last quarter comes from the next document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(docs.withColumn("mark", order_minhash(F.col("text"))), "doc_id", ["text", "mark"])
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    edited = both.select(
        "doc_id", n.cast("long").alias("n_chars"), "mark", "next_mark",
        F.concat(F.substring("text", F.lit(1), n - changed), F.substring("next_text", F.lit(1), changed)).alias("edited"))
    marked = edited.select("*", order_minhash(F.col("edited")).alias("edited_mark"))
    return marked.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
