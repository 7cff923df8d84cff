"""Exact duplicates by progressive refinement.

Documents are grouped by the length of their text, then by a hash of its
beginning, and only texts that still share both with another are hashed in
full.  The lengths and beginnings in question are kept as bitmaps of a fixed
size, so the second reading of the texts needs no shuffle to know them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: Characters of a text that its first hash covers.
HEAD_CHARS = 256
#: Size of the filter of repeated beginnings in bits (2 MB); the more of them, the more texts are hashed in vain.
FILTER_BITS = 1 << 24


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.coalesce(F.regexp_replace(text, r"[ \t-\r]+", " "), F.lit(""))


def bitmaps(numbers: DataFrame) -> DataFrame:
    """The distinct numbers of column ``n`` as a table of bitmaps (``bucket``, ``bits``)."""
    return numbers.groupBy(F.bitmap_bucket_number("n").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits"))


def is_set(bits: Column, n: Column) -> Column:
    """Whether a number's bit is set in the bitmap of its bucket; a missing bitmap has no bits."""
    position = F.bitmap_bit_position(n)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.shiftright(byte, 0).bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) > 0, F.lit(False))


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose normalised texts are equal.

    Returns one row per row: ``doc_id``, ``keep_id`` (the smallest id of the
    group, whose row stays), ``group_size``, ``kept`` and ``text_sha256``.  The
    hash is null for texts that were told apart before it was needed, unless
    ``hash_all`` asks for all.  Null texts equal empty ones.  Of rows that share
    the smallest id exactly one stays; a null id names a group only if it has
    no other.
    """
    checkpoint_dir(docs.sparkSession)
    text = normalised()
    head = F.pmod(F.xxhash64(F.octet_length(text), F.substring(text, 1, HEAD_CHARS)), F.lit(FILTER_BITS))
    sizes = docs.select(F.octet_length(text).cast("long").alias("n"), head.alias("head")).checkpoint()
    lengths = F.broadcast(bitmaps(sizes.groupBy("n").count().where("count > 1")))  # 4 KB for every 32768 bytes of the longest text

    same_length = (sizes.withColumn("bucket", F.bitmap_bucket_number("n")).join(lengths, "bucket")
                   .where(is_set(F.col("bits"), F.col("n"))))
    heads = F.broadcast(bitmaps(same_length.groupBy("head").count().where("count > 1").select(F.col("head").alias("n"))))

    own = docs.select("doc_id", text.alias("text"), head.alias("head"), F.bitmap_bucket_number(head).alias("bucket"))
    open_ = own.join(heads, "bucket", "left").withColumn("open", is_set(F.col("bits"), F.col("head")))
    digest = F.sha2("text", 256)
    hashed = open_.select("doc_id", F.when(F.lit(hash_all) | F.col("open"), digest).alias("text_sha256"), "open",
                          F.monotonically_increasing_id().alias("row")).checkpoint()

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = hashed.where("open").groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
    joined = hashed.where("open").join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    single = hashed.where("not open").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return joined.union(single)


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate group and text hash of every document."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"), hash_all=True)
