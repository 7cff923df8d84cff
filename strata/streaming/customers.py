"""Applying a stream of CRM customer records to the cleansed customer table.

The table is partitioned into ``buckets`` by a hash of ``cst_id``.  Each
micro-batch is merged by id with ``merge_customer_changes``: per id the table
keeps the version the silver customer job would pick among everything seen,
so arrival order and batching do not matter and an old record arriving late
changes nothing.  Only the buckets holding the batch's ids are read (partition
pruning), merged and written to a new folder; a log names the current folder of
each bucket and is extended, in one file, once the new buckets are complete.
A stop at any point therefore leaves the table as it was or as it should be.
Every other bucket is left as it is, so a batch costs in proportion to the
buckets it touches, not to the table.  A batch replayed after a restart merges
to the same rows, so replays change nothing.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import DEFAULT_AS_OF
from strata.plans.history import merge_customer_changes
from strata.plans.silver import CUSTOMER_COLUMNS, typed_customers
from strata.sources.schema import SILVER_SCHEMAS
from strata.sources.store import read_written

RAW_CUSTOMER_SCHEMA = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
TABLE = "crm_cust_info"
DEFAULT_BUCKETS = 64
VERSION_SCHEMA = "bucket int, version bigint, folder string"


def bucket_of(cst_id: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(cst_id), F.lit(buckets)).cast("int")


def read_customer_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_CUSTOMER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def bucket_folders(spark: SparkSession, table_root: str) -> dict[int, tuple[int, str]]:
    """Version and folder of each bucket that has been written."""
    log = read_written(spark, f"{table_root}/versions", VERSION_SCHEMA)
    if log is None:
        return {}
    latest = log.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("v"))
    return {r.bucket: (r.v.version, r.v.folder) for r in latest.collect()}


def _read_buckets(spark: SparkSession, table_root: str, folders: dict[int, tuple[int, str]]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SILVER_SCHEMAS[TABLE])
    paths = [f"{table_root}/data/{folder}/bucket={bucket}" for bucket, (_, folder) in folders.items()]
    return spark.read.schema(SILVER_SCHEMAS[TABLE]).parquet(*paths)


def current_customers(spark: SparkSession, table_root: str) -> DataFrame:
    """The customer table (empty before the first batch)."""
    return _read_buckets(spark, table_root, bucket_folders(spark, table_root))


def switch_buckets(spark: SparkSession, table_root: str, buckets: list[int], version: int, folder: str) -> None:
    """Make ``folder`` the current one of ``buckets``, all at once."""
    rows = spark.createDataFrame([(b, version, folder) for b in buckets], VERSION_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{table_root}/versions")


def apply_changes(
    spark: SparkSession, table_root: str, changes_raw: DataFrame, as_of: date = DEFAULT_AS_OF, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Merge one set of raw customer records into the bucketed table."""
    ids = typed_customers(changes_raw).where(F.col("cst_id").isNotNull())
    touched = [r[0] for r in ids.select(bucket_of(F.col("cst_id"), buckets)).distinct().collect()]
    if not touched:
        return
    current = bucket_folders(spark, table_root)
    existing = _read_buckets(spark, table_root, {b: current[b] for b in touched if b in current})
    merged = merge_customer_changes(existing, changes_raw, as_of).withColumn("bucket", bucket_of(F.col("cst_id"), buckets))
    folder = uuid.uuid4().hex
    merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{table_root}/data/{folder}")
    switch_buckets(spark, table_root, touched, 1 + max((v for v, _ in current.values()), default=0), folder)


def start_customer_changes(
    source: DataFrame,
    table_root: str,
    checkpoint: str,
    as_of: date = DEFAULT_AS_OF,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start merging the raw customer stream ``source`` into the table under ``table_root``."""
    spark = source.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, table_root, batch, as_of, buckets)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
