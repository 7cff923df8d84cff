"""Committed table writes that a stopped job can resume.

Each load of a table writes a fresh directory,
``<database root>/<table>/load=<load id>/attempt=<random>``, and becomes
visible only after Spark's job commit has finished *and* a row naming the
directory has been appended to the database's load log
(``<database root>/_load_log``).  The catalog table is then pointed at that
directory.  So:

* readers never see a half-written table: the catalog only ever points at
  committed directories;
* a restarted load reads the log, skips every table already committed under
  the same load id and rewrites the others in full, into a new attempt
  directory (a partial attempt is never read and never reused);
* a load id names one run over its inputs (``run_id``), so a finished load that
  is run again writes all its tables anew.

Directories of earlier loads are kept; the log says which one is current.
The load log is a small Parquet table with one row per committed table.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "load_id string, table_name string, location string, rows bigint, committed_at timestamp"


@dataclass(frozen=True)
class Committed:
    location: str
    rows: int


def load_id_for(*parts: object, inputs: list[DataFrame] = ()) -> str:
    """A load id from parameters and the state of the files the inputs read.

    Path, size and modification time of every file count, so an extract that is
    replaced under its old name gives a new id.  They are summed up by Spark;
    one row per input reaches the driver.  An input that reads no files has no
    known state and gives a new id each time.
    """
    h = hashlib.sha1()
    for p in parts:
        h.update(repr(p).encode())
    for df in inputs:
        try:
            files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        except AnalysisException:
            h.update(uuid.uuid4().bytes)
            continue
        state = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
        h.update(repr(tuple(files.agg(F.count("*"), F.sum(state)).first())).encode())
    return h.hexdigest()[:16]


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or None if none were written there yet; other read problems are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def log_path(db_root: str) -> str:
    return f"{db_root.rstrip('/')}/_load_log"


def read_log(spark: SparkSession, db_root: str) -> DataFrame | None:
    return read_written(spark, log_path(db_root), LOG_SCHEMA)


def committed_tables(spark: SparkSession, db_root: str, load_id: str) -> dict[str, Committed]:
    """Tables committed under ``load_id`` (one small row per table)."""
    log = read_log(spark, db_root)
    if log is None:
        return {}
    rows = log.where(F.col("load_id") == load_id).orderBy("committed_at").collect()
    return {r.table_name: Committed(r.location, r.rows) for r in rows}


def run_id(spark: SparkSession, db_root: str, state: str, tables: list[str], reuse_finished: bool = False) -> str:
    """The id of this run over inputs in a given ``state``: that of an unfinished run of the same inputs, else a new one.

    A run is finished once all its ``tables`` are committed.  With
    ``reuse_finished`` the last finished run counts as this one.
    """
    log = read_log(spark, db_root)
    if log is None:
        return f"{state}-1"
    runs = log.where(F.col("load_id").startswith(f"{state}-")).groupBy("load_id").agg(F.collect_set("table_name").alias("done")).collect()
    if not runs:
        return f"{state}-1"
    last = max(runs, key=lambda r: int(r.load_id.rsplit("-", 1)[1]))
    if reuse_finished or not set(tables) <= set(last.done):
        return last.load_id
    return f"{state}-{int(last.load_id.rsplit('-', 1)[1]) + 1}"


def write_attempt(
    df: DataFrame, db_root: str, table: str, load_id: str, partition_by: list[str] | None = None
) -> Committed:
    """Write ``df`` into a new attempt directory of ``table``; not yet visible to readers."""
    location = f"{db_root.rstrip('/')}/{table}/load={load_id}/attempt={uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    written = read_written(df.sparkSession, location)  # a partitioned table without rows has no files
    return Committed(location, 0 if written is None else written.count())


def log_commit(spark: SparkSession, db_root: str, load_id: str, table: str, done: Committed) -> Committed:
    """Record a written attempt as the committed data of ``table`` under ``load_id``.

    Appends to one log must not run concurrently (their job commits would
    share a staging folder); call this from one thread.
    """
    entry = spark.createDataFrame([(load_id, table, done.location, done.rows, datetime.now())], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(log_path(db_root))
    return done


def write_committed(
    df: DataFrame, db_root: str, table: str, load_id: str, partition_by: list[str] | None = None
) -> Committed:
    """Write ``df`` as a new attempt directory of ``table`` and log it as committed."""
    return log_commit(df.sparkSession, db_root, load_id, table, write_attempt(df, db_root, table, load_id, partition_by))
