"""WARC archives: write pages as records and read them back as a data source.

Archives are uncompressed WARC 1.1 files.  Of records with equal payloads the
first is a ``response``; the others are ``revisit`` records that name it and
carry the payload's headers only.

    spark.dataSource.register(WarcSource)
    spark.read.format("warc").load(folder).where("warc_type = 'response'")
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from strata.llm.exact_dedup import FILTER_BITS, bitmaps, is_set
from strata.session import checkpoint_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("warc_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
HEADERS = {"warc_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
ARROW = pa.schema([*((c, pa.string()) for c in ("warc_type", "record_id", "target_uri", "refers_to", "payload_digest")),
                   ("payload_length", pa.int64()), ("payload", pa.binary())])
#: Bytes of payload that are handed to Spark at once.
BATCH_BYTES = 8 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as archives write it."""
    digest = F.sha1(data)
    # Ten hexadecimal digits are 40 bits, eight digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder of archives.

    Pages with equal payloads of at least ``min_revisit_bytes`` become revisits
    of the one with the smallest id.  A null page is an empty payload, a null
    url leaves its header out, and line breaks in a url are dropped.  Ids should
    be unique: of rows that share the smallest id of a payload all are responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    # Only pages whose digest may repeat are shuffled to meet their first one; a bitmap of fixed size tells which.
    number = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS))
    pages = pages.withColumn("number", number).withColumn("bucket", F.bitmap_bucket_number("number"))
    firsts = pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = pages.join(F.broadcast(bitmaps(firsts.select(number.alias("n")))), "bucket", "left").withColumn("again", is_set(F.col("bits"), F.col("number")))
    columns = ("page_id", "url", "html", "digest", "size")
    known = (marked.where("again").select(*columns).join(firsts.select("digest", "first"), "digest", "left").select(*columns, "first")
             .union(marked.where("not again").select(*columns, F.lit(None).alias("first"))))
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.translate("url", "\r\n", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, urn(F.col("first")))), line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    # A record ends with two line breaks, which the text writer puts after each row.
    known.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)


class WarcSource(DataSource):
    """Reads a folder of WARC files; option ``payload`` (default true) decides whether payloads are read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    """Plans one task per file and skips the content of records that no filter wants."""

    def __init__(self, options):
        self.folder = re.sub("^file:/+", "file:///", options["path"])
        self.payload = str(options.get("payload", "true")).lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equalities on header columns; Spark evaluates the others."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        fs, path = pafs.FileSystem.from_uri(self.folder)
        files = fs.get_file_info(pafs.FileSelector(path, recursive=True))
        return [InputPartition(f.path) for f in files if f.type == pafs.FileType.File and f.size and f.base_name[0] not in "._"]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:  # a folder without records
            return
        fs, _ = pafs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        with io.BufferedReader(fs.open_input_file(partition.value), 1 << 20) as file:
            for row in self._records(file):
                rows.append(row)
                size += len(row["payload"] or b"") + 200
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)

    def _records(self, file: io.BufferedReader) -> Iterator[dict]:
        while file.readline():  # the version line
            head = _header(file)
            length = int(head["content-length"])
            row = {column: head.get(name) for column, name in HEADERS.items()}
            if any(row[column] not in values for column, values in self.wanted.items()):
                file.seek(length + 4, io.SEEK_CUR)
                continue
            end = file.tell() + length
            http = {}
            if head.get("content-type", "").startswith("application/http"):
                file.readline()  # the status line
                http = _header(file)
            rest = end - file.tell()
            row["payload_length"] = int(http.get("content-length", rest))
            row["payload"] = file.read(rest) if self.payload and row["warc_type"] != "revisit" else None
            file.seek(end + 4)
            yield row


def _header(file: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    out = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let Spark hand it filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, read them back and describe each page's record.

    Payloads are hashed again as read; a revisit has its payload's length and
    digest in its headers.
    """
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex[:12]}"
    write_warc(spark.read.parquet(f"{root}/pages.parquet"), folder)
    register(spark)
    page = lambda c: F.regexp_extract(c, "<urn:page:(.*)>", 1).try_cast("long")
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.substring("payload_digest", 6, 32)).alias("payload_digest"),
        F.col("warc_type").alias("record_type"), page("refers_to").alias("refers_to"))
