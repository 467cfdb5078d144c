"""WARC archives as a table of record chunks.

Payloads are written and read as rows of a record identifier and a chunk number. A
payload longer than a chunk becomes a segmented WARC record: a response followed by
continuation records. Neither side ever builds a whole record: the writer cuts chunks
out of the payload column, and the reader streams an archive line by line and carries the
record's SHA-1 digest from chunk to chunk.

Archives are gzip files written by Spark to any folder it can reach. A payload that occurs
again is stored once and its other pages become revisit records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.sources.stages import run_folder, store_stage

CHUNK = 1 << 20
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, record_type string, url string, refers_to string, chunk_no long, chunk binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def find_revisits(pages: DataFrame, key: str, least_bytes: int) -> DataFrame:
    """Pages (key, digest) whose payload another page stores, with that page in ``refers_to``.

    Of the pages with equal payloads of ``least_bytes`` or more, the largest key stores it.
    """
    large = pages.where(F.col("size") >= least_bytes).select(key, "digest", "size")
    stored = large.groupBy("digest", "size").agg(F.max(key).alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    return (
        large.join(stored.where("pages > 1"), ["digest", "size"])
        .where(F.col(key) != F.col("refers_to"))
        .select(key, "digest", "refers_to").distinct()
    )


def _header(*fields: tuple[str, Column]) -> Column:
    """A WARC header; fields without a value are left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value.cast("string")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(END))


def write_warc(
    df: DataFrame, path: str, key: str, url: str, payload: str, date: str, least_bytes: int = 1000, chunk: int = CHUNK
) -> None:
    """Write one WARC record per row to gzip archives in the new folder ``path``.

    ``payload`` is text (stored as UTF-8) or binary; null counts as empty. Repeated rows
    give repeated records. Line breaks in a URL are dropped, since they would end the
    header.
    """
    folder = run_folder(df.sparkSession)
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = df.select(F.col(key).alias("key"), F.regexp_replace(url, r"[\r\n]", "").alias("url"), data.alias("data"))
    rows = rows.withColumns({"size": F.octet_length("data"), "digest": F.sha1("data")})
    revisits = store_stage(find_revisits(rows, "key", least_bytes), f"{folder}/revisits")
    marked = rows.join(revisits, ["key", "digest"], "left")

    def name(c: str) -> Column:
        return F.concat(F.lit("<urn:record:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    is_revisit = F.col("refers_to").isNotNull()
    last = F.when(is_revisit, 0).otherwise(F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / chunk)).cast("int")
    chunks = marked.withColumn("last", last).withColumn("no", F.explode(F.sequence(F.lit(0), F.col("last"))))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END)).cast("binary")
    body = F.substr("data", F.col("no") * chunk + 1, F.lit(chunk))
    block = F.when(is_revisit, F.lit(b"")).when(F.col("no") == 0, F.concat(http, body)).otherwise(body)
    chunks = chunks.withColumn("block", block)
    is_first, is_split = F.col("no") == 0, F.col("last") > 0
    header = _header(
        ("WARC-Type", F.when(is_revisit, "revisit").when(is_first, "response").otherwise("continuation")),
        ("WARC-Record-ID", F.when(is_first, name("key")).otherwise(
            F.concat(F.lit("<urn:segment:"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(":"), F.col("no") + 1, F.lit(">")))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(is_first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Refers-To", F.when(is_revisit, name("refers_to"))),
        ("WARC-Profile", F.when(is_revisit, PROFILE)),
        ("WARC-Segment-Number", F.when(is_split, F.col("no") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~is_first, name("key"))),
        ("WARC-Segment-Total-Length", F.when(is_split & (F.col("no") == F.col("last")), F.col("size") + F.octet_length(http))),
        ("Content-Type", F.when(~is_revisit & is_first, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    record = F.concat(header.cast("binary"), F.col("block")).cast("string")
    chunks.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Reader:
    """Turns the lines of archives into chunk rows; holds one chunk at a time."""

    def __init__(self) -> None:
        self.header: dict[str, str] | None = None
        self.block: list[bytes] = []
        self.left = -1  # bytes of the block still to come; -1 outside a block
        self.record, self.number, self.size, self.sha = "", 0, 0, None
        self.start: dict[str, str] = {}

    def feed(self, line: bytes) -> dict | None:
        """Take the next line, without its line feed; returns a chunk when one is complete."""
        if self.left < 0:
            if self.header is None:
                if line.startswith(b"WARC/"):
                    self.header = {}
                return None
            if line != b"\r":
                name, _, value = line.decode("utf-8", "replace").partition(":")
                self.header[name.lower()] = value.strip()
                return None
            self.left = int(self.header.get("content-length", 0))
        else:
            data = (line + b"\n")[: self.left]
            self.block.append(data)
            self.left -= len(data)
        return self.finish() if self.left == 0 else None

    def finish(self) -> dict:
        head, data = self.header or {}, b"".join(self.block)
        self.header, self.block, self.left = None, [], -1
        number = int(head.get("warc-segment-number", 1))
        if number == 1:
            if head.get("content-type", "").startswith("application/http"):
                data = data.partition(b"\r\n\r\n")[2]
            self.record, self.size, self.sha, self.start = head.get("warc-record-id", ""), 0, hashlib.sha1(), head
        elif head.get("warc-segment-origin-id") != self.record or number != self.number + 1:
            self.record, self.size, self.sha, self.start = head.get("warc-segment-origin-id", ""), 0, None, head
        self.number = number
        self.size += len(data)
        revisit = head.get("warc-type") == "revisit"
        if self.sha and not revisit:
            self.sha.update(data)
        return {
            "record_id": self.record, "record_type": self.start.get("warc-type"), "url": self.start.get("warc-target-uri"),
            "refers_to": self.start.get("warc-refers-to"), "chunk_no": number - 1, "chunk": data,
            "payload_bytes": None if revisit or not self.sha else self.size,
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit
            else self.sha.hexdigest() if self.sha else None,
            "is_last": "warc-segment-number" not in head or "warc-segment-total-length" in head,
        }


def read_warc_chunks(spark: SparkSession, path: str, with_data: bool = True, batch_bytes: int = 4 << 20) -> DataFrame:
    """The chunks of all records in the gzip archives of a folder.

    payload_bytes and payload_digest cover the payload up to and including the chunk, so
    a record's last chunk has those of the whole payload. A revisit has the digest of the
    payload it stands for and no size. Chunks whose record began in another archive have
    neither. ``with_data=False`` leaves the chunks' bytes out.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
            ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("is_last", pa.bool_()),
        ])
        reader, rows, size = _Reader(), [], 0
        for batch in batches:
            for line in batch.column(0):
                row = reader.feed(line.as_py())
                if row:
                    size += len(row["chunk"]) + 200
                    rows.append(row if with_data else row | {"chunk": None})
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path, recursiveFileLookup=True)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, CHUNKS)


def read_warc_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: id, type, URL, size and digest of the payload, and what it refers to.

    A revisit has the size of the payload that it refers to.
    """
    chunks = read_warc_chunks(spark, path, with_data=False).where("is_last").drop("chunk", "chunk_no", "is_last")
    records = store_stage(chunks, f"{run_folder(spark)}/records")
    referred = records.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    sizes = records.join(referred, "record_id", "left_semi").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("stored_bytes")
    )
    return records.join(sizes, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "stored_bytes")
    ).drop("stored_bytes")
