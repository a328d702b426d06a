"""Web archives: convert legacy ARC files into WARC files, and read both.

ARC files state in their first block which fields each record header has
(version 1 or 2) and declare every record's length. The converter reads records
by those lengths and gives each what WARC asks for and ARC lacks: an
identifier, an ISO timestamp, a record type and a payload digest. Payloads that
occur more than once are stored once; the other records refer to that one.

Files are read whole by one task each, so keep them to a few hundred megabytes.
They are written by Spark's own text writer, with its guarantees when tasks are
lost or repeated, on any file system that Spark can reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
#: Header fields after the URL, by ARC version.
ARC_FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = """record_id string, record_type string, url string, ip string, date string, content_type string,
    http_headers string, payload binary, payload_bytes bigint, payload_digest string"""
WARC_SCHEMA = """record_id string, record_type string, url string, date string, refers_to string, http_headers string,
    payload binary, payload_bytes bigint, payload_digest string"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _stream(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP headers (empty if there are none) and payload of a record's content."""
    if not block.startswith(b"HTTP/"):
        return "", block
    ends = [(at, size) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0 for size in [len(mark)]]
    at, size = min(ends, default=(len(block), 0))
    return block[:at].decode("utf-8", "replace"), block[at + size :]


def warc_date(date: str) -> str:
    """ISO form of a 14-digit ARC timestamp; missing digits count as the earliest moment."""
    digits = "".join(filter(str.isdigit, date))[:14]
    digits += "19960101000000"[len(digits) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, the version block first. A cut-off last record is kept as far as it goes."""
    stream, version, position = _stream(content), "1", 0
    while line := stream.readline():
        if not line.strip():
            continue
        text = line.rstrip(b"\r\n").decode("utf-8", "replace")
        described = text.startswith("filedesc:")
        if described:
            version = "2" if text.count(" ") >= len(ARC_FIELDS["2"]) else "1"
        url, *values = text.rsplit(" ", len(ARC_FIELDS[version]))
        fields = dict(zip(ARC_FIELDS[version], values, strict=False))
        length = fields.get("length", "")
        block = stream.read(int(length)) if length.isdigit() else b""
        headers, payload = _split_http(block)
        identity = f"{text}\n{position}\n{payload_digest(block)}"
        position += 1
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, identity)}",
            "record_type": "warcinfo" if described else "response" if headers else "resource",
            "url": url, "ip": fields.get("ip"), "date": warc_date(fields.get("date", "")),
            "content_type": fields.get("content_type"), "http_headers": headers, "payload": payload,
            "payload_bytes": len(payload), "payload_digest": payload_digest(payload),
        }


def parse_warc(content: bytes) -> Iterator[dict]:
    """Records of one WARC file; the digest of a stored payload is computed anew."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        headers, payload = _split_http(stream.read(int(fields.get("content-length", 0))))
        revisit = fields.get("warc-type") == "revisit"
        http = dict(line.lower().partition(":")[::2] for line in headers.splitlines()[1:])
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "http_headers": headers, "payload": payload,
            "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        }


def _read(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[dict]], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    kinds = [{"binary": pa.binary(), "bigint": pa.int64()}.get(field.split()[1], pa.string()) for field in schema.split(",")]
    arrow = pa.schema(list(zip(names, kinds, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse(content.as_py()):
                    rows.append(row)
                    size += row["payload_bytes"] + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped."""
    return _read(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder, plain or gzipped.

    A revisit record has no payload of its own; its size is what its HTTP
    headers declare, its digest what the record states.
    """
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def _warc_text(records: DataFrame) -> Column:
    """The record up to its very last line feed, which the text writer adds."""
    revisit = F.col("record_type") == "revisit"
    http = F.when(F.col("http_headers") != "", F.concat("http_headers", F.lit("\r\n\r\n"))).otherwise("").cast("binary")
    block = F.concat(http, F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    kind = F.when(F.col("http_headers") != "", "application/http; msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.when(F.col("record_type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), "first_id", F.lit(">")))),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("Content-Type", kind),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(head.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string")


def convert_arc(spark: SparkSession, arc_path: str, folder: str, rank: Column, min_revisit_bytes: int = 0) -> str:
    """Write the records of ARC files as gzipped WARC files; returns their folder, a new one inside ``folder``.

    Among responses with equal payloads of at least ``min_revisit_bytes``
    bytes, the one with the largest ``rank`` (then the largest identifier) is
    stored and the others revisit it.
    """
    records = read_arc(spark, arc_path)
    repeated = (
        records.filter((F.col("record_type") == "response") & (F.col("payload_bytes") >= min_revisit_bytes))
        .select("payload_digest", F.struct(rank.alias("rank"), "record_id").alias("record"))
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("record").alias("record"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", F.col("record.record_id").alias("first_id"))
    )
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    repeated.write.parquet(f"{folder}/repeated")
    marked = records.join(
        spark.read.parquet(f"{folder}/repeated"),
        (F.col("payload_digest") == F.col("digest")) & (F.col("record_type") == "response"),
        "left",
    ).withColumn("record_type", F.when(F.col("first_id") != F.col("record_id"), "revisit").otherwise(F.col("record_type")))
    out = f"{folder}/warc"
    marked.select(_warc_text(marked).alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(out)
    return out


def archived_payloads(warc: DataFrame, key: Column) -> DataFrame:
    """For each response and revisit record: its key, payload size and digest, type, and the key of the record it refers to."""
    records = warc.filter(F.col("record_type").isin("response", "revisit")).select(
        key.alias("key"), "record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    stored = warc.filter("record_type = 'response'").select(F.col("record_id").alias("stored_id"), key.alias("stored_key"))
    return records.join(stored, F.col("refers_to") == F.col("stored_id"), "left").select(
        "key", "payload_bytes", "payload_digest", "record_type", F.col("stored_key").alias("refers_to")
    )
