"""Web archives with segmented records.

``write_archives`` stores payloads as WARC files: HTTP responses in chunked transfer
framing, long ones cut into a first segment and continuation records, and repeated
payloads as revisits without a body. ``read_archives`` puts segments together by the
identifier of their first record, in the order of their numbers, checks the total
length and takes the chunk framing off.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.shared_tables import SharedTables

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Bounds a file, which is read as a whole, to some 70 MB before compression.
RECORDS_PER_FILE = 4096
#: Shorter payloads are always stored, as a revisit would not save anything.
LEAST_REVISIT_BYTES = 100

_END = b"\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size + 2
        if not size:
            return b"".join(parts)
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2 : at - 2])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record up to its closing blank lines. Line breaks in values become spaces."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + _END + block


def _records(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("record_id", "target_uri", "payload", "digest", "refers_to")]
            out, size = [], 0
            for row in zip(*columns):
                record_id, uri, payload, digest, refers_to = (x.as_py() for x in row)
                fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}"}
                if refers_to:
                    fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
                else:
                    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                fields["Content-Type"] = "application/http; msgtype=response"
                segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
                if len(segments) > 1:
                    fields["WARC-Segment-Number"] = 1
                out.append(_record(fields, segments[0]))
                for number, segment in enumerate(segments[1:], 2):
                    last = number == len(segments)
                    out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None}, segment))
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return write


def write_archives(records: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write ``record_id, target_uri, payload, digest, refers_to`` as gzipped WARC files.

    ``record_id`` is a unique URI. A row with ``refers_to``, the URI of a record with the
    same payload, is stored as a revisit. A record ends in two line breaks, which are the
    line ends of Spark's text files.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = records.mapInArrow(_records(stamp), "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", _END.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, their names in lower case, and block of each record of an open WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        file.read(len(_END))
        yield fields, block


_RECORD = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, origin_id string, segment long, total_bytes long, block binary"
_FIELDS = ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri", "warc-payload-digest", "warc-segment-origin-id")


def _parsed(segmented: bool):
    """Rows of all whole records, or of all segments."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _RECORD.split(", "))])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    if ("warc-segment-number" in fields) == segmented:
                        number, total = (fields.get(f"warc-segment-{x}") for x in ("number", "total-length"))
                        rows.append((*(fields[f].strip("<>") if f in fields else None for f in _FIELDS), number and int(number), total and int(total), block))
                        size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return parse


def _payloads(blocks: pa.Array) -> pa.Array:
    """Payload and stated length of HTTP responses given as lists of segments."""
    rows = []
    for segments in blocks:
        head, _, body = b"".join(segments.as_py()).partition(_END)
        fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
        if fields.get(b"transfer-encoding") == b"chunked":
            body = dechunked(body)
        rows.append({"payload": body, "stated": int(fields.get(b"content-length", len(body)))})
    return pa.array(rows, pa.struct([("payload", pa.binary()), ("stated", pa.int64())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in a folder of gzipped WARC files.

    Returns ``record_id, record_type, refers_to, target_uri, payload_digest, payload,
    payload_bytes``. A revisit has an empty payload and the stated length and digest of
    the one that it refers to. Only segments are shuffled; a record that lacks one, or
    whose length differs from the total, has a null payload and length.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(_parsed(False), _RECORD).select("record_id", "record_type", "refers_to", "target_uri", "payload_digest", F.array("block").alias("blocks"))
    head = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = (
        files.mapInArrow(_parsed(True), _RECORD)
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(*map(head, ("record_type", "refers_to", "target_uri", "payload_digest")), F.max("total_bytes").alias("total"), F.max("segment").alias("last"), F.sum(F.length("block")).alias("got"), F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))
        .withColumn("blocks", F.when((F.col("got") == F.col("total")) & (F.size("parts") == F.col("last")), F.col("parts.block")))
    )
    records = whole.unionByName(joined.select(whole.columns))
    response = F.arrow_udf(_payloads, "payload binary, stated long")(F.coalesce("blocks", F.array().cast("array<binary>")))
    records = records.withColumn("response", F.when(F.col("blocks").isNotNull(), response))
    digest = F.regexp_replace("payload_digest", "^sha256:", "")
    return records.select(
        "record_id", "record_type", "refers_to", "target_uri", digest.alias("payload_digest"), F.col("response.payload").alias("payload"),
        F.when(F.col("record_type") == "revisit", F.col("response.stated")).otherwise(F.length("response.payload").cast("long")).alias("payload_bytes"),
    )


def archive_pages(pages: DataFrame, path: str) -> None:
    """Archive ``page_id, url, html``; later pages with the payload of an earlier one become revisits.

    A null html is an empty payload. Repeated rows are archived each; those with the id
    of the first page of a payload, and those without an id, as responses.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    firsts = SharedTables(spark, "archived-payloads").write(firsts.where("first < last").select("digest", "first"), "firsts")
    urn = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    records = rows.join(firsts, "digest", "left").select(
        F.concat(F.coalesce(urn(F.col("page_id")), F.lit("urn:page:")), F.lit(":"), F.monotonically_increasing_id().cast("string")).alias("record_id"),
        F.col("url").alias("target_uri"), "payload", "digest", F.when(F.col("page_id") > F.col("first"), urn(F.col("first"))).alias("refers_to"),
    )
    write_archives(records, path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and report each record as it is read back."""
    path = SharedTables(spark, "archives").path("warc")
    archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda name: F.split(name, ":")[2].try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )
