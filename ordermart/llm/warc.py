"""WARC archives written and read through a chunked record table.

A payload is never handled whole: it is cut into rows of record identifier,
chunk number and at most ``CHUNK`` bytes.  Every row becomes one gzip member
of the archive, and carries its record and chunk number in the member's
comment field, so archives can be split anywhere between members and read in
parallel.  On reading, the chunks of a long record meet again in order, and
its digest is carried on from chunk to chunk.

The files are written by Spark's text writer, hence to any store that Spark
reaches.  It ends every row with a separator, for which an empty gzip member
is taken; the result is an ordinary ``.warc.gz`` file but for its name.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.store import stored

CHUNK = 1 << 18
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
TEXT_OPTIONS = {"lineSep": EMPTY_MEMBER.decode("latin-1"), "encoding": "ISO-8859-1"}
RECORD = ("page_id long, record_id string, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string")


def decide_records(pages: DataFrame, name: str, payload: str = "html", key: str = "page_id",
                   url: str = "url", least_bytes: int = 0) -> DataFrame:
    """One row per page: page_id, url, payload (binary, NULL for revisits),
    payload_bytes, sha1 (hex), record_type, refers_to and record_no.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is the response and the others revisit it; rows that
    repeat that id are responses too.  NULL payloads are empty; NULL ids are
    greater than any other.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        body.alias("payload"), F.octet_length(body).cast("long").alias("payload_bytes"),
                        F.sha1(body).alias("sha1"))
    firsts = stored(rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1", "payload_bytes")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
                    .select("sha1", F.col("payload_bytes").alias("size"), "first"), name)
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    joined = rows.join(firsts.withColumnRenamed("sha1", "key"),
                       (F.col("sha1") == F.col("key")) & (F.col("payload_bytes") == F.col("size")), "left")
    return joined.select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "payload_bytes", "sha1",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
        F.monotonically_increasing_id().alias("record_no"))


def chunk_table(records: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The records' payloads as rows of at most ``chunk`` bytes, in order."""
    last = F.greatest(F.lit(0), F.expr(f"(coalesce(octet_length(payload), 0) - 1) div {chunk}")).cast("int")
    return (records.withColumn("last_chunk", last)
            .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("last_chunk"))))
            .withColumn("payload", F.substring("payload", F.col("chunk_no") * chunk + 1, F.lit(chunk))))


def gzip_member(data: bytes, comment: str) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    return b"".join([b"\x1f\x8b\x08\x10\0\0\0\0\0\xff", comment.encode("ascii"), b"\0", packer.compress(data),
                     packer.flush(), struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)])


def open_member(member: bytes) -> tuple[str, bytes]:
    end = member.index(b"\0", 10)
    data = zlib.decompress(memoryview(member)[end + 1:-8], -15)
    if struct.unpack("<I", member[-8:-4])[0] != zlib.crc32(data):
        raise ValueError("a member of the archive is damaged")
    return member[10:end].decode("ascii"), data


def record_head(row: dict) -> bytes:
    """WARC and HTTP headers of a record, up to its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n")
    revisit = row["record_type"] == "revisit"
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    url = (row["url"] or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:record:{row['record_no']}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if row["page_id"] is not None:
        lines.append(f"X-Page-ID: {row['page_id']}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"X-Refers-To-Page-ID: {row['refers_to']}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode("utf-8")


def write_archives(records: DataFrame, path: str, chunk: int = CHUNK) -> None:
    """Write the records of ``decide_records`` as archives into a new folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for row in batch.to_pylist():
                parts = [record_head(row)] if row["chunk_no"] == 0 else []
                parts.append(row["payload"] or b"")
                if row["chunk_no"] == row["last_chunk"]:
                    parts.append(b"\r\n\r\n")
                place = f"{row['record_no']} {row['chunk_no']} {row['last_chunk']}"
                members.append(gzip_member(b"".join(parts), place))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    members = chunk_table(records, chunk).mapInArrow(pack, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.options(**TEXT_OPTIONS).text(path)


def parse_head(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields of a record, and where its payload begins."""
    warc = data.index(b"\r\n\r\n") + 4
    http = data.index(b"\r\n\r\n", warc) + 4
    fields = dict(line.split(": ", 1) for line in data[:warc].decode("utf-8").split("\r\n") if ": " in line)
    fields |= {f"HTTP {k}": v for k, v in (line.split(": ", 1) for line in
                                           data[warc:http].decode("ascii").split("\r\n") if ": " in line)}
    return fields, http


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """record_no, chunk_no, last_chunk and data of every member in a folder."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [open_member(m) for m in batch["member"].to_pylist()]
            places = [tuple(map(int, place.split())) for place, _ in opened]
            columns = [pa.array([p[k] for p in places], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([d for _, d in opened], pa.binary())],
                                             names=["record_no", "chunk_no", "last_chunk", "data"])

    lines = spark.read.options(**TEXT_OPTIONS).text(path).select(F.col("value").cast("binary").alias("member"))
    return lines.where(F.length("member") > 0).mapInArrow(
        unpack, "record_no long, chunk_no int, last_chunk int, data binary")


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from chunks in order: the payload's digest and size are carried
    from chunk to chunk and checked against the header."""
    fields, digest, size = {}, None, 0
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            data, start = row["data"], 0
            if row["chunk_no"] == 0:
                fields, start = parse_head(data)
                digest, size = hashlib.sha1(), 0
            body = memoryview(data)[start:len(data) - 4 * (row["chunk_no"] == row["last_chunk"])]
            digest.update(body)
            size += len(body)
            if row["chunk_no"] < row["last_chunk"]:
                continue
            stated, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["HTTP Content-Length"])
            revisit = fields["WARC-Type"] == "revisit"
            if not revisit and (size, base64.b32encode(digest.digest()).decode()) != (length, stated):
                raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
            page, refers = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
            out.append({"page_id": page and int(page), "record_id": fields["WARC-Record-ID"][1:-1],
                        "record_type": fields["WARC-Type"], "refers_to": refers and int(refers),
                        "payload_bytes": length, "payload_digest": stated})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder: page_id, record_id,
    record_type, refers_to, payload_bytes and payload_digest (base32), both of
    the full payload.  A record that does not match its digest is an error."""
    chunks = read_chunks(spark, path)
    short = chunks.where("last_chunk = 0").mapInArrow(summarize, RECORD)
    long = (chunks.where("last_chunk > 0").repartition("record_no")
            .sortWithinPartitions("record_no", "chunk_no").mapInArrow(summarize, RECORD))
    return short.unionByName(long)
