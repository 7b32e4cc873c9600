"""Web archives as chunked record tables.

A payload longer than a chunk is written as WARC segments: one record with the page's
headers, then continuation records.  Every row that Spark handles is thus one chunk, on
the way out and back in, and digests grow from chunk to chunk; no task holds a whole record.
Archives are written and read by Spark's text source, whose line separator is the empty
line that ends a WARC record, so any store that Spark can reach will do.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()),
                    ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])


def mark_revisits(pages: DataFrame, *, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 1000) -> DataFrame:
    """``id``, ``sha256`` and ``refers_to`` of each page whose payload another page holds.

    Of equal payloads of at least ``min_bytes`` that with the largest id is the original.
    Only hashes are shuffled, and equal ones are merged before that.
    """
    body = F.encode(payload_col, "UTF-8")
    prints = pages.where(F.octet_length(payload_col) >= min_bytes).select(F.col(id_col).alias("id"), F.sha2(body, 256).alias("sha256"))
    first = prints.groupBy("sha256").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return prints.join(first, "sha256").where("id < refers_to").distinct()


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 1000, chunk_bytes: int = 1 << 20) -> None:
    """One gzip WARC file for each partition of ``pages`` in the new folder ``path``.

    A null payload is empty and a null URL leaves out its header.  Control characters and
    blanks in a URL are written as %20.  Rows that repeat an id and payload are all written.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\x00-\x20\x7f]", "%20").alias("url"),
                        F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8").alias("body"))
    revisits = mark_revisits(pages, id_col=id_col, payload_col=payload_col, min_bytes=min_revisit_bytes)
    rows = rows.withColumn("sha256", F.sha2("body", 256)).join(revisits, ["id", "sha256"], "left")
    size, revisit = F.octet_length("body"), F.col("refers_to").isNotNull()
    chunks = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(size / chunk_bytes))).cast("int")
    pieces = F.transform(F.sequence(F.lit(1), chunks), lambda n: F.struct(
        n.alias("chunk"), F.substring("body", (n - 1) * chunk_bytes + 1, F.when(revisit, 0).otherwise(chunk_bytes)).alias("piece")))
    rows = rows.select("id", "url", "refers_to", size.alias("size"), F.sha1("body").alias("sha1"), chunks.alias("chunks"),
                       F.explode(pieces).alias("part")).select("*", "part.*")
    revisit, piece = F.col("refers_to").isNotNull(), F.col("piece")
    first, several = F.col("chunk") == 1, F.col("chunks") > 1
    page = F.concat(F.lit("<urn:page:"), "id", F.lit(">"))

    def header(name: str, value, when=None):
        line = F.concat(F.lit(f"{name}: "), value)
        return line if when is None else F.when(when, line)

    block = F.length(piece) + F.when(first, len(HTTP)).otherwise(0)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        header("WARC-Record-ID", F.when(first, page).otherwise(F.concat(F.lit("<urn:page:"), "id", F.lit(":"), "chunk", F.lit(">")))),
        header("WARC-Date", F.lit(now)), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1"), first),
        header("X-Payload-Length", F.col("size"), revisit),
        header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), revisit),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">")), revisit),
        header("WARC-Segment-Number", F.col("chunk"), several), header("WARC-Segment-Origin-ID", page, ~first),
        header("WARC-Segment-Total-Length", F.col("size") + len(HTTP), several & (F.col("chunk") == F.col("chunks"))),
        header("Content-Type", F.lit("application/http; msgtype=response"), first), header("Content-Length", block))
    text = F.concat(F.encode(F.concat(head, F.lit(END), F.when(first, HTTP).otherwise("")), "UTF-8"), piece)
    rows.select(text.cast("string").alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Payload:
    """What has been seen so far of the record whose chunks are being read."""

    def __init__(self, head: dict):
        self.record_id, self.kind, self.refers_to = head["warc-record-id"], head["warc-type"], head.get("warc-refers-to")
        self.digest, self.size, self.chunk = hashlib.sha1(), 0, 0
        self.stated = (int(head["x-payload-length"]), head["warc-payload-digest"].removeprefix("sha1:")) if self.kind == "revisit" else None

    def add(self, data: bytes, last: bool) -> dict:
        self.digest.update(data)
        self.size += len(data)
        self.chunk += 1
        size, digest = self.stated or (self.size, self.digest.hexdigest())
        return {"record_id": self.record_id, "record_type": self.kind, "refers_to": self.refers_to, "chunk": self.chunk,
                "data": data, "payload_bytes": size, "payload_digest": digest, "last": last}


def _chunks(lines, keep_data: bool):
    """Rows for each record, from the stretches between a file's empty lines."""
    payload, lines = None, iter(lines)
    for line in lines:
        line = line.lstrip(b"\r\n")
        if not line.startswith(b"WARC/"):
            continue
        head = dict((k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in line.decode("utf-8", "replace").split("\r\n")[1:]))
        want, block = int(head["content-length"]), bytearray()
        while True:  # the block's own empty lines were taken for separators
            block += next(lines, b"") + END.encode()
            if len(block) >= want:
                break
        data = bytes(block[:want])
        if head["warc-type"] in ("response", "revisit"):
            payload, data = _Payload(head), data.partition(END.encode())[2]
        elif head["warc-type"] != "continuation" or payload is None:
            continue
        row = payload.add(data, "warc-segment-number" not in head or "warc-segment-total-length" in head)
        yield row if keep_data else row | {"data": None}


def read_archives(spark: SparkSession, path: str, *, keep_data: bool = True) -> DataFrame:
    """The chunk table of all response and revisit records under ``path``.

    Columns: record_id, record_type, refers_to, chunk (from 1), data, and payload_bytes and
    payload_digest (SHA-1) up to and with this chunk; ``last`` marks the whole payload.  A
    revisit has one row, with no data and the size and digest of the payload it refers to.
    Segments of a record must follow each other in one file, as ``write_archives`` puts them.
    """
    def parse(batches):
        rows = []
        for row in _chunks((line for batch in batches for line in batch.column("value").to_pylist()), keep_data):
            rows.append(row)
            if len(rows) >= (16 if keep_data else 4096):
                yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    lines = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(parse, "record_id string, record_type string, refers_to string, chunk int, data binary, payload_bytes bigint, payload_digest string, last boolean")
