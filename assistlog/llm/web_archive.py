"""WARC archives, written from a table of pages and read back in splits.

Every record is a gzip member of its own.  Tasks read byte ranges of the files: each looks for the bytes that begin a member,
accepts a candidate only if it decodes to a WARC header, and owns the records that start in its range, reading past its end
to finish the last.
"""

from __future__ import annotations

import datetime as dt
import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.session import scratch_dir

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 18
LEAST_SHARED = 100
RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
Batches = Iterable[pa.RecordBatch]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member.  A revisit keeps the HTTP header, with the length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{name}", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({} if refers_to is None else {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _members(date: str) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Each record without its last byte, which is zero: below 16 MB a member ends in the zero high byte of
    its length, and a longer one is followed by an empty member."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                member = record(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                yield pa.record_batch({"member": [(member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]]})

    return run


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Writes a record for every page.  Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest id is
    a response and the others revisit it; all others are responses.  Null payloads are empty.

    Spark's text writer commits the files, so a repeated task leaves none behind; its line separator is the zero byte that ends each member.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("id") > F.col("first"), F.col("first")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = rows.select("id", "url", "payload", "digest", "refers_to").mapInArrow(_members(date), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _header(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _parsed(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    named = _header(head)
    http, _, payload = rest[: int(named["content-length"])].partition(b"\r\n\r\n")
    digest = named.get("warc-payload-digest", "")
    return {
        "record_id": named["warc-record-id"].strip("<>"),
        "record_type": named["warc-type"],
        "target_uri": named.get("warc-target-uri"),
        "payload_digest": digest.removeprefix("sha256:"),
        "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
        "payload_bytes": int(_header(http).get("content-length", len(payload))),
        "payload": payload,
    }


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records of a file that start from ``start`` up to, not including, ``end``."""
    at, held = start, b""
    while at < end:
        if len(held) < 512:
            file.seek(at + len(held))
            held += file.read(READ_BYTES)
        found = held.find(MAGIC)
        if found < 0:
            if len(held) < 512:
                return
            at, held = at + len(held) - 2, held[-2:]
            if len(held) + at >= end + 2:
                return
            file.seek(at + 2)
            more = file.read(READ_BYTES)
            if not more:
                return
            held += more
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        if len(held) < 512:
            file.seek(at + len(held))
            held += file.read(READ_BYTES)
        if not _starts_record(held):
            at, held = at + 1, held[1:]
            continue
        member, parts, used = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not held:
                file.seek(at + used)
                held = file.read(READ_BYTES)
                if not held:
                    raise EOFError(f"record at byte {at} is cut off")
            parts.append(member.decompress(held))
            used += len(held) - len(member.unused_data)
            held = member.unused_data
        yield _parsed(b"".join(parts))
        at += used


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace(":/", ":///", 1))


def _seekable(uri: str) -> bool:
    """True when tasks can open the file's store themselves; other stores are known to Spark alone."""
    try:
        return bool(_located(uri))
    except (OSError, ValueError):
        return False


def _read_whole(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            data = content.as_buffer()
            for found in records_in_range(pa.BufferReader(data), 0, data.size):
                yield pa.RecordBatch.from_pylist([found], schema=READ_SCHEMA)


def _read(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = _located(row["path"])
            with store.open_input_file(path) as file:
                for found in records_in_range(file, row["start"], row["end"]):
                    yield pa.RecordBatch.from_pylist([found], schema=READ_SCHEMA)


READ_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archive(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the gzip-compressed WARC files in ``folder``.  ``payload_bytes`` is the length of the whole payload, also
    for revisits, which hold none.

    Files are read in ranges of ``split_bytes``.  In a store that only Spark can open, each file is read whole by one task, and may have up to 2 GB."""
    whole = spark.read.format("binaryFile").load(folder).where("length > 0")
    files = whole.select("path", "length")
    one = files.first()
    if one is not None and not _seekable(one["path"]):
        return whole.select("content").mapInArrow(_read_whole, RECORDS)
    starts = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Archives every page and returns what its record says: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    folder = folder or scratch_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    page = lambda c: F.try_to_number(F.nullif(F.substring_index(c, ":", -1), F.lit("")), F.lit("9" * 19)).cast("long")
    response = F.col("record_type") == "response"
    return read_archive(spark, folder, split_bytes).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
