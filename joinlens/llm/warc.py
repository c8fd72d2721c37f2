"""Web archives: write pages as WARC records, read them back, and keep a sorted capture index.

Records are built by column expressions, compressed one by one, and written by
Spark's text writer.  So archives go through the commit protocol, reach any file
system that Spark knows, and survive lost executors, and the offset in the
capture index leads straight to a record (:func:`read_record`).

Each archive yields a run of captures sorted by URL key and time.  Range
partitioning deals the runs out by key, and each task merges its slices of the
runs with a loser tree into one globally ordered history.  The number of ranges
follows the number of captures, so a task holds about the same number however many there are.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpoint_dir, checkpointed

ARCHIVE_BYTES = 32 << 20
# Captures that one task merges, and how many of a run it has unpacked at a time.
TASK_CAPTURES = 100_000
BUFFER_CAPTURES = 500
# A gzip member ends with the size of its content in four bytes, the highest last: zero for contents of this size at most.
MEMBER_BYTES = (1 << 24) - 1
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
CAPTURES = (
    "run string, url_key string, captured string, page_id long, url string, offset long,"
    " record_type string, payload_bytes long, payload_digest string, refers_to long"
)


def sha1_base32(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32: 32 letters of 5 bits, from 8 groups of 5 hex digits."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substr(F.sha1(text), i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(
        bits, lambda b: F.concat(*(F.substr(F.lit(BASE32), F.shiftright(b, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)))
    )
    return F.array_join(letters, "")


def compressed(record: bytes) -> bytes:
    """The gzip members of ``record`` without their last byte, a zero that the text writer adds as its line separator."""
    parts = []
    for at in range(0, len(record), MEMBER_BYTES):
        packer = zlib.compressobj(wbits=31)
        parts += [packer.compress(record[at : at + MEMBER_BYTES]), packer.flush()]
    return b"".join(parts)[:-1]


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record in batch["record"]:
            yield pa.RecordBatch.from_arrays([pa.array([compressed(record.as_py())], pa.binary())], ["member"])


def write_archives(
    pages: DataFrame, folder: str, captured: str | Column = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    ``page_id`` is written as a response; the others are revisits that refer to it.  A null html is
    an empty payload, and a null url leaves out the target URI.  ``page_id`` must be unique.
    ``captured`` is the time of all captures, or a column of ``pages`` with the time of each (null: 1970).
    """
    html = F.coalesce("html", F.lit(""))
    seen = pages.select("page_id", sha1_base32(html).alias("digest"), F.octet_length(html).cast("long").alias("n_bytes"))
    seen = checkpointed(seen)
    shared = seen.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = seen.join(shared, "digest", "left").select(
        "page_id", "digest", "n_bytes", F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")).alias("refers_to")
    )
    n_archives = int((seen.agg(F.sum("n_bytes")).first()[0] or 0) // ARCHIVE_BYTES) + 1
    time = F.coalesce(F.lit(captured), F.lit("1970-01-01T00:00:00Z"))
    rows = pages.select("page_id", "url", html.alias("html"), time.alias("captured")).repartition(n_archives, "page_id").join(revisits, "page_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    again = F.col("refers_to").isNotNull()
    length = F.octet_length("html").cast("string")
    body = F.when(again, "").otherwise(
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit(END), F.col("html"))
    )
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        line("WARC-Date", F.col("captured")),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("n_bytes").cast("string")),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        )).otherwise(F.lit("Content-Type: application/http; msgtype=response\r\n")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
        F.lit(END),
    )
    members = rows.select(record.cast("binary").alias("record")).mapInArrow(_compressed, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").option("compression", "none").text(folder)


def url_key(url: str) -> str:
    """The host's labels from last to first, then path and query, in lower case: pages of a site sort together."""
    try:
        parts = urlsplit(url.strip().lower())
    except ValueError:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", parts.netloc.rpartition("@")[2].partition(":")[0])
    return ",".join(reversed(host.split("."))) + ")" + (unquote(parts.path) or "/") + (f"?{parts.query}" if parts.query else "")


def read_record(archive: BinaryIO, offset: int) -> tuple[int, dict[str, str], bytes]:
    """``(end, headers, block)`` of the record at ``offset``; the next one starts at ``end``."""
    archive.seek(offset)
    content, fed, size = bytearray(), b"", None
    while size is None or len(content) < size:
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            fed = fed or archive.read(1 << 14)
            if not fed:
                raise ValueError(f"record at {offset} is cut off")
            content += unpacker.decompress(fed)
            fed = unpacker.unused_data
        if size is None:
            head = content.index(b"\r\n\r\n") + 4
            headers = dict(x.split(": ", 1) for x in content[: head - 4].decode().split("\r\n")[1:])
            size = head + int(headers["Content-Length"]) + len(END)
    return archive.tell() - len(fed), headers, bytes(content[head : size - len(END)])


def records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, headers, block)`` of each record of an archive."""
    at, size = 0, archive.seek(0, 2)
    while at < size:
        end, headers, block = read_record(archive, at)
        yield at, headers, block
        at = end


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda uri: int(uri.rpartition(":")[2].rstrip(">"))
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            run = []
            for offset, head, block in records(BytesIO(content.as_py())):
                if head["WARC-Type"] == "response":
                    payload = block.partition(b"\r\n\r\n")[2]
                    n_bytes, digest, refers = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
                else:
                    n_bytes, digest = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers = page(head["WARC-Refers-To"])
                url = head.get("WARC-Target-URI")
                run.append((path.as_py(), url_key(url or ""), head["WARC-Date"], page(head["WARC-Record-ID"]), url, offset, head["WARC-Type"], n_bytes, digest, refers))
            run.sort(key=lambda r: r[1:4])
            yield _batch(run)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [tuple(x.split()) for x in CAPTURES.split(",")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def merge_runs(runs: list[Iterable], key) -> Iterator:
    """The rows of sorted ``runs`` in order.  Each inner node of the tree keeps the loser of its match."""
    n = len(runs)
    heads, feeds = [], [iter(r) for r in runs]
    done = (1,)

    def take(i: int) -> tuple:
        row = next(feeds[i], None)
        return done if row is None else (0, key(row), i, row)

    heads = [take(i) for i in range(n)]
    losers = [0] * n

    def play(node: int) -> int:
        if node >= n:
            return node - n
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a][:3] <= heads[b][:3] else (b, a)
        return winner

    best = play(1) if n else 0
    while n and heads[best] is not done:
        yield heads[best][3]
        heads[best] = take(best)
        node = (best + n) // 2
        while node:
            if heads[losers[node]][:3] < heads[best][:3]:
                best, losers[node] = losers[node], best
            node //= 2


def _unpacked(run: list[pa.RecordBatch]) -> Iterator[tuple]:
    for part in run:
        for at in range(0, part.num_rows, BUFFER_CAPTURES):
            yield from zip(*(c.to_pylist() for c in part.slice(at, BUFFER_CAPTURES).columns), strict=True)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures in order.  A run lasts for as long as keys do not fall, so slices may arrive in any order."""
    runs: list[list[pa.RecordBatch]] = []
    latest = None
    for batch in batches:
        start = 0
        for at, key in enumerate(zip(*(batch[c].to_pylist() for c in ("url_key", "captured", "page_id")), strict=True)):
            if latest is None or key < latest:
                if at > start:
                    runs[-1].append(batch.slice(start, at - start))
                runs.append([])
                start = at
            latest = key
        if batch.num_rows:
            runs[-1].append(batch.slice(start))
    out = []
    for row in merge_runs([_unpacked(r) for r in runs], lambda r: r[1:4]):
        out.append(row)
        if len(out) == 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, ordered by URL key, time and page.

    Payload sizes and digests of responses are taken from the payloads read, those of
    revisits from their headers.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = checkpointed(archives.mapInArrow(_runs, CAPTURES))
    ranges = max(runs.count() // TASK_CAPTURES + 1, spark.sparkContext.defaultParallelism)
    return runs.repartitionByRange(ranges, "url_key", "captured", "page_id").mapInArrow(_merged, CAPTURES)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all web pages, read the archives back and report each page's record."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    folder = f"{checkpoint_dir(spark)}/archives-{spark.sql('SELECT uuid()').first()[0]}"
    write_archives(pages, folder)
    return capture_history(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured")
