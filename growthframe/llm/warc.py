"""Web archives of stored pages, and a globally ordered index of their captures.

Pages are written as WARC records, a repeated payload only once: later copies become
``revisit`` records that refer to the first. Reading the archives back gives one run of
index entries per file, sorted by URL key and time. The runs are dealt out by key range,
and each task merges its part of all runs with a loser tree, so the index as a whole is
ordered by URL and capture time although no task ever holds it.
"""
from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.corpus import fields, read_table, spread, written
from growthframe.session import work_dir

#: Payloads below this many bytes are stored each time.
LEAST_SHARED = 100
#: One archive is read back by one task, so its size is bounded: records, and unpacked bytes on average.
RECORDS_PER_FILE, BYTES_PER_FILE = 10_000, 64 << 20
#: Index entries that one task merges.
ENTRIES_PER_MERGE = 200_000
#: WARC requires a date; this one stands for an unknown capture time.
NO_DATE = "1970-01-01T00:00:00Z"

_END = "\r\n\r\n"

ENTRIES = fields(("url_key", T.StringType()), ("captured", T.StringType()), ("page_id", T.LongType()),
                 ("payload_bytes", T.LongType()), ("payload_digest", T.StringType()),
                 ("record_type", T.StringType()), ("refers_to", T.LongType()), ("file", T.StringType()),
                 ("offset", T.LongType()), ("length", T.LongType()))
RUNS = T.StructType([*ENTRIES.fields, T.StructField("place", T.LongType())])


def _records(pages: DataFrame) -> DataFrame:
    """One column with the text of each record, but for the two line ends that close it."""
    date = (F.coalesce(F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                       F.lit(NO_DATE)) if "captured_at" in pages.columns else F.lit(NO_DATE))
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.regexp_replace(
        "url", r"[\x00-\x20\x7F]", ""), F.lit("")).alias("url"), date.alias("date"), html.alias("html"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    # written first, so that a payload that many pages share can be split over tasks in the join
    shared = written(pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                     line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"),
                     F.when(again, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return pages.join(shared, "digest", "left").withColumn("block", block).select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        F.when(again, line("WARC-Refers-To", name("first"))).otherwise(""),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))
        .otherwise(""),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block")).alias("value"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html[, captured_at])`` as gzipped WARC files in the folder ``path``.

    Any store that Spark writes to will do: each record is one row of text, and the "line
    separator" is the pair of line ends that closes a record.
    """
    size = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)))).first()[0] or 0
    _records(spread(pages)).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", max(1, min(RECORDS_PER_FILE, int(BYTES_PER_FILE / (size + 500))))).text(path)


def url_key(url: str) -> str:
    """A key that sorts URLs by site: host labels from the right, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", host)
    port = "" if port in (None, 80, 443) else f":{port}"
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, block, offset and length of every record of one archive, unpacked one by one."""
    at = 0
    while first := archive.readline():
        head, size = {}, len(first)
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"the record at {at} ends within its headers")
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name], size = value, size + len(line)
        block = archive.read(int(head["Content-Length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at {at} does not end where its length says")
        size += 2 + len(block) + 4
        yield head, block, at, size
        at += size


def _number(name: str | None) -> int | None:
    digits = name[len("<urn:x-page:"):-1] if name else ""
    return int(digits) if digits else None


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted run of index entries for each archive; payloads are checked against their digests."""
    for batch in batches:
        for path, packed in zip(batch.column("path").to_pylist(), batch.column("content")):
            run = []
            for head, block, offset, length in read_records(gzip.open(pa.BufferReader(packed.as_buffer()))):
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                http, _, payload = block.partition(b"\r\n\r\n")
                if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: the payload at {offset} does not match its digest")
                run.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], _number(head["WARC-Record-ID"]),
                            int(http.rpartition(b" ")[2]), digest, head["WARC-Type"],
                            _number(head.get("WARC-Refers-To")), path.rpartition("/")[2], offset, length))
            run.sort(key=_order)
            columns = [*zip(*run), range(len(run))] if run else [()] * len(RUNS)
            yield pa.record_batch([pa.array(c, pa.string() if f.dataType == T.StringType() else pa.int64())
                                   for c, f in zip(columns, RUNS)], names=RUNS.names)


def merge_runs(runs: list[list], order=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match, so after an entry leaves, its successor
    plays only the matches between its leaf and the top.
    """
    k = len(runs)
    if not k:
        return
    feeds = [iter(run) for run in runs]
    heads = [next(feed, None) for feed in feeds]
    keys = [None if head is None else (order(head), at) for at, head in enumerate(heads)]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] < keys[b]

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if k > 1 else 0
    while keys[top] is not None:
        yield heads[top]
        heads[top] = next(feeds[top], None)
        keys[top] = None if heads[top] is None else (order(heads[top]), top)
        node = (top + k) // 2
        while node:
            if beats(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(row[7], []).append(row)
    for run in runs.values():
        run.sort(key=lambda row: row[-1])  # the shuffle may deliver parts of a run in any order
    merged: list[tuple] = []

    def block() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.string() if f.dataType == T.StringType() else pa.int64())
                                for c, f in zip(zip(*merged), ENTRIES)], names=ENTRIES.names)

    for row in merge_runs(list(runs.values())):
        merged.append(row[:-1])
        if len(merged) == 10_000:
            yield block()
            merged = []
    if merged:
        yield block()


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all archives in the folder ``path``, in order of URL key, capture time and page.

    Returns ``url_key, captured, page_id, payload_bytes, payload_digest, record_type,
    refers_to, file, offset, length``, one row per record; offsets count unpacked bytes.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = written(files.mapInArrow(_runs, RUNS), "capture-runs")
    merges = max(runs.count() // ENTRIES_PER_MERGE + 1, spark.sparkContext.defaultParallelism)
    return runs.repartitionByRange(merges, "url_key", "captured", "page_id").mapInArrow(_merge, ENTRIES)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html, ...)`` as archives and return their capture index.

    ``path`` is a new folder, by default below the shared work folder. A NULL ``html`` is an
    empty payload and a NULL ``url`` an empty one. Of equal payloads of 100 bytes or more,
    the smallest ``page_id`` is the response and the others revisit it; rows that repeat that
    id are responses too. A row without ``page_id`` has NULL there and is always a response.
    ``captured_at`` (timestamp) is used where there is one; further columns are not read. An
    empty input gives an empty result.
    """
    spark = pages.sparkSession
    path = path or f"{work_dir(spark)}/growthframe-llm/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    return capture_index(spark, path)


def corpus_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all stored pages of a corpus folder and index the archives."""
    return archive_pages(read_table(spark, tables_dir, "pages"))
