"""Web captures as WARC files, read back and merged into one index in URL order."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.common import stored

CRLF = "\r\n"
# What the standard calls a revisit that found the same payload again.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Rows that one task merges; each takes about 1 kB.
RANGE_ROWS = 200_000
INDEX = (
    "url_key string, captured_at timestamp, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, file string, record_offset long"
)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, records_per_file: int = 4096) -> None:
    """Writes a WARC record for each of ``pages (page_id, url, html, captured_at)`` to gzipped files in ``folder``.

    Of equal payloads of at least ``least_bytes``, that with the smallest page_id is stored
    as a response and the others as revisits of it, which keep the length and digest but
    not the payload.  Rows that repeat the smallest page_id are all responses, and so are all
    rows of a payload that only has null ids.  A null html is an empty payload.  Other
    columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", "url", "captured_at", html.alias("html")).select(
        "*", F.octet_length("html").cast("long").alias("size"), F.sha2("html", 256).alias("digest")
    )
    firsts = stored(
        captures.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null")
        .select("digest", "first")
    )
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), "size", F.lit(2 * CRLF))
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("html")))
    # Line breaks in a header value would start another header.
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.when(revisits, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    records = captures.join(firsts, "digest", "left").withColumn("block", block)
    lines = records.select(F.concat(header, F.lit(2 * CRLF), "block")).write
    lines.option("maxRecordsPerFile", records_per_file).text(folder, compression="gzip", lineSep=2 * CRLF)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """An index row for each record of the WARC files in ``folder``, in key order within a file.

    Each response is checked against its digest.  ``url_key`` is the URL with its host name
    reversed, so that hosts of a domain lie together.  ``record_offset`` counts bytes of the
    uncompressed file.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, _ARROW[k]) for n, k in (c.strip().split() for c in INDEX.split(","))])
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                run = sorted(_records(path.as_py(), io.BytesIO(content.as_buffer())), key=_key)
                yield pa.RecordBatch.from_pylist(run, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(indexed, INDEX)


_ARROW = {"string": pa.string(), "long": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}


def _key(row: dict) -> tuple:
    """The order of captures: URL key, time, page; missing values come first."""
    return tuple((row[c] is not None, row[c]) if row[c] is not None else (False,) for c in ("url_key", "captured_at", "page_id"))


def _records(path: str, content: io.BytesIO) -> Iterator[dict]:
    with gzip.GzipFile(fileobj=content) as archive:
        while True:
            offset = archive.tell()
            if not archive.readline():
                return
            fields = _fields(archive)
            block = io.BytesIO(archive.read(int(fields["content-length"])))
            archive.read(4)
            block.readline()
            size, payload = int(_fields(block)["content-length"]), block.read()
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
            if fields["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                raise ValueError(f"the payload at {offset} in {path} does not match its digest")
            url, date = fields.get("warc-target-uri"), fields.get("warc-date")
            yield {
                "url_key": url_key(url),
                "captured_at": date and datetime.strptime(date, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc),
                "page_id": _page(fields["warc-record-id"]),
                "url": url,
                "payload_bytes": size,
                "payload_digest": digest,
                "record_type": fields["warc-type"],
                "refers_to": _page(fields.get("warc-refers-to", "")),
                "file": path,
                "record_offset": offset,
            }


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := lines.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b": ")
        fields[name.decode().lower()] = value.decode()
    return fields


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def url_key(url: str | None) -> str | None:
    """``https://www.example.com/A?b`` as ``com,example,www)/A?b``; odd URLs stay as they are."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else url


def merge_index(index: DataFrame) -> DataFrame:
    """All captures of ``index`` in the order of URL key, time and page.

    Rows go to ranges of the order; page ids are part of it, so that the captures of one
    busy URL spread over several.  Their number follows from that of the rows, so that each fits
    in a task.  Within a range, the sorted runs of the archives are merged by a loser tree.
    """
    index = stored(index)
    ranges = index.count() // RANGE_ROWS + 1

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, last, schema = [], None, None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                key = _key(row)
                if last is None or key < last:
                    runs.append([])
                runs[-1].append((key, row))
                last = key
        rows = []
        for _, row in merge_runs(runs):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return index.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merged, INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The items ``(key, value)`` of sorted ``runs`` in order, by a tree of losers.

    Inner nodes keep the loser of each match, so a new item only meets those on its way up.
    """
    heads = [iter(run) for run in runs]
    items = [next(head, None) for head in heads]

    def beats(a: int, b: int) -> bool:
        if items[a] is None or items[b] is None:
            return items[b] is None and items[a] is not None
        return (items[a][0], a) < (items[b][0], b)

    k = len(runs)
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and items[best] is not None:
        yield items[best]
        items[best] = next(heads[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
