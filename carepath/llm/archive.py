"""Web pages as WARC archives, with long records in segments.

Writing: each page becomes an HTTP response with chunked transfer framing.
Pages with equal payloads are written once; the others refer to the first. A
record longer than a segment is continued in further records that name its
origin. The archives are plain WARC files written by Spark's text writer, so
they can lie in any store that Spark writes to.

Reading: records are read file by file. Continuations are grouped by their
origin, ordered by segment number, checked against the total length and
joined; then the transfer framing is taken off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carepath.llm.storage import saved

VERSION = b"WARC/1.1"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 16 * 1024
RECORDS_AT_ONCE = 200

RECORD = ("record_id string, record_type string, uri string, header_digest string, refers_to string, "
          "segment int, total_length long, message binary")
PAGE = "record_id string, record_type string, uri string, header_digest string, refers_to string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(block: bytes, **headers) -> bytes:
    lines = [VERSION] + [f"WARC-{k.replace('_', '-')}: {v}".encode() for k, v in headers.items() if v is not None]
    kind = b"application/http; msgtype=response"
    lines += [b"Content-Type: " + kind, b"Content-Length: %d" % len(block), b"", block]
    return b"\r\n".join(lines)


def _chunked(payload: bytes) -> bytes:
    chunks = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP message without its transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    return _unchunked(body) if re.search(rb"(?i)transfer-encoding:\s*chunked", head) else body


def _page_records(page: pd.Series, segment_bytes: int, date: str) -> Iterator[bytes]:
    payload = page.payload.encode()
    common = {"Date": date, "Target_URI": quote(page.url, safe=":/?#[]@!$&'()*+,;=%~") if page.url else None,
              "Payload_Digest": "sha1:" + payload_digest(payload)}
    if page.refers_to is not None:
        yield _record(HTTP, Type="revisit", Record_ID=f"<{page.record_id}>", Refers_To=f"<{page.refers_to}>",
                      Profile=SAME_PAYLOAD, **common)
        return
    message = HTTP + _chunked(payload)
    cuts = [message[i:i + segment_bytes] for i in range(0, len(message), segment_bytes)]
    yield _record(cuts[0], Type="response", Record_ID=f"<{page.record_id}>",
                  Segment_Number=1 if len(cuts) > 1 else None, **common)
    for n, cut in enumerate(cuts[1:], 2):
        yield _record(cut, Type="continuation", Record_ID=f"<{page.record_id}:{n}>", Date=date,
                      Segment_Origin_ID=f"<{page.record_id}>", Segment_Number=n,
                      Segment_Total_Length=len(message) if n == len(cuts) else None)


def write_archives(pages: DataFrame, path: str, date: str, segment_bytes: int = 32 * 1024,
                   least_revisit: int = 0, files_of: int = 20_000) -> None:
    """Write rows (page_id, url, html) as WARC files of up to ``files_of`` pages under ``path``.

    Of the pages with equal payloads of at least ``least_revisit`` bytes, the
    one with the smallest page_id is written in full and the others as
    revisits of it. A null html is an empty payload; a null url is left out.
    Rows with a null page_id are written in full. A page given twice is
    written twice, whatever its length. ``date`` is the time of capture in the
    headers.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    digest = F.sha1("payload")
    name = lambda page_id, d: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), d)
    digests = saved(pages.where(F.octet_length("payload") >= least_revisit).where("page_id is not null")
                    .select("page_id", digest.alias("digest")), "warc")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = saved(digests.join(firsts, "digest").where("page_id > first").select(
        F.col("page_id").alias("_page_id"), F.col("digest").alias("_digest"),
        name(F.col("first"), F.col("digest")).alias("refers_to")).distinct(), "warc")
    named = pages.withColumn("digest", digest).join(
        revisits, (F.col("page_id") == F.col("_page_id")) & (F.col("digest") == F.col("_digest")), "left")
    # Nothing refers to a page without an id, and there may be many with one text.
    record_id = F.concat(name(F.col("page_id"), F.col("digest")),
                         F.when(F.col("page_id").isNull(), F.concat(F.lit(":"), F.expr("uuid()"))).otherwise(""))
    named = named.select(record_id.alias("record_id"), "url", "payload", "refers_to")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), RECORDS_AT_ONCE):
                rows = batch.iloc[at:at + RECORDS_AT_ONCE].itertuples(index=False)
                yield pd.DataFrame({"record": [r for p in rows for r in _page_records(p, segment_bytes, date)]})

    # The text writer puts out the bytes as they are and ends each record as WARC asks.
    (named.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", files_of).text(path))


def _records(content: bytes) -> Iterator[tuple]:
    """The records of one archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" \
        else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        get = lambda k: headers[k].strip("<>") if k in headers else None
        total = headers.get("warc-segment-total-length")
        yield (get("warc-segment-origin-id") or get("warc-record-id"), headers["warc-type"], get("warc-target-uri"),
               (get("warc-payload-digest") or "").removeprefix("sha1:") or None, get("warc-refers-to"),
               int(headers.get("warc-segment-number", 0)), int(total) if total else None, block)


def _parsed(archives: DataFrame, segmented: bool) -> DataFrame:
    """Records that are whole, decoded, or those that are segments, as they are."""
    names = [f.split()[0] for f in (RECORD if segmented else PAGE).split(", ")]

    def rows(content: bytes) -> Iterator[tuple]:
        for r in _records(content):
            if segmented and r[5]:
                yield r
            elif not segmented and not r[5]:
                yield (*r[:5], http_payload(r[7]) if r[1] == "response" else None)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                block = []
                for r in rows(content):
                    block.append(r)
                    if len(block) == RECORDS_AT_ONCE:
                        yield pd.DataFrame(block, columns=names)
                        block = []
                yield pd.DataFrame(block, columns=names)

    return archives.mapInPandas(parse, RECORD if segmented else PAGE)


def _assemble(segments: pd.DataFrame) -> pd.DataFrame:
    """A record from its segments, as often as all of them are there; null
    payload if one is missing or the length is wrong."""
    times = segments["segment"].value_counts().min()
    segments = segments.drop_duplicates("segment").sort_values("segment")
    first, message = segments.iloc[0], b"".join(segments["message"])
    whole = (segments["segment"].tolist() == list(range(1, len(segments) + 1))
             and segments["total_length"].max() == len(message))
    return pd.DataFrame([[first.record_id, first.record_type, first.uri, first.header_digest, first.refers_to,
                          http_payload(message) if whole else None]] * times,
                        columns=[f.split()[0] for f in PAGE.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records under ``path``: record_id, record_type,
    uri, header_digest, refers_to (a record_id) and payload.

    The payload of a revisit is null, as is that of a record with a missing
    segment or a wrong total length. A record that was written twice comes back
    twice.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    segments = _parsed(archives, segmented=True)
    return _parsed(archives, segmented=False).union(segments.groupBy("record_id").applyInPandas(_assemble, PAGE))


@F.pandas_udf(StringType())
def _digest(payload: pd.Series) -> pd.Series:
    return payload.map(lambda p: None if p is None else payload_digest(p))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives written by ``write_archives`` say of each page:
    page_id, payload_bytes, payload_digest, record_type, and refers_to, the
    page that a revisit repeats. Length and digest are those of the payload
    as read, a revisit's those of the page it refers to."""
    page_id = lambda record_id: F.nullif(F.split_part(record_id, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    found = saved(read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        _digest("payload").alias("payload_digest")), "warc")
    full = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = found.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to").join(
        full, "refers_to", "left").select(found.columns)
    return found.where("record_type = 'response'").union(revisits).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id(F.col("refers_to")).alias("refers_to"))
