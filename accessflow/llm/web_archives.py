"""WARC archives without repeated payloads.

Pages with equal payloads are written once as a response; the others become
revisit records that refer to it. Only headers (a payload's digest, size and
page id) are grouped to find the originals. The records then get fresh headers
and are written in parallel as uncompressed WARC 1.1 files, which
``read_archives`` reads back by their content lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm.tables import read_corpus, stored
from accessflow.session import new_run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
_BATCH_BYTES = 8 << 20


def resolve_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add payload_bytes, payload_digest (SHA-256), record_type, refers_to and refers_to_url.

    Of the pages with equal payloads of ``min_bytes`` or more, the one with the
    smallest page_id is the response and the others revisit it. A NULL payload
    is an empty one. Rows that repeat the smallest page_id are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    headers = pages.withColumns({
        "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha2(payload, 256)})
    originals = stored(
        headers.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
        .agg(F.min(F.struct("page_id", "url")).alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select("payload_digest", "original"), "archive-originals")
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return headers.join(originals, "payload_digest", "left").withColumns({
        "record_type": F.when(revisits, "revisit").otherwise("response"),
        "refers_to": F.when(revisits, F.col("original.page_id")),
        "refers_to_url": F.when(revisits, F.col("original.url")),
    }).drop("original")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, left out when the value is NULL; white space in it becomes one space."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"\s+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(resolved: DataFrame, path: str, records_per_file: int = 2000) -> None:
    """Write one WARC record per row of ``resolve_revisits`` to the new folder ``path``.

    Spark's text writer stores a string's bytes as they are; the two line ends
    that close a record are its separator.
    """
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(F.col("record_type") == "response", F.coalesce("html", F.lit(""))).otherwise("")
    revisit = F.col("record_type") == "revisit"
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    length = F.octet_length(http) + F.octet_length(body)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.lit("<urn:page:>"))),
        _header("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", length.cast("string")),
        F.lit("\r\n"), http, body)
    resolved.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", records_per_file).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _records(content: memoryview) -> Iterator[tuple]:
    at = 0
    while at < len(content):
        step = 4096
        while (end := bytes(content[at:at + step]).find(b"\r\n\r\n")) < 0:
            if at + step >= len(content):
                raise ValueError(f"a WARC record at byte {at} has no end of headers")
            step *= 4
        head = _fields(bytes(content[at:at + end]))
        start, length = at + end + 4, int(head["content-length"])
        block = bytes(content[start:start + length])
        if len(block) < length:
            raise ValueError(f"a WARC record at byte {at} is cut off")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head.get("warc-payload-digest", "").partition(":")[2]
        size = int(_fields(http).get("content-length", len(payload)))
        if head["warc-type"] == "response":
            size, found = len(payload), hashlib.sha256(payload).hexdigest()
            if digest != found:
                raise ValueError(f"the payload of {head['warc-record-id']} does not have its digest")
        yield (head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"), head.get("warc-refers-to"),
               digest, size, payload)
        at = start + length + 4


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = re.findall(r"(\w+) (?:string|long|binary)", RECORD)
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    for batch in batches:
        for content in batch["content"]:
            rows, held = [], 0
            for row in _records(memoryview(content.as_buffer())):
                rows.append(row)
                held += len(row[-1])
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``; a damaged record raises.

    Sizes and digests of responses are checked against their payload; those of
    revisits are the original's, as their headers give them.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as deduplicated archives, and list the records read back."""
    path = new_run_dir(spark, "archives")
    write_archives(resolve_revisits(read_corpus(spark, root, "pages").select("page_id", "url", "html")), path)
    page = r"<urn:page:(-?\d+)>"
    return read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"))
