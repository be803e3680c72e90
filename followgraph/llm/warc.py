"""Deduplicated WARC archives: equal payloads are stored once and revisited.

Only headers (id, digest, size) are shuffled to find which page first had a
payload. That page becomes a ``response`` record; later ones with the same
payload become ``revisit`` records that refer to it and hold no payload.
Archives are written by Spark's text writer, one record a row, so a failed task
leaves nothing behind; each file holds a bounded number of records.

Of equal payloads of at least ``min_bytes`` bytes, the smallest page id is the
response; rows that repeat that id are responses too. Null html is an empty
payload, and a null url becomes ``urn:page:ID``. White space in a url is
percent-encoded. A null page id is read back as null; it precedes no other, so
it is a response only where no page with an id has its payload. An empty table
gives an archive without records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.storage import stored
from followgraph.llm.text import whole

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BREAK = "\r\n"
#: Records in one archive file; readers load a file at a time.
RECORDS_PER_FILE = 4_000
#: Revisits that may be broadcast to the pages; more are joined by shuffle.
BROADCAST_REVISITS = 500_000


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in base 32: 40 bits, or 8 characters, at a time."""
    digest = F.sha1(data)
    letters = []
    for group in range(4):
        number = F.conv(F.substring(digest, 10 * group + 1, 10), 16, 10).cast("bigint")
        for shift in range(35, -1, -5):
            place = F.shiftright(number, shift).bitwiseAND(F.lit(31)) + 1
            letters.append(F.substr(F.lit(BASE32), place.cast("int"), F.lit(1)))
    return F.concat(*letters)


def _record_id(page_id: Column) -> Column:
    """A record id that a page has in every run."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("null"))))
    parts = [F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(page_id, refers_to)`` of every page whose payload another one had first."""
    payload = whole("html")
    headers = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    headers = headers.where(F.col("size") >= min_bytes)
    firsts = headers.groupBy("digest", "size").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")
    )
    return (
        headers.join(firsts.where("n > 1"), ["digest", "size"])
        .where("refers_to is not null and not page_id <=> refers_to")
        .select("page_id", "refers_to")
        .distinct()
    )


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``."""
    revisits = stored(find_revisits(pages, min_bytes), "revisits")
    revisits = revisits.select(F.col("page_id").alias("revisit_id"), "refers_to")
    few = revisits.count() <= BROADCAST_REVISITS
    resolved = pages.select("page_id", "url", whole("html").alias("html")).join(
        F.broadcast(revisits) if few else revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")), "left"
    )
    revisit = F.col("refers_to").isNotNull()
    url = F.coalesce(F.col("url"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("null"))))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=UTF-8{BREAK}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(BREAK * 2),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("html"))),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("refers_to"))),
        "WARC-Profile": F.when(
            revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    head = F.concat_ws(BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    records = resolved.withColumn("block", block).select(F.concat(head, F.lit(BREAK * 2), "block").alias("value"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, lineSep=BREAK * 2)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(BREAK)[1:]
        fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]
        at += 4  # two line breaks end a record


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``; revisits as they stand, without payload."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [_row(*record) for record in parse_records(content.as_py())]
                for start in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_pylist(rows[start : start + 500], _SCHEMA)

    files = spark.read.schema("path string, modificationTime timestamp, length bigint, content binary").format(
        "binaryFile"
    )
    return files.load(path).select("content").mapInArrow(
        run, "record_id string, page_id bigint, record_type string, refers_to_record string, "
        "payload_digest string, payload_bytes bigint, html string"
    )


_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "html": pa.string(),
    }
)


def _row(fields: dict[str, str], block: bytes) -> dict:
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    row = {
        "record_id": fields["warc-record-id"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "record_type": fields["warc-type"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
    }
    if row["record_type"] == "response":
        payload = block[block.index(b"\r\n\r\n") + 4 :]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {row['record_id']} does not match its payload digest")
        row |= {"payload_bytes": len(payload), "html": payload.decode()}
    return row


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record with the size of its full payload and, for revisits, the page it refers to."""
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("first_bytes"))
    )
    return records.drop("html").join(responses, "refers_to_record", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
