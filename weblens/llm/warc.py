"""Web archives (WARC 1.1): writing captures, reading records back, and joining them into transactions.

A capture is a response (or a revisit of an equal payload), the request that
led to it, and a metadata record. Request and metadata name the response in
WARC-Concurrent-To; reading joins the three again over that identifier.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.tables import join_stored, store

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
                  "warc_date string, payload_digest string, payload_bytes long, payload binary, "
                  "fields map<string,string>")
_CRLF = "\r\n"


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, as WARC digests are written."""
    # 5 hex digits are 20 bits, which are 4 base32 digits.
    groups = [F.lpad(F.conv(F.substring(sha1, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, uri: Column, date: Column, content_type: str, block: Column,
            extra: Column | str = "") -> Column:
    extra = F.lit(extra) if isinstance(extra, str) else extra
    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}WARC-Type: {kind}{_CRLF}WARC-Record-ID: <"), record_id,
        F.lit(f">{_CRLF}WARC-Target-URI: "), uri, F.lit(f"{_CRLF}WARC-Date: "), date, F.lit(_CRLF), extra,
        F.lit(f"Content-Type: {content_type}{_CRLF}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(_CRLF * 2), block)


def _number_copies(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """``pages`` with a number added to the names of all but the first of equal rows.

    ``repeated`` has name and copies of the rows that repeat. These are merged
    and dealt out again in blocks, so many copies of one row don't meet in a task.
    """
    if repeated.isEmpty():
        return pages
    joined = join_stored(pages, repeated, "name", "left", F.lit(200))
    row = F.first(F.struct(*pages.columns, "copies")).alias("row")
    merged = joined.where("copies is not null").groupBy("name").agg(row).select("row.*")
    blocks = merged.withColumn("start", F.explode(F.expr("sequence(1, copies, 1000)"))).repartition("name", "start")
    copies = blocks.withColumn("copy", F.explode(F.expr("sequence(start, least(start + 999, copies))")))
    numbered = F.when(F.col("copy") > 1, F.concat_ws(":", "name", "copy")).otherwise(F.col("name"))
    return joined.where("copies is null").select(*pages.columns).unionByName(
        copies.withColumn("name", numbered).select(*pages.columns))


def write_captures(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", min_revisit_bytes: int = 0,
                   captured_at: Column | None = None) -> None:
    """Write three records for each page to gzip-compressed archives in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is written as a response and the others as
    revisits that refer to it; smaller payloads are always responses. A null
    payload is an empty one, a null url becomes the record's own identifier.
    Rows that repeat in id, url and payload are numbered within their
    identifiers, so each is a capture of its own.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    name = F.concat(F.lit("urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(":"),
                    F.substring(F.sha1(F.concat_ws("\n", "uri", "sha1")), 1, 16))
    uri = F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    # The digest is a column before it is used, so a payload is hashed once.
    pages = pages.select(F.col(id_column).alias("id"), uri.alias("uri"), payload.alias("payload"),
                         F.sha1(payload).alias("sha1"))
    pages = pages.select("id", "uri", "payload", "sha1", name.alias("name"))
    large = F.octet_length("payload") >= min_revisit_bytes
    counted = store(pages.groupBy("sha1", "id", "name", large.alias("large")).agg(F.count("*").alias("copies")), "captures")
    repeated = store(
        counted.where("large").groupBy("sha1").agg(
            F.max(F.struct("id", "name")).alias("latest"), F.sum("copies").alias("n")).where("n > 1").select(
            "sha1", F.col("latest.name").alias("original")), "repeated_payloads")
    pages = _number_copies(pages, counted.where("copies > 1").select("name", "copies"))
    pages = join_stored(pages, repeated, "sha1", "left", F.lit(200))

    date = F.date_format(captured_at if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.when(F.col("uri") == "", F.col("name")).otherwise(F.col("uri"))
    response_id = F.concat("name", F.lit(":response"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1")), F.lit(_CRLF))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_CRLF * 2))
    http = "application/http; msgtype="
    is_revisit = F.col("original").isNotNull() & (F.col("original") != F.col("name"))
    answer = F.when(is_revisit, _record(
        "revisit", response_id, uri, date, http + "response", head,
        F.concat(digest, F.lit(f"WARC-Profile: {REVISIT_PROFILE}{_CRLF}WARC-Refers-To: <"), "original",
                 F.lit(f":response>{_CRLF}")))).otherwise(_record(
                     "response", response_id, uri, date, http + "response", F.concat(head, "payload"), digest))
    linked = F.concat(F.lit("WARC-Concurrent-To: <"), response_id, F.lit(f">{_CRLF}"))
    request = _record("request", F.concat("name", F.lit(":request")), uri, date, http + "request",
                      F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{_CRLF * 2}")), linked)
    about = _record("metadata", F.concat("name", F.lit(":metadata")), uri, date, "application/warc-fields",
                    F.concat(F.lit("page-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(_CRLF)), linked)
    # Every record ends with two line breaks; the writer adds the last one.
    between = F.lit(_CRLF * 2)
    pages.select(F.concat(answer, between, request, between, about, F.lit(_CRLF))).write.text(
        path, compression="gzip", lineSep=_CRLF)


_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode("utf-8", "replace").lower(): v.decode("utf-8", "replace").strip() for k, v in _HEADER.findall(head)}


def _parse(head: bytes, block: bytes) -> tuple:
    h = _fields(head)
    payload, fields = block, {}
    kind = h.get("content-type", "")
    size = None
    if kind.startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        if h.get("warc-type") == "revisit":
            size = _fields(http_head).get("content-length")
    elif kind == "application/warc-fields":
        fields = _fields(block)
    digest = h.get("warc-payload-digest", "").rpartition(":")[2]
    if h.get("warc-type") != "revisit":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    ids = [h[k].strip("<>") if k in h else None for k in ("warc-concurrent-to", "warc-refers-to")]
    return (h.get("warc-record-id", "").strip("<>"), h.get("warc-type"), *ids, h.get("warc-target-uri"),
            h.get("warc-date"), digest or None, int(size) if size and size.isdigit() else len(payload), payload, fields)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed archives below ``path``, with RECORD_COLUMNS.

    Archives are streamed line by line through Spark's reader, so they can be
    in any store it reaches and a task holds one record at a time. Digest and
    size are taken from the payload itself; a revisit has those of the
    payload it stands for. Archives must be compressed: Spark would cut plain
    ones inside a record, which raises an error here. A record that is cut
    off by the end of its file is left out.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").cast("binary").alias("line"), F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, rest = None, b""
        for batch in batches:
            if not batch.num_rows:
                continue
            if max(batch.column("start").to_pylist()) > 0:
                raise ValueError("an archive was split; compress archives with gzip")
            files, lines = batch.column("file").to_numpy(), batch.column("line").to_pylist()
            cuts = [0, *[k for k in range(1, len(lines)) if files[k] != files[k - 1]], len(lines)]
            records = []
            for start, stop in zip(cuts, cuts[1:]):
                if files[start] != file:
                    file, rest = files[start], b""
                data = b"\n".join([rest + lines[start], *lines[start + 1 : stop], b""])
                at = 0
                while (blank := data.find(b"\r\n\r\n", at)) >= 0:
                    head = data[at:blank]
                    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
                    end = blank + 4 + (int(size[1]) if size else 0)
                    if end > len(data):
                        break
                    records.append(_parse(head, data[blank + 4 : end]))
                    at = end + 4
                rest = data[at:]
            if records:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names)

    types = [*[pa.string()] * 7, pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    return lines.mapInArrow(run, RECORD_COLUMNS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, response, request, metadata, each a struct of the record's columns.

    Records that name another in concurrent_to belong to that one's capture.
    ``response`` holds a response or revisit record. A part that is missing
    from the archives is null; of records repeated within a capture one is
    taken. Leave out ``payload`` before this call where it isn't needed, as
    the records are shuffled by capture.
    """
    record = F.struct(*records.columns)

    def part(*kinds: str) -> Column:
        return F.first(F.when(F.col("record_type").isin(*kinds), record), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("response", "revisit").alias("response"), part("request").alias("request"),
        part("metadata").alias("metadata"))
