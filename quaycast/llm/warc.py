"""Web archive records: write captures as WARC files, read them back, assemble transactions.

A capture is written as three records: the response (or a revisit of an earlier response with an
equal payload), the request, and metadata. Request and metadata name the response in their
``WARC-Concurrent-To`` field; reading joins the three on it into one nested row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import new_path, table

CRLF = "\r\n"
#: How each record starts. The line breaks before it are left out: a separator that starts like the text
#: around it is missed now and then by the line reader.
BOUNDARY = "WARC/1.1\r\n"
#: Payloads below this many bytes are always stored in full.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, warc_type string, concurrent_to string, target_uri string, "
                 "fields map<string,string>, http_head string, payload binary, payload_bytes bigint, "
                 "payload_digest string")


def _record(warc_type: str, record_id, fields: list, content_type: str, block):
    """SQL text of one record without its closing line breaks; null field values leave the field out."""
    head = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {warc_type}{CRLF}WARC-Record-ID: <urn:uuid:"), record_id,
            F.lit(f">{CRLF}")]
    for name, value in fields:
        line = F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\\r\\n]+", " "), F.lit(CRLF))
        head.append(F.coalesce(line, F.lit("")))
    head += [F.lit(f"Content-Type: {content_type}{CRLF}Content-Length: "),
             F.octet_length(block).cast("string"), F.lit(CRLF * 2), block]
    return F.concat(*head)


def write_captures(pages: DataFrame, path: str, capture_date: str = "2024-01-01T00:00:00Z") -> str:
    """Write one capture per row of ``pages`` (page_id, url, html) as gzip-compressed WARC files.

    The payload is the html in UTF-8, empty for null. Of captures with equal payloads of at least
    100 bytes, the one with the smallest page_id is stored as a response and the others as
    revisits that refer to it; should the same page_id come again with that payload, each of its
    rows is a response. Null page_ids come last. Other columns of ``pages`` are not read. An empty
    table makes an archive without records. Returns ``path``, which must not exist yet.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256),
                             "size": F.octet_length("html").cast("long")})
    known = F.coalesce("page_id", F.lit(2 ** 63 - 1))
    first = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min(F.struct(known.alias("page_id"), "url")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn(
        "again", F.coalesce(F.col("first.page_id") != known, F.lit(False)))
    rows = rows.withColumn("capture", F.uuid())
    rows = rows.withColumns({"id_request": F.uuid(), "id_metadata": F.uuid()})
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    about = [("WARC-Date", F.lit(capture_date)), ("WARC-Target-URI", F.col("url")),
             ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))]
    beside = [("WARC-Date", F.lit(capture_date)), ("WARC-Target-URI", F.col("url")),
              ("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), "capture", F.lit(">")))]
    kind = "application/http;msgtype="
    response = _record("response", F.col("capture"), about, f"{kind}response", F.concat(http, "html"))
    revisit = _record("revisit", F.col("capture"), about + [
        ("WARC-Profile", F.lit(REVISIT_PROFILE)), ("WARC-Refers-To-Target-URI", F.col("first.url")),
        ("WARC-Refers-To-Date", F.lit(capture_date))], f"{kind}response", http)
    request = _record("request", F.col("id_request"), beside, f"{kind}request", F.lit(f"GET / HTTP/1.1{CRLF * 2}"))
    notes = F.concat(
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)), F.lit("")),
        F.when(F.col("again"), F.concat(F.lit("refers-to-page-id: "), F.col("first.page_id").cast("string"),
                                        F.lit(CRLF))).otherwise(F.lit("")))
    metadata = _record("metadata", F.col("id_metadata"), beside, "application/warc-fields", notes)
    end = F.lit(CRLF * 2)
    # The text writer ends each row with a line feed, which completes the last record's line breaks.
    text = F.concat(F.when(F.col("again"), revisit).otherwise(response), end, request, end, metadata,
                    F.lit("\r\n\r"))
    rows.select(text.alias("value")).write.option("compression", "gzip").text(path)
    return path


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n") if b":" in line)
    return {k.decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _bare(uri: str | None) -> str | None:
    return uri and uri.strip("<>")


def _parse(head: bytes, block: bytes) -> dict:
    fields = _fields(head)
    http_head, payload = None, block
    if fields.get("Content-Type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http_head = http.decode("utf-8", "replace")
    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    if fields.get("WARC-Type") == "revisit":  # carries no payload; its fields describe the full one
        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
        size = int(_fields(http_head.encode()).get("Content-Length", 0)) if http_head else 0
    return {"record_id": _bare(fields.get("WARC-Record-ID")), "warc_type": fields.get("WARC-Type"),
            "concurrent_to": _bare(fields.get("WARC-Concurrent-To")), "target_uri": fields.get("WARC-Target-URI"),
            "fields": list(fields.items()), "http_head": http_head, "payload": payload, "payload_bytes": size,
            "payload_digest": digest}


def parse_fragments(fragments):
    """Records of the pieces between boundaries, in file order. A payload may hold the boundary
    itself; pieces are put together until a record has the length that it states."""
    boundary, pending = BOUNDARY.encode(), None
    for piece in fragments:
        if pending is None and not piece.strip():
            continue  # before a file's first record
        pending = piece if pending is None else pending + boundary + piece
        head, _, block = pending.partition(b"\r\n\r\n")
        length = int(_fields(head).get("Content-Length", 0))
        if len(block) < length:
            continue
        yield _parse(head, block[:length])
        pending = None
    if pending is not None:
        raise ValueError("the archive ends within a record")


def _parse_batches(batches):
    kind = pa.schema([("record_id", pa.string()), ("warc_type", pa.string()), ("concurrent_to", pa.string()),
                      ("target_uri", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
                      ("http_head", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string())])
    rows, size = [], 0
    for record in parse_fragments(x for batch in batches for x in batch.column(0).to_pylist()):
        rows.append(record)
        size += len(record["payload"])
        if len(rows) == 2000 or size > 1 << 24:
            yield pa.RecordBatch.from_pylist(rows, schema=kind)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=kind)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed WARC files under ``path``, one row each. A compressed file
    is read by one task from start to end, so records come in file order there."""
    lines = spark.read.option("lineSep", BOUNDARY).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(_parse_batches, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (a response or revisit record) with the ``request``
    and ``metadata`` record that are concurrent to it, null where the archive has none. Several
    concurrent records of a kind give the one with the smallest id."""
    inner = F.struct(*[c for c in records.columns])
    kinds = {"request": F.col("warc_type") == "request", "metadata": F.col("warc_type") == "metadata"}
    out = records.where(F.col("warc_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"), inner.alias("response"))
    for name, wanted in kinds.items():
        side = records.where(wanted & F.col("concurrent_to").isNotNull()).groupBy(
            F.col("concurrent_to").alias("capture")).agg(F.min_by(inner, "record_id").alias(name))
        out = out.join(side, "capture", "left")
    return out


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back, and list what each capture holds: payload size and
    digest, whether it is a response or revisits one, and the page it refers to."""
    path = write_captures(table(spark, root, "pages"), new_path(spark, "warc"))
    records = read_records(spark, path).select(
        "record_id", "warc_type", "concurrent_to", "payload_bytes", "payload_digest",
        F.col("fields")["WARC-Target-URI"].alias("url"),
        F.when(F.col("warc_type") == "metadata", F.col("payload").cast("string")).alias("notes"))
    note = lambda name: F.regexp_extract("metadata.notes", f"(?m)^{name}: (-?\\d+)", 1).try_cast("long")
    return assemble_transactions(records).select(
        note("page-id").alias("page_id"), F.col("response.payload_bytes"), F.col("response.payload_digest"),
        F.col("response.warc_type").alias("record_type"), note("refers-to-page-id").alias("refers_to"),
        F.col("response.url"))
