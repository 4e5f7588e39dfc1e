"""Web archives (WARC) in which repeated pages are stored once.

Headers (id, payload digest, length) are shuffled by digest.  The record with
the smallest id of each payload becomes the response, and the others are joined
to it and become revisits: they keep their headers and refer to the response
instead of repeating its payload.  The archives are gzip text files, which any
WARC reader accepts; here a stream of lines is put together again by the
lengths that the headers state, so an archive of any size takes little memory.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import bound_batches, stored
from logsift.session import fresh_dir
from logsift.sources.lines import read_table

LINE = "\r\n"
RECORD_SCHEMA = "id string, uri string, date string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_URN = "urn:record:"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a text or binary column in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    # Five bits make a digit: 15 or 10 hexadecimal digits become 12 or 8 digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``records`` (id, uri, payload) with ``payload_bytes, payload_digest`` and ``refers_to``.

    Of records with equal payloads of at least ``min_bytes`` bytes, all but
    the one with the smallest id refer to it; ``refers_to`` is NULL for the
    others.  A NULL payload counts as empty.  Records without an id, and those
    that share the smallest id, refer to nothing.  Payloads are not moved to
    find the repeats, and they are moved by id, never by content.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    measured = records.withColumn("payload", payload).withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": sha1_base32(payload)})
    headers = stored(measured.select("id", "payload_digest", "payload_bytes"), "headers")
    shared = headers.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
    shared = shared.filter("refers_to < last").select(F.struct("payload_digest").alias("same"), "refers_to")
    revisits = headers.join(shared, F.struct("payload_digest") == F.col("same")).filter("id > refers_to")
    revisits = stored(revisits.select(F.struct("id", "payload_digest").alias("revisit"), "refers_to").distinct(), "revisits")
    return measured.join(revisits, F.struct("id", "payload_digest") == F.col("revisit"), "left").drop("revisit")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks in the value are escaped."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _urn(record: Column) -> Column:
    return F.concat(F.lit(f"<{_URN}"), F.url_encode(record.cast("string")), F.lit(">"))


def write_archives(resolved: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write records from ``resolve_revisits`` as gzip archives with new headers; ``path`` must not exist yet.

    ``date`` is the capture time stated in the headers, now by default.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(LINE * 2))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.coalesce(_urn(F.col("id")), F.lit(f"<{_URN}>"))),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-Date", F.lit((date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", _urn(F.col("refers_to"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", (F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
    )
    record = F.concat(head, F.lit(LINE), F.col("http"), F.when(revisit, "").otherwise(F.col("payload")))
    resolved.withColumn("http", http).select(record.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split(LINE)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(head: bytes, block: bytes, payloads: bool) -> dict[str, object]:
    fields = _fields(head)
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":  # what was left out is described by the headers
        size, digest, payload = int(_fields(http).get("content-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "id": fields["warc-record-id"].strip("<>"), "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "record_type": fields["warc-type"],
        "refers_to": fields.get("warc-refers-to", "").strip("<>"), "payload_bytes": size, "payload_digest": digest, "payload": payload if payloads else None,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of gzip archives under ``path``.

    Digest and length of a response are those of the payload found; a revisit
    states them in its headers and has no payload.  Without ``payloads`` that
    column stays NULL.  ``uri`` comes back as written, line breaks escaped.  A
    cut or damaged archive stops the job with an error.
    """
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[bytes] = []
        held = wanted = 0
        for batch in batches:
            pieces.append(b"\n".join(batch.column(0).to_pylist()) + b"\n")
            held += len(pieces[-1])
            if held < wanted:  # a long record goes on
                continue
            data, at, found = b"".join(pieces), 0, []
            while (body := data.find(b"\r\n\r\n", at) + 4) > 3:
                if not data.startswith(b"WARC/", at):
                    raise ValueError("archive does not go on with a record")
                end = body + int(_fields(data[at : body - 2])["content-length"])
                wanted = end + 4 - at
                if end + 4 > len(data):
                    break
                if b"application/http" in data[at:body]:
                    found.append(_parsed(data[at : body - 4], data[body:end], payloads))
                at, wanted = end + 4, 0
            pieces, held = [data[at:]], len(data) - at
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)
        if held:
            raise ValueError("archive ends inside a record")

    bound_batches(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("value"))
    found = lines.mapInArrow(records, RECORD_SCHEMA)
    own = {c: F.nullif(F.when(F.startswith(c, F.lit(_URN)), F.try_url_decode(F.replace(c, F.lit(_URN), F.lit("")))).otherwise(F.col(c)), F.lit("")) for c in ("id", "refers_to")}
    return found.withColumns(own)


def page_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every page of the ``pages`` table and list the records that the archives hold.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the page that a revisit repeats).  The
    archives lie in ``out_dir``, or in a new folder of the shared one.
    """
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = out_dir or fresh_dir(spark, "archives")
    write_archives(resolve_revisits(pages), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
