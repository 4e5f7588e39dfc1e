"""Web archives are written, read back and resolved.  All pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pytest

from logsift.llm import warc

PAGES = "id long, uri string, payload string"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def archived(spark, rows, path, **options):
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(rows, PAGES), **options), path)
    return warc.read_archives(spark, path)


def test_repeated_pages_become_revisits(spark, scratch):
    tricky = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>\n\r"
    rows = [(9, "u9", "same"), (3, "u3", "same"), (5, None, "same"), (4, "a\r\nWARC-Type: x", tricky), (7, "u7", None), (8, "u8", ""), (1, "u1", "long " * 300_000)]
    got = {r.id: r for r in archived(spark, rows, f"{scratch}/a").collect()}
    first = {"same": 3, "": 7}
    for i, uri, text in rows:
        text = text or ""
        target = first.get(text, i)
        r = got[str(i)]
        assert (r.record_type, r.refers_to) == (("response", None) if target == i else ("revisit", str(target)))
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), digest(text))
        assert r.payload is None if target != i else bytes(r.payload) == text.encode()
        assert r.uri == (uri and uri.replace("\r\n", "%0D%0A"))


def test_short_payloads_repeated_rows_and_rows_without_id(spark, scratch):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (3, "u", "abcd"), (4, "u", "abcd"), (None, "u", "abcd"), (4, "u", "other")]
    got = archived(spark, rows, f"{scratch}/b", min_bytes=4).collect()
    assert sorted((r.id or "", r.payload_bytes, r.refers_to or "") for r in got) == [
        ("", 4, ""), ("1", 3, ""), ("2", 3, ""), ("3", 4, ""), ("3", 4, ""), ("4", 4, "3"), ("4", 5, "")
    ]
    assert archived(spark, [], f"{scratch}/none").count() == 0


def test_bytes_of_an_archive(spark, scratch):
    one = spark.createDataFrame([(1, "http://a.example/", "hé")], PAGES)
    warc.write_archives(warc.resolve_revisits(one), f"{scratch}/c", datetime(2020, 1, 2, tzinfo=timezone.utc))
    (file,) = [p for p in Path(f"{scratch}/c").glob("part-*.gz") if gzip.decompress(p.read_bytes())]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\nhé"
    assert gzip.decompress(file.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha1:{digest('hé')}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(http.encode())}\r\n\r\n{http}\r\n\r\n"
    )


def test_a_cut_archive_is_an_error(spark, scratch):
    Path(f"{scratch}/cut.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"))
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_archives(spark, f"{scratch}/cut.gz").collect()


def test_archived_pages_of_a_folder(spark, scratch):
    rows = [(2, "u", "x"), (1, "u", "x"), (3, "u", "y")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = warc.page_archives(spark, scratch)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, digest("x"), "response", None), (2, 1, digest("x"), "revisit", 1), (3, 1, digest("y"), "response", None)
    ]
