"""WARC archives: exact round trips on small pages, odd ones included."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest

from kerbside.llm.archive import read_archive, write_archive, write_warc

PAGES = "page_id bigint, url string, html string, sha256 string, payload string"
LONG, NEXT = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60, "<p>other</p>" * 100_000


def rows():
    pages = [(1, "u:1", LONG), (2, "u:2", LONG), (9, None, LONG), (3, "u:3", NEXT), (4, "u 4\r\nX: y", "x" * 999), (5, "u:5", "x" * 999),
             (6, "u:6", None), (7, "u:7", ""), (None, "u:8", LONG), (9, None, LONG), (10, "u:10", "y" * 1000), (11, "u:11", "y" * 1000)]
    return [(*page, "x", "y") for page in pages]


def parsed(data: bytes):
    """(headers, HTTP body) of each record, by the lengths that the records state."""
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines)
        block, data = data[:int(fields["Content-Length"])], data[int(fields["Content-Length"]):]
        assert data[:4] == b"\r\n\r\n"
        data = data[4:]
        yield fields, block.split(b"\r\n\r\n", 1)[1]


def test_pages_come_back_whole(spark, tmp_path):
    write_archive(spark.createDataFrame(rows(), PAGES), f"{tmp_path}/a")
    records = read_archive(spark, f"{tmp_path}/a")
    expected = []
    for page_id, _, html, *_ in rows():
        data = (html or "").encode()
        largest = max(p for p, _, h, *_ in rows() if (h or "") == (html or "") and p is not None)
        first = largest if len(data) >= 1000 and largest != page_id else None
        expected.append((page_id, data, len(data), hashlib.sha1(data).hexdigest(), "revisit" if first else "response", first))
    got = [(r.page_id, bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == len({h or "" for _, _, h, *_ in rows()})

    write_warc(records, f"{tmp_path}/warc")
    found = [record for name in glob.glob(f"{tmp_path}/warc/part-*") for record in parsed(open(name, "rb").read())]
    assert len(found) == len(expected)
    responses = {f["WARC-Record-ID"]: body for f, body in found if f["WARC-Type"] == "response"}
    for fields, body in found:
        whole = body if fields["WARC-Type"] == "response" else responses[fields["WARC-Refers-To"]]
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(whole).digest()).decode()
    assert {f.get("WARC-Target-URI") for f, _ in found} >= {None, "u%204%0D%0AX:%20y"}


def test_damaged_and_empty_archives(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES), f"{tmp_path}/none")
    assert read_archive(spark, f"{tmp_path}/none").count() == 0
    write_archive(spark.createDataFrame(rows()[:1], PAGES), f"{tmp_path}/b")
    name = spark.read.parquet(f"{tmp_path}/b/payloads").first().sha256
    spark.createDataFrame([(name, b"changed")], "sha256 string, payload binary").write.mode("overwrite").parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{tmp_path}/b").collect()
