"""Web archives: round trip, and records of other writers put together."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tessera.llm import warc


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 3000)
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 40
    html = [None, "", "short", "short", "a" * 99, "a" * 99, "b" * 100, "b" * 100, "é" * 50, "é" * 50, "é" * 50] + [long] * 60 + ["x" * 300_000]
    # Made-up pages with odd addresses.
    urls = [None, "", "http://[x", "https://a.org/é b?q=1\r\nX: y#z"]
    rows = [(i - 3, urls[i % 4], h, "c") for i, h in enumerate(html)]
    rows += [rows[20], rows[6]]
    pages = spark.createDataFrame(rows, "page long, url string, html string, record_id string").repartition(5)
    folder = str(tmp_path / "files")
    warc.write_warc(pages, folder, "page", "url", "html").write.parquet(str(tmp_path / "list"))
    records = warc.read_warc(spark.read.parquet(str(tmp_path / "list")), folder)
    records.write.parquet(str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    assert records.select("record_id").distinct().count() == records.count()
    got = []
    held = {r["record_id"]: r["payload"] for r in records.filter("record_type = 'response'").collect()}
    for r in warc.assemble_captures(records).collect():
        (asked,), (notes,) = r["requests"], r["metadata"]
        assert asked["concurrent_to"] == notes["concurrent_to"] == [r["capture_id"]] and asked["payload"] == b""
        response, notes = r["response"], notes["fields"]
        payload = held[response["refers_to"] or r["capture_id"]]
        assert len(payload) == response["payload_bytes"] and response["payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
        first = notes.get("payload-first-seen-as")
        got.append((int(notes["capture-key"]), payload.decode(), response["record_type"], first and int(first)))
    want, seen = [], {}
    for i, _, h, _ in sorted(rows, key=lambda r: r[0]):
        h = h or ""
        known = len(h.encode()) >= 100 and h in seen
        want.append((i, h, "revisit" if known else "response", seen[h] if known else None))
        seen.setdefault(h, i)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_captures(spark, tmp_path):
    pages = spark.createDataFrame([], "page long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "files"), "page", "url", "html").write.parquet(str(tmp_path / "list"))
    records = warc.read_warc(spark.read.parquet(str(tmp_path / "list")), str(tmp_path / "files"))
    assert warc.assemble_captures(records).collect() == []


def record(kind, name, *extra, block="", content="text/plain"):
    head = [f"WARC-Type: {kind}", f"warc-record-id: <{name}>", f"Content-Type: {content}", *extra, f"Content-Length: {len(block)}"]
    return ("WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n" + block + "\r\n\r\n").encode()


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_links_in_any_direction(spark, tmp_path, pack):
    # Made-up archive: a response that names its request, notes on that request, and a request whose response is missing.
    data = pack(
        record("warcinfo", "i") + record("request", "q1", content="application/http", block="GET / HTTP/1.1\nHost: a\n b\n\n")
        + record("response", "r1", "WARC-Concurrent-To: <q1>", "WARC-Date: d", content="application/http", block="HTTP/1.1 200\r\nA: 1\r\nA: 2\r\n\r\nbody\r\n\r\n")
        + record("metadata", "m1", "WARC-Concurrent-To: <q1>", content="application/warc-fields", block="via: x:y\r\n")
        + record("resource", "r2", block="text") + record("request", "q3", "WARC-Concurrent-To: <r3>") + record("metadata", "m4"))
    (tmp_path / "a.warc").write_bytes(data)
    files = spark.createDataFrame([("a.warc",)], "file string")
    records = warc.read_warc(files, str(tmp_path)).withColumn("capture_id", F.lit("clash"))
    got = {r["capture_id"]: r for r in warc.assemble_captures(records).collect()}
    ids = {k: ([x["record_id"] for x in r["requests"]], [x["record_id"] for x in r["metadata"]]) for k, r in got.items()}
    assert ids == {"<r1>": (["<q1>"], ["<m1>"]), "<r2>": ([], []), "<r3>": (["<q3>"], []), "<m4>": ([], ["<m4>"])}
    response = got["<r1>"]["response"]
    assert response["payload"] == b"body\r\n\r\n" and response["fields"] == {"a": "1"} and got["<r1>"]["date"] == "d"
    assert got["<r1>"]["requests"][0]["fields"] == {"host": "a b"} and got["<r1>"]["metadata"][0]["fields"] == {"via": "x:y"}
    assert got["<r2>"]["response"]["payload"] == b"text" and got["<r3>"]["response"] is None


def test_damaged_archives_are_named():
    whole = record("resource", "r", block="text")
    for data in (whole[:-7], b"<html>"):
        with pytest.raises(ValueError, match="a.warc"):
            list(warc.parse_warc(io.BytesIO(data), "a.warc"))
