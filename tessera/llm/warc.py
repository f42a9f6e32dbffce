"""Web captures as WARC archives: writing them, reading any, and putting each capture's records together.

A capture is a transaction of several records: what was asked (request), what came back
(response, or revisit where the payload is that of an earlier capture) and notes on it (metadata).
Each names the others in its WARC-Concurrent-To fields, by which they are joined again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.session import read_table, shared_folder

FILE_BYTES = 256 << 20  # compressed bytes after which an archive file is closed
BATCH_BYTES = 8 << 20  # payload bytes that are read before they are handed on
SALTS = 64  # tasks that share the captures of one payload
PRINTABLE = "".join(map(chr, range(33, 127)))
RECORD = ("file string, record_no long, record_id string, record_type string, date string, target_uri string, "
          "concurrent_to array<string>, refers_to string, payload_digest string, payload_bytes long, "
          "fields map<string,string>, payload binary")
ARROW = pa.schema([
    ("file", pa.string()), ("record_no", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
    ("date", pa.string()), ("target_uri", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
    ("payload", pa.binary())])


def _record(kind: str, name: str, date: str, content_type: str, block: bytes, **fields: str | None) -> bytes:
    """One record, compressed on its own so that it can be read alone."""
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}"]
    head += [f"WARC-{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    head += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n") + pack.flush()


def _name(*parts) -> str:
    return uuid.UUID(bytes=hashlib.md5(repr(parts).encode()).digest(), version=4).urn.join("<>")


def capture_records(key: str | None, url: str | None, payload: bytes, digest: str, first: str | None, copy: int, date: str) -> Iterator[bytes]:
    """The response or revisit, request and metadata records of a capture.

    ``first`` is the key of the capture whose response holds an equal payload, if there is one; ``copy`` numbers
    captures that are equal in key and payload.
    """
    revisit = first is not None and (first != key or copy > 0)
    uri = None if url is None else quote(url, safe=PRINTABLE)
    name = _name("response", key, digest, copy)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = {"Target_URI": uri, "Payload_Digest": "sha256:" + digest}
    if revisit:
        yield _record("revisit", name, date, "application/http; msgtype=response", http, **about,
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      Refers_To=_name("response", first, digest, 0))
    else:
        yield _record("response", name, date, "application/http; msgtype=response", http + payload, **about)
    try:
        parts = urlsplit(uri or "")
    except ValueError:  # such as a bracket without its pair
        parts = urlsplit("")
    asked = f"GET {parts.path or '/'}{'?' + parts.query if parts.query else ''} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n".encode()
    yield _record("request", _name("request", key, digest, copy), date, "application/http; msgtype=request", asked,
                  Target_URI=uri, Concurrent_To=name)
    notes = {"capture-key": key, "payload-first-seen-as": first if revisit else None}
    yield _record("metadata", _name("metadata", key, digest, copy), date, "application/warc-fields",
                  "".join(f"{k}: {quote(v, safe=' ')}\r\n" for k, v in notes.items() if v is not None).encode(),
                  Target_URI=uri, Concurrent_To=name)


def _write(folder: str, date: str):
    def run(batches):
        files, path = shared_folder(folder)
        task = TaskContext.get()
        made, out, name, size, last, copy = 0, None, "", 0, None, 0
        for batch in batches:
            for key, url, payload, digest, first in zip(*batch.columns):
                key, url, payload, digest, first = (v.as_py() for v in (key, url, payload, digest, first))
                copy = copy + 1 if (key, digest) == last else 0
                last = key, digest
                if out is None:
                    name = f"{task.partitionId():06d}-{made:04d}.warc.gz"
                    # A file appears under its name when it is whole, so an attempt that dies or runs twice does no harm.
                    out = files.open_output_stream(draft := f"{path}/.{name}-{task.taskAttemptId()}", compression=None)
                    size = out.write(_record("warcinfo", _name("warcinfo", folder, name), date, "application/warc-fields",
                                             b"format: WARC File Format 1.1\r\n", Filename=name))
                for record in capture_records(key, url, payload, digest, first, copy, date):
                    size += out.write(record)
                if size >= FILE_BYTES:
                    out.close()
                    files.move(draft, f"{path}/{name}")
                    yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])
                    made, out = made + 1, None
        if out is not None:
            out.close()
            files.move(draft, f"{path}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])
    return run


def write_warc(captures: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, least_bytes: int = 100,
               date: str | None = None) -> DataFrame:
    """Write captures as WARC files in ``folder``; returns a table with the name of each ``file``.

    Payloads are binary or text (UTF-8); null is an empty one.  Of captures with equal payloads of ``least_bytes`` or more,
    that with the smallest id gets a response record, the others refer to it in revisit records without the payload;
    rows equal in id and payload are told apart by their order.  Null urls have no target, null ids no key.
    ``date`` (now, by default) is when the captures were made.  Reading the result is what runs the job: write it once.
    """
    files, path = shared_folder(folder)
    files.create_dir(path, recursive=True)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"))
    # The smallest id of each repeated payload, once for every task that holds some of its captures.
    shares = rows.filter((F.length("payload") >= least_bytes) & F.col("id").isNotNull()).groupBy("digest", "salt").agg(
        F.min("id").alias("id"), F.count("*").alias("n"))
    repeated = shares.groupBy("digest").agg(F.min("id").alias("first"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts")).filter("n > 1")
    firsts = repeated.select("digest", "first", F.explode("salts").alias("salt"))
    ordered = rows.repartition("digest", "salt").join(firsts, ["digest", "salt"], "left").sortWithinPartitions("digest", "salt", "id", "url")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return ordered.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("first").cast("string")).mapInArrow(
        _write(folder, date), "file string")


def _fields(lines: bytes) -> list[tuple[str, str]]:
    """Named fields, names in lower case; lines that start with a space go on with the one before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", lines).decode("utf-8", "replace").splitlines()
    return [(name.strip().lower(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def parse_warc(stream, file: str) -> Iterator[dict]:
    """The records of an archive, compressed or not, one after the other."""
    stream = io.BufferedReader(stream)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    number = 0
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{file}: no WARC record after {number} records")
        head = b""
        while (line := stream.readline()).strip():
            head += line
        fields = _fields(head)
        one = dict(reversed(fields))
        block = stream.read(size := int(one.get("content-length", 0)))
        if len(block) < size:
            raise ValueError(f"{file}: record {number} is cut off")
        notes, kind = [], one.get("content-type", "")
        payload, length = block, len(block)
        if kind.startswith("application/http"):
            start = re.search(rb"\r?\n\r?\n", block)
            notes = _fields(block[:start.start()] if start else block)
            payload = block[start.end():] if start else b""
            # A revisit has the response's head only, which tells how long the payload was.
            told = dict(notes).get("content-length", "")
            length = int(told) if one.get("warc-type") == "revisit" and told.isdecimal() else len(payload)
        elif kind.startswith("application/warc-fields"):
            notes = _fields(block)
        yield {"file": file, "record_no": number, "record_id": one.get("warc-record-id"), "record_type": one.get("warc-type"),
               "date": one.get("warc-date"), "target_uri": one.get("warc-target-uri"),
               "concurrent_to": [v for k, v in fields if k == "warc-concurrent-to"], "refers_to": one.get("warc-refers-to"),
               "payload_digest": one.get("warc-payload-digest"), "payload_bytes": length, "fields": list(dict(reversed(notes)).items()),
               "payload": payload}
        number += 1


def _read(folder: str):
    def run(batches):
        files, path = shared_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with files.open_input_file(f"{path}/{name}") as file:
                    for record in parse_warc(file, name):
                        held.append(record)
                        size += len(record["payload"]) + 1024
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, ARROW)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, ARROW)
    return run


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in ``folder`` that the written table ``files`` names in ``file``, each file by one task.

    ``fields`` are those of a metadata record or of the HTTP message, names in lower case, the first of equal names.  The ``payload`` of an
    HTTP message is what follows its head, with any transfer coding left on.  ``payload_bytes`` is its length, for revisits that of the
    payload they stand for.  Damaged archives raise an error that names the file.
    """
    return files.select("file").repartition(max(1, files.count())).mapInArrow(_read(folder), RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``(capture_id, target_uri, date, response, requests, metadata)``.

    ``records`` is a written table of records, with any columns besides ``record_id``, ``record_type``, ``concurrent_to``, ``target_uri``
    and ``date``.  ``response`` is a record of type response, revisit or resource, ``requests`` and ``metadata`` are lists of the records
    that name it in ``concurrent_to``, that it names, or that name a record which does.  Records whose response isn't there
    come together under the id that they name, or their own, with a null ``response``.  Other types are left out.
    """
    whole = F.struct(*records.columns)
    answer = F.col("record_type").isin("response", "revisit", "resource")
    roots = records.filter(answer).select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    others = records.filter(F.col("record_type").isin("request", "metadata")).select("record_id", "record_type", "concurrent_to", whole.alias("record"))
    named = records.filter(answer).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("to"))
    links = others.select("record_id", F.explode("concurrent_to").alias("to")).unionByName(named).groupBy("record_id").agg(F.min("to").alias("to"))
    ahead = links.select(F.col("record_id").alias("to"), F.col("to").alias("next"))
    places = links.join(ahead, "to", "left").select("record_id", F.coalesce("next", "to").alias("capture_id"))
    placed = others.join(places, "record_id", "left").withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    by_id = lambda a, b: F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)
    kinds = {"requests": "request", "metadata": "metadata"}
    around = placed.groupBy("capture_id").agg(*(
        F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, F.col("record"))), by_id).alias(name) for name, kind in kinds.items()))
    first = F.coalesce("response", F.get("requests", F.lit(0)), F.get("metadata", F.lit(0)))
    none = F.array().cast(dict(around.dtypes)["requests"])
    return roots.join(around, "capture_id", "full").select(
        "capture_id", first["target_uri"].alias("target_uri"), first["date"].alias("date"), "response",
        F.coalesce("requests", none).alias("requests"), F.coalesce("metadata", none).alias("metadata"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and tell how each page is kept."""
    work = Workspace(spark, "archives")
    folder = work.path("warc")
    pages = read_table(spark, data_dir, "pages")
    files = work.keep(write_warc(pages, folder, "page_id", "url", "html"), "files")
    # The digest of what was read, or what a revisit says of the payload that it stands for.
    digest = F.when(F.col("record_type") == "revisit", F.regexp_extract("payload_digest", "^sha256:(.*)$", 1)).otherwise(F.sha2("payload", 256))
    records = work.keep(read_warc(files, folder).withColumn("payload_digest", digest).drop("payload"), "records")
    notes, kind = F.get("metadata", F.lit(0))["fields"], dict(pages.dtypes)["page_id"]
    return assemble_captures(records).select(
        notes["capture-key"].cast(kind).alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        notes["payload-first-seen-as"].cast(kind).alias("refers_to"))
