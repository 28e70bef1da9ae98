"""Web archives with a two-level capture index.

Tasks write WARC files of separately compressed records.  Their captures are
sorted by URL, host reversed, into compressed index blocks; a sparse directory
holds the first key of each block.  A lookup finds its block in the directory
by binary search, then reads that block and the record, never a whole archive.

Files lie in a folder that all executors share.  Each attempt of a task writes
files of its own, and only those of finished tasks are ever named in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.arrow import single_groups
from lodestone.operators.allocation import spread_partitions
from lodestone.session import fresh_location, materialize
from lodestone.sources.landed import read_landed

#: Payloads of at least so many bytes are stored once.
LEAST_SHARED = 0
LINES_PER_BLOCK = 500
#: Bytes of an archive that one task reads back in one go, and of payloads that it holds.
STRETCH = 4_000_000
PAYLOADS_AT_ONCE = 16_000_000
CAPTURES = "key string, archive string, offset long, length long"


def capture_key(url: str | None, page_id) -> str:
    """Sort key of a capture: reversed host, rest of the URL, then the page's id."""
    scheme, mark, rest = (url or "").partition("://")
    rest = rest if mark else scheme
    cut = min((k for k in map(rest.find, "/?#") if k >= 0), default=len(rest))
    host = ",".join(reversed(rest[:cut].lower().split(".")))
    return f"{host}){rest[cut:]} {page_id}".replace("\n", "%0A").replace("\r", "%0D")


def digest_of(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One compressed WARC record; a revisit names the page it repeats and has no payload."""
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}", f"X-Page-ID: {json.dumps(page_id)}",
             f"X-Payload-Length: {len(payload)}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"X-Refers-To-Page: {json.dumps(refers_to)}"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body += payload if refers_to is None else b""
    lines.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record; an error if a stored payload is not what they say."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    said = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"]
    if headers["WARC-Type"] == "response" and said != (len(payload), f"sha1:{digest_of(payload)}"):
        raise ValueError(f"The archived payload of page {headers['X-Page-ID']} is damaged")
    return headers, payload


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``); returns the captures.

    Of pages with equal payloads, the one with the smallest id keeps it and the
    others refer to it; rows that repeat that id keep it as well.  A null page is
    an empty payload, and pages without an id are always stored whole.
    """
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    whole = whole.withColumn("_sha", F.sha1(F.col("html").cast("binary")))
    # A payload may be on very many pages: copies are found on narrow rows, and pages meet
    # what they refer to by their own id, so no task gets all of them.
    narrow = materialize(whole.where(F.octet_length("html") >= least_shared).select("page_id", "_sha"))
    first = (narrow.groupBy("_sha").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
             .where("refers_to <> _last").drop("_last"))
    again = narrow.join(first, "_sha").where("page_id <> refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for rows in batches:
                found = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in rows.columns)):
                    record = make_record(page_id, url, html.encode(), refers_to, date)
                    out.write(record)
                    found.append({"key": capture_key(url, page_id), "archive": path, "offset": at,
                                  "length": len(record)})
                    at += len(record)
                yield pa.RecordBatch.from_pylist(found, _CAPTURES)

    return materialize(whole.join(again, ["page_id", "_sha"], "left").select("page_id", "url", "html", "refers_to")
                       .mapInArrow(write, CAPTURES))


_CAPTURES = pa.schema([("key", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures into files of compressed blocks; returns one row per file
    with its ``first`` key and where its block directory lies."""
    def write(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, directory, held, at = f"{root}/{uuid.uuid4().hex}.idx", [], [], 0
        with files.open_output_stream(path, compression=None) as out:
            def flush(lines):
                block = gzip.compress(json.dumps(lines).encode(), 6, mtime=0)
                out.write(block)
                directory.append((lines[0][0], at, len(block)))
                return at + len(block)

            for rows in batches:
                for line in zip(*(c.to_pylist() for c in rows.columns)):
                    # Equal keys stay in one block, so a search ends in the only one that can hold its key.
                    if len(held) >= LINES_PER_BLOCK and line[0] != held[-1][0]:
                        at, held = flush(held), []
                    held.append(line)
            if held:
                at = flush(held)
            block = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(block)
        if directory:
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "path": [path], "offset": [at],
                                              "length": [len(block)]})

    return materialize(captures.repartitionByRange("key").sortWithinPartitions("key")
                       .mapInArrow(write, "first string, path string, offset long, length long"))


def _read(files, path: str, offset: int, length: int) -> bytes:
    with files.open_input_file(path) as source:
        return source.read_at(length, offset)


def read_captures(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """The archived records of the wanted ``url`` and ``page_id`` pairs.

    Only the first key of every index file, one row per file, is held by all
    tasks.  Pairs without a capture give no row, and a pair archived twice two.
    """
    shards = sorted(map(tuple, index.collect()))
    firsts = [x[0] for x in shards]

    def route(batches):
        for rows in batches:
            keys = [capture_key(u, p) for u, p in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([bisect_right(firsts, k) - 1 for k in keys], pa.int64()), "key": keys})

    def search(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        for group in single_groups(batches, "shard"):
            shard = group.column("shard")[0].as_py()
            if shard < 0:
                continue
            _, path, *place = shards[shard]
            directory = json.loads(gzip.decompress(_read(files, path, *place)))
            starts, now, block, found = [x[0] for x in directory], None, {}, []
            for key in group.column("key").to_pylist():
                at = bisect_right(starts, key) - 1
                if at < 0:
                    continue
                if at != now:
                    now, block = at, {}
                    for line in json.loads(gzip.decompress(_read(files, path, *directory[at][1:]))):
                        block.setdefault(line[0], []).append(line)
                found += block.get(key, ())
            yield pa.RecordBatch.from_pylist([dict(zip(_CAPTURES.names, x)) for x in found], _CAPTURES)

    def fetch(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        for rows in batches:
            places = sorted(zip(*(rows.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            out, held, now, source = [], 0, None, None
            for archive, offset, length in places:
                if archive != now:
                    now, source = archive, files.open_input_file(archive)
                headers, payload = parse_record(source.read_at(length, offset))
                refers = headers.get("X-Refers-To-Page")
                out.append({"page_id": json.loads(headers["X-Page-ID"]), "url": headers["WARC-Target-URI"],
                            "payload": payload, "payload_bytes": int(headers["X-Payload-Length"]),
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": headers["WARC-Type"], "refers_to": refers and json.loads(refers)})
                held += len(payload)
                if held > PAYLOADS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(out, _RECORDS)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, _RECORDS)

    located = (wanted.select("url", "page_id").distinct().mapInArrow(route, "shard long, key string")
               .distinct().repartition("shard").sortWithinPartitions("shard", "key").mapInArrow(search, CAPTURES))
    # A place is a few bytes, its record may be large: stretches of archives are dealt to a set number of tasks.
    dealt = located.repartition(spread_partitions(wanted), "archive", F.expr(f"offset div {STRETCH}"))
    return dealt.mapInArrow(fetch, "page_id long, url string, payload binary, payload_bytes long, "
                                     "payload_digest string, record_type string, refers_to long")


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64())])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every landed page, then read all of them back through the index."""
    pages = read_landed(spark, base_dir, "pages", "page_id", "url", "html")
    folder = fresh_location(spark, "archives")
    index = write_index(write_archives(pages, folder), folder)
    return read_captures(pages, index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
