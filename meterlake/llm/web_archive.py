"""Web pages as WARC records inside ZIP packages, read in place.

A package is a ZIP file whose members are stored as they are: an archive of
separately compressed WARC records, and an index of where each record lies. The
reader parses the ZIP directory, with its 64-bit form for large packages, finds
both members and fetches single records by their byte ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A package is closed when it holds so many bytes.
PACKAGE_BYTES = 64_000_000
#: Smaller payloads are always stored in full.
LEAST_REVISIT = 100


def store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


class Package:
    """Members of a ZIP file that are stored without compression, read by byte ranges."""

    def __init__(self, file: pyarrow.NativeFile) -> None:
        self.file = file
        self.members = {name: (at, size) for name, at, size in self._directory()}

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _directory(self) -> Iterator[tuple[str, int, int]]:
        """Name, offset of the local header and size of each member."""
        total = self.file.size()
        tail_at = max(0, total - 65_557)  # the end record with the longest comment
        tail = self._read(tail_at, total - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        count, size, at = struct.unpack("<HII", tail[end + 10 : end + 20])
        if tail[end - 20 : end - 16] == b"PK\x06\x07":
            (end64,) = struct.unpack("<Q", tail[end - 12 : end - 4])
            count, size, at = struct.unpack("<QQQ", self._read(end64, 56)[32:56])
        entries, here = self._read(at, size), 0
        for _ in range(count):
            if entries[here : here + 4] != b"PK\x01\x02":
                raise ValueError("damaged ZIP directory")
            method, packed, plain, name, extra, comment = struct.unpack("<10xH8xIIHHH", entries[here : here + 34])
            (header,) = struct.unpack("<I", entries[here + 42 : here + 46])
            title = entries[here + 46 : here + 46 + name].decode()
            more = entries[here + 46 + name : here + 46 + name + extra]
            while len(more) >= 4:
                kind, length = struct.unpack("<HH", more[:4])
                if kind == 1:  # 64-bit values, in this order, for the fields that are full
                    large = iter(struct.unpack(f"<{length // 8}Q", more[4 : 4 + length // 8 * 8]))
                    plain = next(large) if plain == 0xFFFFFFFF else plain
                    packed = next(large) if packed == 0xFFFFFFFF else packed
                    header = next(large) if header == 0xFFFFFFFF else header
                more = more[4 + length :]
            if method == 0:
                yield title, header, packed
            here += 46 + name + extra + comment

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        """A byte range of a member."""
        header, whole = self.members[name]
        names, extra = struct.unpack("<HH", self._read(header + 26, 4))
        size = whole - offset if size is None else size
        if offset < 0 or offset + size > whole:
            raise ValueError("range outside the member")
        return self._read(header + 30 + names + extra + offset, size)


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record; a revisit keeps the HTTP header, which tells the payload's length, and names the earlier record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda p: f"<urn:page:{'' if p is None else p}>"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page)}",
        "WARC-Target-URI: " + quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload."""
    fields = lambda lines: dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines.decode().split("\r\n")[1:])
    head, rest = raw.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def write_packages(pages: DataFrame, path: str) -> DataFrame:
    """Write a record for each page (page_id, url, html) and return the packages' paths, one row each.

    Of pages with equal payloads of LEAST_REVISIT bytes or more, the one with the
    smallest page_id is stored, the others refer to it. Null pages have an empty
    payload. Pages without an id are stored under none. Payloads are compared by
    digest, which is counted before it is shuffled.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = own.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("times"))
    joined = own.join(first.where("times > 1").drop("times"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = store(path)
        files.create_dir(folder, recursive=True)
        rows = (row for batch in batches for row in batch.astype({"page_id": object, "refers_to": object}).itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.zip"  # a repeated task writes new files; only returned names count
            index, at = [], 0
            with files.open_output_stream(f"{folder}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        page = None if pd.isna(row.page_id) else int(row.page_id)
                        earlier = None if pd.isna(row.refers_to) else int(row.refers_to)
                        data = gzip.compress(record(page, row.url, row.payload, row.digest, earlier), 3)
                        archive.write(data)
                        index.append(json.dumps({"page": page, "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"package": [name], "records": [len(index)]})

    written = joined.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    return materialize(written.mapInPandas(packed, "package string, records long"))


def read_packages(packages: DataFrame, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Stored payloads are measured and hashed anew; a revisit gives those of the payload it stands for.
    """

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = store(path)
        number = lambda name: int(name[10:-1]) if name[10:-1] else None
        for name in (name for batch in batches for name in batch["package"]):
            with files.open_input_file(f"{folder}/{name}") as file:
                package, rows = Package(file), []
                for entry in map(json.loads, package.read(INDEX).splitlines()):
                    warc, http, payload = parse_record(gzip.decompress(package.read(ARCHIVE, entry["offset"], entry["length"])))
                    size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if warc["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {name}")
                    earlier = warc.get("WARC-Refers-To")
                    rows.append((number(warc["WARC-Record-ID"]), size, digest, warc["WARC-Type"], number(earlier) if earlier else None))
            frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return packages.mapInPandas(unpacked, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
