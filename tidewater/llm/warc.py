"""Web archives whose records are compressed one by one with a dictionary shared by the file."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, sampled, saved
from tidewater.session import new_workspace

#: Magic number of the skippable frame that holds a file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 64 << 10
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the response's HTTP headers but not its body."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int = 112_640) -> bytes:
    """A Zstandard dictionary of the given records; empty when they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes() if len(records) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``digest`` and ``refers_to`` to pages (page_id, url, html).

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the one with the largest page_id
    is stored; the others refer to it.  Rows that repeat that page_id are all stored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    last = (
        hashed.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    return hashed.join(last, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, dictionary_pages: int = 2000, date: str | None = None) -> DataFrame:
    """Writes a record for each page into ``*.warc.zst`` files below ``folder``.

    Each file starts with a skippable frame that holds the dictionary, built from the records
    of about ``dictionary_pages`` pages drawn at random (of very long ones the first 16,384 characters),
    and goes on with one frame per record.  Returns the stored list of finished files
    (``path``, ``records``, ``bytes``).  A task that runs again writes new files, and only files
    of the attempt that counted are listed, so lost executors leave no half-written archive in
    use.  ``folder`` must be reachable from all executors.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = sampled(pages, dictionary_pages).select("page_id", "url", F.substring("html", 1, 16384).alias("html"))
    records = []
    for row in sample.toLocalIterator():
        payload = (row["html"] or "").encode("utf-8", "replace")
        records.append(_record(row["page_id"], row["url"], payload, hashlib.sha1(payload).hexdigest(), None, date))
    dictionary = build_dictionary(records)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=6, dict_data=shared)
        out, path, n, size = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    path, n = f"{base}/{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(path, compression=None)
                    size = out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                ids = [None if pd.isna(v) else int(v) for v in (page_id, refers_to)]
                payload = (html or "").encode("utf-8", "replace")
                frame = packer.compress(_record(ids[0], url, payload, digest, ids[1], date))
                out.write(frame)
                n, size = n + 1, size + len(frame)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [n], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n], "bytes": [size]})

    return saved(mark_revisits(pages).mapInPandas(write, "path string, records long, bytes long"), "archives")


def _frames(stream, dictionary: bytes) -> Iterator[bytes]:
    """The content of each compressed frame of an archive."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    unpacker = zstandard.ZstdDecompressor(dict_data=shared)
    rest = stream.read(READ_BYTES)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(READ_BYTES)
            if not rest and not frame.eof:
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)
        rest = rest or stream.read(READ_BYTES)


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = [re.search(r"\d+|$", re.sub(r".*:", "", fields.get(f, "")))[0] for f in ("WARC-Record-ID", "WARC-Refers-To")]
    signed = [None if not n else int(("-" if f":-{n}" in fields[f] else "") + n) for n, f in zip(number, ("WARC-Record-ID", "WARC-Refers-To"), strict=True)]
    return signed[0], size, digest, kind, signed[1], fields.get("WARC-Target-URI"), payload


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Reads the listed files record by record and checks every payload against its digest.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url (with
    characters outside printable ASCII percent-encoded), and with ``with_payload`` the body of
    each response.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

        def table(rows: list[tuple]) -> pd.DataFrame:
            found = pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
            return found if with_payload else found.drop(columns="payload")

        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(path, compression=None) as stream:
                    magic, size = struct.unpack("<II", stream.read(8))
                    if magic != DICTIONARY_FRAME:
                        raise ValueError(f"{path} has no dictionary frame")
                    rows = []
                    for record in _frames(stream, stream.read(size)):
                        parsed = _parse(record)
                        rows.append(parsed if with_payload else (*parsed[:-1], None))
                        if len(rows) == 500:
                            yield table(rows)
                            rows = []
                    yield table(rows)

    files = archives.select("path").repartition(max(1, archives.count()))
    return files.mapInPandas(read, RECORDS + (", payload binary" if with_payload else ""))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page and returns what the archives hold."""
    folder = new_workspace(spark, "warc")
    return read_archives(write_archives(read_table(spark, sf_dir, "pages"), folder), folder)
