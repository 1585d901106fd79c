"""WARC archives of web pages, written and read as a table of payload chunks.

A page's payload travels as rows of a record's id, a chunk number and at most
``CHUNK`` bytes, in order within a partition.  Each task appends its records to one
gzip archive (one member a record) chunk by chunk, so no record is ever held whole
by the writer; the reader streams the archives back into the same table, where each
chunk carries the number of bytes so far and the digest up to and including it.

Pages with equal payloads of at least ``MIN_SHARED`` bytes are stored once: the
smallest page id is the response, the others revisit it.  Tasks that run again
write new files; only files named in the finished write's manifest are read.

Defined results: a null payload is the empty one.  A page without an id never
becomes a response that others revisit, unless none of the equal pages has one;
then all of them are responses.  Repeated rows are all written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import stored
from farebox.session import scratch_path
from farebox.sources.tables import read_table

CHUNK = 1 << 20
MIN_SHARED = 100
ROWS = 2000                  # chunk rows a reader hands on at a time, at most
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = "page_id long, record_type string, refers_to long, chunk int, data binary, bytes_so_far long, " \
         "digest_so_far string, last boolean"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage, and the folder's path in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


# Writing -------------------------------------------------------------------

def chunk_rows(pages: DataFrame, page_id: str, url: str, payload: str) -> DataFrame:
    """Pages as chunk rows, each with what its record's head needs."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    known = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("body"),
                         F.sha2(body, 256).alias("digest"), F.length(body).cast("long").alias("bytes"))
    first = (known.where(F.col("bytes") >= MIN_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    named = known.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first")))
    kept = F.when(F.col("refers_to").isNull(), F.col("body")).otherwise(F.lit(b""))
    chunks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.length(kept) / CHUNK) - 1).cast("int"))
    return (named.select("page_id", "url", "digest", "bytes", "refers_to", kept.alias("kept"), F.explode(chunks).alias("chunk"))
            .withColumn("data", F.substring("kept", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).drop("kept"))


def record_head(row, date: str) -> bytes:
    """The lines before a record's payload, for the record's first chunk row."""
    revisit = pd.notna(row.refers_to)
    name = "" if pd.isna(row.page_id) else int(row.page_id)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row.digest}", f"Payload-Length: {row.bytes}"]
    if row.url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    length = len(HTTP_HEAD) + (0 if revisit else row.bytes)
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}", "", ""]
    return "\r\n".join(lines).encode() + HTTP_HEAD


def archive_writer(folder: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        name, out, member, records = f"{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                if row.chunk == 0:
                    if member:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member, records = zlib.compressobj(1, wbits=31), records + 1
                    out.write(member.compress(record_head(row, date)))
                out.write(member.compress(row.data))
        if out:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pd.DataFrame({"file": [name], "records": [records]})

    return write


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` as archives in a new folder; returns the manifest (file, records)."""
    files, root = open_folder(folder)
    files.create_dir(root)
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(chunk_rows(pages, page_id, url, payload).mapInPandas(
        archive_writer(folder, when), "file string, records long"), "archives")


# Reading -------------------------------------------------------------------

class MemberStream:
    """The bytes of a gzip file of many members, read as they are asked for."""

    def __init__(self, source):
        self.source, self.member, self.raw, self.ready = source, zlib.decompressobj(31), b"", b""

    def fill(self) -> bool:
        """Unpack up to one more chunk; false at the end of the file."""
        while True:
            if self.member.eof:
                self.raw, self.member = self.member.unused_data, zlib.decompressobj(31)
            self.raw = self.raw or self.source.read(CHUNK)
            if not self.raw:
                return False
            more = self.member.decompress(self.raw, CHUNK)
            self.raw = b"" if self.member.eof else self.member.unconsumed_tail
            if more:
                self.ready += more
                return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self.fill():
            pass
        taken, self.ready = self.ready[:size], self.ready[size:]
        return taken

    def take_head(self) -> bytes:
        """Everything up to and including the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                return b""
        return self.take(end + 4)


def page_of(name: str | None) -> int | None:
    found = re.search(r"urn:page:(-?\d+)", name or "")
    return int(found[1]) if found else None


def read_records(source, payload: bool = True) -> Iterator[tuple]:
    """Chunk rows of one archive; without ``payload``, the data is left out and only last chunks come."""
    stream = MemberStream(source)
    while head := stream.take_head():
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        left = int(fields["Content-Length"]) - len(stream.take_head())
        kind, digest, done, chunk = fields["WARC-Type"], hashlib.sha256(), 0, 0
        page, first = page_of(fields["WARC-Record-ID"]), page_of(fields.get("WARC-Refers-To"))
        while True:
            data = stream.take(min(CHUNK, left))
            if left and not data:
                raise EOFError("an archive ends inside a record")
            digest.update(data)
            done, left = done + len(data), left - len(data)
            if kind == "revisit":       # its payload is in the record it refers to
                done, so_far = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
            else:
                so_far = digest.hexdigest() if payload or not left else None
            if payload or not left:
                yield page, kind, first, chunk, data if payload else None, done, so_far, not left
            chunk += 1
            if not left:
                break
        stream.take(4)


def read_archives(manifest: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The archives a manifest names, as a table of chunks (see ``CHUNKS``)."""
    names = [part.split()[0] for part in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for row in read_records(source, payload):
                        rows.append(row)
                        size += len(row[4] or b"")
                        if len(rows) >= ROWS or size >= 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(read, CHUNKS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and describe each record's payload."""
    folder = scratch_path(spark, "warc")
    manifest = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return (read_archives(manifest, folder, payload=False).where("last")
            .select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
                    "record_type", "refers_to"))
