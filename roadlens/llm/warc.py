"""Web archives: a repeatable sharded WARC writer on shared storage, and its reader."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.bpe import slices
from roadlens.llm.tables import read_corpus, stored
from roadlens.session import run_dir

# Equal payloads of at least this many bytes are stored once; later records refer to the first.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
PAYLOAD_BYTES_PER_TASK = 512 << 20
# Archives state when their records were written. A fixed time makes reruns byte-equal.
RECORD_DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
READ_BYTES = 1 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a plain path or a URI such as file:, hdfs: or s3:."""
    return fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record; without ``payload`` it is a revisit of page ``refers_to``.

    Either kind holds the HTTP headers of the full payload, whose digest and length a
    revisit thus still states.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url or f"{PAGE_URN}{page_id}")
    headers = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if payload is None:
        headers |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class ArchiveWriter:
    """Write gzip-compressed records, one member each, and roll to a new file by compressed size.

    A file is written under a temporary name and moved to its final one when complete. A
    repeated task writes the same bytes to the same final name.
    """

    def __init__(self, folder: str, part: int, most_bytes: int):
        self.files, self.folder = file_system(folder)
        self.part, self.most_bytes, self.number, self.out = part, most_bytes, 0, None

    def add(self, content: bytes) -> Iterator[tuple[str, int, int]]:
        """Append a record; yields the file it completes, if any."""
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(content) + packer.flush()
        if self.out and self.size + len(packed) > self.most_bytes:
            yield self.finish()
        if not self.out:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records = self.files.open_output_stream(self.temporary, compression=None), 0, 0
        self.out.write(packed)
        self.size, self.records = self.size + len(packed), self.records + 1

    def finish(self) -> tuple[str, int, int]:
        self.out.close()
        self.out = None
        name = f"part-{self.part:05d}-{self.number:05d}.warc.gz"
        self.number += 1
        final = f"{self.folder}/{name}"
        if self.files.get_file_info(final).type == fs.FileType.File:
            self.files.delete_file(self.temporary)
        else:
            self.files.move(self.temporary, final)
        return name, self.records, self.size


def write_archives(pages: DataFrame, folder: str, most_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) under ``folder``.

    Returns the manifest, a stored table of file, records and bytes; only files it names
    belong to the archive. Records are range-sorted by page_id. Of equal payloads of at least
    100 bytes the one with the smallest page_id is a response and the others revisit it;
    smaller payloads are all responses. Null html is an empty payload. Of repeated rows with one
    page_id, the first is the response.
    """
    spark = pages.sparkSession
    files, path = file_system(folder)
    files.create_dir(path, recursive=True)
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    narrow = stored(digested.select("page_id", "digest", "size"), "warc-digests")
    total = narrow.agg(F.sum("size")).first()[0] or 0
    shared = narrow.where(F.col("size") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    repeated = shared.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = shared.join(repeated, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id"))).select("page_id", "digest", "first_id").distinct()
    # The short rows of revisits sort ahead of the pages they announce, so payloads are shuffled once and never joined.
    announced = digested.unionByName(revisits, allowMissingColumns=True)
    ordered = announced.repartitionByRange(1 + int(total // PAYLOAD_BYTES_PER_TASK), "page_id", "digest")
    ordered = ordered.sortWithinPartitions("page_id", "digest", F.asc_nulls_last("first_id"), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done, seen, refers_to = ArchiveWriter(folder, TaskContext.get().partitionId(), most_bytes), [], None, None
        for batch in batches:
            for part in slices(batch):
                for row in part.to_pylist():
                    page = (row["page_id"], row["digest"])
                    if row["first_id"] is not None:
                        seen, refers_to = page, row["first_id"]
                        continue
                    revisit = page == seen and row["size"] >= LEAST_REVISIT_BYTES
                    if not revisit:
                        seen, refers_to = page, row["page_id"]
                    payload = None if revisit else row["html"].encode()
                    done += writer.add(record(row["page_id"], row["url"], payload, row["digest"], row["size"], refers_to))
        if writer.out:
            done.append(writer.finish())
        columns = list(zip(*done)) or [[], [], []]
        types = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "records", "bytes"])

    return stored(ordered.mapInArrow(write, "file string, records long, bytes long"), "warc-manifest")


def read_records(files: fs.FileSystem, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, a record in memory at a time."""
    with files.open_input_stream(path, compression=None) as source:
        data = source.read(READ_BYTES)
        while data:
            member, content = zlib.decompressobj(31), []
            while not member.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                content.append(member.decompress(data))
                data = member.unused_data if member.eof else source.read(READ_BYTES)
            data = data or source.read(READ_BYTES)
            head, _, rest = b"".join(content).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]


def page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(number) if number not in ("", "None") else None


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that ``manifest`` names, each checked against its digests.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and html
    (null for a revisit, whose payload is that of the page it refers to).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                for headers, block in read_records(files, f"{path}/{name}"):
                    if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
                        raise ValueError(f"{name}: a record does not match its digest")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    response = headers["WARC-Type"] == "response"
                    if response and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: a payload does not match its digest")
                    rows.append(
                        {
                            "page_id": page_of(headers["WARC-Record-ID"]),
                            "url": headers["WARC-Target-URI"],
                            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": digest,
                            "record_type": headers["WARC-Type"],
                            "refers_to": page_of(headers.get("WARC-Refers-To")),
                            "html": payload.decode() if response else None,
                        }
                    )
                    held += len(payload)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    spread = manifest.repartition(max(1, manifest.count()))
    return spread.select("file").mapInArrow(read, schema)


RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("html", pa.string()),
    ]
)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all ``pages`` to archives in a fresh shared folder and list what they hold."""
    folder = run_dir(spark, "warc")
    manifest = write_archives(read_corpus(spark, root, "pages"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
