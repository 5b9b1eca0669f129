"""WARC archives whose records can be read one by one.

Some crawlers compress a whole WARC file as a single gzip stream, which can only be
read from its start.  The normaliser inflates such a stream once, piece by piece,
writes every record again as a gzip member of its own and lists the members' offsets in
an index file beside the archive.  Readers then fetch any record, or share out one
archive, without inflating the rest.

Archives are written and read by Spark tasks through ``pyarrow.fs``.  Every task attempt
writes files of its own name and reports them in its result, so files of attempts that
were lost are never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.session import checkpointed, run_dir
from funnelscope.sources.tables import table_path

REVISIT_BYTES = 1_000
LEVEL = 5
PIECE = 1 << 20
END = b"\r\n\r\n"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record with the payload, or a revisit record that names the response."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    uri = "".join(c for c in url or "" if c.isprintable())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        f"Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + END + block + END


def inflate(stream) -> Iterator[bytes]:
    """The contents of a gzip file of one or more members, in pieces of bounded size."""
    member, inside = zlib.decompressobj(31), False
    while data := stream.read(PIECE):
        while data:
            inside = True
            if piece := member.decompress(data, PIECE):
                yield piece
            if member.eof:
                data, member, inside = member.unused_data, zlib.decompressobj(31), False
            else:
                data = member.unconsumed_tail
    while piece := member.decompress(b"", PIECE) if inside else b"":
        yield piece
    if inside and not member.eof:
        raise ValueError("the archive ends within a member")


def headers(head: bytes) -> dict[str, str]:
    """Named fields of a record's head, names in lower case."""
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated archive; holds one record and one piece at a time."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while (head := held.find(END)) >= 0:
            size = head + 4 + int(headers(bytes(held[:head]))["content-length"]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """One monolithic gzip archive per partition of ``pages``; returns ``archive``, the URIs.

    ``pages`` has ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        for batch in batches:
            if out is None and batch.num_rows:
                store, path = _open(uri)
                out = store.open_output_stream(path, compression=None)
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[row].as_py() for c in batch.columns)
                out.write(packer.compress(record(page_id, url, payload, digest, refers_to)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri]})

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    chosen = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return checkpointed(chosen.mapInArrow(run, "archive string"))


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each archive with a gzip member per record and an index file beside it.

    Returns the index: ``archive`` (the new file), ``start`` and ``size`` of every member.
    The index file holds one JSON object per line with these offsets and the record's id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch.column("archive").to_pylist():
                new = f"{old.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.warc.gz"
                store, path = _open(new)
                starts, sizes, at = [], [], 0
                with (
                    store.open_input_stream(_open(old)[1], compression=None) as source,
                    store.open_output_stream(path, compression=None) as out,
                    store.open_output_stream(f"{path}.idx", compression=None) as index,
                ):
                    for item in records(inflate(source)):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                        member = packer.compress(item) + packer.flush()
                        out.write(member)
                        name = headers(item[: item.find(END)])["warc-record-id"]
                        line = {"id": name, "start": at, "size": len(member)}
                        index.write(json.dumps(line).encode() + b"\n")
                        starts.append(at)
                        sizes.append(len(member))
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"archive": [new] * len(starts), "start": starts, "size": sizes})

    files = max(1, archives.count())
    return checkpointed(archives.repartition(files, "archive").mapInArrow(run, "archive string, start bigint, size bigint"))


def read_records(index: DataFrame) -> DataFrame:
    """Read records by their offsets: ids, type, and length and SHA-1 of the full payload.

    Responses are measured on what was read; a revisit repeats what its head says.
    """

    def number(text: str | None) -> int | None:
        digits = (text or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    store, path = _open(archive)
                    name, source = archive, store.open_input_file(path)
                head, _, block = zlib.decompress(source.read_at(size, start), 31).partition(END)
                fields = headers(head)
                payload = block[: int(fields["content-length"])].partition(END)[2]
                revisit = fields["warc-type"] == "revisit"
                rows.append({
                    "page_id": number(fields["warc-record-id"]),
                    "payload_bytes": int(fields["payload-length"]) if revisit else len(payload),
                    "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                    "record_type": fields["warc-type"],
                    "refers_to": number(fields.get("warc-refers-to")),
                })
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return index.mapInArrow(run, RECORD)


RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
SCHEMA = pa.schema([
    ("page_id", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
])


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as indexed WARC archives; returns the index.

    Of equal payloads of at least ``REVISIT_BYTES`` the one with the largest ``page_id`` is
    stored and the others revisit it.  A null html is an empty payload.  Rows that repeat the
    largest id of a payload are all stored, as are rows without an id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = checkpointed(
        hashed.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id"))
    marked = hashed.join(stored, "digest", "left").withColumn("refers_to", refers_to)
    return normalise(write_archives(marked, folder))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return read_records(archive_pages(pages, run_dir(spark, "warc")))
