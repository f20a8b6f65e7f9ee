"""Web archives (WARC): writing pages with repeated payloads stored once, and reading them.

Each record is a gzip member of its own. The reader goes through an archive from front to
back: it inflates one member at a time as bytes arrive, takes the record's block by its
Content-Length and checks its digests, so memory is bounded by the largest record.

Archives are files in any store that both Spark and pyarrow's file systems reach. Tasks
write under names of their own, and only archives named in the returned table count, so
tasks that ran twice leave nothing that is read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.session import run_dir
from pagesync.sources.tables import write_and_read

SMALLEST_REVISITED = 1000
# Join keys over which the pages of one payload are spread.
SPREAD = 32
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
WARC_DATE = "2024-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_SCHEMA = "archive string, records long"
RECORD_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()),
])


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(text: str | None) -> str:
    return " ".join((text or "").split())


def pack_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP header alone, which still tells
    the payload's length."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if refers_to else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {WARC_DATE}",
        f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Payload-Digest: {_digest(payload)}",
        f"WARC-Block-Digest: {_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    whole = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress(whole) + packer.flush()


def mark_revisits(pages: DataFrame, id_col: str, html_col: str, url_col: str) -> DataFrame:
    """Pages as `id`, `url`, `html` and `refers_to`: the id of the page that holds the same
    payload, if this one need not store it.

    Only repeated digests take part in the join, stored first so that the planner knows their
    size. Where they are too many to broadcast, the pages of a common payload go to SPREAD
    places, and those too small to be compared each have a key of their own."""
    folder = run_dir(pages.sparkSession, "revisits")
    html = F.coalesce(F.col(html_col), F.lit(""))
    digest = F.when(F.octet_length(html) >= SMALLEST_REVISITED, F.sha1(html.cast("binary")))
    repeated = write_and_read(
        pages.select(F.col(id_col).alias("id"), digest.alias("digest")).where("digest is not null")
        .groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "holder"), f"{folder}/repeated")
    place = F.xxhash64(id_col, url_col)
    keyed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
        F.coalesce(digest, place.cast("string")).alias("digest"), F.pmod(place, F.lit(SPREAD)).alias("place"))
    holders = repeated.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>")))
    return keyed.join(holders, ["digest", "place"], "left").select(
        "id", "url", "html", F.when(F.col("id") < F.col("holder"), F.col("holder")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", html_col: str = "html",
                   url_col: str = "url", id_prefix: str = "urn:page:") -> DataFrame:
    """Write every page as a record into archives under `folder`; returns their table
    (`archive`, `records`), which is lazy: store it once and read only what it names.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is
    stored, and the others refer to it. Rows equal in id and payload are each stored, as are
    pages without an id. A null page is an empty payload, a null URL an empty one. An empty
    table gives no archive; other columns are not read, whatever their names.
    """
    def step(batches):
        name, sink, records, size = "", None, 0, 0
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for page, url, html, holder in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                refers_to = None if holder is None else f"{id_prefix}{holder}"
                member = pack_record(f"{id_prefix}{'' if page is None else page}", url, html.encode(), refers_to)
                sink.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    sink.close()
                    sink = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    return mark_revisits(pages, id_col, html_col, url_col).mapInArrow(step, ARCHIVE_SCHEMA)


def members(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of a stream, inflated as it is read."""
    offset, waiting = 0, stream.read(READ_BYTES)
    while waiting:
        inflate, parts, used = zlib.decompressobj(wbits=31), [], 0
        while not inflate.eof:
            if not waiting:
                raise EOFError(f"the archive ends inside the record at byte {offset}")
            parts.append(inflate.decompress(waiting))
            used += len(waiting) - len(inflate.unused_data)
            waiting = inflate.unused_data or stream.read(READ_BYTES)
        yield offset, b"".join(parts)
        offset += used


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def unpack_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC fields, HTTP header and payload of a record; fails if its length or a digest is
    not as stated."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {head[:40]!r}")
    fields = _fields(head)
    size = int(fields["content-length"])
    block, end = rest[:size], rest[size:]
    if len(block) != size or end != b"\r\n\r\n":
        raise ValueError(f"wrong Content-Length in record {fields.get('warc-record-id')}")
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = [("warc-block-digest", block)]
    if fields.get("warc-type") == "response":
        stated.append(("warc-payload-digest", payload))
    for name, data in stated:
        if name in fields and fields[name] != _digest(data):
            raise ValueError(f"wrong {name} in record {fields.get('warc-record-id')}")
    return fields, http, payload


def read_archives(archives: DataFrame, archive_col: str = "archive") -> DataFrame:
    """Every HTTP record of the archives, one task per archive and one pass through each.

    A revisit has no `payload`; its `payload_bytes` and `payload_digest` (lower-case hex
    SHA-1) are those of the payload it refers to. A damaged archive fails the read.
    """
    def rows(path):
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name, compression=None) as stream:
            for offset, record in members(stream):
                fields, http, payload = unpack_record(record)
                kind = fields["warc-type"]
                if kind not in ("response", "revisit"):
                    continue
                refers_to = fields.get("warc-refers-to")
                digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                yield (path, offset, fields["warc-record-id"].strip("<>"), kind,
                       refers_to and refers_to.strip("<>"), fields.get("warc-target-uri"),
                       payload if kind == "response" else None,
                       int(_fields(http).get("content-length", len(payload))), digest)

    arrow = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.string()),
                       ("target_uri", pa.string()), ("payload", pa.binary()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def step(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                part, size = [], 0
                for row in rows(path):
                    part.append(row)
                    size += len(row[6] or b"")
                    if size >= READ_BYTES or len(part) >= 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)
                        part, size = [], 0
                if part:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    tasks = max(1, archives.count())
    return archives.select(archive_col).repartition(tasks).mapInArrow(step, RECORD_SCHEMA)
