"""Web archives: write pages as WARC records, read them back from byte ranges.

Every record is a gzip member of its own.  Spark's text source does the
splitting: with the gzip magic as line separator, each task scans one byte range
and receives what lies between the magics that start inside it.  The magic also
occurs by chance inside compressed data, so a piece counts as a record only if
it decodes to a WARC header; other pieces continue the record before them.  A
piece too short to decode is judged together with the pieces after it.  A record
that such a chance magic cuts at the end of a range is put together from the
pieces of both ranges.

Writing uses the text source too, so archives get Spark's task commits and can
lie in any store Spark writes to.  A gzip member ends with the high byte of its
length, which is 0 below 16 MB: that byte is left to the line separator.

Defined results: a NULL payload counts as empty, a NULL id or address is read
back as NULL.  Of equal payloads of at least ``REVISIT_BYTES``, the pages with
the smallest id are responses and the others revisit it.  Control characters and
spaces in an address are percent-encoded.  Damaged members are left out when
reading.  An empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import lookup, read_table
from panelwright.sources.workspace import materialize, scratch_path

MAGIC = b"\x1f\x8b\x08"

#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100

#: Bytes of a member that are decoded to see whether a WARC header starts there:
#: more than the gzip header and the longest code tables before the first letter.
HEAD_BYTES = 1024

#: Makes Spark read the raw bytes of files named ``.gz``, in byte ranges.  Hadoop picks the
#: codec whose suffix sorts just before the name, both read backwards; this one stands
#: between ``.gz`` and all usual names and fits none of them, so no codec is found.
RAW_GZIP = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".!.gz",
    # The same setting as Spark's bundled Hadoop client names it.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".!.gz",
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)

EDGE_SCHEMA = pa.schema([("path", pa.string()), ("start", pa.int64()), ("number", pa.int64()), ("headed", pa.bool_()), ("piece", pa.binary())])


def _record(page_id: str | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    member = gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page to a new folder of archives."""
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(key).alias("page_id"), F.col(url).cast("string").alias("url"), content.alias("payload"),
        F.sha2(content, 256).alias("digest"), F.octet_length(content).cast("long").alias("size"),
    )
    repeated = materialize(
        rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("string")
    planned = lookup(rows, repeated, "digest").withColumn("refers_to", refers_to).select(
        F.col("page_id").cast("string").alias("page_id"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "size", "digest", "refers_to",
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                columns = [column.to_pylist() for column in batch.slice(start, 256).columns]
                records = [_record(*row, date)[:-1] for row in zip(*columns)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = planned.mapInArrow(compress, "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _inflate(member: bytes) -> tuple[bytes, bool]:
    """A decoded member, and whether its end was reached."""
    decoder = zlib.decompressobj(31)
    try:
        return decoder.decompress(member), decoder.eof
    except zlib.error:
        return b"", False


def _parse(record: bytes) -> dict:
    """The columns of a decoded record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    page = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    block = block[: int(fields.get("content-length", len(block)))]
    payload, size = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = re.search(rb"(?im)^content-length:[ ]*(\d+)", http)
        size = int(declared[1]) if declared else None
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": page("warc-record-id"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
        "refers_to": page("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": size if revisit else len(payload), "payload": None if revisit else payload,
    }


def _opens(pieces: Iterable[bytes]) -> bool | None:
    """Whether a WARC header starts with the first of these pieces; None if they are too short to tell."""
    head, decoder = b"".join(piece[:HEAD_BYTES] for piece in pieces)[:HEAD_BYTES], zlib.decompressobj(31)
    try:
        start = decoder.decompress(head, 5)
    except zlib.error:
        return False
    return start == b"WARC/" if len(start) == 5 or decoder.eof or len(head) == HEAD_BYTES else None


def _judged(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bool | None]]:
    """Each piece and what ``_opens`` says of it, with as many of the next pieces as that takes."""
    waiting: deque[bytes] = deque()
    for piece in pieces:
        waiting.append(piece)
        while waiting and (opens := _opens(waiting)) is not None:
            yield waiting.popleft(), opens
    while waiting:
        opens = _opens(waiting)
        yield waiting.popleft(), opens


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bool | None, bool, bytes]]:
    """The members of each byte range: path, start, number, whether a header was found, whether it may go on in the next range, bytes.

    Where the range ends too early to tell whether a header starts, that is None.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (path, start), found in groupby(rows, key=lambda row: row[:2]):
        # What stands before the first magic of a file belongs to no member.
        pieces = (MAGIC + piece for _, _, piece in islice(found, int(start == 0), None))
        number, headed, parts = 0, False, []
        for piece, opens in _judged(pieces):
            if opens is not False:
                if parts:
                    yield path, start, number, headed, opens is None, b"".join(parts)
                number, headed, parts = number + 1, opens, []
            parts.append(piece)
        if parts:
            yield path, start, number, headed, True, b"".join(parts)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, read in byte ranges.

    ``payload_digest`` is what the record states; a revisit has no ``payload``.
    """
    ranges = (
        spark.read.options(**RAW_GZIP).option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("piece"))
    )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for *_, headed, _, member in _members(batches):
            record, complete = _inflate(member) if headed else (b"", False)
            if complete:
                found.append(_parse(record))
                held += len(record)
            if held > 4_000_000:
                yield pa.RecordBatch.from_pylist(found, RECORD_SCHEMA)
                found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, RECORD_SCHEMA)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces at the edges of a range that need those of its neighbours."""
        for path, start, number, headed, open_end, member in _members(batches):
            if not headed or (open_end and not _inflate(member)[1]):
                row = {"path": path, "start": start, "number": number, "headed": headed, "piece": member}
                yield pa.RecordBatch.from_pylist([row], EDGE_SCHEMA)

    def mend(pieces: pa.Table) -> pa.Table:
        members: list[bytes] = []
        rows = pieces.sort_by([("start", "ascending"), ("number", "ascending")]).select(["headed", "piece"]).to_pylist()
        for i, row in enumerate(rows):
            if row["headed"] or (row["headed"] is None and _opens(r["piece"] for r in rows[i : i + HEAD_BYTES])):
                members.append(row["piece"])
            elif members:
                members[-1] += row["piece"]
        decoded = [_inflate(member) for member in members]
        return pa.Table.from_pylist([_parse(record) for record, complete in decoded if complete], RECORD_SCHEMA)

    columns = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
    edges = ranges.mapInArrow(cut, "path string, start bigint, number bigint, headed boolean, piece binary")
    return ranges.mapInArrow(whole, columns).unionByName(edges.groupBy("path").applyInArrow(mend, columns))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and report each record."""
    folder = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
