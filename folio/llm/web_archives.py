"""Web archives (WARC): write pages as records, and read archives split by byte ranges.

Every record is a gzip member of its own, so an archive can be entered at any
record.  A reading task gets a range of bytes, not a file: it looks for the
magic bytes of gzip, decodes what follows as far as the record's header to
tell a record from chance bytes, and owns the records that start inside its
range, even if they end beyond it.  One very large archive is thus read by as
many tasks as it has ranges.

Of pages with the same payload one is stored as a response; the others are
revisits that name it and hold no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import secrets
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import pieces
from folio.session import broadcast_if_small, new_run_dir, settle, ship_package
from folio.sinks.storage import arrow_filesystem, full_uri

#: First bytes of a gzip member; UTF-8 text never holds them.
MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 64 << 20
CHUNK = 64 << 10
GZIP = 31
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("path string, offset long, record_id string, page_id long, record_type string, url string, "
           "refers_to string, refers_to_page long, payload_digest string, payload_bytes long, intact boolean, "
           "payload binary")


def record_name(archive: int, page_id: int | None) -> str:
    """A record's id: a version 8 UUID that holds 48 bits for the archive and the page's id."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    page = page_id % 2 ** 64
    value = archive << 80 | 8 << 76 | page >> 52 << 64 | 2 << 62 | page % 2 ** 52
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def page_of(record_id: str | None) -> int | None:
    """The page that an id by ``record_name`` stands for; ``None`` for ids of other makers."""
    found = re.fullmatch(r"<urn:uuid:([0-9a-f-]{36})>", record_id or "")
    value = uuid.UUID(found[1]).int if found else 0
    if value >> 76 & 15 != 8:
        return None
    page = (value >> 64 & 0xFFF) << 52 | value % 2 ** 52
    return page - 2 ** 64 if page >> 63 else page


def _record(name: str, url: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {refers_to}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _archive_writer(folder: str, archive: int, date: str, level: int):
    def write(batches):
        from pyspark import TaskContext

        store, base = arrow_filesystem(folder)
        name, sink, size = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in pieces(batches, "payload"):
            if sink is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(f"{base}/{name}", compression=None)
            columns = [batch.column(c).to_pylist() for c in ("id", "url", "payload", "first")]
            for page_id, url, payload, first in zip(*columns):
                refers_to = None if first is None else record_name(archive, first)
                packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                data = packer.compress(_record(record_name(archive, page_id), url, date, payload, refers_to))
                data += packer.flush()
                sink.write(data)
                size += len(data)
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": pa.array([size], pa.int64())})
    return write


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0, level: int = 6) -> DataFrame:
    """Write a record for every page below ``folder`` and return the archives, ``(path, bytes)``.

    Of pages with one same payload of at least ``least_bytes`` bytes, the one
    with the smallest id becomes a response and the others revisits of it.
    A NULL payload counts as empty.  Pages that share the smallest id are all
    responses, as are those with one payload if none of them has an id.  A
    NULL url is left out; blanks and control characters in one are written as
    ``%XX``.  A retried task may leave archives in the folder that the result
    doesn't list.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("content", F.sha2("payload", 256))
    firsts = settle(rows.where(F.octet_length("payload") >= least_bytes).groupBy("content")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("content", "first"), "payloads")
    rows = rows.join(broadcast_if_small(firsts), "content", "left").select(
        "id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _archive_writer(full_uri(spark, folder), secrets.randbits(48), date, level)
    return settle(rows.mapInArrow(writer, "path string, bytes long"), "archives")


class Members:
    """The gzip members of one archive, decoded piece by piece from any offset on."""

    def __init__(self, source, at: int):
        self.source, self.held = source, b""
        self.seek(at)

    def seek(self, at: int) -> None:
        self.source.seek(at)
        self.held, self.next = b"", at

    @property
    def at(self) -> int:
        return self.next - len(self.held)

    def _fill(self) -> bool:
        more = self.source.read(CHUNK)
        self.held += more
        self.next += len(more)
        return bool(more)

    def content(self):
        """Pieces of the member that starts here; afterwards the next one does."""
        packed = zlib.decompressobj(GZIP)
        while not packed.eof:
            if not self.held and not self._fill():
                raise EOFError("the archive ends within a record")
            piece = packed.decompress(self.held, 4 * CHUNK)
            self.held = packed.unused_data if packed.eof else packed.unconsumed_tail
            if piece:
                yield piece

    def _starts_record(self) -> bool:
        while len(self.held) < 4096 and self._fill():
            pass
        try:
            return zlib.decompressobj(GZIP).decompress(self.held[:4096], 5) == b"WARC/"
        except zlib.error:
            return False

    def find(self, end: int) -> bool:
        """Move on to the first record that starts before ``end``."""
        while self.at < end and (len(self.held) >= len(MAGIC) or self._fill()):
            spot = self.held.find(MAGIC)
            if spot < 0:
                self.held = self.held[1 - len(MAGIC):]
                if not self._fill():
                    return False
                continue
            self.held = self.held[spot:]
            if self.at < end and self._starts_record():
                return True
            self.held = self.held[1:]
        return False


def _head(content, held: bytes = b"") -> tuple[dict[str, str], bytes]:
    """Named fields up to the first empty line, and what was read beyond it."""
    while (end := held.find(b"\r\n\r\n")) < 0:
        piece = next(content, None)
        if piece is None:
            raise EOFError("the record ends within its header")
        held += piece
    lines = held[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in fields}, held[end + 4:]


def _read(content, row: dict, with_payload: bool) -> None:
    """Fill ``row`` from the pieces of one record, holding its payload only if asked to."""
    fields, held = _head(content)
    name, refers_to = fields.get("warc-record-id"), fields.get("warc-refers-to")
    row.update(record_id=name, page_id=page_of(name), record_type=fields.get("warc-type"),
               url=fields.get("warc-target-uri"), refers_to=refers_to, refers_to_page=page_of(refers_to),
               payload_digest=fields.get("warc-payload-digest", "").removeprefix("sha1:") or None)
    left, http = int(fields["content-length"]), {}
    if fields.get("content-type", "").startswith("application/http"):
        before = len(held)
        pulled = 0

        def counted():
            nonlocal pulled
            for piece in content:
                pulled += len(piece)
                yield piece
        http, held = _head(counted(), held)
        left -= before + pulled - len(held)
    digest, size, kept = hashlib.sha1(), 0, []
    while held is not None:
        piece = held[:left - size]
        digest.update(piece)
        size += len(piece)
        if with_payload:
            kept.append(piece)
        held = next(content, None)
    if row["record_type"] == "revisit":
        row.update(payload_bytes=int(http["content-length"]) if "content-length" in http else None, intact=True)
    else:
        own = base64.b32encode(digest.digest()).decode()
        row.update(payload_bytes=size, intact=size == left and row["payload_digest"] in (None, own),
                   payload_digest=own, payload=b"".join(kept) if with_payload else None)


def _range_reader(with_payload: bool):
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = {"offset": pa.int64(), "payload_bytes": pa.int64(), "intact": pa.bool_(), "payload": pa.binary(),
             "page_id": pa.int64(), "refers_to_page": pa.int64()}

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string()))
                                           for n in names], names=names)

    def read(batches):
        for ranges in batches:
            for span in ranges.to_pylist():
                store, inner = arrow_filesystem(span["path"])
                rows, held = [], 0
                with store.open_input_file(inner) as source:
                    members = Members(source, span["start"])
                    while members.find(span["end"]):
                        row = {"path": span["path"], "offset": members.at, "intact": False}
                        try:
                            _read(members.content(), row, with_payload)
                        except (zlib.error, EOFError, KeyError, ValueError):
                            members.seek(row["offset"] + 1)
                        rows.append(row)
                        held += len(row.get("payload") or b"") + 500
                        if held > 8 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                yield batch(rows)
    return read


def read_archives(archives: DataFrame, with_payload: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for every record of ``archives(path, bytes)``.

    ``page_id`` and ``refers_to_page`` are NULL for archives of other makers.
    ``payload_digest`` is the SHA-1 in base 32 of the payload as read; a
    revisit holds none and repeats the digest and length of the response that
    it ``refers_to``.  ``intact`` is false where a record is cut off, damaged
    or doesn't fit its digest; reading goes on with the next record.
    ``payload`` is filled only ``with_payload``.
    """
    ship_package(archives.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.where("bytes > 0").select("path", starts.alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + range_bytes)
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(_range_reader(with_payload), RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list them as read back, with the page that each revisit refers to."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to_page").alias("refers_to"))
