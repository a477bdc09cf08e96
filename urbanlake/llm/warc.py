"""Web archives: writing deduplicated WARC records and reading them back in byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.common import map_columns

MAGIC = b"\x1f\x8b\x08"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the record of a page; a revisit keeps the headers but no payload."""
    kind = "response" if refers_to is None else "revisit"
    page_id = "" if page_id is None else page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    return member if member.endswith(b"\0") else member + _EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of records with equal payloads of at least ``min_bytes`` bytes, that with the largest
    ``page_id`` is the response and the others revisit it. Null html is an empty payload; rows
    that repeat the response's id are responses too. Rows without ``page_id`` revisit the others.

    Spark's text writer commits the files, so they can lie in any store and a repeated task
    leaves no half-written archive. It ends each row with a separator: here a zero byte, which
    is the last byte of every gzip member below 16 MB; larger ones get an empty member after them.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    told = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    newest = told.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("response"))
    rows = told.join(newest, "digest", "left").select("page_id", "url", "payload", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")).alias("refers_to"))

    def start():
        def work(*columns):
            for row in zip(*columns):
                yield {"member": [record_member(*row, date)[:-1]]}

        return work

    members = map_columns(rows, "member binary", start)
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class _Source:
    """Buffered reading of a byte range from its start, as far as members need it."""

    def __init__(self, file, position: int, step: int = 1 << 20):
        self._file, self._step = file, step
        self.begin, self.data = position, b""

    def more(self) -> bool:
        self._file.seek(self.begin + len(self.data))
        new = self._file.read(self._step)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.data, self.begin = self.data[n:], self.begin + n


def _member(source: _Source) -> tuple[bytes, int] | None:
    """The record in the gzip member at the source's start and the member's length; None if it is no record."""
    decoder, taken, parts = zlib.decompressobj(31), 0, []
    while not decoder.eof:
        if taken == len(source.data) and not source.more():
            return None
        try:
            parts.append(decoder.decompress(source.data[taken:]))
        except zlib.error:
            return None
        taken = len(source.data)
        if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
            return None
    return (b"".join(parts), taken - len(decoder.unused_data)) if parts[0] else None


def records_in_range(file, begin: int, end: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start in bytes ``begin`` to ``end`` of ``file``.

    Bytes that only look like the start of a member are told apart by decoding them: a record
    begins with its version line.
    """
    source = _Source(file, begin)
    while source.begin < end:
        at = source.data.find(MAGIC)
        if at < 0:
            source.skip(max(0, len(source.data) - len(MAGIC) + 1))
            if not source.more():
                return
            continue
        source.skip(at)
        if source.begin >= end:
            return
        found = _member(source)
        if found:
            yield found[0]
        source.skip(found[1] if found else 1)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = {k.decode(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    http_head, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, {k.decode(): v.decode() for k, v in _HEADER.findall(http_head + b"\r\n")}, payload


def read_archives(spark: SparkSession, path: str, range_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the archives below ``path``: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``payload`` (null in a revisit).

    Files are split into ranges of ``range_bytes``; a task owns the records that start in its
    range. Tasks open the files with Arrow's file systems. Digests of responses are computed
    from the payload that was read; a revisit states length and digest in its headers.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    begins = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.where("length > 0").select("path", begins.alias("begin"))
    count = max(1, ranges.count())

    def start():
        from pyarrow.fs import FileSystem

        def row(record):
            warc, http, payload = parse_record(record)
            revisit = warc["WARC-Type"] == "revisit"
            number = lambda name: int(n) if (n := warc[name].strip("<>").rpartition(":")[2]) else None
            return {
                "page_id": [number("WARC-Record-ID")],
                "url": [warc["WARC-Target-URI"]],
                "record_type": [warc["WARC-Type"]],
                "payload_bytes": [int(http["Content-Length"]) if revisit else len(payload)],
                "payload_digest": [warc["WARC-Payload-Digest"].partition(":")[2] if revisit else payload_digest(payload)],
                "refers_to": [number("WARC-Refers-To") if revisit else None],
                "payload": [None if revisit else payload],
            }

        def work(paths, begins):
            for name, begin in zip(paths, begins):
                store, inner = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                with store.open_input_file(inner) as file:
                    yield from map(row, records_in_range(file, begin, begin + range_bytes))

        return work

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return map_columns(ranges.repartition(min(count, 10_000)), schema, start)
