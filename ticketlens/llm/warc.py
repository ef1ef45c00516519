"""Web archives: pages written as WARC records and read back in one pass.

Each record is a gzip member of its own.  Reading inflates a file piece by piece
and holds one piece at a time, takes a record's extent from its Content-Length
and checks the payload against its digest.  A payload that was stored before is
written as a revisit record, which names the record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.files import created, one_a_task, opened, own_name
from ticketlens.llm.tables import written

PIECE = 1 << 16
RECORD_ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if first is not None:
        fields |= {"WARC-Refers-To": RECORD_ID.format(first), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, least: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record a row; returns one row a file: ``file`` and ``n_records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null page is empty.  Of the
    rows with equal payloads of at least ``least`` bytes, that with the smallest
    ``page_id`` is a response and the others are revisits of it.  Rows that also
    share that ``page_id`` are responses each.  Only listed files count: a
    repeated task writes new ones.  An empty table gives no file.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long = rows.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = long.distinct().join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first")
    revisits = written(revisits, "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, path, count = None, own_name(folder, ".warc.gz"), 0
        for batch in batches:
            for at in range(batch.num_rows):
                page_id, digest, url, html, first = (batch.column(c)[at].as_py() for c in ("page_id", "digest", "url", "html", "first"))
                stream = stream or created(path)
                stream.write(_record(page_id, url, html.encode(), digest, first, date))
                count += 1
        if stream:
            stream.close()
            yield pa.record_batch({"file": [path], "n_records": pa.array([count], pa.int64())})

    joined = rows.join(revisits, ["page_id", "digest"], "left")
    return written(joined.mapInArrow(write, "file string, n_records long"), "archives")


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member; each must be used up before the next."""
    rest = stream.read(PIECE)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            piece = member.decompress(rest)
            rest = member.unused_data or stream.read(PIECE)
            yield piece

    while rest:
        yield pieces()


def _head(pieces: Iterator[bytes], held: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields up to the empty line, names in lower case, and what follows it."""
    while b"\r\n\r\n" not in held:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record has no end of header")
        held += piece
    head, _, rest = held.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


class _Block:
    """The ``length`` bytes of a record's block, in pieces; what follows them stays in ``rest``."""

    def __init__(self, held: bytes, pieces: Iterator[bytes], length: int):
        self.rest, self.pieces, self.left = held, pieces, length

    def __iter__(self) -> Iterator[bytes]:
        while self.left:
            own, self.rest = self.rest[: self.left], self.rest[self.left :]
            self.left -= len(own)
            yield own
            if self.left:
                self.rest = next(self.pieces, None)
                if self.rest is None:
                    raise ValueError("a record is shorter than its length says")


def _matches(stated: str, sha256: str, sha1: bytes) -> bool:
    """Whether a payload has the stated digest; kinds other than these two are not checked."""
    kind, _, value = stated.partition(":")
    if kind.lower() == "sha256":
        return value.lower() == sha256
    return kind.lower() != "sha1" or value.upper() in (base64.b32encode(sha1).decode(), sha1.hex().upper())


def read_record(pieces: Iterator[bytes]) -> dict:
    """One record's fields; the payload is hashed as it comes and not kept.

    The record's own Content-Length says where it ends.  An HTTP header inside it is not
    part of the payload, and need not state a length.
    """
    fields, held = _head(pieces, b"")
    block = _Block(held, pieces, int(fields["content-length"]))
    body, inner = iter(block), {}
    sha256, sha1, stored = hashlib.sha256(), hashlib.sha1(), 0
    if fields.get("content-type", "").startswith("application/http") and block.left:
        inner, first = _head(body, b"")
        body = chain([first], body)
    for piece in body:
        sha256.update(piece)
        sha1.update(piece)
        stored += len(piece)
    if block.rest + b"".join(pieces) != b"\r\n\r\n":
        raise ValueError("a record does not end where its length says")
    revisit, stated = fields["warc-type"] == "revisit", fields.get("warc-payload-digest", "")
    if not revisit and not _matches(stated, sha256.hexdigest(), sha1.digest()):
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")

    def number(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    told = inner.get("content-length", "")
    return {
        "page_id": number("warc-record-id"),
        "payload_bytes": stored if not revisit else int(told) if told.isdigit() else None,
        "payload_digest": sha256.hexdigest() if not revisit else stated.partition(":")[2] or None,
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
    }


def read_warc(files: DataFrame) -> DataFrame:
    """One row a record of the archives listed in ``file``; a damaged archive is an error.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the full payload, for
    revisits, too, as far as their records state them.  ``page_id`` and ``refers_to`` are null
    for records that ``write_warc`` did not name.
    """
    kinds = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("url", pa.string()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                with opened(path) as stream:
                    found = []
                    for pieces in _members(stream):
                        found.append(read_record(pieces))
                        if len(found) == 4096:
                            yield pa.RecordBatch.from_pylist(found, kinds)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, kinds)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return one_a_task(files.select("file")).mapInArrow(read, schema)
