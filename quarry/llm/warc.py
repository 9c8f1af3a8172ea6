"""WARC archives: written and read back in parallel, one gzip member per record.

Each task writes archives of its own through a file-system client that knows the
scheme of the folder (local or mounted storage, HDFS, S3), first under a
temporary name. The list of finished archives is a stored table, so archives
that a lost task left behind are never read.

The reader goes through an archive once. It decompresses piece by piece, takes
the header up to the blank line, then exactly the announced number of bytes, and
verifies those digests that a record has. As every record is a gzip member, it goes
on at the next member after a damaged record, and reports the damage in ``problem``.
Where the damage hides the end of a member, it looks for the next gzip header.

Defined results: a null payload counts as empty; a page without address names
itself as its target; an empty table gives no archive. Records of other writers may
lack digests and addresses; what is not in HTTP form is payload as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.session import fresh_path

ID_PREFIX = "urn:x-record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 128 << 20
_CHUNK = 1 << 18
_MEMBER_START = b"\x1f\x8b\x08"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
          "payload_bytes long, payload_digest string, problem string")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: int, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit without."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
             % len(payload))
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"{ID_PREFIX}{record_id}",
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>"}
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``stream``, each as its decompressed pieces.

    Pieces of a damaged member end in an error; the next member follows all the same.
    """
    waiting = stream.read(_CHUNK)

    def pieces() -> Iterator[bytes]:
        nonlocal waiting
        unpacker, taken = zlib.decompressobj(31), []
        try:
            while not unpacker.eof:
                if not waiting and not (waiting := stream.read(_CHUNK)):
                    raise EOFError("archive ends within a record")
                piece = unpacker.decompress(waiting, _CHUNK)
                left = unpacker.unconsumed_tail or unpacker.unused_data
                taken.append(waiting[:len(waiting) - len(left)])
                waiting = left
                if piece:
                    yield piece
        except (EOFError, zlib.error):
            # What was read for this member may hold the start of the next ones.
            waiting, skip = b"".join(taken) + waiting, 1
            while (at := waiting.find(_MEMBER_START, skip)) < 0 and (more := stream.read(_CHUNK)):
                waiting, skip = waiting[-2:] + more, 0
            waiting = waiting[at:] if at >= 0 else b""
            raise

    while waiting or (waiting := stream.read(_CHUNK)):
        yield pieces()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _read_record(pieces: Iterator[bytes]) -> dict:
    """One record; raises ValueError when its framing is broken."""
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        if (piece := next(pieces, None)) is None:
            raise ValueError("no end of header")
        data += piece
    fields = _headers(bytes(data[:end]))
    del data[:end + 4]
    size = int(fields.get("content-length", -1))
    if size < 0:
        raise ValueError("no content length")
    while len(data) < size + 4 and (piece := next(pieces, None)) is not None:
        data += piece
    if bytes(data[size:]) != b"\r\n\r\n" or next(pieces, None) is not None:
        raise ValueError("content length does not fit the record")
    block = bytes(data[:size])
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    kind = fields.get("warc-type", "")
    revisit, problem = kind == "revisit", None
    announced = fields.get("warc-payload-digest", "")
    if _differs(block, fields.get("warc-block-digest", "")):
        problem = "block digest differs"
    elif not revisit and _differs(payload, announced):
        problem = "payload digest differs"
    name = lambda key: fields[key].strip("<>").removeprefix(ID_PREFIX) if key in fields else None
    length = _headers(http).get("content-length") if revisit else len(payload)
    sha1 = announced.removeprefix("sha1:") if revisit and announced.startswith("sha1:") else None
    return {
        "record_id": name("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload": None if revisit else payload,
        "payload_bytes": None if length is None else int(length),
        "payload_digest": (base64.b32decode(sha1).hex() if sha1 else None) if revisit else hashlib.sha1(payload).hexdigest(),
        "problem": problem,
    }


def _differs(data: bytes, digest: str) -> bool:
    """Whether ``data`` has another SHA-1 than announced; other kinds of digests are not checked."""
    return digest.startswith("sha1:") and _digest(data) != digest


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """All records of an archive, in order, holding one at a time."""
    for pieces in _members(stream):
        try:
            try:
                record = _read_record(pieces)
            except ValueError as error:
                record = {"problem": str(error)}
                for _ in pieces:  # to the end of the member
                    pass
        except (EOFError, zlib.error) as error:
            record = {"problem": str(error)}
        yield record


def write_archives(pages: DataFrame, date: str, least_bytes: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record per page and return the stored list of archives (path, records).

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id
    holds the payload and the others refer to it. ``date`` is the records' WARC date.
    """
    folder = fresh_path(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("same"))
    holders = (rows.where(F.octet_length("payload") >= least_bytes)
               .groupBy("same").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    rows = (rows.join(holders, "same", "left")
            .withColumn("refers_to", F.when(F.col("holder") != F.col("id"), F.col("holder")).cast("string"))
            .select("id", "url", "payload", "refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        out, name, written, count = None, "", 0, 0

        def close() -> pd.DataFrame:
            out.close()
            store.move(f"{name}.part", name)
            return pd.DataFrame({"path": [name.removeprefix(base).lstrip("/")], "records": [count]})

        for pdf in batches:
            for record in pdf.itertuples(index=False):
                if out is None:
                    store.create_dir(base)
                    name, written, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{name}.part", compression=None)
                member = record_bytes(record.id, record.url, record.payload, record.refers_to, date)
                out.write(member)
                written, count = written + len(member), count + 1
                if written >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    listed = rows.mapInPandas(write, "path string, records long")
    return stored(listed.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), "records"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives in the column ``path``; columns as in ``RECORD``.

    Without ``payloads`` that column is left out; the digests are verified all the same.
    """
    schema = ", ".join(part for part in RECORD.split(", ") if payloads or part != "payload binary")
    columns = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for pdf in batches for path in pdf["path"]):
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, held = [], 0
                for record in read_records(stream):
                    rows.append([record.get(c) for c in columns])
                    held += len(record.get("payload") or b"") if payloads else 0
                    if held > _CHUNK * 64 or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, schema)
