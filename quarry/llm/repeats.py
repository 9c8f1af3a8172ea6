"""Passages that occur more than once in a corpus, found exactly and byte by byte.

A byte repeats when it lies in a string of ``width`` bytes that also starts
somewhere else. Sorting all suffixes would answer that, but a row per byte is far
too much to shuffle. The search follows bucket-pointer refinement (Schuermann and
Stoye, "An incomplex algorithm for fast suffix array construction", 2005) and only
lets suffixes take part that can still be undecided:

* Every offset gets a bucket identifier for the 8 bytes that follow. The identifier
  for twice as many bytes comes from two of those: the offset's own and that of the
  offset where its bytes end. The new ones serve the next doubling, up to 128 bytes.
* Of the strings of ``width`` bytes, those in a row that share the same smallest
  ``GRAM``-byte bucket form a segment. Equal strings pick equal buckets, so one row per segment
  is enough for the first sort. A bucket with a single segment is finished.
* In a bucket whose segments are all alike, every string repeats.
* Other buckets are refined: one segment of each kind is sorted string by string on
  the identifiers at its start and at the later offset that covers its end. A bucket
  with too many kinds for one task is sorted by Spark instead.

Groups of copies count as one kind from the first sort on, and kinds are counted
before they are shuffled, so a passage may occur in any number of documents.

Defined results: a null text is empty; texts shorter than ``width`` repeat nothing;
matches never reach from one text into another; repeated rows are copies of each
other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import small_batches, stored

GRAM = 64
#: Bytes whose identifiers a task holds at once; longer texts are cut, with an overlap.
BLOCK_BYTES = 1 << 18
#: Kinds of segments that a bucket may have to be refined within one task.
BUCKET_KINDS = 10_000
_SEGMENT = {"bucket": "long", "kind": "long", "doc": "long", "hash": "long", "start": "int", "size": "int"}


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bucket identifiers of two strings in a row from those of its halves."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def bucket_ids(text: bytes, depths: tuple[int, ...]) -> list[np.ndarray]:
    """For each depth (a power of two from 8 on), the identifiers of the strings that start at every offset."""
    ids = np.empty(max(len(text) - 7, 0), np.uint64)
    for i in range(min(8, ids.size)):
        ids[i::8] = np.frombuffer(text, "<u8", (len(text) - i) // 8, i)
    found, depth = [], 8
    while True:
        if depth in depths:
            found.append(ids)
        if depth >= max(depths):
            return found
        ids = _joined(ids[:-depth], ids[depth:]) if ids.size > depth else ids[:0]
        depth *= 2


def _smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """For every offset, the smallest of the ``reach`` values from there on."""
    span = 1
    while 2 * span <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = reach - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _string_starts(sizes: np.ndarray, width: int) -> np.ndarray:
    """Offsets in the joined texts where a string of ``width`` bytes lies within one text."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.arange(ends.size)
    return starts[starts + width <= ends]


def segments(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """(text number, start, size, bucket, kind) of the segments of joined ``texts``."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = _string_starts(sizes, width)
    if not starts.size:
        return (np.zeros(0, np.int64),) * 5
    gram, half = bucket_ids(b"".join(texts), (GRAM, 128))
    # Sorting by identifier, then place, lets equal strings pick the same bucket.
    ranked = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(gram.size, dtype=np.uint64)
    pick = (_smallest_ahead(ranked, width - GRAM + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.concatenate([[True], (np.diff(pick) != 0) | (np.diff(starts) != 1)])
    first = starts[new]
    last = starts[np.concatenate([new[1:], [True]])]
    # Identifiers of 128 bytes at the first string, in the middle and at the last one's end cover a segment.
    late = last + width - 128
    middle = np.minimum(first + (width - GRAM) * 3 // 4, late)
    kind = _joined(_joined(half[first], half[middle]), half[late] + (last - first).astype(np.uint64))
    owner = np.searchsorted(np.cumsum(sizes), first, "right")
    return (owner, first - (np.cumsum(sizes) - sizes)[owner], last - first + width,
            gram[pick[new]].view(np.int64), kind.view(np.int64))


def _blocks(texts: list[bytes], width: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """(pieces, text numbers, offsets) of about ``BLOCK_BYTES`` each."""
    pieces, owners, offsets, total = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - width + 1, 0), BLOCK_BYTES):
            piece = text[at:at + BLOCK_BYTES + width - 1]
            pieces.append(piece)
            owners.append(i)
            offsets.append(at)
            total += len(piece)
            if total >= BLOCK_BYTES:
                yield pieces, np.array(owners), np.array(offsets)
                pieces, owners, offsets, total = [], [], [], 0
    if pieces:
        yield pieces, np.array(owners), np.array(offsets)


def _segment_rows(texts: DataFrame, width: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``_SEGMENT`` for every segment of (doc, hash, text) rows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, hash_ = (batch.column(c).to_numpy() for c in (0, 1))
            for pieces, owners, offsets in _blocks(batch.column(2).to_pylist(), width):
                piece, start, size, bucket, kind = segments(pieces, width)
                row = owners[piece]
                values = {"bucket": bucket, "kind": kind, "doc": doc[row], "hash": hash_[row],
                          "start": (start + offsets[piece]).astype(np.int32), "size": size.astype(np.int32)}
                yield pa.RecordBatch.from_arrays([pa.array(values[c]) for c in columns], names=columns)
    return texts.select("doc", "hash", "text").mapInArrow(cut, ", ".join(f"{c} {_SEGMENT[c]}" for c in columns))


def repeated_strings(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, start) of each string of ``width`` bytes that starts more than once in ``texts``."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = _string_starts(sizes, width)
    ids, = bucket_ids(b"".join(texts), (128,))
    a, b = ids[starts], ids[starts + width - 128]
    order = np.lexsort((b, a))
    equal = (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])
    again = np.zeros(starts.size, bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    found = starts[again]
    owner = np.searchsorted(np.cumsum(sizes), found, "right")
    return owner, found - (np.cumsum(sizes) - sizes)[owner]


_FOUND = "bucket long, kind long, from int, to int"


def _refine_in_tasks(kinds: DataFrame, width: int) -> DataFrame:
    """Repeated parts of segments; every task gets whole buckets, in order."""
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = [], 0

        def found() -> pa.RecordBatch:
            owner, start = repeated_strings([text for _, _, text, _ in rows], width)
            many = np.array([n > 1 for *_, n in rows])
            single = ~many[owner]
            owner, start = owner[single], start[single]
            new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(start) > width)]) if owner.size else np.zeros(0, bool)
            last = np.concatenate([new[1:], [True]]) if owner.size else new
            whole = np.flatnonzero(many)
            row = np.concatenate([owner[new], whole])
            begin = np.concatenate([start[new], np.zeros(whole.size, np.int64)])
            end = np.concatenate([start[last] + width, np.array([len(rows[i][2]) for i in whole], np.int64)])
            keys = [np.array([r[i] for r in rows], np.int64)[row] for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(keys[1]), pa.array(begin.astype(np.int32)),
                                               pa.array(end.astype(np.int32))], names=["bucket", "kind", "from", "to"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if total >= BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield found()
                    rows, total = [], 0
                rows.append(row)
                total += len(row[2])
        if rows:
            yield found()

    return (kinds.select("bucket", "kind", "text", "n").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(refine, _FOUND))


def _refine_in_spark(kinds: DataFrame, width: int) -> DataFrame:
    """The same for buckets of any size: one row per string, counted before the shuffle."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, kind, text, n in zip(*(c.to_pylist() for c in batch.columns)):
                ids, = bucket_ids(text, (128,))
                a, b = ids[:len(text) - width + 1].view(np.int64), ids[width - 128:].view(np.int64)
                key = [pa.array(np.full(a.size, x, np.int64)) for x in (bucket, kind, n)]
                yield pa.RecordBatch.from_arrays([*key, pa.array(np.arange(a.size, dtype=np.int32)), pa.array(a), pa.array(b)],
                                                 names=["bucket", "kind", "n", "from", "a", "b"])
    rows = kinds.select("bucket", "kind", "text", "n").mapInArrow(
        strings, "bucket long, kind long, n long, from int, a long, b long")
    again = rows.groupBy("a", "b").agg(F.sum("n").alias("times")).where("times > 1").drop("times")
    return rows.join(again, ["a", "b"]).select("bucket", "kind", "from", (F.col("from") + width).cast("int").alias("to"))


def find_repeats(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, repeats): each text in UTF-8 and its maximal repeated runs as (start, end) in bytes.

    ``width`` may be 128 to 256.
    """
    if not 128 <= width <= 256:
        raise ValueError("width must be 128 to 256 bytes")
    small_batches(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows of equal id and text are told apart nowhere: they repeat the same bytes.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"),
                        F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"))
    # Stored, so that Spark can split the join where a bucket is very common.
    shared = stored(_segment_rows(texts, width, ["bucket", "kind"]).groupBy("bucket")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("kind").alias("low"), F.max("kind").alias("high"))
                    .where("n > 1").select("bucket", (F.col("low") != F.col("high")).alias("mixed")), "shared-buckets")
    members = stored(_segment_rows(texts, width, list(_SEGMENT)).join(shared, "bucket"), "shared-segments")

    kinds = stored(members.where("mixed").groupBy("bucket", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "hash", "start", "size")).alias("one"))
        .select("bucket", "kind", "n", "one.*"), "segment-kinds")
    large = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > BUCKET_KINDS).select("bucket")
    cut = lambda some: texts.join(some, ["doc", "hash"]).select(
        "bucket", "kind", "n", F.expr("substring(text, start + 1, size)").alias("text"))
    parts = _refine_in_tasks(cut(kinds.join(large, "bucket", "left_anti")), width)
    if not large.isEmpty():
        parts = parts.unionByName(_refine_in_spark(cut(kinds.join(large, "bucket", "left_semi")), width))
    runs = members.where("NOT mixed").select("doc", "hash", "start", (F.col("start") + F.col("size")).alias("end"))
    runs = runs.unionByName(members.where("mixed").join(parts, ["bucket", "kind"]).select(
        "doc", "hash", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")))
    return (texts.join(_merged(runs.distinct()), ["doc", "hash"], "left")
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col),
                    F.coalesce("repeats", F.array().cast("array<struct<start:int,end:int>>")).alias("repeats")))


def _merged(runs: DataFrame) -> DataFrame:
    """(doc, hash, repeats): overlapping and touching runs of a text made one."""
    order = Window.partitionBy("doc", "hash").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("new", F.coalesce((F.col("start") > before).cast("int"), F.lit(0)))
            .withColumn("run", F.sum("new").over(order))
            .groupBy("doc", "hash", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc", "hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")))


def kept_bytes(text: str = "text", repeats: str = "repeats") -> Column:
    """What is left of a binary ``text`` without its ``repeats``."""
    ends = f"transform({repeats}, r -> r.end)"
    starts = f"transform({repeats}, r -> r.start)"
    # Strings are joined byte by byte, also where a cut falls within a character.
    return F.expr(f"cast(array_join(zip_with(concat(array(0), {ends}), concat({starts}, array(octet_length({text}))), "
                  f"(a, b) -> cast(substring({text}, a + 1, b - a) as string)), '') as binary)")
