"""Exact copies, found by comparing whole texts in compressed radix tries.

Texts are equal when they are the same bytes after each run of ASCII white
space has become one space. First every batch of rows puts its texts into a
trie of its own, so a text with many copies leaves the batch once. The distinct
texts are then dealt out by length and content hash; within a partition Spark's
sort, which spills to disk, brings them in that order. Each (length, hash) pair
is a subtree: its texts are inserted in full, its terminal nodes keep the
smallest id and the number of rows, and it is written out and dropped before
the next one begins. Memory holds one subtree and one batch, however large the
table or a group of copies is.

Defined results: a null text counts as empty; a null id loses against any other
id; of rows that share text and smallest id one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import SPACE, drop_marked, small_batches, stored, to_all

_OWNER = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()),
                    ("ties", pa.int64()), ("group_size", pa.int64())])


def normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def _shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """Byte strings along compressed edges; a terminal holds (smallest id, ties, rows).

    A node is [edge label, children by first byte, terminal or None]. ``ties``
    counts the rows that carry the smallest id.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]

    def add(self, key: bytes, smallest: int | None, ties: int = 1, rows: int = 1) -> None:
        node = self.root
        while key:
            child = node[1].get(key[0])
            if child is None:
                child = node[1][key[0]] = [key, {}, None]
                key = b""
            else:
                same = _shared_prefix(child[0], key)
                if same < len(child[0]):  # split the edge
                    lower = [child[0][same:], child[1], child[2]]
                    child[:] = [child[0][:same], {lower[0][0]: lower}, None]
                key = key[same:]
            node = child
        node[2] = self._merge(node[2], (smallest, ties, rows))

    @staticmethod
    def _merge(a: tuple | None, b: tuple) -> tuple:
        if a is None:
            return b
        if a[0] == b[0]:
            return a[0], a[1] + b[1], a[2] + b[2]
        first = b if a[0] is None or (b[0] is not None and b[0] < a[0]) else a
        return first[0], first[1], a[2] + b[2]

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        stack = [(b"", self.root)]
        while stack:
            above, node = stack.pop()
            key = above + node[0]
            if node[2] is not None:
                yield key, node[2]
            stack.extend((key, child) for child in node[1].values())


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of each batch."""
    for batch in batches:
        trie = PatriciaTrie()
        for key, doc in zip(batch.column("text").to_pylist(), batch.column("id").to_pylist()):
            trie.add(key, doc)
        found = list(trie.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([key for key, _ in found], pa.binary())]
            + [pa.array([end[i] for _, end in found], pa.int64()) for i in range(3)],
            names=["text", "smallest", "ties", "n"])


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text; rows come ordered by length and hash."""
    subtree, trie, done = None, PatriciaTrie(), []

    def finish() -> None:
        done.extend((hashlib.sha256(key).hexdigest(), *end) for key, end in trie.items())

    def written() -> pa.RecordBatch:
        rows, done[:] = done[:], []
        return pa.RecordBatch.from_pylist(
            [dict(zip(_OWNER.names, row)) for row in rows], schema=_OWNER)

    for batch in batches:
        for length, hash_, key, *end in zip(*(c.to_pylist() for c in batch.columns)):
            if (length, hash_) != subtree:
                finish()
                subtree, trie = (length, hash_), PatriciaTrie()
            trie.add(key, *end)
        yield written()
    finish()
    yield written()


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text_sha256, keep_id, ties, group_size): one row per distinct text."""
    small_batches(docs)
    texts = docs.select(normalised(text_col).cast("binary").alias("text"),
                        F.col(id_col).cast("long").alias("id"))
    distinct = texts.mapInArrow(_combine, "text binary, smallest long, ties long, n long")
    keyed = distinct.select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash"), "*")
    return (keyed.repartition("length", "hash").sortWithinPartitions("length", "hash")
            .mapInArrow(_own, "text_sha256 string, keep_id long, ties long, group_size long"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``."""
    keys = docs.select(id_col, F.sha2(normalised(text_col), 256).alias("text_sha256"))
    return (keys.join(text_owners(docs, id_col, text_col), "text_sha256")
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def _with_equal_hashes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) of the rows whose length and content hash occur again: only these can have copies."""
    keys = {"length": F.octet_length(normalised(text_col)), "hash": F.xxhash64(normalised(text_col))}
    again = stored(docs.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select(*keys), "repeated-hashes")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *[key.alias(name) for name, key in keys.items()])
    return texts.join(to_all(again), [*keys], "left_semi").select("id", "text")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, that with the smallest id.

    Only texts whose hashes occur again are brought together and compared.
    """
    content = F.sha2(normalised(text_col), 256)
    copied = text_owners(_with_equal_hashes(docs, id_col, text_col), "id", "text").where("group_size > 1").withColumnRenamed("text_sha256", "content")
    marked = (docs.select(F.col(id_col).cast("long").alias("id"), content.alias("content")).join(copied, "content")
              .select("id", "content", F.expr("id <=> keep_id").alias("tied"), "ties")
              .where("NOT tied OR ties > 1").select("id", "content", "tied").distinct())
    return drop_marked(docs, id_col, content, stored(marked, "copies-to-drop"))
