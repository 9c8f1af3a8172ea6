"""Near copies by SimHash, with an exact search in vantage-point trees.

A fingerprint has 64 bits; bit i is set when more than half of the text's
shingle hashes have it set. Two fingerprints are linked when they differ in at
most ``max_bits`` bits, and linked fingerprints form groups.

The search rests on two facts. If two fingerprints differ in at most k bits and
the bits are cut into v blocks, then in some block they differ in at most
k // v bits. And within a block, the Hamming distances of two such fingerprints
to any vantage point differ by no more than that (triangle inequality). So each
block gets a vantage-point tree: a node puts fingerprints up to its radius on
one side and the others on the other side, and only those at the boundary go to
both. The upper levels of the trees deal fingerprints out to shards, the lower
ones are built inside a shard, and leaves compare whole fingerprints. No pair is
missed, and equal fingerprints are searched once.

Defined results: a null or blank text has fingerprint zero, linked like any
other; a null id never names a group that has another id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import drop_marked, small_batches, stored
from quarry.operators.graph import connected_components

HASH_SEED = 42
BLOCKS = 3
#: Fingerprints that a shard should hold, and that a leaf compares pair by pair.
SHARD_ROWS = 20_000
LEAF_ROWS = 128


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased text over windows of ``shingle_words`` words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[at:at + (1 << 16)]],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of.asNondeterministic()  # else a join on fingerprints would compute them twice


def _blocks() -> list[int]:
    """Masks that cut 64 bits into ``BLOCKS`` runs of nearly equal length."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _within(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the groups among ``points``, found by walking each group.

    Whoever has been reached is not compared again, so a dense group, in which
    most are close to each other, costs little more than its size.
    """
    links, rest = [], points
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links.extend((int(at), int(x)) for x in found)
                reached.extend(found)
    return links


def shard_links(points: np.ndarray, block: int, max_bits: int) -> list[tuple[int, int]]:
    """Links among ``points`` (unsigned) that differ in at most ``max_bits // BLOCKS`` bits of ``block``."""
    slack, mask, links = max_bits // BLOCKS, np.uint64(block), []
    stack = [points]
    while stack:
        part = stack.pop()
        if part.size > LEAF_ROWS:
            distance = np.bitwise_count((part ^ part[part.size // 2]) & mask).astype(np.int64)
            radius = max(int(np.median(distance)), slack)
            inside = distance <= radius
            if not inside.all():
                stack += [part[inside], part[distance > radius - slack]]
                continue
            links += _within(part, max_bits)  # all in one small ball
        elif part.size > 1:
            near = np.bitwise_count(part[:, None] ^ part[None, :]) <= max_bits
            if np.count_nonzero(near) > part.size:
                links += _within(part, max_bits)
    return links


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst): links that connect all groups of the column ``fingerprint``."""
    n = distinct.count()
    overlap = 0.6  # share of a node's rows that each of its sides gets
    levels = max(0, math.ceil(math.log(max(n, 1) / SHARD_ROWS) / -math.log(overlap)))
    draw = np.random.default_rng(1)
    blocks = _blocks()
    vantage = [[int(x) & mask for x in draw.integers(0, 1 << 64, levels, np.uint64)] for mask in blocks]
    slack = max_bits // BLOCKS
    radii = [[0] * levels for _ in blocks]
    if levels:
        middle = distinct.agg(*[
            F.percentile(F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
                                     .bitwiseXOR(F.lit(_signed(point)))), F.lit(0.5)).alias(f"r{b}_{i}")
            for b, mask in enumerate(blocks) for i, point in enumerate(vantage[b])]).first()
        radii = [[int(middle[f"r{b}_{i}"]) for i in range(levels)] for b in range(len(blocks))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            points = pdf["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for b, mask in enumerate(blocks):
                row, shard = np.arange(points.size), np.zeros(points.size, np.int64)
                for point, radius in zip(vantage[b], radii[b]):
                    distance = np.bitwise_count((points & np.uint64(mask)) ^ np.uint64(point))[row].astype(np.int64)
                    outside = distance > radius
                    both = ~outside & (distance > radius - slack)
                    shard = np.concatenate([2 * shard + outside, 2 * shard[both] + 1])
                    row = np.concatenate([row, row[both]])
                yield pd.DataFrame({"block": b, "shard": shard, "fingerprint": points[row].view(np.int64)})

    def link(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        points = pdf["fingerprint"].to_numpy(np.int64).view(np.uint64)
        found = np.array(shard_links(points, blocks[int(key[0])], max_bits), np.uint64).reshape(-1, 2)
        return pd.DataFrame(found.view(np.int64), columns=["src", "dst"])

    return (distinct.select("fingerprint").mapInPandas(deal, "block long, shard long, fingerprint long")
            .groupBy("block", "shard").applyInPandas(link, "src long, dst long").distinct())


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root, component_id) from (id, fingerprint) rows; ``root`` names the group."""
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    joined = connected_components(link_fingerprints(first, max_bits))
    rooted = first.join(joined, first["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(named, "root").select("fingerprint", "root", "component_id")


def group_near_copies(docs: DataFrame, shingle_words: int, max_bits: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row; the fingerprint is a long."""
    small_batches(docs)
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                _fingerprints(shingle_words)(text_col).alias("fingerprint")), "simhash")
    return (prints.join(_groups(prints, max_bits), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of near copies, that with the smallest id.

    Rows are told apart by id and a hash of their text, as ids may repeat.
    """
    small_batches(docs)
    content = F.xxhash64(text_col)
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"), content.alias("content"),
                                _fingerprints(shingle_words)(text_col).alias("fingerprint")), "simhash")
    roots = stored(_groups(prints, max_bits).select("fingerprint", "root"), "near-copies")
    texts = prints.groupBy("id", "content", "fingerprint").agg(F.count(F.lit(1)).alias("n")).join(roots, "fingerprint")
    first = (texts.groupBy("root").agg(F.sum("n").alias("rows"),
                                       F.min(F.struct(F.isnull("id").alias("no_id"), "id", "content")).alias("first"))
             .where("rows > 1"))
    marked = (texts.join(first, "root")
              .withColumn("tied", F.expr("id <=> first.id AND content = first.content")).where("NOT tied OR n > 1"))
    return drop_marked(docs, id_col, content, stored(marked.select("id", "content", "tied"), "near-copies-to-drop"))
