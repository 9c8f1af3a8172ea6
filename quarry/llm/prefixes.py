"""Shared openings of conversations as a trie with counts.

Many conversations begin alike: the same system prompt, the same first
questions, several answers to one prompt. A node of the trie is a distinct
sequence of first turns, from the empty root on; its members are the
conversations that start with it. Training or scoring a shared opening once
instead of once per member saves the text that ``saved_tokens`` counts.

Identical conversations are collapsed first: a distinct sequence is kept once,
with its weight, its smallest conversation and the list of conversations that end
there. Sequences that are proper prefixes of others are no leaves; an anti-join
finds the rest. Then the weighted sequences' prefixes are added up. Everything
after the collapse costs as much as the distinct sequences, however many copies
there are, and all sums are built up before they are shuffled.

What a subtree saves is never summed over pairs of nodes and ancestors. Each node
belongs to its smallest conversation, so a conversation owns an unbroken run of
nodes down to its end. A node's subtree is then the rest of its owner's run plus
the whole runs of its other sequences.

Defined results: a null role or text is empty; turns are ordered by number, null
first, equal numbers in an order of their own that is the same in every
conversation; repeated turns count; a null conversation id is one conversation, which
never names a node that has another member and is left out of digests; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

NO_ENDS = hashlib.sha256().hexdigest()


def _node(depth: Column, *sums: Column) -> Column:
    """The 16-byte name of a prefix, from its length and two sums over its turns."""
    return F.unhex(F.md5(F.concat_ws(",", *[c.cast("string") for c in (depth, *sums)]).cast("binary")))


def _root() -> Column:
    return _node(*[F.lit(0)] * 3)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, parent, chars, last) for turns (conv, turn, role, text): the prefix that each completes.

    A turn counts by two hashes of its place and content. Sums of those tell
    prefixes apart and need no more memory for a long conversation than for a short one.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = (turns.select("conv", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("b"), *said).alias("b"),
                           F.char_length(said[1]).cast("long").alias("chars"))
              .withColumn("depth", F.row_number().over(order)))
    own = [F.xxhash64("depth", c).cast("decimal(38,0)") for c in ("a", "b")]
    sums = [F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in own]
    return (placed.select("conv", "depth", "chars", own[0].alias("own_a"), own[1].alias("own_b"), sums[0].alias("sum_a"),
                          sums[1].alias("sum_b"), F.lead("depth").over(order).isNull().alias("last"))
            .select("conv", "depth", _node(F.col("depth"), F.col("sum_a"), F.col("sum_b")).alias("node"),
                    _node(F.col("depth") - 1, F.col("sum_a") - F.col("own_a"), F.col("sum_b") - F.col("own_b"))
                    .alias("parent"), "chars", "last"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                conv_id: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie and, for each of them, the conversations that end there.

    ``turns`` has the columns ``conv_id``, turn, role and text; ``conversations``
    may list ids that have no turn. The first table has one row per node: node,
    ``conv_id`` (its smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens; the second one has (node, ``conv_id``).
    """
    named = turns.select(F.col(conv_id).alias("conv"), "turn", "role", "text")
    steps = stored(turn_prefixes(named), "turn-prefixes")
    ends = steps.where("last").select("node", "conv", "depth")
    if conversations is not None:
        silent = conversations.select(F.col(conv_id).alias("conv")).distinct().alias("c").join(
            ends.alias("e"), F.expr("c.conv <=> e.conv"), "left_anti")
        ends = ends.unionByName(silent.select(_root().alias("node"), "conv", F.lit(0).alias("depth")))
    ends = stored(ends, "conversation-ends")

    # Identical conversations collapse into one weighted sequence, named by the node where it ends.
    collapsed = stored(ends.groupBy(F.col("node").alias("sequence")).agg(
        F.count(F.lit(1)).alias("weight"), F.min("conv").alias("first")), "sequences")
    inner = steps.select(F.col("parent").alias("sequence")).distinct()
    sequences = (collapsed.join(inner, "sequence", "left_anti").withColumn("leaf", F.lit(1))
                 .unionByName(collapsed.join(inner, "sequence", "left_semi").withColumn("leaf", F.lit(0))))
    top = sequences.select("*", F.lit(0).alias("depth"), _root().alias("node"), F.lit(None).cast("binary").alias("parent"),
                           F.lit(0).cast("long").alias("chars"))
    path = stored(sequences.join(steps.drop("last"), F.col("first").eqNullSafe(F.col("conv"))).drop("conv")
                  .unionByName(top), "weighted-prefixes")

    owner = F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "sequence"))
    nodes = stored(path.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("chars").alias("chars"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), owner.alias("owner"))
        .select("*", F.col("owner.first").alias("conv"), F.col("owner.sequence").alias("sequence"),
                ((F.col("n_convs") - 1) * F.col("chars")).alias("saves")).drop("owner", "chars"), "prefix-nodes")
    runs = nodes.groupBy("sequence").agg(F.sum("saves").alias("run"))
    below = path.join(runs, "sequence").groupBy("node").agg(F.sum("run").alias("runs"))
    down = Window.partitionBy("sequence").orderBy("depth")
    above = F.coalesce(F.sum("saves").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (nodes.withColumn("above", above).join(below, "node").join(children, "node", "left")
            .join(parents, "parent", "left")
            .select("node", F.col("conv").alias(conv_id), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("runs") - F.col("above")).alias("saved_tokens")),
            ends.select("node", F.col("conv").alias(conv_id)))


def digest_ends(ends: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined, ascending ids of each node that has some.

    A digest needs its ids in order, so those of one node pass through one task;
    they stream, and none are kept.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != at:
                    if at is not None:
                        done.append((at, running.hexdigest()))
                    at, running = node, hashlib.sha256(str(conv).encode())
                else:
                    running.update(b",%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([running.hexdigest()])],
                                             names=["node", "ends_sha256"])

    return (ends.where(F.col(conv_id).isNotNull()).select("node", F.col(conv_id).cast("long"))
            .repartition("node").sortWithinPartitions("node", conv_id)
            .mapInArrow(digest, "node binary, ends_sha256 string"))
