"""Connected components of an edge table, distributed.

Uses the alternating large-star / small-star rewriting of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014): every round is
a few equi-joins and aggregations over the edge table, the number of rounds
grows with the logarithm of the component size rather than its diameter, and
the final edge table is a star per component centred on its smallest node.
Each round is checkpointed so long chains do not grow the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    nbr = _both_ways(edges)
    low = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (nbr.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    nbr = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = nbr.groupBy("u").agg(F.min("v").alias("m"))
    moved = nbr.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller), without self-loops or repeats."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _checksum(edges: DataFrame):
    """Equal for equal edge sets, whatever their order."""
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                     F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of an edge; component = smallest node id."""
    work_dir(edges.sparkSession)
    current = _canonical(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    before = _checksum(current)
    for _ in range(max_rounds):
        current = _canonical(_small_star(_large_star(current))).checkpoint()
        after = _checksum(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.groupBy("u").agg(F.min("v").alias("component"))
    centres = current.select("v").distinct().select(F.col("v").alias("u"), F.col("v").alias("component"))
    # Every edge of the final stars points at a centre, and no centre has an edge of its own.
    return roots.unionByName(centres).withColumnRenamed("u", "node")
