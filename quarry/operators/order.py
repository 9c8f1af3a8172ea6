"""Global order without a single-partition window.

A running total over a whole table (dense numbering, the position of a
value among all sorted values) is usually written as an unpartitioned
window, which moves every row into one task. Here the table is range
partitioned on the order key, each partition computes its local running
total, and the partition totals (one row per partition, a proven-small
table) supply the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir


def _offsets(parted: DataFrame) -> DataFrame:
    """(_p, _off): what the partitions before each one add up to; one row per partition."""
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    return (parted.groupBy("_p").agg(F.sum("_w").alias("_tot"))
            .select("_p", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off")))


def running_total(df: DataFrame, order_cols: list[str], weight: str | None = None,
                  name: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = inclusive running sum of ``weight`` (1 per row if None).

    ``order_cols`` must order the rows totally (ties would be numbered in an
    unspecified order). The range-partitioned input is checkpointed so that
    partition numbers and offsets come from one materialised copy. Plain
    numbering needs no second shuffle: the low 33 bits of
    ``monotonically_increasing_id`` are a row's position in its partition.
    """
    work_dir(df.sparkSession)
    parted = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    parted = (parted.sortWithinPartitions(*order_cols)
              .withColumn("_w", F.col(weight) if weight else F.lit(1).cast("long"))
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1)
              .withColumn("_p", F.spark_partition_id())
              .checkpoint())
    local = parted
    if weight:
        local_w = (Window.partitionBy("_p").orderBy(*order_cols)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        local = parted.withColumn("_local", F.sum("_w").over(local_w))
    return (local.join(F.broadcast(_offsets(parted)), "_p")
            .withColumn(name, F.col("_local") + F.col("_off"))
            .drop("_p", "_w", "_local", "_off"))


def dense_index(df: DataFrame, key: str, name: str = "idx") -> DataFrame:
    """Number the distinct values of ``key`` from 0 in ascending order."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    return (running_total(distinct, [key], name="_n")
            .select(key, (F.col("_n") - 1).cast("int").alias(name)))


def values_at_positions(values: DataFrame, col: str, positions: DataFrame) -> DataFrame:
    """The value at each 0-based position of the ascending sorted ``col``.

    ``values`` is any multiset; it is first reduced to (value, count), so the
    ordered table has one row per distinct value. ``positions`` has columns
    (name, pos); the result has (name, pos, value).
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = running_total(counts, [col], weight="_cnt", name="_upto")
    ranges = cum.select(col, (F.col("_upto") - F.col("_cnt")).alias("_from"), F.col("_upto"))
    return (F.broadcast(positions).join(ranges, (F.col("pos") >= F.col("_from")) & (F.col("pos") < F.col("_upto")))
            .select("name", "pos", F.col(col).alias("value")))
