"""Column statistics, some of them aware of missing values, each in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """(keep..., score, value) with NaN turned into NULL (both mean "missing")."""
    items = [F.struct(F.lit(c).alias("score"),
                      F.when(~F.isnan(F.col(c)), F.col(c).cast("double")).alias("value")) for c in cols]
    return df.select(*keep, F.explode(F.array(*items)).alias("_v")).select(*keep, "_v.*")


def stats_with_missing(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Per column (and group): n, missing, mean, population stddev, min and max."""
    by = by or []
    v = F.col("value")
    return long_values(df, cols, by).groupBy(*by, "score").agg(
        F.count(v).alias("n"), F.count_if(v.isNull()).alias("missing"),
        F.avg(v).alias("mean"), F.stddev_pop(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"))


def class_contrast(df: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """Per column: missing count and mean over flagged rows less mean over the others."""
    v = F.col("value")
    return long_values(df, cols, [flag]).groupBy("score").agg(
        F.count_if(v.isNull()).alias("missing"),
        (F.avg(F.when(F.col(flag), v)) - F.avg(F.when(~F.col(flag), v))).alias("mean_diff"))


def describe(col: str) -> list[Column]:
    """Aggregates n, sum, mean and midrange, (min + max) / 2, of a numeric column."""
    return [F.count(col).alias("n"), F.sum(col).alias("sum"), F.avg(col).alias("mean"),
            ((F.min(col) + F.max(col)) / 2).alias("midrange")]


def modes(df: DataFrame, col: str) -> DataFrame:
    """(col, count, modes): all values tied for the highest count; none when no value repeats."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    top = counts.agg(F.max("count")).first()[0] or 0
    tied = counts.where((F.col("count") == top) & F.lit(top > 1))
    return tied.withColumn("modes", F.lit(tied.count()).cast("long"))
