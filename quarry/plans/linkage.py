"""Jobs over record-linkage comparison vectors (``linkage_pairs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.stats import class_contrast, stats_with_missing
from quarry.session import fresh_path
from quarry.sources.tables import LINKAGE_SCORES, load
from quarry.sources.writers import write_report

#: The scores that tell matches from other pairs best.
DECISIVE_SCORES = ["s_family1", "s_day", "s_month", "s_year", "s_zip"]


def _miss_sql(c: str) -> str:
    # NaN is tested through its text form: a numeric NaN test can be folded
    # away by the SQL engine from the file's column statistics.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


_LONG_SQL = " UNION ALL ".join(
    f"SELECT is_match, '{c}' AS score, {_miss_sql(c)} AS v FROM linkage_pairs" for c in LINKAGE_SCORES)

LINKAGE_MISSING_STATS_SQL = f"""SELECT is_match, score, count(v) AS n, count(*) - count(v) AS missing,
  avg(v) AS mean, stddev_pop(v) AS stddev, min(v) AS min, max(v) AS max
FROM ({_LONG_SQL}) GROUP BY 1, 2"""

LINKAGE_CLASS_CONTRAST_SQL = f"""SELECT score, count(*) - count(v) AS missing,
  avg(CASE WHEN is_match THEN v END) - avg(CASE WHEN NOT is_match THEN v END) AS mean_diff
FROM ({_LONG_SQL}) GROUP BY 1"""


def linkage_missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, mean, population stddev, min and max of each score, per match class."""
    df = load(spark, data_dir, "linkage_pairs", "is_match", *LINKAGE_SCORES)
    return stats_with_missing(df, LINKAGE_SCORES, ["is_match"]).select(
        "is_match", "score", "n", "missing", "mean", "stddev", "min", "max")


def linkage_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and matched-minus-unmatched mean of each score."""
    df = load(spark, data_dir, "linkage_pairs", "is_match", *LINKAGE_SCORES)
    return class_contrast(df, LINKAGE_SCORES, "is_match")


LINK_PERSON_RECORDS_SQL = f"""SELECT id1, id2, max(s) AS score, max(s) >= 4 AS linked, coalesce(bool_or(is_match), false) AS is_match
FROM (SELECT id1, id2, is_match, round({" + ".join(f"coalesce({_miss_sql(c)}, 0)" for c in DECISIVE_SCORES)}, 9) AS s
      FROM linkage_pairs) GROUP BY 1, 2"""


def link_person_records(spark: SparkSession, data_dir: str, cutoff: float = 4.0,
                        output: str | None = None) -> DataFrame:
    """Whether each candidate pair is one person: its decisive scores must add up to ``cutoff``.

    A missing score adds nothing, and of a pair's repeated rows the best one
    counts. The known matches are only compared with the decisions; the pairs
    per (linked, is_match) are reported.
    """
    df = load(spark, data_dir, "linkage_pairs", "id1", "id2", "is_match", *DECISIVE_SCORES)
    total = sum((F.nanvl(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in DECISIVE_SCORES), F.lit(0.0))
    path = output or fresh_path(spark, "person_links")
    (df.groupBy("id1", "id2").agg(F.max(F.round(total, 9)).alias("score"),
                                  F.coalesce(F.bool_or("is_match"), F.lit(False)).alias("is_match"))
     .select("id1", "id2", "score", (F.col("score") >= cutoff).alias("linked"), "is_match").write.parquet(path))
    result = spark.read.parquet(path)
    counts = result.groupBy("linked", "is_match").count().collect()
    write_report(spark, path + "_report", {
        f"linked={r['linked']}, is_match={r['is_match']}": r["count"] for r in counts})
    return result
