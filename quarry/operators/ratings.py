"""Preparing rating tables: cleaning keys and consolidating repeated ratings.

Every recommender works on a long table of (user, item, rating) that is
unique on (user, item). Raw rating feeds repeat a pair (exact resends and
re-ratings); the jobs here *sum* the repeats, so a re-rated book counts with
both scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_isbn10, normalize_isbn


def with_clean_isbn(ratings: DataFrame, col: str = "isbn") -> DataFrame:
    """Replace the ISBN column by its normalised form."""
    return ratings.withColumn(col, normalize_isbn(col))


def explicit(ratings: DataFrame) -> DataFrame:
    """Rows that carry an explicit score: reader known, rating within 1..10."""
    return ratings.where(F.col("user_id").isNotNull()
                         & F.col("rating").between(1, 10))


def consolidate(df: DataFrame, keys: list[str], value: str = "rating",
                count_as: str | None = None) -> DataFrame:
    """One row per key: the sum of ``value`` (and optionally the row count)."""
    aggs = [F.sum(value).alias(value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def explicit_values(ratings: DataFrame) -> DataFrame:
    """(user_id, isbn, rating): explicit ratings, clean ISBN, repeats summed.

    This is the input every recommender and similarity job shares.
    """
    rows = explicit(ratings).select("user_id", normalize_isbn("isbn").alias("isbn"), "rating")
    return consolidate(rows, ["user_id", "isbn"])


def valid_rating_rows(ratings: DataFrame) -> DataFrame:
    """Add ``isbn_norm`` and ``valid`` (reader known, 0..10, ISBN-10 shape)."""
    norm = normalize_isbn("isbn")
    return (ratings.withColumn("isbn_norm", norm)
            .withColumn("valid", F.col("user_id").isNotNull()
                        & F.col("rating").isNotNull()
                        & F.col("rating").between(0, 10)
                        & is_isbn10("isbn_norm")))


def recent_readers(ratings: DataFrame, days: int = 7) -> DataFrame:
    """Readers with a rating in the last ``days`` days of the feed.

    The default audience of the per-reader jobs (recommendations, neighbours,
    distances): a weekly refresh for the readers active in the latest week,
    measured against the newest timestamp in the table, so the audience grows
    with the feed. Each reader's output costs about the size of the catalogue
    their books link to, so the audience, not the feed, sets the run time.
    """
    latest = ratings.agg(F.max("rated_at")).first()[0]
    if latest is None:
        return ratings.where(F.lit(False)).select("user_id")
    since = (F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz")
             - F.make_dt_interval(F.lit(days)))
    return (ratings.where(F.col("user_id").isNotNull() & (F.col("rated_at") >= since))
            .select("user_id").distinct())
