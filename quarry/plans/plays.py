"""Jobs over listening data: ``plays`` and the raw ``artist_lines`` / ``alias_lines`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import parse_long, split_first
from quarry.operators.order import values_at_positions
from quarry.operators.skew import spread_join
from quarry.session import fresh_path, work_dir
from quarry.sources.tables import load

# SQL helpers: the text before and after the first tab of ``line``.
_HEAD_SQL = "substr(line, 1, strpos(line, chr(9)) - 1)"
_REST_SQL = "substr(line, strpos(line, chr(9)) + 1)"
_TRIM_SQL = "regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def _strip_blanks(c):
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def parse_lookup(lines: DataFrame, value_as_long: bool = False, url_decode: bool = False) -> DataFrame:
    """(key, value) from ``id<TAB>value`` lines, dropping malformed ones.

    A line needs a tab; the trimmed id must be a 64-bit decimal integer; the
    value is the rest of the line without surrounding blanks and must not be
    empty (or, with ``value_as_long``, must itself be an integer). With
    ``url_decode`` escapes such as ``%20`` are decoded and a line with a bad
    escape is dropped.
    """
    head, rest = split_first(F.col("line"), "\t")
    value = _strip_blanks(rest)
    if url_decode:
        value = F.try_url_decode(value)
    parsed = lines.select(parse_long(_strip_blanks(head)).alias("key"),
                          (parse_long(value) if value_as_long else value).alias("value"))
    parsed = parsed.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return parsed if value_as_long else parsed.where(F.length("value") > 0)


READ_LOOKUP_ARTISTS_SQL = f"""WITH p AS (SELECT {_TRIM_SQL.format(x=_HEAD_SQL)} AS k, {_TRIM_SQL.format(x=_REST_SQL)} AS name
    FROM artist_lines WHERE strpos(line, chr(9)) > 0)
SELECT TRY_CAST(k AS BIGINT) AS artist_id, max(name) AS name FROM p
WHERE regexp_matches(k, '^[+-]?[0-9]+$') AND TRY_CAST(k AS BIGINT) IS NOT NULL AND length(name) > 0
GROUP BY 1"""


def read_lookup_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, unique (artist_id, name) dictionary; a repeated id keeps the largest name."""
    pairs = parse_lookup(load(spark, data_dir, "artist_lines", "line"))
    return pairs.groupBy(F.col("key").alias("artist_id")).agg(F.max("value").alias("name"))


def alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """(alias_id, canonical_id): one target per alias, the largest when lines disagree."""
    pairs = parse_lookup(load(spark, data_dir, "alias_lines", "line"), value_as_long=True)
    return pairs.groupBy(F.col("key").alias("alias_id")).agg(F.max("value").alias("canonical_id"))


def canonical_plays(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace alias artist ids by their target (one hop; targets are not followed).

    The join is a left join that scatters a very popular artist's rows over
    several tasks.
    """
    joined = spread_join(plays, aliases.withColumnRenamed("alias_id", "artist_id"),
                         ["artist_id"], ["listener_id"], how="left")
    return joined.withColumn("artist_id", F.coalesce("canonical_id", "artist_id")).drop("canonical_id")


ALIAS_MAP_SQL = f"""SELECT TRY_CAST(a AS BIGINT) AS alias_id, max(TRY_CAST(b AS BIGINT)) AS canonical_id FROM
    (SELECT {_TRIM_SQL.format(x=_HEAD_SQL)} AS a, {_TRIM_SQL.format(x=_REST_SQL)} AS b
     FROM alias_lines WHERE strpos(line, chr(9)) > 0)
WHERE regexp_matches(a, '^[+-]?[0-9]+$') AND regexp_matches(b, '^[+-]?[0-9]+$')
  AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL GROUP BY 1"""

CANONICALIZE_ARTISTS_SQL = f"""WITH m AS ({ALIAS_MAP_SQL})
SELECT listener_id, coalesce(m.canonical_id, p.artist_id) AS artist_id, sum(play_count) AS plays
FROM plays p LEFT JOIN m ON m.alias_id = p.artist_id GROUP BY 1, 2"""


def canonicalize_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per listener and canonical artist after one-hop alias resolution."""
    plays = load(spark, data_dir, "plays", "listener_id", "artist_id", "play_count")
    canon = canonical_plays(plays, alias_map(spark, data_dir))
    return canon.groupBy("listener_id", "artist_id").agg(F.sum("play_count").cast("long").alias("plays"))


FIVE_NUMBER_SUMMARY_SQL = """WITH v AS (SELECT play_count AS x, row_number() OVER (ORDER BY play_count) - 1 AS i FROM plays),
n AS (SELECT count(*) AS n FROM plays)
SELECT n, CAST((SELECT min(x) FROM v) AS DOUBLE) AS min,
  CAST((SELECT x FROM v WHERE i = n // 4) AS DOUBLE) AS q1,
  CASE WHEN n % 2 = 1 THEN CAST((SELECT x FROM v WHERE i = (n - 1) // 2) AS DOUBLE)
       ELSE ((SELECT x FROM v WHERE i = n // 2 - 1) + (SELECT x FROM v WHERE i = n // 2)) / 2.0 END AS median,
  CAST((SELECT x FROM v WHERE i = (3 * n) // 4) AS DOUBLE) AS q3,
  CAST((SELECT max(x) FROM v) AS DOUBLE) AS max
FROM n"""


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles (at positions n div 4 and 3n div 4), median and maximum of play counts.

    Positions are found on the (value, count) table with a distributed
    running total, so no task ever sorts the whole column.
    """
    values = load(spark, data_dir, "plays", "play_count")
    n = values.count()
    if n == 0:
        return spark.createDataFrame([], "n bigint, min double, q1 double, median double, q3 double, max double")
    lo_mid, hi_mid = ((n - 1) // 2, (n - 1) // 2) if n % 2 else (n // 2 - 1, n // 2)
    wanted = {"min": 0, "q1": n // 4, "m_lo": lo_mid, "m_hi": hi_mid, "q3": (3 * n) // 4, "max": n - 1}
    positions = spark.createDataFrame(list(wanted.items()), "name string, pos bigint")
    found = values_at_positions(values, "play_count", positions)
    row = found.groupBy().pivot("name", list(wanted)).agg(F.first(F.col("value").cast("double")))
    return row.select(F.lit(n).cast("long").alias("n"), "min", "q1",
                      ((F.col("m_lo") + F.col("m_hi")) / 2).alias("median"), "q3", "max")


def approx_play_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per artist: exact line count and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a bounded sketch per artist and task, so a
    popular artist never gathers its values in one place; the rank error is
    at most n / ``accuracy``.
    """
    plays = load(spark, data_dir, "plays", "artist_id", "play_count")
    q = F.percentile_approx("play_count", [0.5, 0.9, 0.99], accuracy)
    return (plays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("artist_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def _implicit_model(spark: SparkSession, data_dir: str, rank: int, max_iter: int, reg: float, alpha: float):
    """Implicit-feedback ALS on canonical play counts: (model, data, listeners, artists)."""
    from quarry.operators import als
    work_dir(spark)
    counts = canonicalize_artists(spark, data_dir).select(
        F.col("listener_id").alias("user"), F.col("artist_id").alias("item"), F.col("plays").cast("double").alias("rating"))
    data, users, items = als.indexed(counts.checkpoint())
    data = data.checkpoint()
    return als.fit_als(data, rank, max_iter, reg, implicit=True, alpha=alpha), data, users, items


def recommend_artists(spark: SparkSession, data_dir: str, n: int = 10, rank: int = 10, max_iter: int = 5,
                      reg: float = 0.01, alpha: float = 1.0, output: str | None = None) -> DataFrame:
    """For every listener, the ``n`` best artists they have not played, with names.

    The vectors of all listeners and artists are stored beside the result.
    """
    from quarry.operators import als
    model, data, users, items = _implicit_model(spark, data_dir, rank, max_iter, reg, alpha)
    path = output or fresh_path(spark, "play_vectors")
    als.factors(model, users).write.parquet(path + "_listeners")
    als.item_factors(model, items).write.parquet(path + "_artists")
    top = als.recommend_new(model, data, users, items, n)
    names = read_lookup_artists(spark, data_dir)
    return (top.join(names, top["item"] == names["artist_id"], "left")
            .select(F.col("user").alias("listener_id"), "rank", F.col("item").alias("artist_id"),
                    F.coalesce("name", F.col("item").cast("string")).alias("name"), "score"))


def implicit_als_factors(spark: SparkSession, data_dir: str, rank: int = 10, max_iter: int = 5,
                         reg: float = 0.01, alpha: float = 1.0) -> DataFrame:
    """Implicit-feedback ALS on canonical play counts; one latent vector per listener."""
    from quarry.operators import als
    model, _, users, _ = _implicit_model(spark, data_dir, rank, max_iter, reg, alpha)
    return als.factors(model, users).select(F.col("user").alias("listener_id"),
                                            F.col("features").alias("factors"))
