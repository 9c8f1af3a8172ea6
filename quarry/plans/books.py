"""Jobs over the book-rating feed: ``ratings``, ``books`` and ``readers``.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the
stored tables and returns its result with stable column names. Constants
ending in ``_SQL`` state the same results in plain SQL over the tables (as
views named after them); the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalize_isbn
from quarry.operators import order, ratings as R, recommend as rec
from quarry.operators.stats import describe, modes
from quarry.session import fresh_path, work_dir
from quarry.sources.tables import load

# SQL spelling of the ISBN clean-up: trim white space, drop one leading
# apostrophe, drop hyphens, upper-case.
NORM_ISBN_SQL = r"upper(replace(regexp_replace(regexp_replace(isbn, '^\s+|\s+$', '', 'g'), '^''', ''), '-', ''))"

EXPLICIT_VALUES_SQL = f"""SELECT user_id, {NORM_ISBN_SQL} AS isbn, sum(rating) AS rating
    FROM ratings WHERE user_id IS NOT NULL AND rating BETWEEN 1 AND 10 GROUP BY 1, 2"""

RECENT_READERS_SQL = """SELECT DISTINCT user_id FROM ratings
    WHERE user_id IS NOT NULL
      AND rated_at >= (SELECT max(rated_at) FROM ratings) - INTERVAL 7 DAY"""


def _ratings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "ratings", *(cols or ("user_id", "isbn", "rating", "rated_at")))


def explicit_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item, rating) of explicit ratings, repeats summed."""
    v = R.explicit_values(_ratings(spark, data_dir, "user_id", "isbn", "rating"))
    return v.select(F.col("user_id").alias("user"), F.col("isbn").alias("item"), "rating")


def stored_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``explicit_triples`` computed once, for jobs that read them in several branches."""
    work_dir(spark)
    return explicit_triples(spark, data_dir).checkpoint()


def default_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers active in the latest week of the feed: who gets per-reader output."""
    return R.recent_readers(_ratings(spark, data_dir, "user_id", "rated_at"))


def _as_user_isbn(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("user", "user_id").withColumnRenamed("item", "isbn")


# ---------------------------------------------------------------- consolidation

CONSOLIDATE_RATINGS_SQL = f"""SELECT user_id, {NORM_ISBN_SQL} AS isbn, sum(rating) AS rating, count(*) AS n
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2"""


def consolidate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (reader, book): every non-null rating of the pair summed."""
    rows = _ratings(spark, data_dir, "user_id", "isbn", "rating").where(F.col("rating").isNotNull())
    rows = rows.select("user_id", normalize_isbn("isbn").alias("isbn"), "rating")
    return R.consolidate(rows, ["user_id", "isbn"], count_as="n")


USER_PROFILES_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL})
SELECT user_id, count(*) AS books, avg(rating) AS mean, min(rating) AS min, max(rating) AS max
FROM v GROUP BY user_id"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader: books rated explicitly and the mean, min and max of their values."""
    t = explicit_triples(spark, data_dir)
    return (rec.user_ranges(t)
            .select(F.col("user").alias("user_id"), F.col("items").alias("books"),
                    "mean", "min", "max"))


TOP_RATED_BOOKS_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, isbn) AS rank,
             count(*) OVER (PARTITION BY user_id) AS books_rated FROM v)
SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, rating, books_rated FROM r WHERE rank <= 5"""


def top_rated_books(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each reader's n best-rated books and their number of rated books.

    The top-n window carries only ``row_number`` so Spark limits each group
    before the shuffle; the per-reader count comes from a separate partial
    aggregation instead of a window over the whole group.
    """
    v = R.explicit_values(_ratings(spark, data_dir, "user_id", "isbn", "rating"))
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("isbn"))
    top = v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    counts = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("books_rated"))
    return top.join(counts, "user_id").select("user_id", "rank", "isbn", "rating", "books_rated")


DENSE_IDS_SQL = f"""SELECT isbn, CAST(row_number() OVER (ORDER BY isbn) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT {NORM_ISBN_SQL} AS isbn FROM ratings) d"""


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean ISBNs numbered 0..n-1 in text order (a reversible dictionary)."""
    isbns = _ratings(spark, data_dir, "isbn").select(normalize_isbn("isbn").alias("isbn"))
    return order.dense_index(isbns, "isbn", "idx")


# ---------------------------------------------------------------- item models

CO_RATED_ITEM_PAIRS_SQL = f"""WITH v AS (SELECT DISTINCT user_id, {NORM_ISBN_SQL} AS isbn
    FROM ratings WHERE rating IS NOT NULL)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS co_raters
FROM v a JOIN v b ON a.user_id = b.user_id AND a.isbn < b.isbn GROUP BY 1, 2"""


def co_rated_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of books with a common reader, and how many there are."""
    rows = (_ratings(spark, data_dir, "user_id", "isbn", "rating")
            .where(F.col("rating").isNotNull())
            .select(F.col("user_id").alias("user"), normalize_isbn("isbn").alias("item"))
            .distinct())
    work_dir(spark)
    return (rec.co_rated_pairs(rows.checkpoint())
            .select(F.col("item_a").alias("isbn_a"), F.col("item_b").alias("isbn_b"), "co_raters"))


ITEM_SIMILARITIES_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL}),
c AS (SELECT user_id, isbn, rating - avg(rating) OVER (PARTITION BY user_id) AS a FROM v),
p AS (SELECT x.isbn AS isbn_a, y.isbn AS isbn_b, count(*) AS co_raters,
             sum(x.a * y.a) AS xy, sum(x.a * x.a) AS xx, sum(y.a * y.a) AS yy
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.isbn < y.isbn GROUP BY 1, 2)
SELECT isbn_a, isbn_b, co_raters,
       CASE WHEN sqrt(xx * yy) > 0 THEN xy / sqrt(xx * yy) ELSE 0.0 END AS sim FROM p"""


def item_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted cosine similarity of every pair of books with a common reader."""
    sims = rec.adjusted_cosine(stored_triples(spark, data_dir))
    return sims.select(F.col("item_a").alias("isbn_a"), F.col("item_b").alias("isbn_b"),
                       "co_raters", "sim")


SLOPE_ONE_DEVIATIONS_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL})
SELECT a.isbn AS isbn_j, b.isbn AS isbn_i, avg(a.rating - b.rating) AS dev, count(*) AS support
FROM v a JOIN v b ON a.user_id = b.user_id AND a.isbn <> b.isbn GROUP BY 1, 2"""


def slope_one_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope One deviation dev(j, i) and support for every ordered co-rated pair."""
    devs = rec.slope_one_deviations(stored_triples(spark, data_dir))
    return devs.select(F.col("item_j").alias("isbn_j"), F.col("item_i").alias("isbn_i"),
                       "dev", "support")


RESCALE_RATINGS_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL}),
m AS (SELECT user_id, min(rating) AS lo, max(rating) AS hi FROM v GROUP BY 1)
SELECT v.user_id, isbn, rating,
       CASE WHEN hi > lo THEN (2 * (rating - lo) - (hi - lo)) / (hi - lo) ELSE 1.0 END AS scaled
FROM v JOIN m USING (user_id)"""


def rescale_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's values mapped to [-1, 1] by the reader's own min and max."""
    scaled = rec.rescale(explicit_triples(spark, data_dir))
    return _as_user_isbn(scaled).select("user_id", "isbn", "rating", "scaled")


# ---------------------------------------------------------------- recommenders

RECOMMEND_SLOPE_ONE_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL}),
t AS ({RECENT_READERS_SQL}),
p AS (SELECT a.isbn AS j, b.isbn AS i, sum(a.rating - b.rating) AS sd, count(*) AS c
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.isbn <> b.isbn GROUP BY 1, 2),
s AS (SELECT u.user_id, p.j AS isbn, sum(p.sd + u.rating * p.c) / sum(p.c) AS score
      FROM v u JOIN t ON t.user_id = u.user_id JOIN p ON p.i = u.isbn GROUP BY 1, 2),
f AS (SELECT s.* FROM s WHERE NOT EXISTS
      (SELECT 1 FROM v x WHERE x.user_id = s.user_id AND x.isbn = s.isbn)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, isbn) AS rank FROM f)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.isbn, r.score, coalesce(b.title, r.isbn) AS title
FROM r LEFT JOIN books b ON b.isbn = r.isbn WHERE r.rank <= 20"""


def recommend_slope_one(spark: SparkSession, data_dir: str, n: int = 20,
                        targets: DataFrame | None = None, output: str | None = None) -> DataFrame:
    """Weighted Slope One: each target reader's n best unrated books, with titles.

    Deviations use every reader's ratings; only the targets are scored. The
    result is written as Parquet (to ``output`` or a fresh folder under the
    session's working folder) and returned as read back.
    """
    t = stored_triples(spark, data_dir)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    top = rec.recommend_slope_one(t, n=n, targets=targets)
    titles = load(spark, data_dir, "books", "isbn", "title")
    out = (_as_user_isbn(top).join(titles, "isbn", "left")
           .select("user_id", "rank", "isbn", "score",
                   F.coalesce(F.col("title"), F.col("isbn")).alias("title")))
    path = output or fresh_path(spark, "slope_one_recommendations")
    out.write.parquet(path)
    return spark.read.parquet(path)


RECOMMEND_ITEM_COSINE_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL}),
t AS ({RECENT_READERS_SQL}),
c AS (SELECT user_id, isbn, rating - avg(rating) OVER (PARTITION BY user_id) AS a FROM v),
p AS (SELECT x.isbn AS j, y.isbn AS i, sum(x.a * y.a) AS xy, sum(x.a * x.a) AS xx, sum(y.a * y.a) AS yy
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.isbn <> y.isbn GROUP BY 1, 2),
sim AS (SELECT j, i, CASE WHEN sqrt(xx * yy) > 0 THEN xy / sqrt(xx * yy) ELSE 0.0 END AS sim FROM p),
den AS (SELECT j, sum(abs(sim)) AS d FROM sim GROUP BY j),
m AS (SELECT user_id, min(rating) AS lo, max(rating) AS hi FROM v GROUP BY 1),
nr AS (SELECT v.user_id, isbn, lo, hi,
              CASE WHEN hi > lo THEN (2 * (rating - lo) - (hi - lo)) / (hi - lo) ELSE 1.0 END AS nr
       FROM v JOIN m USING (user_id) JOIN t USING (user_id)),
s AS (SELECT nr.user_id, sim.j AS isbn, sum(sim.sim * nr.nr) AS num, min(lo) AS lo, min(hi) AS hi
      FROM nr JOIN sim ON sim.i = nr.isbn GROUP BY 1, 2),
e AS (SELECT s.user_id, s.isbn,
             CASE WHEN hi > lo THEN (num / d + 1) * (hi - lo) / 2 + lo ELSE lo END AS score
      FROM s JOIN den ON den.j = s.isbn WHERE d <> 0
        AND NOT EXISTS (SELECT 1 FROM v x WHERE x.user_id = s.user_id AND x.isbn = s.isbn)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, isbn) AS rank FROM e)
SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, score FROM r WHERE rank <= 20"""


def recommend_item_cosine(spark: SparkSession, data_dir: str, n: int = 20,
                          targets: DataFrame | None = None) -> DataFrame:
    """Adjusted-cosine recommender: each target's n best unrated books.

    A prediction divides by the sum of |sim| over all other books, which pulls
    scores towards the middle of the reader's range (kept on purpose).
    """
    t = stored_triples(spark, data_dir)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    top = rec.recommend_item_cosine(t, n=n, targets=targets)
    return _as_user_isbn(top).select("user_id", "rank", "isbn", "score")


USER_PAIR_SUMS_SQL = f"""v AS ({EXPLICIT_VALUES_SQL}),
t AS ({RECENT_READERS_SQL}),
s AS (SELECT a.user_id, b.user_id AS other_id, count(*) AS overlap,
             sum(a.rating) AS sx, sum(b.rating) AS sy, sum(a.rating * a.rating) AS sxx,
             sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy,
             sum(abs(a.rating - b.rating)) AS sabs
      FROM v a JOIN t ON t.user_id = a.user_id
      JOIN v b ON a.isbn = b.isbn AND a.user_id <> b.user_id GROUP BY 1, 2)"""

PEARSON_SQL = """CASE WHEN (overlap * sxx - sx * sx) * (overlap * syy - sy * sy) > 0
    THEN greatest(-1.0, least(1.0, (overlap * sxy - sx * sy)
         / sqrt((overlap * sxx - sx * sx) * (overlap * syy - sy * sy)))) ELSE 0.0 END"""

RECOMMEND_USER_KNN_SQL = f"""WITH {USER_PAIR_SUMS_SQL},
p AS (SELECT user_id, other_id, {PEARSON_SQL} AS pearson FROM s),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY round(pearson, 9) DESC, other_id) AS r FROM p) WHERE r <= 1),
w AS (SELECT user_id, other_id,
             CASE WHEN sum(pearson) OVER (PARTITION BY user_id) <> 0
                  THEN pearson / sum(pearson) OVER (PARTITION BY user_id) ELSE 1.0 END AS weight FROM k),
sc AS (SELECT w.user_id, v.isbn, sum(w.weight * v.rating) AS score
       FROM w JOIN v ON v.user_id = w.other_id GROUP BY 1, 2),
f AS (SELECT * FROM sc WHERE NOT EXISTS
      (SELECT 1 FROM v x WHERE x.user_id = sc.user_id AND x.isbn = sc.isbn)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, isbn) AS rank FROM f)
SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, score FROM r WHERE rank <= 5"""


def recommend_user_knn(spark: SparkSession, data_dir: str, k: int = 1, n: int = 5,
                       targets: DataFrame | None = None) -> DataFrame:
    """Nearest-reader recommender: books of the k most Pearson-correlated readers."""
    t = stored_triples(spark, data_dir)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    top = rec.recommend_user_knn(t, k=k, n=n, targets=targets)
    return _as_user_isbn(top).select("user_id", "rank", "isbn", "score")


RECOMMEND_USER_KNN_MANHATTAN_SQL = f"""WITH v AS ({EXPLICIT_VALUES_SQL}),
d AS (SELECT a.user_id, b.user_id AS other_id, count(*) AS overlap, sum(abs(a.rating - b.rating)) AS distance
      FROM v a JOIN v b ON a.isbn = b.isbn AND a.user_id <> b.user_id GROUP BY 1, 2),
k AS (SELECT user_id, other_id, row_number() OVER (PARTITION BY user_id
        ORDER BY round(distance, 9), overlap DESC, other_id) AS r FROM d),
f AS (SELECT k.user_id, v.isbn, v.rating AS score FROM k JOIN v ON v.user_id = k.other_id AND k.r = 1
      WHERE NOT EXISTS (SELECT 1 FROM v x WHERE x.user_id = k.user_id AND x.isbn = v.isbn)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, isbn) AS rank FROM f)
SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, CAST(score AS DOUBLE) AS score FROM r WHERE rank <= 5"""


def recommend_user_knn_manhattan(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every reader, the best new books of the one reader whose ratings differ least."""
    top = rec.recommend_from_closest(stored_triples(spark, data_dir), n)
    return _as_user_isbn(top).select("user_id", "rank", "isbn", F.col("score").cast("double").alias("score"))


USER_DISTANCES_SQL = f"""WITH {USER_PAIR_SUMS_SQL}
SELECT user_id, other_id, overlap, sabs AS distance FROM s"""


def user_distances(spark: SparkSession, data_dir: str, r: float = 1.0,
                   targets: DataFrame | None = None) -> DataFrame:
    """Minkowski distance of each target reader to every reader sharing a book."""
    t = stored_triples(spark, data_dir)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    d = rec.minkowski_distances(t, r=r, targets=targets)
    return d.select(F.col("user").alias("user_id"), F.col("other").alias("other_id"),
                    "overlap", "distance")


PEARSON_SIMILARITY_SQL = f"""WITH {USER_PAIR_SUMS_SQL}
SELECT user_id, other_id, overlap, {PEARSON_SQL} AS pearson FROM s"""


def pearson_similarity(spark: SparkSession, data_dir: str,
                       targets: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of each target reader with every reader sharing a book."""
    t = stored_triples(spark, data_dir)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    p = rec.pearson_from_sums(rec.user_pair_sums(t, targets))
    return p.select(F.col("user").alias("user_id"), F.col("other").alias("other_id"),
                    "overlap", "pearson")


NEAREST_USERS_SQL = f"""WITH {USER_PAIR_SUMS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sabs, overlap DESC, other_id) AS rank
      FROM s WHERE overlap >= 1)
SELECT user_id, CAST(rank AS INTEGER) AS rank, other_id, sabs AS distance, overlap FROM r WHERE rank <= 5"""


def nearest_users(spark: SparkSession, data_dir: str, k: int = 5, min_overlap: int = 1,
                  targets: DataFrame | None = None) -> DataFrame:
    """The k nearest readers of each target by Manhattan distance over shared books."""
    t = stored_triples(spark, data_dir)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    near = rec.nearest_users(t, k, targets, min_overlap)
    return near.select(F.col("user").alias("user_id"), "rank", F.col("other").alias("other_id"),
                       "distance", "overlap")


UNRATED_ITEMS_SQL = f"""WITH v AS (SELECT DISTINCT user_id, {NORM_ISBN_SQL} AS isbn
    FROM ratings WHERE rating IS NOT NULL),
t AS ({RECENT_READERS_SQL}),
u AS (SELECT DISTINCT user_id FROM v WHERE user_id IN (SELECT user_id FROM t)),
c AS (SELECT DISTINCT isbn FROM v)
SELECT u.user_id, c.isbn FROM u, c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = u.user_id AND v.isbn = c.isbn)"""


def unrated_items(spark: SparkSession, data_dir: str,
                  targets: DataFrame | None = None) -> DataFrame:
    """For each target reader, the rated catalogue less the reader's own books."""
    rows = (_ratings(spark, data_dir, "user_id", "isbn", "rating")
            .where(F.col("rating").isNotNull())
            .select(F.col("user_id").alias("user"), normalize_isbn("isbn").alias("item"))
            .distinct())
    targets = targets if targets is not None else default_targets(spark, data_dir)
    return _as_user_isbn(rec.unrated_items(rows, targets)).select("user_id", "isbn")


# ---------------------------------------------------------------- evaluation

HOLDOUT_CUTOFF = "2026-01-01 00:00:00"

HOLDOUT_RESIDUALS_SQL = f"""WITH raw AS (SELECT user_id, {NORM_ISBN_SQL} AS isbn, rating, rated_at FROM ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 10),
tr AS (SELECT user_id, isbn, sum(rating) AS rating FROM raw
       WHERE rated_at < TIMESTAMP '{HOLDOUT_CUTOFF}' GROUP BY 1, 2),
te0 AS (SELECT user_id, isbn, sum(rating) AS rating FROM raw
        WHERE rated_at >= TIMESTAMP '{HOLDOUT_CUTOFF}' GROUP BY 1, 2),
te AS (SELECT * FROM te0 WHERE NOT EXISTS
       (SELECT 1 FROM tr WHERE tr.user_id = te0.user_id AND tr.isbn = te0.isbn)),
dv AS (SELECT a.isbn AS j, b.isbn AS i, sum(a.rating - b.rating) AS sd, count(*) AS c
       FROM tr a JOIN tr b ON a.user_id = b.user_id AND a.isbn <> b.isbn GROUP BY 1, 2),
so AS (SELECT te.user_id, te.isbn, min(te.rating) AS actual, sum(dv.sd + u.rating * dv.c) / sum(dv.c) AS est
       FROM te JOIN tr u ON u.user_id = te.user_id JOIN dv ON dv.j = te.isbn AND dv.i = u.isbn
       GROUP BY 1, 2),
ce AS (SELECT user_id, isbn, rating - avg(rating) OVER (PARTITION BY user_id) AS a FROM tr),
sp AS (SELECT x.isbn AS j, y.isbn AS i, sum(x.a * y.a) AS xy, sum(x.a * x.a) AS xx, sum(y.a * y.a) AS yy
       FROM ce x JOIN ce y ON x.user_id = y.user_id AND x.isbn <> y.isbn GROUP BY 1, 2),
sim AS (SELECT j, i, CASE WHEN sqrt(xx * yy) > 0 THEN xy / sqrt(xx * yy) ELSE 0.0 END AS sim FROM sp),
den AS (SELECT j, sum(abs(sim)) AS d FROM sim GROUP BY j),
m AS (SELECT user_id, min(rating) AS lo, max(rating) AS hi FROM tr GROUP BY 1),
nr AS (SELECT tr.user_id, isbn,
              CASE WHEN hi > lo THEN (2 * (rating - lo) - (hi - lo)) / (hi - lo) ELSE 1.0 END AS nr
       FROM tr JOIN m USING (user_id)),
cs AS (SELECT te.user_id, te.isbn, min(te.rating) AS actual, sum(sim.sim * nr.nr) AS num
       FROM te JOIN nr ON nr.user_id = te.user_id JOIN sim ON sim.j = te.isbn AND sim.i = nr.isbn
       GROUP BY 1, 2),
co AS (SELECT cs.user_id, cs.isbn, actual,
              CASE WHEN hi > lo THEN (num / d + 1) * (hi - lo) / 2 + lo ELSE lo END AS est
       FROM cs JOIN den ON den.j = cs.isbn JOIN m ON m.user_id = cs.user_id WHERE d <> 0),
e AS (SELECT 'slope_one' AS method, user_id, est - actual AS delta FROM so
      UNION ALL SELECT 'cosine', user_id, est - actual FROM co)
SELECT method, user_id, count(*) AS n, max(delta) AS max_delta, min(delta) AS min_delta,
       sqrt(sum(delta * delta)) AS root_sse, sqrt(avg(delta * delta)) AS rmse
FROM e GROUP BY 1, 2"""


def holdout_residuals(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Errors of Slope One and adjusted-cosine estimates on ratings made after ``cutoff``.

    Models are fitted on earlier ratings only; every later (reader, book)
    pair not already rated before is estimated, and the residuals are
    summarised per method and reader (count, extremes, root of the summed
    squares and RMSE). Only the (reader, book, rated book) triples a test
    pair needs are joined to the models.
    """
    raw = (_ratings(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("rated_at").isNotNull() & F.col("rating").between(1, 10))
        .select(F.col("user_id").alias("user"), normalize_isbn("isbn").alias("item"),
                "rating", "rated_at"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = R.consolidate(raw.where(F.col("rated_at") < cut), ["user", "item"])
    test = R.consolidate(raw.where(F.col("rated_at") >= cut), ["user", "item"])
    work_dir(spark)
    train = train.checkpoint()
    test = test.join(train.select("user", "item"), ["user", "item"], "left_anti").checkpoint()
    asked = test.select("user", "item", F.col("rating").alias("actual"))
    delta = (F.col("estimate") - F.col("actual")).alias("delta")
    slope = rec.predict_pairs_slope_one(train, asked).select(F.lit("slope_one").alias("method"), "user", delta)
    cosine = rec.predict_pairs_cosine(train, asked).select(F.lit("cosine").alias("method"), "user", delta)

    d = F.col("delta")
    return (slope.unionByName(cosine).groupBy("method", "user").agg(
        F.count(F.lit(1)).alias("n"), F.max(d).alias("max_delta"), F.min(d).alias("min_delta"),
        F.sqrt(F.sum(d * d)).alias("root_sse"), F.sqrt(F.avg(d * d)).alias("rmse"))
        .withColumnRenamed("user", "user_id"))


# ---------------------------------------------------------------- dictionaries

KEEP_KNOWN_RATINGS_SQL = f"""SELECT user_id, {NORM_ISBN_SQL} AS isbn, rating, rated_at FROM ratings r
WHERE user_id IN (SELECT user_id FROM readers) AND {NORM_ISBN_SQL} IN (SELECT isbn FROM books)"""


def keep_known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose reader and book both appear in their dictionaries (semi-joins)."""
    r = _ratings(spark, data_dir).withColumn("isbn", normalize_isbn("isbn"))
    readers = load(spark, data_dir, "readers", "user_id")
    books_ = load(spark, data_dir, "books", "isbn")
    return (r.join(readers, "user_id", "left_semi").join(books_, "isbn", "left_semi")
            .select("user_id", "isbn", "rating", "rated_at"))


ATTACH_TITLES_SQL = f"""WITH r AS (SELECT {NORM_ISBN_SQL} AS isbn, count(DISTINCT user_id) AS raters
    FROM ratings GROUP BY 1)
SELECT r.isbn, coalesce(b.title, r.isbn) AS title, r.raters FROM r LEFT JOIN books b ON b.isbn = r.isbn"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated book with its catalogue title (the ISBN when unknown) and raters.

    Ratings are reduced to one row per book before the catalogue join, so the
    bestseller's many rows never meet the join.
    """
    per_book = (_ratings(spark, data_dir, "user_id", "isbn")
                .groupBy(normalize_isbn("isbn").alias("isbn"))
                .agg(F.count_distinct("user_id").alias("raters")))
    titles = load(spark, data_dir, "books", "isbn", "title")
    return (per_book.join(titles, "isbn", "left")
            .select("isbn", F.coalesce("title", "isbn").alias("title"), "raters"))


DISPLAY_LABELS_SQL = """SELECT 'book' AS kind, isbn AS id,
       CASE WHEN author IS NULL THEN title ELSE title || ' by ' || author END AS label FROM books
UNION ALL
SELECT 'reader', CAST(user_id AS VARCHAR),
       CASE WHEN age IS NULL THEN coalesce(location, '')
            ELSE coalesce(location, '') || ' (age:' || CAST(age AS VARCHAR) || ')' END FROM readers"""


def book_label(title, author):
    """'TITLE by AUTHOR', or the title alone when the author is unknown."""
    return F.when(author.isNull(), title).otherwise(F.concat(title, F.lit(" by "), author))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels for books ('TITLE by AUTHOR') and readers ('LOCATION (age:N)')."""
    b = load(spark, data_dir, "books", "isbn", "title", "author").select(
        F.lit("book").alias("kind"), F.col("isbn").alias("id"),
        book_label(F.col("title"), F.col("author")).alias("label"))
    loc = F.coalesce(F.col("location"), F.lit(""))
    r = load(spark, data_dir, "readers", "user_id", "location", "age").select(
        F.lit("reader").alias("kind"), F.col("user_id").cast("string").alias("id"),
        F.when(F.col("age").isNull(), loc)
        .otherwise(F.concat(loc, F.lit(" (age:"), F.col("age").cast("string"), F.lit(")"))).alias("label"))
    return b.unionByName(r)


# ---------------------------------------------------------------- statistics

DESCRIBE_RATINGS_SQL = """SELECT 'year' AS scope, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n,
       sum(rating) AS sum, sum(rating) / count(*) AS mean, (min(rating) + max(rating)) / 2 AS midrange
FROM ratings WHERE rating BETWEEN 1 AND 10 GROUP BY 2
UNION ALL
SELECT 'all', NULL, count(*), sum(rating), sum(rating) / count(*), (min(rating) + max(rating)) / 2
FROM ratings WHERE rating BETWEEN 1 AND 10"""


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count, mean and midrange of explicit ratings per year and overall (one rollup)."""
    r = (_ratings(spark, data_dir, "rating", "rated_at").where(F.col("rating").between(1, 10))
         .withColumn("year", F.year("rated_at").cast("int")))
    agg = r.rollup("year").agg(*describe("rating"), F.grouping("year").alias("_total"))
    return agg.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.lit("year")).alias("scope"),
                      "year", "n", "sum", "mean", "midrange")


AGE_MODES_SQL = """WITH c AS (SELECT age, count(*) AS count FROM readers WHERE age IS NOT NULL GROUP BY age),
t AS (SELECT max(count) AS top FROM c)
SELECT age, count, (SELECT count(*) FROM c, t WHERE c.count = t.top) AS modes
FROM c, t WHERE c.count = t.top AND t.top > 1"""


def age_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reader ages tied for the highest count; none when no age repeats."""
    return modes(load(spark, data_dir, "readers", "age"), "age")


def approx_book_reach(spark: SparkSession, data_dir: str, log_k: int = 14) -> DataFrame:
    """Distinct readers per book from one HyperLogLog sketch each (2^log_k registers, about 0.8% error).

    Books with few readers are sketched sparsely and come out exact.
    """
    rows = _ratings(spark, data_dir, "user_id", "isbn").select(normalize_isbn("isbn").alias("isbn"), "user_id")
    return rows.groupBy("isbn").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_k)).alias("readers"))


# ---------------------------------------------------------------- ingest

INGESTED_RATINGS_SQL = f"""WITH r AS (SELECT user_id, {NORM_ISBN_SQL} AS isbn, rating, rated_at FROM ratings)
SELECT user_id, isbn, sum(rating) AS rating, count(*) AS n_rows, min(rated_at) AS first_at,
       max(rated_at) AS last_at
FROM r WHERE user_id IS NOT NULL AND rating BETWEEN 0 AND 10
  AND regexp_matches(isbn, '^[0-9]{{9}}[0-9X]$') GROUP BY 1, 2"""


def ingest_book_ratings(spark: SparkSession, data_dir: str, output: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Validate, consolidate and store the raw rating feed.

    Valid rows (known reader, rating 0..10, ISBN-10 after clean-up) are summed
    per (reader, book) with their first and last timestamps and written as
    Parquet; invalid rows go unchanged to a quarantine folder. Counts read,
    rejected and written are logged and stored beside the table.
    """
    from quarry.sources.writers import write_report

    raw = _ratings(spark, data_dir)
    checked = R.valid_rating_rows(raw)
    out = output or fresh_path(spark, "ingested_ratings")
    bad = quarantine or out + "_quarantine"
    checked.where(~F.col("valid")).select(*raw.columns).write.parquet(bad)
    good = checked.where(F.col("valid")).select(
        "user_id", F.col("isbn_norm").alias("isbn"), "rating", "rated_at")
    (good.groupBy("user_id", "isbn").agg(
        F.sum("rating").alias("rating"), F.count(F.lit(1)).alias("n_rows"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
     .write.parquet(out))
    result = spark.read.parquet(out)
    rejected = spark.read.parquet(bad).count()
    valid = result.agg(F.sum("n_rows")).first()[0] or 0
    write_report(spark, out + "_report", {
        "read": int(valid + rejected), "rejected": int(rejected), "written": result.count()})
    return result


# ---------------------------------------------------------------- factorisation

def _als_inputs(spark: SparkSession, data_dir: str):
    from quarry.operators import als
    data, users, items = als.indexed(explicit_triples(spark, data_dir))
    return data.cache(), users, items


def recommend_als(spark: SparkSession, data_dir: str, n: int = 10, rank: int = 10, max_iter: int = 10,
                  reg: float = 0.01, targets: DataFrame | None = None) -> DataFrame:
    """Top-n books per target reader from explicit-feedback ALS, with titles.

    Readers and ISBNs are numbered densely for ALS; books the reader already
    rated may appear, as in a plain factor-model ranking.
    """
    from quarry.operators import als
    data, users, items = _als_inputs(spark, data_dir)
    model = als.fit_als(data, rank, max_iter, reg)
    targets = targets if targets is not None else default_targets(spark, data_dir)
    top = als.recommend(model, users, items, n, targets)
    titles = load(spark, data_dir, "books", "isbn", "title")
    return (_as_user_isbn(top).join(titles, "isbn", "left")
            .select("user_id", "rank", "isbn", "score", F.coalesce("title", "isbn").alias("title")))


def als_training_mse(spark: SparkSession, data_dir: str, rank: int = 10, max_iter: int = 10,
                     reg: float = 0.01) -> DataFrame:
    """Mean squared error of ALS on its own training ratings, overall and per reader."""
    from quarry.operators import als
    from quarry.operators.evaluate import rating_mse
    data, users, items = _als_inputs(spark, data_dir)
    model = als.fit_als(data, rank, max_iter, reg)
    scored = model.transform(data)
    overall = rating_mse(scored).select(F.lit("all").alias("scope"), F.lit(None).cast("long").alias("user_id"),
                                        "n", "mse")
    per_user = rating_mse(scored, by=["user"]).select(F.lit("user").alias("scope"),
                                                      F.col("user").alias("user_id"), "n", "mse")
    return overall.unionByName(per_user)


def als_holdout_mse(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF, rank: int = 10,
                    max_iter: int = 10, reg: float = 0.01) -> DataFrame:
    """ALS error on ratings made after ``cutoff``, with the model fitted on earlier ratings.

    Ratings are consolidated per (reader, book) on each side of the cutoff;
    later pairs already rated before are left out, as are pairs whose reader
    or book the model never saw. Returns the overall and per-reader MSE.
    """
    from quarry.operators import als
    from quarry.operators.evaluate import rating_mse

    raw = (_ratings(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("rated_at").isNotNull() & F.col("rating").between(1, 10))
        .select(F.col("user_id").alias("user"), normalize_isbn("isbn").alias("item"), "rating", "rated_at"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = R.consolidate(raw.where(F.col("rated_at") < cut), ["user", "item"])
    test = R.consolidate(raw.where(F.col("rated_at") >= cut), ["user", "item"])
    work_dir(spark)
    train = train.checkpoint()
    test = test.join(train.select("user", "item"), ["user", "item"], "left_anti").checkpoint()
    data, users, items = als.indexed(train)
    model = als.fit_als(data.cache(), rank, max_iter, reg)
    scored = als.predict(model, test, users, items)
    overall = rating_mse(scored).select(F.lit("all").alias("scope"), F.lit(None).cast("long").alias("user_id"),
                                        "n", "mse")
    per_user = rating_mse(scored, by=["user"]).select(F.lit("user").alias("scope"),
                                                      F.col("user").alias("user_id"), "n", "mse")
    return overall.unionByName(per_user)
