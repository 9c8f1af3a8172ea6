"""Book-rating jobs against their SQL statements on the stored tables."""

from __future__ import annotations

import pytest

from quarry.plans import books
from tests.oracle import assert_same

CASES = [
    (books.consolidate_ratings, books.CONSOLIDATE_RATINGS_SQL),
    (books.user_profiles, books.USER_PROFILES_SQL),
    (books.top_rated_books, books.TOP_RATED_BOOKS_SQL),
    (books.dense_ids, books.DENSE_IDS_SQL),
    (books.co_rated_item_pairs, books.CO_RATED_ITEM_PAIRS_SQL),
    (books.item_similarities, books.ITEM_SIMILARITIES_SQL),
    (books.slope_one_deviations, books.SLOPE_ONE_DEVIATIONS_SQL),
    (books.rescale_ratings, books.RESCALE_RATINGS_SQL),
    (books.recommend_slope_one, books.RECOMMEND_SLOPE_ONE_SQL),
    (books.recommend_item_cosine, books.RECOMMEND_ITEM_COSINE_SQL),
    (books.recommend_user_knn, books.RECOMMEND_USER_KNN_SQL),
    (books.recommend_user_knn_manhattan, books.RECOMMEND_USER_KNN_MANHATTAN_SQL),
    (books.user_distances, books.USER_DISTANCES_SQL),
    (books.pearson_similarity, books.PEARSON_SIMILARITY_SQL),
    (books.nearest_users, books.NEAREST_USERS_SQL),
    (books.unrated_items, books.UNRATED_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)

MORE = [
    (books.holdout_residuals, books.HOLDOUT_RESIDUALS_SQL),
    (books.keep_known_ratings, books.KEEP_KNOWN_RATINGS_SQL),
    (books.attach_titles, books.ATTACH_TITLES_SQL),
    (books.display_labels, books.DISPLAY_LABELS_SQL),
    (books.describe_ratings, books.DESCRIBE_RATINGS_SQL),
    (books.age_modes, books.AGE_MODES_SQL),
    (books.ingest_book_ratings, books.INGESTED_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_sql(spark, sf0001, odd, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)
    assert_same(job(spark, odd), sql, odd)


def test_approx_book_reach_within_error(spark, sf001):
    from tests.oracle import duckdb_result
    got = books.approx_book_reach(spark, sf001).toPandas().set_index("isbn")["readers"]
    exact = duckdb_result(books.ATTACH_TITLES_SQL, sf001).set_index("isbn")["raters"]
    assert set(got.index) == set(exact.index)
    rel = (got.reindex(exact.index) - exact).abs() / exact.clip(lower=1)
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.10


def test_ingest_quarantines_invalid_rows(spark, odd):
    from tests.oracle import duckdb_result
    out = books.ingest_book_ratings(spark, odd)
    total = duckdb_result("SELECT count(*) AS n FROM ratings", odd)["n"][0]
    kept = out.agg({"n_rows": "sum"}).first()[0]
    assert kept < total
