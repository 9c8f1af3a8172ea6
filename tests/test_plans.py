"""Plan shape: no Cartesian products, no Python, pruned scans."""

from __future__ import annotations

import pytest

from quarry.plans import billing, books, connections, linkage, pages, plays, shops


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    books.consolidate_ratings, books.top_rated_books, books.co_rated_item_pairs, books.slope_one_deviations,
    books.item_similarities, books.recommend_item_cosine, books.recommend_user_knn, books.nearest_users,
    books.holdout_residuals, pages.navigation_links, books.keep_known_ratings, books.attach_titles, books.describe_ratings,
    plays.canonicalize_artists, plays.approx_play_quantiles, linkage.linkage_missing_stats,
    billing.itemized_charges, billing.allocate_tiers, connections.label_entropy, connections.information_gain,
    connections.fit_categorical_bayes, connections.column_frequencies, shops.pair_features, shops.tf_idf,
    shops.type_category_cardinality,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_text(books.user_profiles(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,isbn:string,rating:double>" in plan
    assert "GreaterThanOrEqual(rating,1.0)" in plan
