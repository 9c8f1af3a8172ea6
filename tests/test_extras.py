"""ALS, segmentation, link extraction, regression and cluster centres."""

from __future__ import annotations

import re

from quarry.operators.text import segment_names
from quarry.plans import books, connections, pages, plays
from tests.oracle import duckdb_result


def _forward_longest(text, words):
    out, p = [], 0
    while p < len(text):
        best = 1
        for n in range(2, len(text) - p + 1):
            if text[p:p + n] in words and p + n <= len(text):
                best = n
        out.append(text[p:p + best])
        p += best
    return out


def test_segmentation_matches_brute_force(spark):
    # Made-up shop names and trade words for the test.
    names = ["书店咖啡馆", "老书店", "咖啡", "", None, "KTV馆书店书", "茶馆茶", "abcdefghij x"]
    words = ["书店", "咖啡馆", "咖啡", "KTV馆", "茶馆", "馆书", "abcdefghij", "abc"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    lex = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r["id"]: list(r["tokens"]) for r in segment_names(df, "name", lex).collect()}
    for i, n in enumerate(names):
        assert got[i] == _forward_longest(n or "", set(words))


def test_navigation_links_count(spark, sf0001):
    got = pages.navigation_links(spark, sf0001).count()
    htmls = duckdb_result("SELECT html FROM pages", sf0001)["html"]
    want = sum(len(re.findall(r"<a ", block)) for h in htmls for block in re.findall(r"<nav>(.*?)</nav>", h, re.S))
    assert got == want


def test_als_invariants(spark, sf0001):
    mse = {r["scope"]: r for r in books.als_training_mse(spark, sf0001).collect() if r["scope"] == "all"}
    var = duckdb_result(f"SELECT var_pop(rating) AS v FROM ({books.EXPLICIT_VALUES_SQL})", sf0001)["v"][0]
    assert mse["all"]["mse"] < var
    recs = books.recommend_als(spark, sf0001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for ranks in by_user.values():
        ranks.sort()
        assert len(ranks) <= 10
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
    factors = plays.implicit_als_factors(spark, sf0001).collect()
    assert factors and all(len(r["factors"]) == 10 for r in factors)


def test_cluster_centres_shape(spark, sf0001):
    rows = connections.cluster_centers(spark, sf0001).collect()
    assert len(rows) == 2 * 15


def test_lookup_url_decoding(spark):
    from quarry.plans.plays import parse_lookup
    # Made-up dictionary lines for the test.
    lines = spark.createDataFrame([("1\tA%20B",), ("2\tbad%zz",), ("x3\tC",), ("4 D",), ("5\t  E \t",)], "line string")
    got = {r["key"]: r["value"] for r in parse_lookup(lines, url_decode=True).collect()}
    assert got == {1: "A B", 5: "E"}


def test_json_annotation_round_trip(spark):
    import json
    from quarry.operators.text import annotate_json_lines
    # Made-up shop records for the test.
    records = [{"_id": 1, "name": "老书店", "t": 3}, {"_id": 2, "name": "Cafe 9", "type": "美食;咖啡"}]
    lines = spark.createDataFrame([(json.dumps(r, ensure_ascii=False),) for r in records], "value string")
    lex = spark.createDataFrame([("书店",)], "word string")
    out = [json.loads(r["value"]) for r in annotate_json_lines(
        lines, "_id long, name string, t int, type string", "name", "nlp", lex).collect()]
    got = {r["_id"]: r for r in out}
    assert got[1]["nlp"] == ["老", "书店"] and got[1]["t"] == 3
    assert got[2]["nlp"] == ["C", "a", "f", "e", " ", "9"] and got[2]["type"] == "美食;咖啡"


def test_als_holdout_mse(spark, sf001):
    rows = books.als_holdout_mse(spark, sf001).collect()
    overall = [r for r in rows if r["scope"] == "all"]
    assert len(overall) == 1 and overall[0]["n"] > 0 and overall[0]["mse"] >= 0
    per_user = [r for r in rows if r["scope"] == "user"]
    assert sum(r["n"] for r in per_user) == overall[0]["n"]
