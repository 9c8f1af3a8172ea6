"""Shop jobs: SQL statements, brute-force checks and classifier invariants."""

from __future__ import annotations

import pytest

from quarry.plans import shops
from tests.oracle import assert_same, duckdb_result

SQL_CASES = [
    (shops.build_pair_features, shops.PAIR_FEATURES_SQL),
    (shops.write_deletion_commands, shops.DELETION_COMMANDS_SQL),
    (shops.tokenize_path, shops.TOKENIZE_PATH_SQL),
    (shops.tf_idf, shops.TF_IDF_SQL),
    (shops.shop_value_counts, shops.SHOP_VALUE_COUNTS_SQL),
    (shops.type_category_cardinality, shops.TYPE_CATEGORY_CARDINALITY_SQL),
    (shops.impute_categories_by_rules, shops.IMPUTE_BY_RULES_SQL),
    (shops.suggest_category_codes, shops.SUGGEST_CATEGORY_CODES_SQL),
    (shops.audit_duplicate_verdicts, shops.AUDIT_DUPLICATE_VERDICTS_SQL),
    (shops.find_duplicate_candidates, shops.FIND_DUPLICATE_CANDIDATES_SQL),
    (shops.cross_validate_bayes, shops.CROSS_VALIDATE_BAYES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf0001, odd, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)
    assert_same(job(spark, odd), sql, odd)


def test_rules_with_low_threshold(spark, sf001):
    got = shops.impute_categories_by_rules(spark, sf001, min_support=10)
    assert got.count() > 0
    assert_same(got, shops.impute_by_rules_sql(10), sf001)


def test_suggestions_with_low_threshold(spark, sf001):
    got = shops.suggest_category_codes(spark, sf001, min_support=0)
    assert got.where("rank > 1").count() > 0
    assert_same(got, shops.SUGGEST_CATEGORY_CODES_SQL.replace("> 100", "> 0"), sf001)


def test_verdicts_that_would_delete_a_kept_shop(spark):
    # Made-up verdicts: shown as stored, the other way round, unclear, and one that keeps a deleted shop.
    pair = lambda i, name, a, b, res: (i, name, (a, f"n{a}"), (b, f"n{b}"), res)
    rows = [pair("1-2", "n1<br>n2", 1, 2, "1YES"), pair("3-4", "n4<br>n3", 3, 4, "1YES"), pair("5-6", "n5", 5, 6, "2YES"),
            pair("2-7", "n2<br>n7", 2, 7, "1YES"), pair("8-9", "n8<br>n9", 8, 9, "2YES"), pair("1-3", None, 1, 3, "NO")]
    pairs = spark.createDataFrame(rows, "_id string, name string, s1 struct<id:long,name:string>, s2 struct<id:long,name:string>, res string")
    known = spark.createDataFrame([(i,) for i in range(1, 9)], "_id long")
    got = {r["_id"]: (r["shown"], r["keep_id"], r["delete_id"], r["safe"]) for r in shops.audit_verdicts(pairs, known).collect()}
    assert got == {"1-2": ("stored", 1, 2, True), "3-4": ("swapped", 4, 3, True), "5-6": ("unclear", None, None, False),
                   "2-7": ("stored", 2, 7, False), "8-9": ("stored", 9, 8, False)}


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_tf_buckets(spark, sf0001):
    toks = {r["_id"]: list(r["tokens"]) for r in shops.tokenize_path(spark, sf0001).collect()}
    got = {r["_id"]: list(r["tf"]) for r in shops.hashed_tf(spark, sf0001).collect()}
    assert set(got) == set(toks)
    for _id, tokens in toks.items():
        want = [0.0] * 4
        for t in tokens:
            want[_murmur3_32(t.encode("utf-8")) % 4] += 1
        assert got[_id] == want
        assert sum(got[_id]) == len(tokens)


def _groups_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), set()).add(x)
    out = {}
    for root, nodes in members.items():
        n_edges = sum(1 for a, b in edges if find(a) == root)
        for x in nodes:
            out[x] = (min(nodes), len(nodes), n_edges)
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_duplicate_groups_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    edges = [tuple(r) for r in duckdb_result(
        "SELECT s1.id, s2.id FROM shop_pairs WHERE res IN ('1YES', '2YES')", folder).itertuples(index=False)]
    want = _groups_brute_force(edges)
    got = {r["shop_id"]: (r["group_id"], r["group_size"], r["edges"])
           for r in shops.duplicate_shop_groups(spark, folder).collect()}
    assert got == want


def test_long_chain_components(spark):
    from quarry.operators.graph import connected_components
    chain = [(i, i + 1) for i in range(300)] + [(1000 + i, 1001 + i) for i in range(50)]
    df = spark.createDataFrame(chain, "src long, dst long")
    comp = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert all(comp[i] == 0 for i in range(301))
    assert all(comp[1000 + i] == 1000 for i in range(51))


def test_pair_classifiers(spark, sf001):
    unreviewed = duckdb_result(
        "SELECT count(*) AS n FROM shop_pairs p JOIN shops a ON a._id = p.s1.id JOIN shops b ON b._id = p.s2.id "
        "WHERE p.res IS NULL OR p.res NOT IN ('1YES', '2YES', 'NO')", sf001)["n"][0]
    for job in (shops.classify_shop_pairs, shops.classify_shop_pairs_with_text):
        out = job(spark, sf001)
        rows = out.collect()
        assert len(rows) == unreviewed
        assert len({(r["id1"], r["id2"]) for r in rows}) == unreviewed
        assert {r["predicted"] for r in rows} <= {"1YES", "2YES", "NO"}


def test_model_imputation(spark, sf0001):
    out = shops.impute_categories_by_model(spark, sf0001).collect()
    todo = duckdb_result("SELECT count(*) AS n FROM shops WHERE t IS NULL AND type IS NOT NULL", sf0001)["n"][0]
    codes = set(duckdb_result("SELECT DISTINCT t FROM shops WHERE t IS NOT NULL", sf0001)["t"])
    assert len(out) == todo
    assert {r["t_pred"] for r in out} <= codes


def test_clean_shops(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(shops.clean_shops(spark, folder), shops.CLEAN_SHOPS_SQL, folder)
