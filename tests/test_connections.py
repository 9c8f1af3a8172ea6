"""Connection jobs: SQL statements, textbook fixtures and model invariants."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import classify as C
from quarry.plans import connections as conn
from tests.oracle import assert_same, duckdb_result

SQL_CASES = [
    (conn.label_entropy, conn.LABEL_ENTROPY_SQL),
    (conn.information_gain, conn.INFORMATION_GAIN_SQL),
    (conn.fit_categorical_bayes, conn.FIT_CATEGORICAL_BAYES_SQL),
    (conn.multinomial_bayes, conn.MULTINOMIAL_BAYES_SQL),
    (conn.ordinal_encode, conn.ORDINAL_ENCODE_SQL),
    (conn.index_strings, conn.INDEX_STRINGS_SQL),
    (conn.one_hot, conn.ONE_HOT_SQL),
    (conn.assemble_features, conn.ASSEMBLE_FEATURES_SQL),
    (conn.normalize_rows, conn.NORMALIZE_ROWS_SQL),
    (conn.standardize, conn.STANDARDIZE_SQL),
    (conn.min_max_scale, conn.MIN_MAX_SCALE_SQL),
    (conn.fit_feature_model, conn.FIT_FEATURE_MODEL_SQL),
    (conn.column_frequencies, conn.COLUMN_FREQUENCIES_SQL),
    (conn.majority_label, conn.MAJORITY_LABEL_SQL),
    (conn.assign_fixed_centres, conn.ASSIGN_FIXED_CENTRES_SQL),
    (conn.predict_categorical_bayes, conn.PREDICT_CATEGORICAL_BAYES_SQL),
    (conn.index_categorical_slots, conn.INDEX_CATEGORICAL_SLOTS_SQL),
    (conn.bayes_confusion_matrix, conn.BAYES_CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf0001, odd, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)
    assert_same(job(spark, odd), sql, odd)


FISH = [(1, 1, "yes"), (1, 1, "yes"), (1, 0, "no"), (0, 1, "no"), (0, 1, "no")]


def lenses_rows():
    rows = []
    exceptions = {("pre", "hyper", "yes"), ("presbyopic", "hyper", "yes"), ("presbyopic", "myope", "no")}
    for age, pres, ast, tear in itertools.product(
            ["young", "pre", "presbyopic"], ["myope", "hyper"], ["no", "yes"], ["reduced", "normal"]):
        if tear == "reduced" or (age, pres, ast) in exceptions:
            label = "no lenses"
        else:
            label = "hard" if ast == "yes" else "soft"
        rows.append((age, pres, ast, tear, label))
    return rows


LENS_FEATURES = ["age", "prescript", "astigmatic", "tearRate"]


def test_fish_entropy_and_gain(spark):
    df = spark.createDataFrame(FISH, "no_surfacing int, flippers int, label string")
    rows = C.combos(df, ["no_surfacing", "flippers"], "label")
    h = C.entropy_from_counts(rows.groupBy("label").agg(F.sum("w").alias("w")), []).first()["entropy"]
    assert math.isclose(h, 0.970951, abs_tol=1e-6)
    gains = {r["feature"]: r["gain"] for r in C.information_gain(rows, ["no_surfacing", "flippers"]).collect()}
    assert math.isclose(gains["no_surfacing"], 0.419973, abs_tol=1e-6)
    assert math.isclose(gains["flippers"], 0.170951, abs_tol=1e-6)


def test_fish_tree_predictions(spark):
    feats = ["no_surfacing", "flippers"]
    df = spark.createDataFrame(FISH, "no_surfacing int, flippers int, label string")
    nodes = C.fit_id3(df, feats, "label")
    probes = spark.createDataFrame(
        [(str(a), str(b)) for a, b in [(1, 1), (0, 1), (1, 0), (0, 0), (0, 2), (2, 0), (2, 1), (1, 2), (2, 2)]],
        "no_surfacing string, flippers string")
    got = {(r[0], r[1]): r[2] for r in C.predict_id3(probes, nodes, feats).collect()}
    want = {("1", "1"): "yes", ("0", "1"): "no", ("1", "0"): "no", ("0", "0"): "no", ("0", "2"): "no",
            ("2", "0"): "UNKNOWN", ("2", "1"): "UNKNOWN", ("1", "2"): "UNKNOWN", ("2", "2"): "UNKNOWN"}
    assert got == want


def test_lenses_gain_tree_and_bayes(spark):
    df = spark.createDataFrame(lenses_rows(), "age string, prescript string, astigmatic string, "
                                              "tearRate string, label string")
    rows = C.combos(df, LENS_FEATURES, "label")
    gains = {r["feature"]: r["gain"] for r in C.information_gain(rows, LENS_FEATURES).collect()}
    for f, g in zip(LENS_FEATURES, [0.039397, 0.039511, 0.377005, 0.548795]):
        assert math.isclose(gains[f], g, abs_tol=1e-6)
    leaves = C.tree_leaves(C.fit_id3(df, LENS_FEATURES, "label")).collect()
    assert len(leaves) == 9
    assert all(r["path"].startswith("tearRate=") for r in leaves)
    assert any(r["path"].startswith("tearRate=normal / astigmatic=") for r in leaves)
    assert sum(r["n"] for r in leaves) == 24
    model = C.fit_categorical_bayes(df, LENS_FEATURES, "label")
    probe = spark.createDataFrame([("young", "myope", "no", "normal")], ",".join(f"{f} string" for f in LENS_FEATURES))
    pred = C.predict_categorical_bayes(probe, model, LENS_FEATURES).first()
    assert pred["prediction"] == "soft"
    assert math.isclose(pred["score"], 0.033482, abs_tol=1e-6)


def _brute_force_bayes(rows, feats):
    from collections import Counter
    n = len(rows)
    classes = sorted({r[-1] for r in rows})
    nc = Counter(r[-1] for r in rows)
    ncfv = Counter((r[-1], i, r[i]) for r in rows for i in range(len(feats)))
    m = {(c, i): len({r[i] for r in rows if r[-1] == c}) for c in classes for i in range(len(feats))}
    domains = [sorted({r[i] for r in rows}) for i in range(len(feats))]
    out = {}
    for probe in itertools.product(*domains):
        scores = []
        for c in classes:
            s = nc[c] / n
            for i, v in enumerate(probe):
                s *= (ncfv[(c, i, v)] + 1) / (nc[c] + m[(c, i)]) if ncfv[(c, i, v)] else 0.0
            scores.append((c, s))
        def sig(x):
            if x == 0:
                return 0.0
            step = 10.0 ** (math.floor(math.log10(abs(x))) - 11)
            return math.floor(x / step + 0.5) * step
        winner = min(scores, key=lambda cs: (-sig(cs[1]), cs[0]))
        out[probe] = winner
    return out


def test_predict_categorical_bayes_brute_force(spark, sf0001):
    got = conn.predict_categorical_bayes(spark, sf0001).collect()
    rows = duckdb_result("SELECT protocol, service, flag, CAST(logged_in AS VARCHAR) AS logged_in, label "
                         "FROM connections", sf0001).itertuples(index=False)
    want = _brute_force_bayes([tuple(r) for r in rows], conn.CATEGORICAL)
    assert len(got) == len(want)
    for r in got:
        w = want[(r["protocol"], r["service"], r["flag"], r["logged_in"])]
        assert r["prediction"] == w[0]
        assert math.isclose(r["score"], w[1], rel_tol=1e-9, abs_tol=1e-15)


def test_id3_leaves_partition_rows(spark, sf0001):
    leaves = conn.id3_tree(spark, sf0001).collect()
    total = duckdb_result("SELECT count(*) AS n FROM connections", sf0001)["n"][0]
    assert sum(r["n"] for r in leaves) == total
    assert len({r["path"] for r in leaves}) == len(leaves)


def test_predict_id3_matches_leaves(spark, sf0001):
    leaves = {r["path"]: r["label"] for r in conn.id3_tree(spark, sf0001).collect()}
    preds = conn.predict_id3(spark, sf0001).collect()
    for r in preds:
        matching = [lab for path, lab in leaves.items()
                    if all(f"{f}={r[f]}" in path.split(" / ") for f in
                           [s.split("=")[0] for s in path.split(" / ") if s])]
        expected = matching[0] if len(matching) == 1 else "UNKNOWN"
        assert r["prediction"] == expected


def test_confusion_matrix_counts(spark, sf0001):
    cm = conn.bayes_confusion_matrix(spark, sf0001).collect()
    total = duckdb_result("SELECT count(*) AS n FROM connections", sf0001)["n"][0]
    assert sum(r["count"] for r in cm) == total
    wrong = sum(r["count"] for r in cm if r["actual"] != r["predicted"])
    assert all(math.isclose(r["error"], wrong / total) for r in cm)


def test_model_invariants(spark, sf0001):
    total = duckdb_result("SELECT count(*) AS n FROM connections", sf0001)["n"][0]
    labels = set(duckdb_result("SELECT DISTINCT label FROM connections", sf0001)["label"])
    dt = conn.decision_tree_classifier(spark, sf0001).collect()
    assert len(dt) == total and {r["prediction"] for r in dt} <= labels
    reg = conn.decision_tree_regressor(spark, sf0001).toPandas()
    assert ((reg.actual - reg.prediction) ** 2).mean() <= reg.actual.var(ddof=0) + 1e-6
    rf = conn.random_forest(spark, sf0001).collect()
    assert {r["prediction"] for r in rf} <= labels
    gbt = conn.gradient_boosted_trees(spark, sf0001).collect()
    assert {r["prediction"] for r in gbt} <= {0, 1}
    cmp = conn.compare_classifiers(spark, sf0001).collect()
    assert len(cmp) == 7 and all(0 <= r["error"] <= 1 for r in cmp)
    assert len({r["n_test"] for r in cmp}) == 1


def test_split_and_clusters(spark, sf0001):
    total = duckdb_result("SELECT count(*) AS n FROM connections", sf0001)["n"][0]
    parts = conn.train_test_split(spark, sf0001)
    assert parts.count() == total
    assert Counter(parts.collect()) == Counter(conn.train_test_split(spark, sf0001).collect())
    cl = conn.cluster_connections(spark, sf0001).collect()
    assert sum(r["count"] for r in cl) == total and {r["cluster"] for r in cl} <= {0, 1}
    km = conn.kmeans_normalized(spark, sf0001).collect()
    assert sum(r["size"] for r in km) == total and len(km) <= 8
    assert all(math.sqrt(sum(x * x for x in r["centre"])) <= 1 + 1e-9 for r in km)
    slots = conn.index_categorical_slots(spark, sf0001).collect()
    assert len(slots) == total


def _id3_brute_force(rows, features):
    """Plain recursive ID3 over (values..., label) tuples; returns {path: (depth, label, n, pure)}."""
    from collections import Counter

    def entropy(labels):
        n = len(labels)
        return -sum(c / n * math.log2(c / n) for c in Counter(labels).values())

    leaves = {}

    def grow(subset, remaining, steps):
        labels = [r[-1] for r in subset]
        counts = Counter(labels)
        pure = len(counts) == 1
        majority = min(counts, key=lambda lab: (-counts[lab], lab))
        path = " / ".join(steps)
        if pure or not remaining:
            leaves[path] = (len(steps), majority, len(subset), pure)
            return
        base = entropy(labels)
        best, best_gain = None, None
        for pos in remaining:
            groups = {}
            for r in subset:
                groups.setdefault(r[pos], []).append(r[-1])
            gain = round(base - sum(len(g) / len(subset) * entropy(g) for g in groups.values()), 9)
            if best_gain is None or gain > best_gain or (gain == best_gain and pos > best):
                best, best_gain = pos, gain
        for value in sorted({r[best] for r in subset}):
            grow([r for r in subset if r[best] == value], [p for p in remaining if p != best],
                 steps + [f"{features[best]}={value}"])

    grow(rows, list(range(len(features))), [])
    return leaves


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_id3_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in duckdb_result(
        "SELECT protocol, service, flag, CAST(logged_in AS VARCHAR), label FROM connections", folder
    ).itertuples(index=False)]
    want = _id3_brute_force(rows, conn.CATEGORICAL)
    got = {r["path"]: (r["depth"], r["label"], r["n"], r["pure"]) for r in conn.id3_tree(spark, folder).collect()}
    assert got == want


def test_compare_classifiers_with_boosting(spark, sf0001):
    rows = {r["model"]: r for r in conn.compare_classifiers_with_boosting(spark, sf0001).collect()}
    assert len(rows) == 8 and "boosted_trees" in rows
    assert all(0 <= r["error"] <= 1 for r in rows.values())


def test_anomalies_are_the_farthest(spark, sf0001):
    rows = conn.find_anomalous_connections(spark, sf0001).orderBy("rank").collect()
    raw = duckdb_result("SELECT * FROM connections", sf0001)[conn.NUMERIC].to_numpy(float)
    spread = raw.std(0, ddof=1)
    scaled = (raw - raw.mean(0)) / np.where(spread > 0, spread, 1)
    centres = np.array([list(c) for c in {tuple(r["centre"]) for r in rows}])
    far = np.sort(np.linalg.norm(scaled[:, None] - centres[None], axis=2).min(1))[::-1]
    assert [r["rank"] for r in rows] == list(range(1, 101))
    if len(centres) == 2:
        assert [r["distance"] for r in rows] == pytest.approx(far[:100])
    for r in rows:
        own = (np.array(r["features"]) - raw.mean(0)) / np.where(spread > 0, spread, 1)
        assert np.linalg.norm(own - np.array(r["centre"])) == pytest.approx(r["distance"])


def test_bayes_holdout_against_plain_loops(spark):
    from fractions import Fraction
    from quarry.operators.classify import bayes_holdout
    # Made-up rows; null is a value of its own, and the codes differ in length.
    rows = [(i, [7, 12, 100][i * i % 3], ["a", None, "b"][i % 7 % 3], ["x", "y"][i % 5 % 2]) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, t long, f string, g string")
    train, test = [r for r in rows if r[0] % 10 != 9], [r for r in rows if r[0] % 10 == 9]

    def score(code, values):
        own = [r for r in train if r[1] == code]
        out = Fraction(len(own), len(train))
        for i, v in enumerate(values, 2):
            n = sum(r[i] == v for r in own)
            out *= Fraction(n + 1, len(own) + len({r[i] for r in own})) if n else 0
        return out
    want: dict[tuple, int] = {}
    for _, code, *values in test:
        best = min({r[1] for r in train}, key=lambda c: (-score(c, values), c))
        want[code, best] = want.get((code, best), 0) + 1
    wrong = sum(n for (a, b), n in want.items() if a != b) / len(test)
    got = bayes_holdout(df, ["f", "g"], "t", df["id"] % 10 == 9).collect()
    assert {(r["actual"], r["predicted"]): r["count"] for r in got} == want
    assert {r["error"] for r in got} == {wrong}


def test_cluster_counts(spark, sf0001):
    columns = ", ".join(conn.NUMERIC)
    rows = duckdb_result(f"SELECT {columns} FROM connections", sf0001).to_numpy(float)
    found = {r["k"]: r for r in conn.choose_cluster_count(spark, sf0001).collect()}
    assert set(found) == {2, 3, 4, 8}
    for k, r in found.items():
        distance = np.sqrt(((rows[:, None, :] - np.array(r["centres"])[None]) ** 2).sum(2)).min(1)
        assert len(r["centres"]) == k and math.isclose(distance.mean(), r["mean_distance"], rel_tol=1e-9)
        assert (distance ** 2).mean() <= ((rows - rows.mean(0)) ** 2).sum(1).mean()
