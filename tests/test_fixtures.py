"""Known answers worked out from the textbook examples the library's methods come from."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.operators.order import values_at_positions
from quarry.operators.stats import describe, modes

BANDS = ["Blues Traveler", "Broken Bells", "Deadmau5", "Norah Jones", "Phoenix", "Slightly Stoopid",
         "The Strokes", "Vampire Weekend"]
BAND_RATINGS = {
    "Angelica": [3.5, 2, None, 4.5, 5, 1.5, 2.5, 2],
    "Bill": [2, 3.5, 4, None, 2, 3.5, None, 3],
    "Chan": [5, 1, 1, 3, 5, 1, None, None],
    "Dan": [3, 4, 4.5, None, 3, 4.5, 4, 2],
    "Hailey": [None, 4, 1, 4, None, None, 4, 1],
    "Jordyn": [None, 4.5, 4, 5, 5, 4.5, 4, 4],
    "Sam": [5, 2, None, 3, 5, 4, 5, None],
    "Veronica": [3, None, None, 5, 4, 2.5, 3, None],
}
ARTISTS = ["Kacey Musgraves", "Imagine Dragons", "Daft Punk", "Lorde", "Fall Out Boy"]
ARTIST_RATINGS = {
    "David": [None, 3, 5, 4, 1], "Matt": [None, 3, 4, 4, 1], "Ben": [4, 3, None, 3, 1],
    "Chris": [4, 4, 4, 3, 1], "Tori": [5, 4, 5, None, 3],
}
SLOPE = {"Amy": [4, 3, 4], "Ben": [5, 2, None], "Clara": [None, 3.5, 4], "Daisy": [5, None, 3]}
SLOPE_ITEMS = ["Taylor Swift", "PSY", "Whitney Houston"]


def triples(spark, table, items):
    rows = [(u, i, float(r)) for u, vals in table.items() for i, r in zip(items, vals) if r is not None]
    return spark.createDataFrame(rows, "user string, item string, rating double")


def one_user(spark, name):
    return spark.createDataFrame([(name,)], "user string")


def _recs(df):
    return {r["item"]: r["score"] for r in df.collect()}


AGES = [13, 15, 16, 16, 19, 20, 20, 21, 22, 22, 25, 25, 25, 25, 30, 33, 33, 35, 35, 35, 35, 36, 40, 45, 46, 52, 70]


def test_ages(spark):
    df = spark.createDataFrame([(a,) for a in AGES], "value int")
    d = df.agg(*describe("value")).first()
    assert (d["n"], d["sum"], d["midrange"]) == (27, 809, 41.5)
    assert math.isclose(d["mean"], 29.962963, abs_tol=1e-6)
    assert sorted(r["value"] for r in modes(df, "value").collect()) == [25, 35]
    n = len(AGES)
    pos = spark.createDataFrame([("min", 0), ("q1", n // 4), ("median", (n - 1) // 2), ("q3", 3 * n // 4),
                                 ("max", n - 1)], "name string, pos long")
    got = {r["name"]: r["value"] for r in values_at_positions(df, "value", pos).collect()}
    assert got == {"min": 13, "q1": 20, "median": 25, "q3": 35, "max": 70}


LOAN = [  # house, marital status, salary, label
    ("是", "单身", 125, "no"), ("否", "已婚", 100, "no"), ("否", "单身", 70, "no"), ("是", "已婚", 120, "no"),
    ("否", "离异", 95, "yes"), ("否", "已婚", 60, "no"), ("是", "离异", 220, "no"), ("否", "单身", 85, "yes"),
    ("否", "已婚", 75, "no"), ("否", "单身", 90, "yes"),
]


def test_loan_gain_tree_and_codes(spark):
    from pyspark.ml import Pipeline

    from quarry.operators import classify as C
    from quarry.operators.features import frequency_indexer

    df = spark.createDataFrame(LOAN, "house string, wenxin string, salary int, label string")
    feats = ["house", "wenxin", "salary"]
    assert df.where("salary > 100").count() == 3
    rows = C.combos(df, feats, "label")
    gains = {r["feature"]: r["gain"] for r in C.information_gain(rows, feats).collect()}
    assert gains == pytest.approx({"house": 0.191631, "wenxin": 0.281291, "salary": 0.881291}, abs=1e-6)
    leaves = C.tree_leaves(C.fit_id3(df, feats, "label")).collect()
    assert len(leaves) == 10 and all(r["path"].startswith("salary=") for r in leaves)
    stages = [frequency_indexer(c, f"{c}_code", order="alphabetAsc") for c in ["house", "wenxin", "label"]]
    first = Pipeline(stages=stages).fit(df).transform(df.limit(1)).first()
    assert (first["label_code"], first["house_code"], first["wenxin_code"], first["salary"]) == (0, 1, 0, 125)
