"""Jobs over network connection records (``connections``).

Categorical learners (entropy, information gain, ID3, categorical Bayes) run
on the text columns; feature engineering, trees, forests, boosting, Bayes and
k-means run on the fifteen numeric columns through ``pyspark.ml``. Models are
fitted on Spark; only small summaries (class lists, centres, slot lists)
reach the driver. Constants ending in ``_SQL`` state results in plain SQL.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import classify as C
from quarry.operators import features as FE
from quarry.operators.evaluate import random_split
from quarry.session import fresh_path, work_dir
from quarry.sources.tables import CONNECTION_NUMERIC, load
from quarry.sources.writers import write_report

NUMERIC = CONNECTION_NUMERIC
CATEGORICAL = ["protocol", "service", "flag", "logged_in"]
SEED = 42


def _conn(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "connections", *cols)


def _arr_sql(cols: list[str]) -> str:
    return "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cols) + "]"


# ---------------------------------------------------------------- entropy and gain

LABEL_ENTROPY_SQL = """WITH c AS (SELECT protocol, label, count(*) AS w FROM connections GROUP BY 1, 2),
a AS (SELECT NULL::VARCHAR AS protocol, label, sum(w) AS w FROM c GROUP BY label),
u AS (SELECT * FROM c UNION ALL SELECT * FROM a),
n AS (SELECT protocol, sum(w) AS n, count(*) AS labels FROM u GROUP BY 1)
SELECT u.protocol, min(n.n) AS n, min(n.labels) AS labels, -sum((w / n.n) * log2(w / n.n)) AS entropy
FROM u JOIN n ON n.protocol IS NOT DISTINCT FROM u.protocol GROUP BY u.protocol"""


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-2 entropy of the label per protocol and overall (protocol NULL)."""
    counts = (_conn(spark, data_dir, "protocol", "label")
              .cube("protocol", "label").agg(F.count(F.lit(1)).alias("w"),
                                             F.grouping("protocol").alias("_gp"),
                                             F.grouping("label").alias("_gl"))
              .where(F.col("_gl") == 0))
    h = C.entropy_from_counts(counts, ["protocol", "_gp"])
    return h.select("protocol", "n", "labels", "entropy")


def _gain_sql(features: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {i} AS pos, CAST({f} AS VARCHAR) AS value, label FROM connections"
        for i, f in enumerate(features))
    return f"""WITH n AS (SELECT count(*) AS n FROM connections),
h AS (SELECT -sum((c / n) * log2(c / n)) AS h FROM (SELECT count(*) AS c FROM connections GROUP BY label), n),
l AS ({parts}),
vl AS (SELECT feature, pos, value, label, count(*) AS c FROM l GROUP BY 1, 2, 3, 4),
tv AS (SELECT feature, value, sum(c) AS nv FROM vl GROUP BY 1, 2),
v AS (SELECT vl.feature, vl.pos, vl.value, min(tv.nv) AS nv, -sum((c / tv.nv) * log2(c / tv.nv)) AS hv
      FROM vl JOIN tv USING (feature, value) GROUP BY 1, 2, 3),
g AS (SELECT feature, pos, min(h.h) - sum(nv / n.n * hv) AS gain FROM v, h, n GROUP BY 1, 2)
SELECT feature, gain, CAST(row_number() OVER (ORDER BY round(gain, 9) DESC, pos DESC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY round(gain, 9) DESC, pos DESC) = 1 AS best FROM g"""


INFORMATION_GAIN_SQL = _gain_sql(CATEGORICAL)


def information_gain(spark: SparkSession, data_dir: str, features: list[str] = CATEGORICAL) -> DataFrame:
    """Information gain of each categorical feature for the label, ranked.

    On equal gain (rounded to 9 places) the feature later in ``features``
    ranks first.
    """
    rows = C.combos(_conn(spark, data_dir, *features, "label"), features, "label")
    ranked = C.rank_gains(C.information_gain(rows, features))
    return ranked.select("feature", "gain", F.col("rank").cast("int"), (F.col("rank") == 1).alias("best"))


# ---------------------------------------------------------------- ID3

def id3_nodes(spark: SparkSession, data_dir: str, features: list[str] = CATEGORICAL) -> DataFrame:
    return C.fit_id3(_conn(spark, data_dir, *features, "label"), features, "label")


def id3_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A multiway ID3 tree on the categorical fields, one readable rule per leaf."""
    return C.tree_leaves(id3_nodes(spark, data_dir)).select(
        "path", F.col("depth").cast("int"), "label", F.col("n").cast("long"), "pure")


def predict_id3(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID3 prediction for every combination of observed values (UNKNOWN off-tree)."""
    nodes = id3_nodes(spark, data_dir)
    probes = C.value_probes(_conn(spark, data_dir, *CATEGORICAL), CATEGORICAL)
    return C.predict_id3(probes, nodes, CATEGORICAL).select(*CATEGORICAL, "prediction")


# ---------------------------------------------------------------- categorical Bayes

FIT_CATEGORICAL_BAYES_SQL = """WITH r AS (SELECT protocol, service, flag, CAST(logged_in AS VARCHAR) AS logged_in, label
    FROM connections),
nc AS (SELECT label, count(*) AS n_c FROM r GROUP BY 1),
l AS (SELECT label, 'protocol' AS feature, protocol AS value FROM r UNION ALL
      SELECT label, 'service', service FROM r UNION ALL
      SELECT label, 'flag', flag FROM r UNION ALL
      SELECT label, 'logged_in', logged_in FROM r),
ncfv AS (SELECT label, feature, value, count(*) AS n FROM l GROUP BY 1, 2, 3),
m AS (SELECT label, feature, count(*) AS m FROM ncfv GROUP BY 1, 2)
SELECT 'prior' AS kind, label, NULL::VARCHAR AS feature, NULL::VARCHAR AS value,
       n_c / (SELECT count(*) FROM r) AS prob FROM nc
UNION ALL
SELECT 'likelihood', ncfv.label, ncfv.feature, ncfv.value, (ncfv.n + 1) / (nc.n_c + m.m)
FROM ncfv JOIN m USING (label, feature) JOIN nc USING (label)"""


_BAYES_FEATURES = ["protocol", "service", "flag", "logged_in"]
_SIG12_SQL = ("CASE WHEN {x} = 0 THEN 0.0 ELSE round({x} / pow(10.0, floor(log10(abs({x}))) - 11)) "
              "* pow(10.0, floor(log10(abs({x}))) - 11) END")


def _bayes_scores_sql(probes: str) -> str:
    joins = "\n".join(
        f"LEFT JOIN (SELECT label, value, prob FROM fm WHERE kind = 'likelihood' AND feature = '{f}') l{i} "
        f"ON l{i}.label = pr.label AND l{i}.value = p.{f}" for i, f in enumerate(_BAYES_FEATURES))
    product = " * ".join(f"coalesce(l{i}.prob, 0.0)" for i in range(len(_BAYES_FEATURES)))
    return f"""fm AS ({FIT_CATEGORICAL_BAYES_SQL}),
p AS ({probes}),
pr AS (SELECT label, prob FROM fm WHERE kind = 'prior'),
s AS (SELECT p.protocol, p.service, p.flag, p.logged_in, pr.label, pr.prob * {product} AS score
      FROM p CROSS JOIN pr {joins}),
w AS (SELECT *, row_number() OVER (PARTITION BY protocol, service, flag, logged_in
                                   ORDER BY {_SIG12_SQL.format(x="score")} DESC, label) AS k FROM s)"""


PREDICT_CATEGORICAL_BAYES_SQL = "WITH " + _bayes_scores_sql(
    "SELECT * FROM (SELECT DISTINCT protocol FROM connections), (SELECT DISTINCT service FROM connections), "
    "(SELECT DISTINCT flag FROM connections), (SELECT DISTINCT CAST(logged_in AS VARCHAR) AS logged_in FROM connections)"
) + "\nSELECT protocol, service, flag, logged_in, label AS prediction, score FROM w WHERE k = 1"

BAYES_CONFUSION_MATRIX_SQL = "WITH " + _bayes_scores_sql(
    "SELECT DISTINCT protocol, service, flag, CAST(logged_in AS VARCHAR) AS logged_in FROM connections"
) + """,
c AS (SELECT x.label AS actual, w.label AS predicted, count(*) AS count FROM connections x
      JOIN w ON w.k = 1 AND w.protocol = x.protocol AND w.service = x.service AND w.flag = x.flag
       AND w.logged_in = CAST(x.logged_in AS VARCHAR) GROUP BY 1, 2)
SELECT actual, predicted, count,
       sum(CASE WHEN actual <> predicted THEN count ELSE 0 END) OVER () / sum(count) OVER () AS error FROM c"""


def bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fit_categorical_bayes(_conn(spark, data_dir, *CATEGORICAL, "label"), CATEGORICAL, "label")


def fit_categorical_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and smoothed per-class value likelihoods of the label."""
    return bayes_model(spark, data_dir)


def predict_categorical_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical Bayes winner and score for every combination of observed values."""
    probes = C.value_probes(_conn(spark, data_dir, *CATEGORICAL), CATEGORICAL)
    return C.predict_categorical_bayes(probes, bayes_model(spark, data_dir), CATEGORICAL)


def bayes_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and error of categorical Bayes on the rows it was fitted on.

    Rows are reduced to distinct (values, label) with counts; only the
    distinct value tuples are scored, and the counts carry the rest.
    """
    rows = C.combos(_conn(spark, data_dir, *CATEGORICAL, "label"), CATEGORICAL, "label")
    probes = rows.select(*CATEGORICAL).distinct()
    pred = C.predict_categorical_bayes(probes, bayes_model(spark, data_dir), CATEGORICAL)
    cm = (rows.join(pred, CATEGORICAL)
          .groupBy(F.col("label").alias("actual"), "prediction")
          .agg(F.sum("w").alias("count"))
          .withColumnRenamed("prediction", "predicted"))
    whole = Window.partitionBy()
    wrong = F.sum(F.when(F.col("actual") != F.col("predicted"), F.col("count")).otherwise(0)).over(whole)
    return cm.select("actual", "predicted", F.col("count").cast("long"),
                     (wrong / F.sum("count").over(whole)).alias("error"))


# ---------------------------------------------------------------- multinomial Bayes

def _multinomial_sql() -> str:
    feats = NUMERIC
    sums = ", ".join(f"sum(CAST({c} AS DOUBLE)) AS s{i}" for i, c in enumerate(feats))
    total = " + ".join(f"s{i}" for i in range(len(feats)))
    score = " + ".join(f"CAST(x.{c} AS DOUBLE) * ln((m.s{i} + 1) / (m.st + {len(feats)}))"
                       for i, c in enumerate(feats))
    return f"""WITH x AS (SELECT row_number() OVER () AS rid, * FROM connections),
k AS (SELECT label, count(*) AS n_c, {sums} FROM connections GROUP BY label),
m AS (SELECT *, {total} AS st, (SELECT count(*) FROM connections) AS n_all,
             (SELECT count(DISTINCT label) FROM connections) AS kk FROM k),
s AS (SELECT x.rid, x.label AS actual, m.label AS cls,
             ln((m.n_c + 1) / (m.n_all + m.kk)) + {score} AS sc FROM x, m),
b AS (SELECT rid, actual, cls, row_number() OVER (PARTITION BY rid ORDER BY sc DESC, cls) AS r FROM s)
SELECT actual AS label, cls AS prediction FROM b WHERE r = 1"""


MULTINOMIAL_BAYES_SQL = _multinomial_sql()


def multinomial_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (add-one smoothing) over the counts; label per row.

    The model is K per-class sums (a small summary); each row is scored
    against every class in one expression and the best class (ties to the
    smallest label) wins.
    """
    df = _conn(spark, data_dir, *NUMERIC, "label")
    per_class = df.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"),
                                        *[F.sum(F.col(c).cast("double")).alias(c) for c in NUMERIC])
    stats = sorted(per_class.collect(), key=lambda r: r["label"])
    n_all = sum(r["n_c"] for r in stats)
    import math
    d, k = len(NUMERIC), len(stats)
    candidates = []
    for r in stats:
        s_c = sum(r[c] for c in NUMERIC)
        score = F.lit(math.log((r["n_c"] + 1) / (n_all + k)))
        for c in NUMERIC:
            score = score + F.col(c).cast("double") * F.lit(math.log((r[c] + 1) / (s_c + d)))
        candidates.append(F.struct(score.alias("s"), F.lit(r["label"]).alias("l")))
    best = F.reduce(F.array(*candidates[1:]), candidates[0],
                    lambda acc, x: F.when(x["s"] > acc["s"], x).otherwise(acc)) if k > 1 else candidates[0]
    return df.select("label", best["l"].alias("prediction"))


# ---------------------------------------------------------------- encodings

ORDINAL_ENCODE_SQL = """SELECT
  CAST((SELECT count(DISTINCT protocol) FROM connections c2 WHERE c2.protocol < c.protocol) AS INTEGER) AS protocol_code,
  CAST((SELECT count(DISTINCT service) FROM connections c2 WHERE c2.service < c.service) AS INTEGER) AS service_code,
  CAST((SELECT count(DISTINCT flag) FROM connections c2 WHERE c2.flag < c.flag) AS INTEGER) AS flag_code,
  CAST((SELECT count(DISTINCT label) FROM connections c2 WHERE c2.label < c.label) AS INTEGER) AS label_code,
  CAST(duration AS DOUBLE) AS duration
FROM connections c"""


def ordinal_encode(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Alphabetical rank codes of protocol, service, flag and label.

    The fitted dictionaries are saved (``model_path`` or a fresh folder) so
    later data is encoded with the same codes.
    """
    from pyspark.ml import Pipeline

    cols = ["protocol", "service", "flag", "label"]
    df = _conn(spark, data_dir, *cols, "duration")
    pipe = Pipeline(stages=[FE.frequency_indexer(c, f"{c}_code", order="alphabetAsc") for c in cols])
    model = pipe.fit(df)
    model.write().save(model_path or fresh_path(spark, "ordinal_dictionary"))
    out = model.transform(df)
    return out.select(*[F.col(f"{c}_code").cast("int") for c in cols],
                      F.col("duration").cast("double"))


INDEX_STRINGS_SQL = """SELECT service, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, service) - 1 AS DOUBLE) AS idx
FROM connections GROUP BY service"""


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service dictionary indexed by descending frequency, ties by name."""
    df = _conn(spark, data_dir, "service")
    model = FE.frequency_indexer("service", "idx").fit(df)
    counts = df.groupBy("service").agg(F.count(F.lit(1)).alias("count"))
    return model.transform(counts).select("service", "count", "idx")


ONE_HOT_SQL = """WITH i AS (SELECT service, row_number() OVER (ORDER BY count(*) DESC, service) - 1 AS idx
                  FROM connections GROUP BY service),
k AS (SELECT count(*) AS k FROM i)
SELECT service, list_transform(range(k - 1), lambda j: CASE WHEN j = idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS vector
FROM i, k"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vector per service over the frequency index, last category dropped."""
    df = _conn(spark, data_dir, "service")
    model = FE.frequency_indexer("service", "idx", handle_invalid="error").fit(df)
    services = model.transform(df.distinct())
    encoded = FE.one_hot(services, "idx", "vector")
    return FE.to_array(encoded, "vector").select("service", "vector")


ASSEMBLE_FEATURES_SQL = f"SELECT {_arr_sql(NUMERIC)} AS features, label FROM connections"


def assemble_features(spark: SparkSession, data_dir: str, cols: list[str] = NUMERIC) -> DataFrame:
    """The numeric columns as one feature vector per row, in ``cols`` order."""
    df = FE.assemble(_conn(spark, data_dir, *cols, "label"), cols)
    return FE.to_array(df).select("features", "label")


def _vectors(spark: SparkSession, data_dir: str, cols: list[str] = NUMERIC) -> DataFrame:
    return FE.assemble(_conn(spark, data_dir, *cols, "label"), cols).select("features", "label")


def _slots_sql(max_categories: int = 4) -> str:
    counts = ", ".join(f"(SELECT count(DISTINCT {c}) FROM connections) AS k{i}" for i, c in enumerate(NUMERIC))
    items = ", ".join(
        f"CASE WHEN k{i} <= {max_categories} THEN CAST((SELECT count(DISTINCT x.{c}) FROM connections x "
        f"WHERE x.{c} < t.{c}) AS DOUBLE) ELSE CAST(t.{c} AS DOUBLE) END" for i, c in enumerate(NUMERIC))
    slots = ", ".join(f"CASE WHEN k{i} <= {max_categories} THEN {i} END" for i in range(len(NUMERIC)))
    return (f"SELECT [{items}] AS features, list_filter([{slots}], lambda s: s IS NOT NULL)::INTEGER[] AS categorical, "
            f"t.label FROM connections t, (SELECT {counts})")


INDEX_CATEGORICAL_SLOTS_SQL = _slots_sql()


def index_categorical_slots(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Slots with at most ``max_categories`` values become category indexes."""
    df, slots = FE.index_categorical_slots(_vectors(spark, data_dir), max_categories)
    return FE.to_array(df).select("features", F.array(*[F.lit(s) for s in slots]).cast("array<int>")
                                  .alias("categorical"), "label")


def _norm2_sql() -> str:
    sq = " + ".join(f"CAST({c} AS DOUBLE) * CAST({c} AS DOUBLE)" for c in NUMERIC)
    items = ", ".join(f"CASE WHEN nn > 0 THEN CAST({c} AS DOUBLE) / sqrt(nn) ELSE CAST({c} AS DOUBLE) END"
                      for c in NUMERIC)
    return f"SELECT [{items}] AS features, label FROM (SELECT *, {sq} AS nn FROM connections)"


NORMALIZE_ROWS_SQL = _norm2_sql()


def normalize_rows(spark: SparkSession, data_dir: str, p: float = 2.0) -> DataFrame:
    """Each feature vector divided by its p-norm (zero vectors unchanged)."""
    return FE.to_array(FE.normalize_rows(_vectors(spark, data_dir), p)).select("features", "label")


def _standardize_sql() -> str:
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m{i}, stddev_samp(CAST({c} AS DOUBLE)) AS s{i}"
                      for i, c in enumerate(NUMERIC))
    items = ", ".join(f"CASE WHEN s{i} > 0 THEN (CAST({c} AS DOUBLE) - m{i}) / s{i} ELSE 0.0 END"
                      for i, c in enumerate(NUMERIC))
    return f"SELECT [{items}] AS features, label FROM connections, (SELECT {stats} FROM connections)"


STANDARDIZE_SQL = _standardize_sql()


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot centred and divided by its sample standard deviation."""
    return FE.to_array(FE.standardize(_vectors(spark, data_dir))).select("features", "label")


def _min_max_sql() -> str:
    stats = ", ".join(f"min(CAST({c} AS DOUBLE)) AS a{i}, max(CAST({c} AS DOUBLE)) AS b{i}"
                      for i, c in enumerate(NUMERIC))
    items = ", ".join(f"CASE WHEN b{i} > a{i} THEN (CAST({c} AS DOUBLE) - a{i}) / (b{i} - a{i}) ELSE 0.5 END"
                      for i, c in enumerate(NUMERIC))
    return f"SELECT [{items}] AS features, label FROM connections, (SELECT {stats} FROM connections)"


MIN_MAX_SCALE_SQL = _min_max_sql()


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot rescaled to [0, 1] by its minimum and maximum."""
    return FE.to_array(FE.min_max_scale(_vectors(spark, data_dir))).select("features", "label")


def _feature_model_sql() -> str:
    def idx(c):
        return (f"(SELECT i FROM (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS i "
                f"FROM connections GROUP BY {c}) WHERE v = x.{c})")
    items = ", ".join([f"CAST({idx(c)} AS DOUBLE)" for c in ["protocol", "service", "flag"]]
                      + [f"CAST(x.{c} AS DOUBLE)" for c in NUMERIC])
    return f"SELECT CAST({idx('label')} AS DOUBLE) AS label, [{items}] AS features FROM connections x"


FIT_FEATURE_MODEL_SQL = _feature_model_sql()


def fit_feature_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit indexers and an assembler as one saved model yielding (label, features)."""
    df = _conn(spark, data_dir, "protocol", "service", "flag", *NUMERIC, "label")
    model = FE.feature_pipeline(["protocol", "service", "flag"], NUMERIC, "label").fit(df)
    model.write().save(model_path or fresh_path(spark, "connection_feature_model"))
    out = FE.to_array(model.transform(df))
    return out.select(F.col("label_idx").alias("label"), "features")


# ---------------------------------------------------------------- counts

COLUMN_FREQUENCIES_SQL = """SELECT 'protocol' AS "column", protocol AS value, count(*) AS count FROM connections GROUP BY 2
UNION ALL SELECT 'service', service, count(*) FROM connections GROUP BY 2
UNION ALL SELECT 'flag', flag, count(*) FROM connections GROUP BY 2
UNION ALL SELECT 'label', label, count(*) FROM connections GROUP BY 2"""


def column_frequencies(spark: SparkSession, data_dir: str,
                       cols: tuple[str, ...] = ("protocol", "service", "flag", "label")) -> DataFrame:
    """Value counts of several columns in one scan and one aggregation."""
    df = _conn(spark, data_dir, *cols)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                          for c in cols])).alias("_c")).select("_c.*")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


MAJORITY_LABEL_SQL = """WITH c AS (SELECT service, label, count(*) AS count FROM connections GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY count DESC, label) AS r,
             sum(count) OVER (PARTITION BY service) AS total FROM c)
SELECT service, label, count, CAST(total AS BIGINT) AS total FROM r WHERE r = 1"""


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent label per service (ties to the smallest label) and its share."""
    counts = (_conn(spark, data_dir, "service", "label")
              .groupBy("service", "label").agg(F.count(F.lit(1)).alias("count")))
    return counts.groupBy("service").agg(
        F.min_by(F.struct("label", "count"), F.struct((-F.col("count")).alias("n"), F.col("label"))).alias("_m"),
        F.sum("count").alias("total")).select("service", "_m.label", "_m.count", "total")


def train_test_split(spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = SEED) -> DataFrame:
    """Every row once, marked train or test by a seeded random split."""
    return random_split(_conn(spark, data_dir, "duration", "protocol", "service", "label"), share, seed)


# ---------------------------------------------------------------- trees and ensembles

def _labelled(spark: SparkSession, data_dir: str, cols: list[str] = NUMERIC) -> DataFrame:
    return FE.assemble(_conn(spark, data_dir, *cols, "label"), cols).select("features", "label")


def decision_tree_classifier(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Gini tree (depth 5, 32 bins) on all rows; training accuracy and rules reported."""
    df = _labelled(spark, data_dir).cache()
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(df)
    data = indexer.transform(df)
    model = DecisionTreeClassifier(labelCol="y", featuresCol="features", impurity="gini",
                                   maxDepth=5, maxBins=32, seed=SEED).fit(data)
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    out = decode.transform(model.transform(data)).select("label", F.col("predicted").alias("prediction"))
    acc = out.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    write_report(spark, report or fresh_path(spark, "decision_tree_report"),
                 {"training_accuracy": acc, "rules": model.toDebugString})
    return out


def decision_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance tree (depth 5, 32 bins) predicting received bytes from the other fields."""
    others = [c for c in NUMERIC if c != "dst_bytes"]
    df = FE.assemble(_conn(spark, data_dir, *NUMERIC), others).withColumn(
        "actual", F.col("dst_bytes").cast("double"))
    model = DecisionTreeRegressor(labelCol="actual", featuresCol="features", impurity="variance",
                                  maxDepth=5, maxBins=32, seed=SEED).fit(df)
    return model.transform(df).select("actual", "prediction")


def _split(df: DataFrame, weights=(0.7, 0.3)):
    return df.randomSplit(list(weights), seed=SEED)


def random_forest(spark: SparkSession, data_dir: str, num_trees: int = 3,
                  report: str | None = None) -> DataFrame:
    """Three-tree forest on a 70/30 split; predictions decoded to label text.

    Labels are indexed on the training rows only, and scoring uses features
    alone, so unlabelled rows can be scored with the same model.
    """
    train, test = _split(_labelled(spark, data_dir))
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(train)
    model = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=num_trees,
                                   seed=SEED).fit(indexer.transform(train))
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = decode.transform(model.transform(test.select("features", "label")))
    out = scored.select("label", F.col("predicted").alias("prediction"))
    err = out.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    write_report(spark, report or fresh_path(spark, "random_forest_report"), {"test_error": err})
    return out


def gradient_boosted_trees(spark: SparkSession, data_dir: str, max_iter: int = 10,
                           report: str | None = None) -> DataFrame:
    """Boosted trees for attack versus normal on a 70/30 split; test error reported."""
    df = _labelled(spark, data_dir).withColumn(
        "attack", (F.col("label") != "normal").cast("int"))
    train, test = _split(df)
    model = GBTClassifier(labelCol="attack", featuresCol="features", maxIter=max_iter,
                          seed=SEED).fit(train.withColumn("attack", F.col("attack").cast("double")))
    out = model.transform(test).select("attack", F.col("prediction").cast("int").alias("prediction"))
    err = out.agg(F.avg((F.col("attack") != F.col("prediction")).cast("double"))).first()[0]
    write_report(spark, report or fresh_path(spark, "boosted_trees_report"), {"test_error": err})
    return out


def _compare(spark: SparkSession, data_dir: str, attack_only: bool) -> DataFrame:
    """Wrong test rows of seven set-ups on one shared 70/30 split.

    tree, forest (3 trees), tree_indexed (slots with at most 10 values as
    categories), tree_unit_norm, tree_standardized, tree_min_max and
    naive_bayes (multinomial, on the raw, non-negative columns). Preprocessing stages are fitted on the training part.
    With ``attack_only`` the label is attack versus normal and boosted trees
    (10 iterations) join as an eighth set-up.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import MinMaxScaler, Normalizer, StandardScaler, VectorIndexer

    df = _labelled(spark, data_dir)
    if attack_only:
        df = df.withColumn("label", F.when(F.col("label") == "normal", "normal").otherwise("attack"))
    train, test = _split(df)
    train, test = train.cache(), test.cache()
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")

    def tree(col):
        return DecisionTreeClassifier(labelCol="y", featuresCol=col, maxDepth=5, maxBins=32, seed=SEED)

    setups = {
        "tree": [tree("features")],
        "forest": [RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=3, seed=SEED)],
        "tree_indexed": [VectorIndexer(inputCol="features", outputCol="f2", maxCategories=10,
                                       handleInvalid="keep"), tree("f2")],
        "tree_unit_norm": [Normalizer(inputCol="features", outputCol="f2", p=2.0), tree("f2")],
        "tree_standardized": [StandardScaler(inputCol="features", outputCol="f2", withMean=True,
                                             withStd=True), tree("f2")],
        "tree_min_max": [MinMaxScaler(inputCol="features", outputCol="f2"), tree("f2")],
        "naive_bayes": [NaiveBayes(labelCol="y", featuresCol="features", smoothing=1.0, modelType="multinomial")],
    }
    if attack_only:
        setups["boosted_trees"] = [setups["tree_indexed"][0],
                                   GBTClassifier(labelCol="y", featuresCol="f2", maxIter=10, seed=SEED)]
    n_test = test.count()
    rows = []
    for name, stages in setups.items():
        model = Pipeline(stages=[indexer] + stages).fit(train)
        wrong = model.transform(test).where(F.col("prediction") != F.col("y")).count()
        rows.append((name, wrong / max(n_test, 1), wrong, n_test))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "model string, error double, n_wrong bigint, n_test bigint")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of seven set-ups that tell the connection labels apart."""
    return _compare(spark, data_dir, attack_only=False).select("model", "error", "n_test")


def compare_classifiers_with_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of eight set-ups, boosted trees among them, that tell attacks from normal connections."""
    return _compare(spark, data_dir, attack_only=True)


# ---------------------------------------------------------------- clustering

def cluster_connections(spark: SparkSession, data_dir: str, k: int = 2,
                        report: str | None = None) -> DataFrame:
    """k-means on the raw numeric fields; connections per (cluster, label).

    The k centres are reported beside the result.
    """
    df = _labelled(spark, data_dir)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(df)
    write_report(spark, report or fresh_path(spark, "kmeans_centres"),
                 {"centres": [list(map(float, c)) for c in model.clusterCenters()]})
    return (model.transform(df).groupBy(F.col("cluster").cast("int").alias("cluster"), "label")
            .agg(F.count(F.lit(1)).alias("count")))


def choose_cluster_count(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (2, 3, 4, 8)) -> DataFrame:
    """Mean distance of connections to their nearest centre for several cluster counts, with the centres.

    The fits share one stored copy of the features; all distances are averaged in one pass.
    """
    work_dir(spark)
    rows = _conn(spark, data_dir, *NUMERIC).select(FE.as_array(NUMERIC).alias("f")).checkpoint()
    vectors = rows.select(array_to_vector("f").alias("features"))
    centres = {k: [[float(x) for x in c] for c in KMeans(k=k, seed=SEED).fit(vectors).clusterCenters()] for k in counts}
    means = rows.agg(*[F.avg(nearest_centre("f", c)["d"]).alias(f"k{k}") for k, c in centres.items()]).first()
    return spark.createDataFrame([(k, means[f"k{k}"], c) for k, c in centres.items()],
                                 "k int, mean_distance double, centres array<array<double>>")


def kmeans_normalized(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means (k = 8) on unit-normalised vectors; size and centre per cluster."""
    df = FE.normalize_rows(_labelled(spark, data_dir))
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(df)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    sizes = (model.transform(df).groupBy(F.col("cluster").cast("int").alias("cluster"))
             .agg(F.count(F.lit(1)).alias("size")))
    return sizes.join(centres, "cluster").select("cluster", "size", "centre")


def _assign_sql() -> str:
    arr = _arr_sql(NUMERIC)
    return f"""WITH x AS (SELECT {arr} AS f, label FROM connections),
c AS (SELECT min(f) AS c0, max(f) AS c1 FROM x),
d AS (SELECT label,
        sqrt(list_sum(list_transform(range(1, 16), lambda i: (f[i] - c0[i]) * (f[i] - c0[i])))) AS d0,
        sqrt(list_sum(list_transform(range(1, 16), lambda i: (f[i] - c1[i]) * (f[i] - c1[i])))) AS d1
      FROM x, c)
SELECT CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, least(d0, d1) AS distance, label FROM d"""


ASSIGN_FIXED_CENTRES_SQL = _assign_sql()


def nearest_centre(vector: str, centres: list[list[float]]) -> Column:
    """Struct (d, i): Euclidean distance and index of the nearest centre, ties to the lower index."""
    dists = []
    for i, centre in enumerate(centres):
        lit = F.array(*[F.lit(float(v)) for v in centre])
        sq = F.aggregate(F.zip_with(vector, lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
        dists.append(F.struct(F.sqrt(sq).alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*dists))


def assign_fixed_centres(spark: SparkSession, data_dir: str,
                         centres: list[list[float]] | None = None) -> DataFrame:
    """Nearest of the given centres (ties to the lower index) and its distance per row.

    By default the centres are the lexicographically smallest and largest
    feature vectors; they are a k x 15 summary and enter the plan as literals.
    """
    df = _conn(spark, data_dir, *NUMERIC, "label").select(FE.as_array(NUMERIC).alias("f"), "label")
    if centres is None:
        lo_hi = df.agg(F.min("f"), F.max("f")).first()
        centres = [list(lo_hi[0]), list(lo_hi[1])]
    best = nearest_centre("f", centres)
    return df.select(best["i"].cast("int").alias("cluster"), best["d"].alias("distance"), "label")


def find_anomalous_connections(spark: SparkSession, data_dir: str, n: int = 100, k: int = 2,
                               report: str | None = None) -> DataFrame:
    """The ``n`` connections farthest from the usual traffic, for an analyst to look at.

    Usual traffic is what k-means finds on standardised numbers; the distance is
    that to the nearest centre. The centres are reported beside the result.
    """
    raw = _conn(spark, data_dir, *NUMERIC, "label")
    scaled = FE.standardize(FE.assemble(raw, NUMERIC).withColumn("raw", FE.as_array(NUMERIC)))
    model = KMeans(k=k, seed=SEED, featuresCol="features").fit(scaled)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    write_report(spark, report or fresh_path(spark, "traffic_centres"), {"centres": centres})
    near = FE.to_array(scaled).withColumn("near", nearest_centre("features", centres))
    top = near.orderBy(F.col("near.d").desc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("near.d").desc())).alias("rank"),  # over these n rows only
        F.col("near.d").alias("distance"), "label", F.col("raw").alias("features"),
        F.get(F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres]), F.col("near.i")).alias("centre"))


def cluster_centers(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Centres of raw-feature k-means as (cluster, dim, value) rows."""
    df = _labelled(spark, data_dir)
    model = KMeans(k=k, seed=SEED, featuresCol="features").fit(df)
    rows = [(i, d, float(v)) for i, c in enumerate(model.clusterCenters()) for d, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")


def logistic_regression(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Binary logistic regression (L-BFGS, no intercept) for attack versus normal.

    Features are min-max scaled on the training part of a 70/30 split; one
    output row per test row with the prediction; test error is reported.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import MinMaxScaler

    df = _labelled(spark, data_dir).withColumn("attack", (F.col("label") != "normal").cast("double"))
    train, test = _split(df)
    model = Pipeline(stages=[
        MinMaxScaler(inputCol="features", outputCol="scaled"),
        LogisticRegression(featuresCol="scaled", labelCol="attack", fitIntercept=False, maxIter=100),
    ]).fit(train)
    out = model.transform(test).select(F.col("attack").cast("int").alias("attack"),
                                       F.col("prediction").cast("int").alias("prediction"))
    err = out.agg(F.avg((F.col("attack") != F.col("prediction")).cast("double"))).first()[0]
    write_report(spark, report or fresh_path(spark, "logistic_regression_report"), {"test_error": err})
    return out


def cluster_members(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Size and sorted member labels of each cluster of unit-normalised k-means."""
    df = FE.normalize_rows(_labelled(spark, data_dir))
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(df)
    return (model.transform(df).groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("size"),
                 F.sort_array(F.collect_set("label")).alias("labels")))
