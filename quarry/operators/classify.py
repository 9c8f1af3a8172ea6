"""Categorical learners as table operators: entropy, information gain, ID3, Bayes.

Training rows are first reduced to *weighted combinations*: one row per
distinct (feature values..., label) with its row count ``w``. Every statistic
these learners need is a sum of counts, so working on the combinations is
exact and the data-sized work is a single partial aggregation. Features are
passed as an ordered list of column names; values are compared as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

LOG2 = 2.0


def combos(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(features..., label, w): distinct value combinations and their row counts."""
    cols = [F.col(f).cast("string").alias(f) for f in features] + [F.col(label).cast("string").alias("label")]
    return df.select(*cols).groupBy(*features, "label").agg(F.count(F.lit(1)).alias("w"))


def _xlogx(c: Column) -> Column:
    return F.when(c > 0, c * F.log(LOG2, c)).otherwise(F.lit(0.0))


def entropy_from_counts(counts: DataFrame, by: list[str], count: str = "w") -> DataFrame:
    """Per group of ``by``: n, number of labels and -sum p log2 p of the label counts."""
    agg = counts.groupBy(*by).agg(F.sum(count).alias("n"), F.count(F.lit(1)).alias("labels"),
                                  F.sum(_xlogx(F.col(count))).alias("_s"))
    h = F.log(LOG2, F.col("n")) - F.col("_s") / F.col("n")
    return agg.withColumn("entropy", F.greatest(F.lit(0.0), h)).drop("_s")


def unpivot_features(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """(keep..., feature, feature_pos, value) with one row per input row and feature."""
    items = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_pos"),
                      F.col(f).alias("value")) for i, f in enumerate(features)]
    return rows.select(*keep, F.explode(F.array(*items)).alias("_f")).select(*keep, "_f.*")


def information_gain(rows: DataFrame, features: list[str]) -> DataFrame:
    """Gain of splitting weighted combinations on each feature.

    gain = H - (sum_v n_v log2 n_v - sum_{v,l} c_vl log2 c_vl) / n, base-2.
    ``rows`` has the features, ``label`` and ``w``. Returns feature,
    feature_pos (position in ``features``) and gain. The label entropy is a
    single number, computed first and used as a literal.
    """
    base = entropy_from_counts(rows.groupBy("label").agg(F.sum("w").alias("w")), []).first()
    long = unpivot_features(rows, features, ["label", "w"])
    per_feature = _split_terms(long, [])
    gain = F.lit(base["entropy"]) - (F.col("_nv") - F.col("_cl")) / F.lit(float(base["n"]))
    return per_feature.select("feature", "feature_pos", gain.alias("gain"))


def _split_terms(long: DataFrame, node: list[str]) -> DataFrame:
    """Per (node, feature): sum_v n_v log2 n_v and sum_{v,l} c log2 c."""
    by_value_label = long.groupBy(*node, "feature", "feature_pos", "value", "label").agg(F.sum("w").alias("c"))
    by_value = by_value_label.groupBy(*node, "feature", "feature_pos", "value").agg(
        F.sum("c").alias("nv"), F.sum(_xlogx(F.col("c"))).alias("_cl"))
    return by_value.groupBy(*node, "feature", "feature_pos").agg(
        F.sum(_xlogx(F.col("nv"))).alias("_nv"), F.sum("_cl").alias("_cl"))


def rank_gains(gains: DataFrame, node: list[str] | None = None) -> DataFrame:
    """Rank features by gain rounded to 9 places; on a tie the later feature wins."""
    w = Window.partitionBy(*(node or [])).orderBy(F.round("gain", 9).desc(), F.col("feature_pos").desc())
    return gains.withColumn("rank", F.row_number().over(w))


def _majority(counts: DataFrame, by: list[str]) -> DataFrame:
    """Most frequent label per group, ties to the smallest label."""
    return counts.groupBy(*by).agg(
        F.min_by("label", F.struct((-F.col("w")).alias("nw"), F.col("label"))).alias("majority"))


def fit_id3(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Grow a multiway ID3 tree; returns its node table.

    Node table: path ('feature=value' steps joined by ' / ', '' for the root),
    depth, kind ('leaf' or 'split'), feature (the split feature), label (leaf
    label, or majority for a split), n, pure. One branch per value present at
    a node; a feature is used once per path; a node is a leaf when its labels
    agree or no feature is left. The tree is grown one level per iteration
    with one aggregation over all open nodes, and each level is checkpointed.
    """
    work_dir(df.sparkSession)
    rows = (combos(df, features, label)
            .withColumn("path", F.lit(""))
            .withColumn("used", F.array().cast("array<string>")))
    nodes_out: list[DataFrame] = []
    for depth in range(len(features) + 1):
        per_label = rows.groupBy("path", "label").agg(F.sum("w").alias("w"))
        stats = (per_label.groupBy("path").agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("labels"))
                 .join(_majority(per_label, ["path"]), "path"))
        stats = stats.withColumn("pure", F.col("labels") == 1)
        if depth == len(features):
            leaves = stats.withColumn("is_leaf", F.lit(True))
        else:
            leaves = stats.withColumn("is_leaf", F.col("pure"))
        open_rows = rows.join(leaves.where(~F.col("is_leaf")).select("path"), "path", "left_semi")
        if depth < len(features):
            long = unpivot_features(open_rows, features, ["path", "used", "label", "w"])
            long = long.where(~F.array_contains("used", F.col("feature")))
            gains = _gains_long(long)
            best = (rank_gains(gains, ["path"]).where(F.col("rank") == 1)
                    .select("path", F.col("feature").alias("split")))
        else:
            best = leaves.limit(0).select("path", F.lit(None).cast("string").alias("split"))
        level = (leaves.join(best, "path", "left")
                 .select("path", F.lit(depth).alias("depth"),
                         F.when(F.col("is_leaf"), F.lit("leaf")).otherwise(F.lit("split")).alias("kind"),
                         F.col("split").alias("feature"), F.col("majority").alias("label"),
                         "n", "pure")).checkpoint()
        nodes_out.append(level)
        splits = level.where(F.col("kind") == "split").select("path", F.col("feature").alias("split"))
        if splits.isEmpty():
            break
        value_of = F.coalesce(*[F.when(F.col("split") == f, F.col(f)) for f in features])
        step = F.concat(F.col("split"), F.lit("="), value_of)
        rows = (open_rows.join(splits, "path")
                .withColumn("path", F.when(F.col("path") == "", step)
                            .otherwise(F.concat(F.col("path"), F.lit(" / "), step)))
                .withColumn("used", F.array_union("used", F.array(F.col("split"))))
                .drop("split").checkpoint())
    return reduce(DataFrame.unionByName, nodes_out)


def _gains_long(long: DataFrame) -> DataFrame:
    """Information gain per (path, feature) from unpivoted weighted rows."""
    first = long.groupBy("path").agg(F.min("feature_pos").alias("_fp"))
    base_rows = long.join(first, "path").where(F.col("feature_pos") == F.col("_fp"))
    base = entropy_from_counts(base_rows.groupBy("path", "label").agg(F.sum("w").alias("w")), ["path"])
    per_feature = _split_terms(long, ["path"])
    gain = F.col("entropy") - (F.col("_nv") - F.col("_cl")) / F.col("n")
    return per_feature.join(base, "path").select("path", "feature", "feature_pos", gain.alias("gain"))


def tree_leaves(nodes: DataFrame) -> DataFrame:
    """Readable rules: one row per leaf (path, depth, label, n, pure)."""
    return nodes.where(F.col("kind") == "leaf").select("path", "depth", "label", "n", "pure")


def predict_id3(probes: DataFrame, nodes: DataFrame, features: list[str],
                unknown: str = "UNKNOWN") -> DataFrame:
    """Follow each probe down the node table; a missing branch gives ``unknown``.

    One equi-join on the node path per level; probes keep their own columns
    and gain ``prediction``.
    """
    n = nodes.select("path", "kind", F.col("feature").alias("_split"), F.col("label").alias("_label"))
    current = probes.withColumn("path", F.lit(""))
    done: list[DataFrame] = []
    for _ in range(len(features) + 1):
        at = current.join(n, "path", "left")
        missing = at.where(F.col("kind").isNull()).select(*probes.columns, F.lit(unknown).alias("prediction"))
        leaf = at.where(F.col("kind") == "leaf").select(*probes.columns, F.col("_label").alias("prediction"))
        done += [missing, leaf]
        value_of = F.coalesce(*[F.when(F.col("_split") == f, F.col(f).cast("string")) for f in features])
        step = F.concat(F.col("_split"), F.lit("="), value_of)
        current = (at.where(F.col("kind") == "split")
                   .select(*probes.columns, F.when(F.col("path") == "", step)
                           .otherwise(F.concat(F.col("path"), F.lit(" / "), step)).alias("path")))
    return reduce(DataFrame.unionByName, done)


def fit_categorical_bayes(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Prior and likelihood table of a categorical naive Bayes model.

    prior = n_c / N; likelihood(c, f, v) = (n_cfv + 1) / (n_c + m_cf), m_cf
    the number of distinct values of f among rows of class c. Values never
    seen with a class get no row (they score 0).
    Columns: kind, label, feature, value, prob.
    """
    rows = combos(df, features, label)
    per_class = rows.groupBy("label").agg(F.sum("w").alias("n_c"))
    total = per_class.agg(F.sum("n_c")).first()[0]
    priors = per_class.select(F.lit("prior").alias("kind"), "label",
                              F.lit(None).cast("string").alias("feature"),
                              F.lit(None).cast("string").alias("value"),
                              (F.col("n_c") / F.lit(float(total))).alias("prob"))
    long = unpivot_features(rows, features, ["label", "w"])
    ncfv = long.groupBy("label", "feature", "value").agg(F.sum("w").alias("n_cfv"))
    m = ncfv.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("m_cf"))
    lik = (ncfv.join(m, ["label", "feature"]).join(per_class, "label")
           .select(F.lit("likelihood").alias("kind"), "label", "feature", "value",
                   ((F.col("n_cfv") + 1) / (F.col("n_c") + F.col("m_cf"))).alias("prob")))
    return priors.unionByName(lik)


def significant(c: Column, digits: int = 12) -> Column:
    """``c`` rounded to ``digits`` significant decimal digits (0 stays 0)."""
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(c))) - (digits - 1))
    return F.when(c == 0, F.lit(0.0)).otherwise(F.round(c / step) * step)


def predict_categorical_bayes(probes: DataFrame, model: DataFrame, features: list[str],
                              digits: int = 12) -> DataFrame:
    """Winning class and score for each probe (distinct feature tuples).

    score(c) = prior(c) * product of likelihoods, 0 for an unseen value.
    Scores are compared rounded to ``digits`` significant digits; ties,
    including all zero, go to the smallest label. Each probe is expanded to
    the model's classes (a model summary of one name per class) and each
    feature's likelihood is an equi-join; the winner is a per-probe minimum,
    not a sort.
    """
    priors = model.where(F.col("kind") == "prior").select("label", F.col("prob").alias("prior"))
    lik = model.where(F.col("kind") == "likelihood")
    classes = [r[0] for r in priors.select("label").collect()]
    scored = (probes.withColumn("label", F.explode(F.array(*[F.lit(c) for c in classes])))
              .join(F.broadcast(priors), "label"))
    score = F.col("prior")
    for i, f in enumerate(features):
        lf = lik.where(F.col("feature") == f).select(
            F.col("label").alias(f"_l{i}"), F.col("value").alias(f"_v{i}"), F.col("prob").alias(f"_p{i}"))
        scored = scored.join(lf, (F.col("label") == F.col(f"_l{i}"))
                             & (F.col(f).cast("string") == F.col(f"_v{i}")), "left")
        score = score * F.coalesce(F.col(f"_p{i}"), F.lit(0.0))
    scored = scored.select(*probes.columns, "label", score.alias("score"))
    rank_key = F.struct((-significant(F.col("score"), digits)).alias("r"), F.col("label").alias("l"))
    return (scored.groupBy(*probes.columns)
            .agg(F.min_by(F.struct("label", "score"), rank_key).alias("_w"))
            .select(*probes.columns, F.col("_w.label").alias("prediction"), F.col("_w.score").alias("score")))


def value_probes(df: DataFrame, features: list[str]) -> DataFrame:
    """Every combination of the observed values of ``features`` (as text).

    The value lists are per-feature domains; they are gathered into one row
    and expanded with ``explode``, which yields their product. The values of
    the first feature are spread over tasks before the others multiply them.
    """
    row = df.agg(*[F.collect_set(F.col(f).cast("string")).alias(f) for f in features])
    for i, f in enumerate(features):
        row = row.withColumn(f, F.explode(f))
        if i == 0:
            row = row.repartition(f)
    return row


def bayes_holdout(rows: DataFrame, features: list[str], label: str, held_out: Column) -> DataFrame:
    """(actual, predicted, count, error) of categorical Bayes on rows kept out of training.

    ``label`` is a non-negative integer column; null features are a value of
    their own. ``error`` is the share of all held-out rows predicted wrongly.
    """
    # Class names compare as text, so numbers are padded; every value gets a mark that null lacks.
    known = rows.select(F.lpad(F.col(label).cast("string"), 19, "0").alias("label"), held_out.alias("_out"),
                        *[F.coalesce(F.concat(F.lit("="), F.col(f).cast("string")), F.lit("null")).alias(f)
                          for f in features])
    model = fit_categorical_bayes(known.where(~F.col("_out")), features, "label").checkpoint()
    test = combos(known.where("_out"), features, "label")
    found = predict_categorical_bayes(test.select(*features).distinct(), model, features)
    matrix = (test.join(found, features).groupBy(F.col("label").cast("long").alias("actual"),
                                                 F.col("prediction").cast("long").alias("predicted"))
              .agg(F.sum("w").alias("count")).checkpoint())
    error = matrix.agg(F.sum(F.when(F.col("actual") != F.col("predicted"), F.col("count")).otherwise(0))
                       / F.sum("count")).first()[0]
    return matrix.withColumn("error", F.lit(error).cast("double"))


def cross_validate_bayes(rows: DataFrame, features: list[str], label: str, fold: Column, folds: int = 10,
                         digits: int = 12) -> DataFrame:
    """(smoothing, fold, n_test, n_wrong, error) of categorical Bayes, each of ``folds`` folds held out once.

    ``label`` is an integer column and ``fold`` a number from 1; null features are a value of
    their own. 'seen' smooths over the values seen with a class and gives others 0, as
    ``fit_categorical_bayes`` does; 'laplace' smooths over all values. All folds are scored
    together: what a fold trains on is the count of all rows less its own.
    """
    work_dir(rows.sparkSession)
    value = lambda f: F.coalesce(F.concat(F.lit("="), F.col(f).cast("string")), F.lit("null"))
    weighted = (rows.select(fold.cast("int").alias("fold"), F.col(label).cast("long").alias("label"), *[value(f).alias(f) for f in features])
                .groupBy("fold", "label", *features).agg(F.count(F.lit(1)).alias("w")).checkpoint())
    every = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")

    def trained(counts: DataFrame, keys: list[str]) -> DataFrame:
        """(fold, keys, n): rows outside the fold, where there are any."""
        own = counts.groupBy("fold", *keys).agg(F.sum("w").alias("own"))
        total = counts.groupBy(*keys).agg(F.sum("w").alias("total"))
        left = F.col("total") - F.coalesce("own", F.lit(0))
        return total.select("*", every).join(own, ["fold", *keys], "left").select("fold", *keys, left.alias("n")).where("n > 0")

    long = unpivot_features(weighted, features, ["fold", "label", "w"])
    seen = trained(long, ["label", "feature", "value"]).checkpoint()
    within = seen.groupBy("fold", "label", "feature").agg(F.count(F.lit(1)).alias("m_seen"))
    overall = seen.groupBy("fold", "feature").agg(F.countDistinct("value").alias("m"))
    classes = trained(weighted, ["label"])
    classes = classes.join(classes.groupBy("fold").agg(F.sum("n").alias("total")), "fold").select(
        "fold", F.col("label").alias("c"), F.col("n").alias("n_c"), (F.col("n") / F.col("total")).alias("prior"))
    # Each distinct test row meets the classes of its fold, a summary of one row per class.
    scored = weighted.select("fold", *features).distinct().join(classes, "fold")
    by = {"seen": F.col("prior"), "laplace": F.col("prior")}
    for i, f in enumerate(features):
        of = lambda df: df.where(F.col("feature") == f).drop("feature")
        scored = (scored.join(of(seen).select("fold", F.col("label").alias("c"), F.col("value").alias(f), F.col("n").alias(f"_n{i}")),
                              ["fold", "c", f], "left")
                  .join(of(within).select("fold", F.col("label").alias("c"), F.col("m_seen").alias(f"_s{i}")), ["fold", "c"])
                  .join(of(overall).select("fold", F.col("m").alias(f"_m{i}")), "fold"))
        n = F.coalesce(f"_n{i}", F.lit(0))
        by["seen"] *= F.when(n > 0, (n + 1) / (F.col("n_c") + F.col(f"_s{i}"))).otherwise(0.0)
        by["laplace"] *= (n + 1) / (F.col("n_c") + F.col(f"_m{i}"))
    winner = lambda score: F.min_by("c", F.struct(-significant(score, digits), F.col("c")))
    found = scored.groupBy("fold", *features).agg(*[winner(score).alias(name) for name, score in by.items()])
    wrong = lambda name: F.sum(F.when(F.col(name).eqNullSafe(F.col("label")), 0).otherwise(F.col("w")))
    sums = weighted.join(found, ["fold", *features], "left").groupBy("fold").agg(
        F.sum("w").alias("n_test"), *[wrong(name).alias(name) for name in by])
    return (sums.select("fold", "n_test", F.expr("stack(2, 'seen', seen, 'laplace', laplace) AS (smoothing, n_wrong)"))
            .select("smoothing", "fold", "n_test", "n_wrong", (F.col("n_wrong") / F.col("n_test")).alias("error")))
