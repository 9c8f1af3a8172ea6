"""Jobs over shop records (``shops``) and candidate duplicate pairs (``shop_pairs``).

Two workflows: resolving duplicate shops (pair features, a verdict
classifier, deletion commands, duplicate groups) and filling in missing
category codes (rules mined from labelled shops, or a word-vector forest).
Commands are rendered as text lines for an operator to run; nothing is sent
to any database.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import name_tokens, split_tokens
from quarry.operators import classify as C
from quarry.operators.graph import connected_components
from quarry.operators.order import running_total
from quarry.operators.similar import most_similar
from quarry.session import fresh_path
from quarry.sources.tables import load
from quarry.sources.writers import write_report, write_text

SEED = 42
VERDICTS = ["1YES", "2YES", "NO"]


def _shops(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "shops", *cols)


def _pairs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "shop_pairs", *cols)


# ---------------------------------------------------------------- pair features

def _side(shops: DataFrame, k: int) -> DataFrame:
    """One shop's attributes with suffix k: flags, defaults and text as stored."""
    return shops.select(
        F.col("_id").alias(f"id{k}"), F.col("name").alias(f"name{k}"),
        F.col("tel").isNotNull().cast("int").alias(f"tel{k}"),
        F.col("password").isNotNull().cast("int").alias(f"password{k}"),
        F.coalesce((F.col("has_menu") == 2).cast("int"), F.lit(0)).alias(f"menu{k}"),
        F.col("type").alias(f"type{k}"),
        F.coalesce(F.col("t"), F.lit(0)).cast("long").alias(f"t{k}"),
        F.coalesce(F.col("utotal"), F.lit(0)).cast("long").alias(f"utotal{k}"),
        F.col("city").alias(f"city{k}"))


PAIR_FEATURE_COLUMNS = [
    "id1", "id2", "uname", "c", "c1", "c2", "d", "res",
    "name1", "tel1", "password1", "menu1", "type1", "t1", "utotal1", "city1",
    "name2", "tel2", "password2", "menu2", "type2", "t2", "utotal2", "city2",
]

PAIR_FEATURES_SQL = """SELECT p.s1.id AS id1, p.s2.id AS id2, p.name AS uname, p.c, p.c1, p.c2, p.d,
  coalesce(p.res, '') AS res,
  a.name AS name1, CAST(a.tel IS NOT NULL AS INTEGER) AS tel1, CAST(a.password IS NOT NULL AS INTEGER) AS password1,
  CAST(coalesce(a.has_menu = 2, false) AS INTEGER) AS menu1, a.type AS type1, coalesce(a.t, 0) AS t1,
  coalesce(a.utotal, 0) AS utotal1, a.city AS city1,
  b.name AS name2, CAST(b.tel IS NOT NULL AS INTEGER) AS tel2, CAST(b.password IS NOT NULL AS INTEGER) AS password2,
  CAST(coalesce(b.has_menu = 2, false) AS INTEGER) AS menu2, b.type AS type2, coalesce(b.t, 0) AS t2,
  coalesce(b.utotal, 0) AS utotal2, b.city AS city2
FROM shop_pairs p JOIN shops a ON a._id = p.s1.id JOIN shops b ON b._id = p.s2.id"""


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per candidate pair whose two shops both exist."""
    shops = _shops(spark, data_dir, "_id", "name", "tel", "password", "has_menu", "type", "t", "utotal", "city")
    pairs = _pairs(spark, data_dir).select(
        F.col("s1.id").alias("id1"), F.col("s2.id").alias("id2"), F.col("name").alias("uname"),
        "c", "c1", "c2", "d", F.coalesce(F.col("res"), F.lit("")).alias("res"))
    return (pairs.join(_side(shops, 1), "id1").join(_side(shops, 2), "id2")
            .select(*PAIR_FEATURE_COLUMNS))


def build_pair_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the pair feature table as Parquet and return it as stored."""
    path = output or fresh_path(spark, "shop_pair_features")
    pair_features(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


NUMERIC_PAIR_FEATURES = ["c", "c1", "c2", "d", "tel1", "password1", "menu1", "t1", "utotal1",
                         "tel2", "password2", "menu2", "t2", "utotal2"]


def _reviewed_split(features: DataFrame):
    reviewed = features.where(F.col("res").isin(*VERDICTS))
    unreviewed = features.where(~F.col("res").isin(*VERDICTS))
    train, test = reviewed.randomSplit([0.7, 0.3], seed=SEED)
    return train, test, unreviewed


def _verdict_forest(train: DataFrame, test: DataFrame, unreviewed: DataFrame, cols: list[str],
                    num_trees: int, report: str, spark: SparkSession, output: str | None,
                    name: str) -> DataFrame:
    """Index verdicts on the training pairs, fit a forest, report error, score the rest."""
    indexer = StringIndexer(inputCol="res", outputCol="y").fit(train)
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=num_trees, seed=SEED)
    model = Pipeline(stages=[assembler, forest]).fit(indexer.transform(train))
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    tested = decode.transform(model.transform(test))
    err = tested.agg(F.avg((F.col("predicted") != F.col("res")).cast("double"))).first()[0]
    write_report(spark, report, {"holdout_error": float(err) if err is not None else None,
                                 "labels": list(indexer.labels)})
    scored = decode.transform(model.transform(unreviewed)).select("id1", "id2", "predicted")
    path = output or fresh_path(spark, name)
    scored.write.parquet(path)
    return spark.read.parquet(path)


def classify_shop_pairs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ten-tree forest on reviewed pairs' numeric features; verdict for every unreviewed pair.

    Error on a 30% holdout of the reviewed pairs is reported beside the
    written predictions.
    """
    feats = pair_features(spark, data_dir).withColumn("d", F.coalesce("d", F.lit(0.0)))
    train, test, unreviewed = _reviewed_split(feats)
    return _verdict_forest(train, test, unreviewed, NUMERIC_PAIR_FEATURES, 10,
                           fresh_path(spark, "pair_classifier_report"), spark, output, "pair_verdicts")


def name_tfidf(shops: DataFrame, buckets: int = 4) -> DataFrame:
    """(_id, tfidf array) of each shop's name tokens in ``buckets`` hashed slots.

    Inverse document frequencies are fitted over all shops.
    """
    toks = shops.select("_id", name_tokens("name").alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(toks)
    model = IDF(inputCol="tf", outputCol="tfidf").fit(tf)
    return model.transform(tf).select("_id", vector_to_array("tfidf").alias("tfidf"))


def classify_shop_pairs_with_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """As ``classify_shop_pairs`` without score c, plus 4-slot TF-IDF of both names (21 slots)."""
    feats = pair_features(spark, data_dir).withColumn("d", F.coalesce("d", F.lit(0.0)))
    tfidf = name_tfidf(_shops(spark, data_dir, "_id", "name"))
    for k in (1, 2):
        side = tfidf.select(F.col("_id").alias(f"id{k}"),
                            *[F.col("tfidf")[i].alias(f"name{k}_w{i}") for i in range(4)])
        feats = feats.join(side, f"id{k}")
    cols = [c for c in NUMERIC_PAIR_FEATURES if c != "c"] + \
        [f"name{k}_w{i}" for k in (1, 2) for i in range(4)]
    train, test, unreviewed = _reviewed_split(feats)
    return _verdict_forest(train, test, unreviewed, cols, 10,
                           fresh_path(spark, "pair_text_classifier_report"), spark, output,
                           "pair_text_verdicts")


# ---------------------------------------------------------------- resolution

DELETION_COMMAND = 'db.shops.update({_id: %d},{$set: {del:1 , reason:"%s,%d,%d"}})'

DELETION_COMMANDS_SQL = """SELECT CASE WHEN res = '1YES' THEN s2.id ELSE s1.id END AS id, res, s1.id AS id1, s2.id AS id2,
  'db.shops.update({_id: ' || CAST(CASE WHEN res = '1YES' THEN s2.id ELSE s1.id END AS VARCHAR)
  || '},{$set: {del:1 , reason:"' || res || ',' || CAST(s1.id AS VARCHAR) || ',' || CAST(s2.id AS VARCHAR) || '"}})' AS command
FROM shop_pairs WHERE res IN ('1YES', '2YES')"""


def deletion_commands(pairs: DataFrame) -> DataFrame:
    """Which shop of each confirmed pair to delete, and its soft-delete command.

    1YES keeps s1 and deletes s2; 2YES keeps s2 and deletes s1. Other
    verdicts are skipped; chains are not followed.
    """
    confirmed = pairs.where(F.col("res").isin("1YES", "2YES")).select(
        F.when(F.col("res") == "1YES", F.col("s2.id")).otherwise(F.col("s1.id")).alias("id"),
        "res", F.col("s1.id").alias("id1"), F.col("s2.id").alias("id2"))
    return confirmed.withColumn("command", F.format_string(DELETION_COMMAND, "id", "res", "id1", "id2"))


def write_deletion_commands(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Render one soft-delete command line per confirmed pair into a text folder."""
    cmds = deletion_commands(_pairs(spark, data_dir, "s1", "s2", "res"))
    path = output or fresh_path(spark, "deletion_commands")
    cmds.write.parquet(path + "_table")
    result = spark.read.parquet(path + "_table")
    write_text(result, "command", path)
    return result


AUDIT_DUPLICATE_VERDICTS_SQL = """WITH v AS (SELECT _id, res, s1.id AS a, s2.id AS b,
    CASE WHEN name = s1.name || '<br>' || s2.name THEN 'stored'
         WHEN name = s2.name || '<br>' || s1.name THEN 'swapped' ELSE 'unclear' END AS shown
  FROM shop_pairs WHERE res IN ('1YES', '2YES')),
k AS (SELECT *, CASE WHEN shown = 'unclear' THEN NULL WHEN (res = '1YES') = (shown = 'stored') THEN a ELSE b END AS keep_id,
             CASE WHEN shown = 'unclear' THEN NULL WHEN (res = '1YES') = (shown = 'stored') THEN b ELSE a END AS delete_id FROM v),
f AS (SELECT *, NOT EXISTS (SELECT 1 FROM shops WHERE shops._id = k.keep_id) AS keep_missing,
             EXISTS (SELECT 1 FROM k d WHERE d.delete_id = k.keep_id) AS keep_deleted FROM k)
SELECT _id, res, shown, keep_id, delete_id, keep_missing, keep_deleted,
       delete_id IS NOT NULL AND NOT keep_missing AND NOT keep_deleted AS safe FROM f"""


def audit_verdicts(pairs: DataFrame, shops: DataFrame) -> DataFrame:
    """For each confirmed duplicate, which shop was really meant and whether deleting the other is safe.

    Reviewers saw both names in one text, not always in the stored order. A
    verdict is safe when that order is clear and the shop to keep exists and
    is not deleted by another verdict.
    """
    both = lambda x, y: F.concat(f"{x}.name", F.lit("<br>"), f"{y}.name")
    shown = (F.when(F.col("name") == both("s1", "s2"), "stored").when(F.col("name") == both("s2", "s1"), "swapped")
             .otherwise("unclear"))
    first = (F.col("res") == "1YES") == (F.col("shown") == "stored")
    clear = F.col("shown") != "unclear"
    meant = (pairs.where(F.col("res").isin("1YES", "2YES")).withColumn("shown", shown).select(
        "_id", "res", "shown", F.when(clear, F.when(first, F.col("s1.id")).otherwise(F.col("s2.id"))).alias("keep_id"),
        F.when(clear, F.when(first, F.col("s2.id")).otherwise(F.col("s1.id"))).alias("delete_id")))
    known = shops.select(F.col("_id").alias("keep_id"), F.lit(True).alias("exists")).distinct()
    deleted = meant.select(F.col("delete_id").alias("keep_id"), F.lit(True).alias("gone")).distinct()
    return (meant.join(known, "keep_id", "left").join(deleted, "keep_id", "left")
            .select("_id", "res", "shown", "keep_id", "delete_id", F.col("exists").isNull().alias("keep_missing"),
                    F.col("gone").isNotNull().alias("keep_deleted"))
            .withColumn("safe", F.col("delete_id").isNotNull() & ~F.col("keep_missing") & ~F.col("keep_deleted")))


def audit_duplicate_verdicts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Check every reviewer verdict before shops are deleted; unsafe ones are also stored apart."""
    path = output or fresh_path(spark, "duplicate_verdicts")
    audit_verdicts(_pairs(spark, data_dir, "_id", "name", "s1", "s2", "res"), _shops(spark, data_dir, "_id")).write.parquet(path)
    audited = spark.read.parquet(path)
    audited.where("NOT safe").write.parquet(path + "_unsafe")
    return audited


FIND_DUPLICATE_CANDIDATES_SQL = """WITH c AS (SELECT _id, city, translate(replace(name, ' ', ''),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ()（）', 'abcdefghijklmnopqrstuvwxyz') AS n FROM shops),
p AS (SELECT _id, city, list_distinct(list_transform(range(1, length(n)), lambda i: substr(n, i, 2))) AS pieces
      FROM c WHERE length(n) > 1),
m AS (SELECT a._id, b._id AS match_id, len(list_intersect(a.pieces, b.pieces)) AS common, len(a.pieces) + len(b.pieces) AS total
      FROM p a JOIN p b ON a.city = b.city AND a._id <> b._id),
r AS (SELECT _id, match_id, common / (total - common) AS similarity FROM m WHERE common / (total - common) >= 0.5)
SELECT _id, match_id, similarity FROM r
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY similarity DESC, match_id) = 1"""


def find_duplicate_candidates(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """For every shop, the other shop of its city with the most similar name, if similar enough."""
    name = F.regexp_replace(F.translate("name", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "[ ()（）]", "")
    return most_similar(_shops(spark, data_dir, "_id", "city", "name").select(F.col("_id").alias("id"), "city", name.alias("name")),
                        cutoff).select(F.col("id").alias("_id"), "match_id", "similarity")


def duplicate_shop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of shops linked by confirmed verdicts, named by the smallest id."""
    edges = (_pairs(spark, data_dir, "s1", "s2", "res").where(F.col("res").isin("1YES", "2YES"))
             .select(F.col("s1.id").alias("src"), F.col("s2.id").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    edge_counts = (edges.join(comp.select(F.col("node").alias("src"), "component"), "src")
                   .groupBy("component").agg(F.count(F.lit(1)).alias("edges")))
    return (comp.join(sizes, "component").join(edge_counts, "component")
            .select(F.col("node").alias("shop_id"), F.col("component").alias("group_id"),
                    "group_size", "edges"))


# ---------------------------------------------------------------- category paths

def tokenize_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's category path split at ';', lower-cased, empty pieces dropped."""
    return (_shops(spark, data_dir, "_id", "type").where(F.col("type").isNotNull())
            .select("_id", split_tokens("type", ";").alias("tokens")))


def hashed_tf(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Token counts of each path in ``buckets`` hash buckets (MurmurHash3, seed 42)."""
    toks = tokenize_path(spark, data_dir)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(toks)
    return tf.select("_id", vector_to_array("tf").alias("tf"))


TOKENIZE_PATH_SQL = """SELECT _id, list_filter(list_transform(string_split(type, ';'), lambda x: lower(x)),
                                  lambda x: length(x) > 0) AS tokens
FROM shops WHERE type IS NOT NULL"""

TF_IDF_SQL = """WITH d AS (SELECT _id, list_filter(string_split(lower(type), ';'), lambda x: length(x) > 0) AS toks
                FROM shops WHERE type IS NOT NULL),
t AS (SELECT _id, unnest(toks) AS token FROM d),
tf AS (SELECT _id, token, count(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT token, count(DISTINCT _id) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM d)
SELECT _id, tf.token, CAST(tf AS DOUBLE) AS tf, ln((n + 1) / (df + 1)) AS idf, tf * ln((n + 1) / (df + 1)) AS weight
FROM tf JOIN df USING (token), n"""


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf times ln((N + 1) / (df + 1)) for every (shop, distinct path token)."""
    toks = tokenize_path(spark, data_dir)
    n_docs = toks.count()
    tf = (toks.select("_id", F.explode("tokens").alias("token"))
          .groupBy("_id", "token").agg(F.count(F.lit(1)).cast("double").alias("tf")))
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(float(n_docs)) + 1) / (F.col("df") + 1))
    return (tf.join(df, "token").select("_id", "token", "tf", idf.alias("idf"))
            .withColumn("weight", F.col("tf") * F.col("idf")))


SHOP_VALUE_COUNTS_SQL = """SELECT city, has_menu, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, city, has_menu NULLS FIRST) AS INTEGER) AS rank
FROM shops GROUP BY city, has_menu"""


def shop_value_counts(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("city", "has_menu")) -> DataFrame:
    """Shops per value tuple, most frequent first, ranked without a single-task sort."""
    counts = (_shops(spark, data_dir, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
              .withColumn("_neg", -F.col("count")))
    ranked = running_total(counts, ["_neg", *cols], name="rank")
    return ranked.select(*cols, "count", F.col("rank").cast("int"))


TYPE_CATEGORY_CARDINALITY_SQL = """WITH c AS (SELECT type, t, count(*) AS k FROM shops
    WHERE t IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY k DESC, t) AS r,
             sum(k) OVER (PARTITION BY type) AS shops, count(*) OVER (PARTITION BY type) AS codes FROM c)
SELECT type, codes, CAST(shops AS BIGINT) AS shops, t AS top_t, k / shops AS top_share, codes > 1 AS ambiguous
FROM r WHERE r = 1"""


def type_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category codes per category path among labelled shops."""
    per = (_shops(spark, data_dir, "type", "t").where(F.col("t").isNotNull() & F.col("type").isNotNull())
           .groupBy("type", "t").agg(F.count(F.lit(1)).alias("k")))
    agg = per.groupBy("type").agg(
        F.count(F.lit(1)).alias("codes"), F.sum("k").alias("shops"),
        F.min_by(F.struct("t", "k"), F.struct((-F.col("k")).alias("nk"), F.col("t"))).alias("_top"))
    return agg.select("type", "codes", "shops", F.col("_top.t").alias("top_t"),
                      (F.col("_top.k") / F.col("shops")).alias("top_share"),
                      (F.col("codes") > 1).alias("ambiguous"))


# ---------------------------------------------------------------- imputation

# Category paths that never receive an imputed code (service categories whose
# codes are assigned by hand).
EXCLUDED_TYPES = (
    "生活服务;生活服务场所;生活服务场所",
    "生活服务;洗浴推拿场所;洗浴推拿场所",
    "生活服务;洗衣店;洗衣店",
)

IMPUTE_COMMAND = 'db.shops.update({_id: %d, t:{$exists:false}},{$set: {t: %d , reason:"type2t"}});//%s'


def category_rules(shops: DataFrame, min_support: int = 100) -> DataFrame:
    """(type, t, support, ambiguous) for pairs seen more than ``min_support`` times."""
    support = (shops.where(F.col("t").isNotNull() & F.col("type").isNotNull())
               .groupBy("type", "t").agg(F.count(F.lit(1)).alias("support"))
               .where(F.col("support") > min_support))
    n_rules = support.groupBy("type").agg(F.count(F.lit(1)).alias("_rules"))
    return support.join(n_rules, "type").select("type", "t", "support", (F.col("_rules") > 1).alias("ambiguous"))


def best_rules(rules: DataFrame) -> DataFrame:
    """(type, _r): each path's rule of most support, ties to the smaller code."""
    return rules.groupBy("type").agg(
        F.min_by(F.struct("t", "support", "ambiguous"),
                 F.struct((-F.col("support")).alias("ns"), F.col("t"))).alias("_r"))


def impute_by_rules(shops: DataFrame, rules: DataFrame, exclude=EXCLUDED_TYPES) -> DataFrame:
    """Unlabelled shops get their path's best-supported rule (ties to the smaller code)."""
    best = best_rules(rules)
    todo = shops.where(F.col("t").isNull() & F.col("type").isNotNull() & ~F.col("type").isin(*exclude))
    out = todo.select("_id", "type").join(best, "type").select(
        "_id", "type", F.col("_r.t").alias("t_new"), F.col("_r.support").alias("support"),
        F.col("_r.ambiguous").alias("ambiguous"))
    return out.withColumn("command", F.format_string(IMPUTE_COMMAND, "_id", "t_new", "type"))


SUGGEST_CATEGORY_CODES_SQL = """WITH s AS (SELECT type, t, count(*) AS support,
             sum(count(*)) OVER (PARTITION BY type) AS labelled FROM shops
    WHERE t IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY support DESC, t) AS rank FROM s WHERE support > 100)
SELECT x._id, CAST(rank AS INTEGER) AS rank, x.type, r.t AS code, support, support / labelled AS share
FROM shops x JOIN r ON r.type = x.type
WHERE x.t IS NULL AND x.type NOT IN ('生活服务;生活服务场所;生活服务场所', '生活服务;洗浴推拿场所;洗浴推拿场所', '生活服务;洗衣店;洗衣店')"""


def suggest_category_codes(spark: SparkSession, data_dir: str, min_support: int = 100) -> DataFrame:
    """For every shop without a code, all codes that well-supported rules allow, for a person to choose from."""
    shops = _shops(spark, data_dir, "_id", "type", "t")
    labelled = (shops.where(F.col("t").isNotNull() & F.col("type").isNotNull())
                .groupBy("type").agg(F.count(F.lit(1)).alias("labelled")))
    best = Window.partitionBy("type").orderBy(F.col("support").desc(), "t")
    rules = (category_rules(shops, min_support).withColumn("rank", F.row_number().over(best)).join(labelled, "type")
             .select("type", "rank", F.col("t").alias("code"), "support", (F.col("support") / F.col("labelled")).alias("share")))
    todo = shops.where(F.col("t").isNull() & ~F.col("type").isin(*EXCLUDED_TYPES)).select("_id", "type")
    return todo.join(rules, "type").select("_id", "rank", "type", "code", "support", "share")


def impute_by_rules_sql(min_support: int = 100) -> str:
    """The rule imputation as SQL, for a given support threshold."""
    return IMPUTE_BY_RULES_SQL.replace("> 100)", f"> {int(min_support)})")


IMPUTE_BY_RULES_SQL = """WITH s AS (SELECT type, t, count(*) AS support FROM shops
    WHERE t IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100),
r AS (SELECT *, count(*) OVER (PARTITION BY type) > 1 AS ambiguous,
             row_number() OVER (PARTITION BY type ORDER BY support DESC, t) AS k FROM s)
SELECT x._id, x.type, r.t AS t_new, r.support, r.ambiguous,
  'db.shops.update({_id: ' || CAST(x._id AS VARCHAR) || ', t:{$exists:false}},{$set: {t: '
  || CAST(r.t AS VARCHAR) || ' , reason:"type2t"}});//' || x.type AS command
FROM shops x JOIN r ON r.type = x.type AND r.k = 1
WHERE x.t IS NULL AND x.type NOT IN ('生活服务;生活服务场所;生活服务场所', '生活服务;洗浴推拿场所;洗浴推拿场所', '生活服务;洗衣店;洗衣店')"""


def impute_categories_by_rules(spark: SparkSession, data_dir: str, min_support: int = 100,
                               output: str | None = None) -> DataFrame:
    """Rule-based category imputation with update commands, a report and the rule table.

    Writes: the update commands as a text folder, imputed shops per
    (type, t_new) ascending by count, and every rule with its support and
    ambiguity flag.
    """
    shops = _shops(spark, data_dir, "_id", "type", "t")
    rules = category_rules(shops, min_support)
    base = output or fresh_path(spark, "category_imputation")
    rules.write.parquet(base + "_rules")
    imputed = impute_by_rules(shops, spark.read.parquet(base + "_rules"))
    imputed.write.parquet(base)
    result = spark.read.parquet(base)
    write_text(result, "command", base + "_commands")
    (result.groupBy("type", "t_new").agg(F.count(F.lit(1)).alias("count"))
     .orderBy("count", "type", "t_new").write.parquet(base + "_report"))
    return result


def impute_categories_by_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word vectors of category paths and a three-tree forest predict missing codes.

    Word2Vec (size 10) is fitted on every path; the forest learns codes from
    a 75% split of labelled shops, its error on the other 25% is reported,
    and unlabelled shops get a code, written as JSON Lines.
    """
    rows = (_shops(spark, data_dir, "_id", "type", "t").where(F.col("type").isNotNull())
            .withColumn("tokens", split_tokens("type", ";")))
    w2v = Word2Vec(inputCol="tokens", outputCol="features", vectorSize=10, minCount=0, seed=SEED).fit(rows)
    vec = w2v.transform(rows).cache()
    labelled = vec.where(F.col("t").isNotNull()).withColumn("code", F.col("t").cast("string"))
    train, test = labelled.randomSplit([0.75, 0.25], seed=SEED)
    indexer = StringIndexer(inputCol="code", outputCol="y").fit(train)
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=3, seed=SEED)
    model = forest.fit(indexer.transform(train))
    decode = IndexToString(inputCol="prediction", outputCol="t_code", labels=indexer.labels)
    err = (decode.transform(model.transform(test))
           .agg(F.avg((F.col("t_code") != F.col("code")).cast("double"))).first()[0])
    base = output or fresh_path(spark, "category_model")
    write_report(spark, base + "_report", {"holdout_error": float(err) if err is not None else None})
    todo = vec.where(F.col("t").isNull())
    pred = decode.transform(model.transform(todo)).select(
        "_id", "type", F.col("t_code").cast("long").alias("t_pred"))
    pred.write.json(base)
    result = spark.read.schema("_id bigint, type string, t_pred bigint").json(base)
    vec.unpersist()
    return result


CLEAN_SHOPS_SQL = f"""WITH gone AS (SELECT id FROM ({DELETION_COMMANDS_SQL})),
s AS (SELECT type, t, count(*) AS n FROM shops WHERE t IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100),
r AS (SELECT type, t AS code, row_number() OVER (PARTITION BY type ORDER BY n DESC, t) AS k FROM s
      WHERE type NOT IN ({", ".join(f"'{x}'" for x in EXCLUDED_TYPES)}))
SELECT _id, name, tel, password, has_menu, x.type, coalesce(t, code) AS t, utotal, city,
       t IS NULL AND code IS NOT NULL AS t_filled
FROM shops x LEFT JOIN r ON r.type = x.type AND r.k = 1
WHERE NOT EXISTS (SELECT 1 FROM gone WHERE gone.id = x._id)"""


def clean_shops(spark: SparkSession, data_dir: str, min_support: int = 100, output: str | None = None) -> DataFrame:
    """The shop table without confirmed duplicates and with category codes filled in by rule.

    The rules are learned from all shops, removed ones included; ``t_filled``
    marks the codes that come from them.
    """
    shops = _shops(spark, data_dir, "_id", "name", "tel", "password", "has_menu", "type", "t", "utotal", "city")
    removed = deletion_commands(_pairs(spark, data_dir, "s1", "s2", "res")).select(F.col("id").alias("_id")).distinct()
    codes = (best_rules(category_rules(shops, min_support)).where(~F.col("type").isin(*EXCLUDED_TYPES))
             .select("type", F.col("_r.t").alias("_code")))
    filled = (shops.join(removed, "_id", "left_anti").join(codes, "type", "left")
              .select("_id", "name", "tel", "password", "has_menu", "type", F.coalesce("t", "_code").alias("t"),
                      "utotal", "city", (F.col("t").isNull() & F.col("_code").isNotNull()).alias("t_filled")))
    path = output or fresh_path(spark, "clean_shops")
    filled.write.parquet(path)
    return spark.read.parquet(path)


def name_lexicon(shops: DataFrame) -> DataFrame:
    """(word): the pieces of all category paths that are longer than one character."""
    return (shops.where(F.col("type").isNotNull())
            .select(F.explode(F.split("type", ";")).alias("word"))
            .select(F.trim("word").alias("word")).where(F.length("word") > 1).distinct())


def segment_shop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop with its name cut into words of the category vocabulary.

    The lexicon is the set of words that appear as pieces of the shops' own
    category paths (for example a trade such as a bookshop or a tea house),
    so names are segmented by the trades they mention; other characters stand
    alone.
    """
    from quarry.operators.text import segment_names
    shops = _shops(spark, data_dir)
    return segment_names(shops, "name", name_lexicon(shops), out="tokens")


def find_labelable_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled shops that a forest predicts should carry a category code.

    A seven-tree forest learns, from presence flags and word vectors of the
    category path, whether a shop has a code; it is applied to the shops
    without one, and those predicted to have one are returned.
    """
    rows = (_shops(spark, data_dir, "_id", "type", "t", "tel", "password", "has_menu")
            .where(F.col("type").isNotNull())
            .withColumn("tokens", split_tokens("type", ";"))
            .withColumn("has_code", F.col("t").isNotNull().cast("double"))
            .withColumn("tel_f", F.col("tel").isNotNull().cast("double"))
            .withColumn("password_f", F.col("password").isNotNull().cast("double"))
            .withColumn("menu_f", F.coalesce((F.col("has_menu") == 2).cast("double"), F.lit(0.0))))
    w2v = Word2Vec(inputCol="tokens", outputCol="vec", vectorSize=10, minCount=0, seed=SEED).fit(rows)
    data = VectorAssembler(inputCols=["tel_f", "password_f", "menu_f", "vec"], outputCol="features").transform(
        w2v.transform(rows))
    model = RandomForestClassifier(labelCol="has_code", featuresCol="features", numTrees=7, seed=SEED).fit(data)
    scored = model.transform(data.where(F.col("t").isNull()))
    return scored.where(F.col("prediction") == 1.0).select("_id", "type")


CROSS_VALIDATE_BAYES_SQL = """WITH r AS (SELECT CAST(1 + _id % 10 AS INTEGER) AS fold, t, coalesce('=' || type, 'null') AS a,
    coalesce('=' || city, 'null') AS b, coalesce('=' || has_menu, 'null') AS c FROM shops WHERE t IS NOT NULL),
k AS (SELECT DISTINCT fold FROM r),
x AS (SELECT k.fold, t, a, b, c FROM r JOIN k ON k.fold <> r.fold),
n AS (SELECT fold, t, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY fold) AS prior,
             count(DISTINCT a) AS sa, count(DISTINCT b) AS sb, count(DISTINCT c) AS sc FROM x GROUP BY 1, 2),
m AS (SELECT fold, count(DISTINCT a) AS ma, count(DISTINCT b) AS mb, count(DISTINCT c) AS mc FROM x GROUP BY 1),
va AS (SELECT fold, t, a, count(*) AS v FROM x GROUP BY 1, 2, 3),
vb AS (SELECT fold, t, b, count(*) AS v FROM x GROUP BY 1, 2, 3),
vc AS (SELECT fold, t, c, count(*) AS v FROM x GROUP BY 1, 2, 3),
q AS (SELECT fold, a, b, c FROM r GROUP BY 1, 2, 3, 4),
s AS (SELECT q.*, n.t,
        CASE WHEN va.v > 0 AND vb.v > 0 AND vc.v > 0
             THEN prior * ((va.v + 1) / (n + sa)) * ((vb.v + 1) / (n + sb)) * ((vc.v + 1) / (n + sc)) ELSE 0.0 END AS seen,
        prior * ((coalesce(va.v, 0) + 1) / (n + ma)) * ((coalesce(vb.v, 0) + 1) / (n + mb))
              * ((coalesce(vc.v, 0) + 1) / (n + mc)) AS laplace
      FROM q JOIN n USING (fold) JOIN m USING (fold)
      LEFT JOIN va ON va.fold = q.fold AND va.t = n.t AND va.a = q.a
      LEFT JOIN vb ON vb.fold = q.fold AND vb.t = n.t AND vb.b = q.b
      LEFT JOIN vc ON vc.fold = q.fold AND vc.t = n.t AND vc.c = q.c),
l AS (UNPIVOT s ON seen, laplace INTO NAME smoothing VALUE score),
w AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY smoothing, fold, a, b, c
      ORDER BY CASE WHEN score = 0 THEN 0 ELSE round(score / pow(10, floor(log10(score)) - 11)) * pow(10, floor(log10(score)) - 11) END DESC, t) = 1)
SELECT smoothing, fold, count(*) AS n_test, CAST(sum(CASE WHEN w.t = r.t THEN 0 ELSE 1 END) AS BIGINT) AS n_wrong,
       sum(CASE WHEN w.t = r.t THEN 0 ELSE 1 END) / count(*) AS error
FROM r JOIN w USING (fold, a, b, c) GROUP BY 1, 2"""


def cross_validate_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenfold test of naive Bayes for category codes: does it help to smooth values unseen with a class, too?"""
    shops = _shops(spark, data_dir, "_id", "t", "type", "city", "has_menu").where("t IS NOT NULL")
    return C.cross_validate_bayes(shops, ["type", "city", "has_menu"], "t", F.pmod("_id", F.lit(10)) + 1)
