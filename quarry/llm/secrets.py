"""Secret scan: candidates by pattern, false positives removed by a random forest.

Any long run of key characters is a candidate, and so is a shorter value that is
assigned to the name of a credential. The forest judges each by its
length, how its characters follow each other, how much of it dictionary words
cover, the path of its document and the neighbouring words. It learns from
findings that people have labelled. Everything runs in Spark's own expressions
and ``pyspark.ml``.

Defined results: a null or empty text has no candidates; null paths and missing
neighbours are features of their own; repeated rows give repeated findings; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

#: The end of a credential's name and what assigns a value to it in code, JSON, YAML and env files.
ASSIGNED = (r"(?i:pass(?:word|wd|phrase|wort|code)?|pwd|secret|token|key|credentials?|contraseña|clave|mot de passe)"
            r"""["'`]?[ \t]{0,8}[=:]{1,2}>?[ \t]{0,8}["'`]?""")
#: A value ends at its quote; without quotes at a space, at the next "name=" of a list, or before closing punctuation.
_VALUE = (r"""(?:(?<=")[^"\r\n]{4,}+(?=")|(?<=')[^'\r\n]{4,}+(?=')"""
          r"""|(?![=:>])(?=[^\s"'`]{4})(?:[^\s"'`&.,;:)\]}>]"""
          r"""|(?![&,;][\w .-]{1,40}=)[&.,;:)\]}>]++(?=[^\s"'`]))++)""")
#: The look-behinds before the names are cheap and rule out most places. "=" belongs to a long run only as padding at its end.
CANDIDATE = (rf"""(?<![\w+/-])(?:(?<=[=:> \t"'`])(?<![^=:> \t"'`][ \t"'`])(?<={ASSIGNED}){_VALUE}"""
             r"""|[\w+/-]{16,}+(?:={1,2}(?!["'`]?[\w+/=-]))?)""")
#: Characters of text kept on either side of a candidate.
NEAR = 60
#: As many candidates, of at least 4 characters each, fill ``NEAR`` characters.
_NEIGHBOURS = NEAR // 4
NUMBERS = ["log_length", "digit_share", "upper_share", "kind_changes", "vowel_changes", "covered"]


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = 200) -> list[str]:
    """The ``size`` words of 3 to 12 letters that occur most in all texts; ties by the alphabet."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0)))
                        .alias("word"))
    top = words.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(size)
    return [row["word"] for row in top.collect()]


def find_candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """A row per candidate: ``docs`` without its text, plus ordinal, candidate, before, after, path.

    These replace columns of the same names.
    """
    made = {text_col, path_col, "path", "ordinal", "candidate", "before", "after"}
    rest = [c for c in docs.columns if c not in made]
    cut = docs.where(F.col(text_col).rlike(CANDIDATE)).select(
        *rest, F.col(path_col).cast("string").alias("path"),
        F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)).alias("_found"),
        F.split(text_col, CANDIDATE).alias("_between"))
    # Each candidate with the text up to it and from it on, as far as it can be near to another one.
    cut = cut.select(
        "*", F.transform("_found", lambda c, i: F.right(F.concat(F.get("_between", i), c), F.lit(NEAR))).alias("_up_to"),
        F.transform("_found", lambda c, i: F.left(F.concat(c, F.get("_between", i + 1)), F.lit(NEAR))).alias("_from"))
    earlier = lambda i: F.array_join(F.slice("_up_to", F.greatest(i - _NEIGHBOURS, F.lit(0)) + 1, F.least(i, F.lit(_NEIGHBOURS))), "")
    later = lambda i: F.array_join(F.slice("_from", i + 2, F.lit(_NEIGHBOURS)), "")
    each = F.transform("_found", lambda c, i: F.struct(
        i.alias("ordinal"), c.alias("candidate"),
        F.right(F.concat(earlier(i), F.get("_between", i)), F.lit(NEAR)).alias("before"),
        F.left(F.concat(F.get("_between", i + 1), later(i)), F.lit(NEAR)).alias("after")))
    return cut.select(*rest, "path", F.inline(each))


def _share(part: Column, of: Column) -> Column:
    return part / F.greatest(of, F.lit(1))


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` plus the numbers in ``NUMBERS`` and the words around each candidate."""
    text, size = F.col("candidate"), F.length("candidate")
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    alternating = r"(?i)(?<=[aeiouy])(?=[b-df-hj-np-tvwxz])|(?<=[b-df-hj-np-tvwxz])(?=[aeiouy])"
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    near = lambda name, prefix: F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(F.col(name), F.lit(""))), F.lit(r"\p{L}+|[=:]"), F.lit(0)),
        lambda w: F.concat(F.lit(prefix), w))
    return findings.withColumns({
        "log_length": F.log1p(size.cast("double")),
        "digit_share": _share(F.regexp_count(text, F.lit("[0-9]")), size),
        "upper_share": _share(F.regexp_count(text, F.lit("[A-Z]")), size),
        "kind_changes": _share(F.regexp_count(text, F.lit(changes)), size),
        "vowel_changes": _share(F.regexp_count(text, F.lit(alternating)), size),
        "covered": 1 - _share(F.length(F.regexp_replace(F.lower(text), words, "")), size),
        "words": F.concat(F.slice(F.reverse(near("before", "before ")), 1, 3), F.slice(near("after", "after "), 1, 2),
                          F.array(F.concat(F.lit("path "), F.coalesce("path", F.lit("")))))})


def _first_by_hash(findings: DataFrame, size: int) -> DataFrame:
    """At most ``size`` findings, those with the smallest hashes; ties by the candidate.

    A count per range of hashes tells which ranges hold them, so that only little more than ``size`` rows are sorted.
    """
    key = F.xxhash64("candidate", "before", "after")
    found, last = 0, 0
    for last, rows in sorted(findings.groupBy(F.shiftright(key, 52)).count().collect()):
        found += rows
        if found >= size:
            break
    return findings.where(F.shiftright(key, 52) <= last).orderBy(key, "candidate").limit(size)


def fit_filter(labelled: DataFrame, dictionary: list[str], max_rows: int = 20_000, trees: int = 30) -> PipelineModel:
    """Train on findings with a column ``is_secret`` (0 or 1); at most ``max_rows`` of them.

    Beyond that bound the rows with the smallest hash are taken, the same in every run.
    """
    work_dir(labelled.sparkSession)
    known = labelled.where("is_secret IS NOT NULL")
    bounded = _first_by_hash(known, max_rows).checkpoint()
    stages = [HashingTF(inputCol="words", outputCol="_words", numFeatures=128, binary=True),
              VectorAssembler(inputCols=[*NUMBERS, "_words"], outputCol="_features"),
              RandomForestClassifier(featuresCol="_features", labelCol="is_secret", numTrees=trees, maxDepth=8,
                                     subsamplingRate=0.7, seed=1)]
    return Pipeline(stages=stages).fit(with_features(bounded, dictionary))


def score_findings(findings: DataFrame, model: PipelineModel, dictionary: list[str]) -> DataFrame:
    """``findings`` plus ``probability``, the share of trees' votes for a secret."""
    scored = model.transform(with_features(findings, dictionary))
    return scored.select(*findings.columns, vector_to_array("probability")[1].alias("probability"))


def scan(docs: DataFrame, labelled: DataFrame, least_probability: float = 0.5,
         text_col: str = "text", path_col: str = "source", findings: DataFrame | None = None) -> DataFrame:
    """The findings in ``docs`` that the forest takes for secrets.

    ``findings`` are the candidates of ``docs`` where the caller has them already, as for labelling.
    """
    dictionary = frequent_words(docs, text_col)
    model = fit_filter(labelled, dictionary)
    findings = findings if findings is not None else find_candidates(docs, text_col, path_col)
    return score_findings(findings, model, dictionary).where(F.col("probability") >= least_probability)
