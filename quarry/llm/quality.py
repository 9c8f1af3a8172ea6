"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

Every text is measured once (words, symbols, repeated lines, repeated
three-word windows). The measures of each (language, source) group go into a
quantile sketch: counts per logarithmic bucket, so a sketch is a small table,
two sketches merge by adding counts, and a quantile is off by at most
``ACCURACY``, whatever the order of the rows. A measure is out of bounds when it
lies far outside its group's quartiles. Groups with few texts use the merged
sketch of their language, and languages with few texts that of the corpus.

Defined results: a null or blank text has no words and fails the base rules;
a null language or source is a group of its own; rows are judged one by one, so
repeated rows all get the same verdict; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import BROADCAST_GROUPS, as_rows, small_batches
from quarry.session import work_dir

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Relative error of a sketched quantile.
ACCURACY = 0.01
_LOG_BASE = math.log((1 + ACCURACY) / (1 - ACCURACY))

#: Measure -> the least distance between quartiles that counts as normal
#: variation, so that a uniform group does not reject ordinary texts.
MEASURES = {
    "word_length": 0.5,
    "symbol_share": 0.05,
    "repeated_line_share": 0.15,
    "repeated_word_share": 0.15,
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    repeated = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= repeated
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    joined = b"".join(words)
    continuation = np.frombuffer(joined, np.uint8) & 0xC0 == 0x80
    return (len(words), len(joined) - int(continuation.sum()),
            len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), _repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Column of the counts of each text."""
    for texts in batches:
        yield pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


# Else Spark would count once for a filter on the counts and once more for their values.
text_counts = text_counts.asNondeterministic()


def base_failed(counts: str, min_words: int, max_repeated_percent: int):
    """Too short, or mostly repeated phrases."""
    words = F.col(f"{counts}.n_words")
    return ((words < min_words)
            | (100 * F.col(f"{counts}.n_repeat_words") > max_repeated_percent * words))


def _measures(counts: str) -> dict:
    part = lambda a, b: F.coalesce(F.try_divide(F.col(f"{counts}.{a}"), F.col(f"{counts}.{b}")), F.lit(0.0))
    return {
        "word_length": part("word_chars", "n_words"),
        "symbol_share": part("n_symbols", "n_words"),
        "repeated_line_share": part("n_dup_lines", "n_lines"),
        "repeated_word_share": part("n_repeat_words", "n_words"),
    }


def sketch(measured: DataFrame, groups: list[str], measures: list[str]) -> DataFrame:
    """(groups, measure, bucket, n): one mergeable sketch per group and measure.

    Bucket b > least holds values in (base^(b-1), base^b]; zero has the least
    bucket. Summing ``n`` over groups merges their sketches.
    """
    long = measured.select(*groups, F.explode(F.create_map(
        *[x for m in measures for x in (F.lit(m), F.col(m))])).alias("measure", "value"))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.lit(_LOG_BASE))).otherwise(-10**6)
    return (long.groupBy(*groups, "measure", bucket.cast("long").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def quantiles(sketches: DataFrame, groups: list[str], probabilities: dict[str, float]) -> DataFrame:
    """(groups, measure, total, one column per probability) read off the sketches."""
    merged = sketches.groupBy(*groups, "measure", "bucket").agg(F.sum("n").alias("n"))
    each = Window.partitionBy(*groups, "measure")
    upto = each.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.when(F.col("bucket") == -10**6, 0.0).otherwise(
        F.exp((F.col("bucket") - 0.5) * F.lit(_LOG_BASE)))
    ranked = merged.select(*groups, "measure", middle.alias("value"),
                           F.sum("n").over(upto).alias("upto"), F.sum("n").over(each).alias("total"))
    return ranked.groupBy(*groups, "measure").agg(
        F.first("total").alias("total"),
        *[F.min(F.when(F.col("upto") >= p * F.col("total"), F.col("value"))).alias(name)
          for name, p in probabilities.items()])


def fit_limits(measured: DataFrame, reach: float, min_group: int) -> DataFrame:
    """(lang, source, limits map): bounds of each measure for every group.

    ``measured`` has lang, source and one column per measure. The limits are
    the quartiles moved outwards by ``reach`` times their distance.
    """
    names = list(MEASURES)
    fine = sketch(measured, ["lang", "source"], names).checkpoint()
    least = F.element_at(F.create_map(*[x for m, v in MEASURES.items() for x in (F.lit(m), F.lit(v))]),
                         F.col("measure"))

    def bounds(groups: list[str], name: str) -> DataFrame:
        spread = F.greatest(F.col("q3") - F.col("q1"), least) * reach
        return (quantiles(fine, groups, {"q1": 0.25, "q3": 0.75})
                .select(*groups, "measure",
                        F.struct("total", (F.col("q1") - spread).alias("low"),
                                 (F.col("q3") + spread).alias("high")).alias(name)))

    own, by_lang, overall = (bounds(["lang", "source"], "own"), bounds(["lang"], "by_lang"),
                             bounds([], "overall"))
    chosen = (own.alias("o").join(by_lang.alias("l"), F.expr("o.lang <=> l.lang AND o.measure = l.measure"))
              .join(overall.alias("a"), F.expr("o.measure = a.measure"))
              .select("o.lang", "o.source", "o.measure",
                      F.when(F.col("own.total") >= min_group, F.col("own"))
                      .when(F.col("by_lang.total") >= min_group, F.col("by_lang"))
                      .otherwise(F.col("overall")).alias("bound")))
    return (chosen.groupBy("lang", "source")
            .agg(F.map_from_entries(F.collect_list(F.struct("measure", "bound"))).alias("limits")))


def _judged(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
            reach: float = 3.0, min_group: int = 200) -> DataFrame:
    """(row, quality) for every row of ``docs``."""
    work_dir(docs.sparkSession)
    small_batches(docs)

    def measured(df: DataFrame) -> DataFrame:
        df = df.withColumn("counts", text_counts("text"))
        return df.withColumn("failed", base_failed("counts", min_words, max_repeated_percent))

    fitted = (measured(docs.select("text", "lang", "source")).where(~F.col("failed"))
              .select("lang", "source", *[v.alias(k) for k, v in _measures("counts").items()]))
    limits = fit_limits(fitted, reach, min_group).withColumnsRenamed({"lang": "of_lang", "source": "of_source"}).checkpoint()
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    found = measured(as_rows(docs, text=F.col("text"), lang=F.col("lang"), source=F.col("source"))).join(
        limits, F.expr("lang <=> of_lang AND source <=> of_source"), "left")
    reasons = F.array_compact(F.array(*[
        F.when(~value.between(F.col("limits")[name]["low"], F.col("limits")[name]["high"]), F.lit(name))
        for name, value in _measures("counts").items()]))
    reasons = F.when(F.col("failed"), F.array(F.lit("base"))).otherwise(reasons)
    return found.withColumn("reasons", reasons).select(
        "row", F.struct("counts.*", F.col("failed").alias("base_failed"),
                        (F.size("reasons") == 0).alias("kept"), "reasons").alias("quality"))


def judge(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (text, lang, source, ...) plus a struct column ``quality``.

    ``quality`` holds the counts, ``base_failed``, ``kept`` and ``reasons``, the
    measures out of bounds; it replaces a column of that name. Texts are measured
    twice, once for the limits and once for the verdict, so that no text has to
    be shuffled or stored. Options: ``min_words`` and ``max_repeated_percent`` of
    the base rules, ``reach`` of the limits beyond the quartiles, and
    ``min_group``, the texts a group needs for limits of its own.
    """
    return _judged(docs, **options).select(*[f"row.`{c}`" for c in docs.columns if c != "quality"], "quality")


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return _judged(docs, **options).where("quality.kept").select("row.*")
