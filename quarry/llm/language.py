"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of each language in one pass; every task adds up its
own counts first, so what is shuffled is at most languages x buckets numbers a
task. The table of log-probabilities goes to the tasks, which
score each text by summing the rows of the n-grams that occur in it.

Defined results: a null text, or one without a letter, is ``und`` with score 0,
and so is every text when nothing was learned. Equal scores go to the language
that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BUCKET_BITS = 15
GRAMS = (1, 2, 3)
#: The model is languages x 2^BUCKET_BITS numbers of 4 bytes; this bounds it to 128 MB.
MAX_LANGUAGES = 1000
_SLICE = 1 << 20


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of the lower-cased text, a slice at a time."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    for n in GRAMS:
        for at in range(0, points.size - n + 1, _SLICE):
            part = points[at:at + _SLICE + n - 1]
            mixed = np.full(part.size - n + 1, n, np.uint32)
            for i in range(n):
                mixed = (mixed ^ part[i:part.size - n + 1 + i]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            yield mixed >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prior: np.ndarray     # log-probability of each language
    log_prob: np.ndarray  # buckets x languages

    def scores(self, text: str) -> np.ndarray:
        """Log-likelihood of each language, each distinct bucket looked up once."""
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for buckets in gram_buckets(text):
            counts += np.bincount(buckets, minlength=counts.size)
        seen = np.flatnonzero(counts)
        return self.prior + counts[seen] @ self.log_prob[seen]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        scores = self.scores(text)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows that have a language; at most ``MAX_LANGUAGES`` of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for pdf in batches:
            for lang, text in zip(pdf["lang"], pdf["text"]):
                own = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                own[-1] += 1  # documents
                for buckets in gram_buckets(text or ""):
                    own[:-1] += np.bincount(buckets, minlength=own.size - 1)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    summed = (rows.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang")
              .agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
              .limit(MAX_LANGUAGES + 1).toPandas().sort_values("lang"))
    if len(summed) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(summed)))
    for i, (buckets, n) in enumerate(zip(summed["bucket"], summed["n"])):
        table[np.asarray(buckets, int), i] = n
    documents, grams = table[-1], table[:-1] + smoothing
    return LanguageModel(list(summed["lang"]), np.log(np.maximum(documents, 1) / max(documents.sum(), 1)),
                         np.log(grams / grams.sum(0)).astype(np.float32))


def predicted_language(model: LanguageModel, docs: DataFrame, text_col: str = "text") -> Column:
    """Struct column (lang, score) of the text column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])
    return predict(text_col)
