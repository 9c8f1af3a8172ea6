"""The corpus operators over the stored tables, with production parameters.

Each job takes (spark, data_dir) and returns one row per document, page or piece.
"""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, language, mixing, packing, pii, quality, repeats, search, simhash, warc
from quarry.sources.tables import load

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BITS = 4, 4

#: The large web crawl against the other, hand-picked sources.
DOMAIN = "CASE WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END"
LANGUAGE_WEIGHTS = {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}
MIX_WEIGHTS = {("crawl",): 0.5, ("curated",): 0.5} | {
    (domain, lang): weight for domain in ("crawl", "curated") for lang, weight in LANGUAGE_WEIGHTS.items()}


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """Strings that the vocabulary's tokenizer takes for one token each, with their ids."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return {token["content"]: token["id"] for token in json.loads(path.read_text("utf-8"))["added_tokens"]}


def mix_levels() -> dict[str, Column]:
    return {"domain": F.expr(DOMAIN), "lang": F.col("lang"), "source": F.col("source")}


def replace_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for personal data.

    Give a ``key`` of your own to get the same surrogates again; else each run draws one.
    """
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return pii.replace_personal_data(docs, key or uuid.uuid4().hex)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, vocabulary(), SEQUENCE_TOKENS, added_tokens())


def archive_pages(spark: SparkSession, data_dir: str, date: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Archive all pages as WARC and list what the archives hold."""
    pages = load(spark, data_dir, "pages", "page_id", "url", "html")
    return warc.read_archives(warc.write_archives(pages, date), payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether it passes the quality rules."""
    docs = load(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return quality.judge(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "reasons")])


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among its near copies."""
    groups = simhash.group_near_copies(load(spark, data_dir, "documents", "doc_id", "text"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix of the corpus' own size, up to four epochs each."""
    docs = load(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS, budget_share=1.0, max_epochs=4).select("doc_id", "mix.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    docs = (load(spark, data_dir, "documents", "doc_id", "text", "lang")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1))
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language.predicted_language(model, docs).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return exact_dedup.group_copies(load(spark, data_dir, "documents", "doc_id", "text"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return search.best_documents(load(spark, data_dir, "documents", "doc_id", "text"),
                                 load(spark, data_dir, "benchmark", "item_id", "text"), size=10)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere."""
    found = repeats.find_repeats(load(spark, data_dir, "documents", "doc_id", "text"), width=200)
    return found.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr("aggregate(repeats, 0L, (sum, r) -> sum + r.end - r.start)").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2(repeats.kept_bytes(), 256).alias("kept_sha256"))
