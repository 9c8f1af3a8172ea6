"""Which documents the whole pipeline keeps, on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from quarry.llm import exact_dedup, simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(words))


def _row(doc_id: int | None, text: str | None, source: str = "src1") -> tuple:
    return doc_id, text, "en", source, len(text or "")


def test_only_clean_first_copies_reach_the_sequences(spark, tmp_path):
    rng = random.Random(3)
    clean = {i: _text(rng, 150) for i in range(10, 50)}
    long_text = _text(rng, 3000)
    rows = [_row(i, text, f"src{i % 3}") for i, text in clean.items()]
    rows += [_row(100 + i, clean[10].replace(" ", "  ")) for i in range(30)]  # exact copies but for spaces
    rows += [_row(60, long_text), _row(61, long_text + " end"), _row(62, "start " + long_text)]
    rows += [_row(70, None), _row(71, ""), _row(72, _text(rng, 20)), _row(73, "again and " * 80)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    good = [*clean, 60]
    assert left == [sorted([*good, 61, 62, *range(100, 130)]), sorted([*good, 61, 62]), good]

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} <= set(good)
    assert len({p["doc_id"] for p in pieces}) >= 0.7 * len(good)


def test_rows_of_one_id_are_told_apart(spark):
    rng = random.Random(4)
    a, b, c = (_text(rng, 200) for _ in range(3))
    rows = [_row(1, a), _row(1, b), _row(2, a), _row(None, a), _row(None, c), _row(3, c), _row(None, None),
            _row(None, None), _row(1, b), _row(7, b), _row(None, "")]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "map('k', doc_id) AS content")
    for kept in (exact_dedup.drop_copies(docs), simhash.drop_near_copies(docs, 4, 4)):
        assert kept.columns == docs.columns
        found = sorted(((r["doc_id"], r["text"] or "") for r in kept.collect()), key=str)
        assert found == sorted([(1, a), (1, b), (3, c), (None, "")], key=str)
