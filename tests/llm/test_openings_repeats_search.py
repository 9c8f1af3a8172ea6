"""Conversation openings, repeated passages and ranked search against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import prefixes, repeats, search

TURNS = "conv_id long, turn long, role string, text string, node string, depth int, sequence string"


def _trie(said: dict) -> set:
    """The expected nodes of conversations given as tuples of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in filter(None, members):
        children[path[:-1]].append(path)
    low = lambda convs: min((c for c in convs if c is not None), default=None)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = ((len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
                       + sum(saved[c] for c in children[path]))
        ends = ",".join(str(c) for c in sorted(c for c in members[path] if c is not None and said[c] == path))
        rows.add((low(members[path]), len(path), low(members[path[:-1]]) if path else None, len(members[path]),
                  len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _found_trie(turns, conversations=None) -> list:
    nodes, ends = prefixes.prefix_trie(turns, conversations)
    return [tuple(r) for r in nodes.join(prefixes.digest_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(prefixes.NO_ENDS))).collect()]


def test_openings(spark):
    # Made-up chats: shared openings, copies, one that another continues, null values, a null id, a silent one.
    rng = random.Random(3)
    said = {c: tuple((("user", "assistant")[i % 2], rng.choice(["hi", "", "what is ü?"]) + " " * (i > 3))
                     for i in range(rng.randint(1, 6))) for c in range(60)}
    said |= {60: said[0], 61: said[0], 62: said[0][:1], 63: (("", ""),), None: (*said[1], ("user", "x" * 50_000))}
    rows = [(c, None if i == 0 else i, role or None, text or None, "n", 1, "s")
            for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(_found_trie(turns), key=str) == sorted(_trie(said), key=str)
    ids = spark.createDataFrame([(c,) for c in [*said, 99, 99]], "conv_id long")
    assert sorted(_found_trie(turns, ids), key=str) == sorted(_trie(said | {99: ()}), key=str)
    nothing = turns.where("false")
    assert _found_trie(nothing) == []
    assert _found_trie(nothing, ids.where("conv_id = 99")) == [(99, 0, None, 1, 0, 1, 0, hashlib.sha256(b"99").hexdigest())]


def _without_repeats(texts: list[bytes], width: int) -> list[tuple[bytes, list]]:
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for text in texts:
        runs = []
        for i in range(len(text) - width + 1):
            if seen[text[i:i + width]] > 1:
                if runs and runs[-1][1] >= i:
                    runs[-1][1] = i + width
                else:
                    runs.append([i, i + width])
        kept, at = b"", 0
        for start, end in [*runs, [len(text), len(text)]]:
            kept, at = kept + text[at:start], end
        out.append((kept, [tuple(r) for r in runs]))
    return out


@pytest.mark.parametrize("largest_bucket", [repeats.BUCKET_KINDS, 1])
def test_repeated_passages(spark, monkeypatch, largest_bucket):
    # Made-up texts: shared passages just below and above the width, copies, one edited copy, a text of one
    # letter, one that repeats itself, accents that a cut may split, null and empty ones.
    monkeypatch.setattr(repeats, "BUCKET_KINDS", largest_bucket)
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (150, 199, 205, 260, 700)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(shared) + prose(rng.randint(0, 300)) for _ in range(60)]
    texts += [texts[0]] * 3 + [texts[1][:200] + "#" + texts[1][200:], "a" * 900, "a" * 450, shared[4] * 2, None, "", "é"]
    texts.append(prose(300_000) + shared[3])
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1), (None, texts[2], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, bucket int")
    want = Counter((doc, kept, tuple(runs)) for (doc, *_), (kept, runs) in zip(
        rows, _without_repeats([(t or "").encode() for _, t, *_ in rows], 200)))
    found = repeats.find_repeats(docs).select("doc_id", repeats.kept_bytes(), "repeats").collect()
    assert Counter((r[0], bytes(r[1]), tuple(tuple(x) for x in r[2])) for r in found) == want
    assert repeats.find_repeats(docs.where("false")).count() == 0


def test_string_identifiers():
    rng = random.Random(5)
    text = bytes(rng.choice(b"ab") for _ in range(3000))
    for depth, ids in zip((8, 16, 64), repeats.bucket_ids(text, (8, 16, 64))):
        strings = [text[i:i + depth] for i in range(len(text) - depth + 1)]
        assert len(ids) == len(strings) and len(set(ids.tolist())) == len(set(strings)) == len(set(zip(ids.tolist(), strings)))


def _ranking(docs: list, queries: list, size: int) -> set:
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    rows = set()
    for query, text in queries:
        scores = []
        for doc, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * sum(c.values()) * n_docs // n_words)))
                        for t in terms(text) if c[t])
            scores.append((-score, doc is None, doc))
        rows |= {(query, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scores)[:size]) if score}
    return rows


@pytest.mark.parametrize("shard_pairs, block_terms", [(search.SHARD_PAIRS, search.BLOCK_TERMS), (50, 5)])
def test_ranked_search(spark, monkeypatch, shard_pairs, block_terms):
    # Made-up texts with many ties, a very long one, null and blank ones, a null id and a repeated query.
    monkeypatch.setattr(search, "SHARD_PAIRS", shard_pairs)
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rng = random.Random(6)
    words = ["The", "the", "Äpfel", "äpfel", "x1", "rare", "of", "and-so", "b"]
    text = lambda n: " ".join(rng.choice(words[:rng.randint(1, 9)]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 12))) for i in range(300)] + [(300, text(50_000)), (301, None), (302, " \n"), (None, "rare")]
    queries = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, "missing"), (22, "")]
    frame = lambda rows, schema: spark.createDataFrame([(*r, 1) for r in rows], schema)
    left = frame(docs, "doc_id long, text string, n int").repartition(3)
    right = frame([*queries, queries[0]], "item_id long, text string, n int")
    found = [tuple(r) for r in search.best_documents(left, right, 10).collect()]
    assert len(found) == len(set(found)) and set(found) == _ranking(docs, queries, 10)
    assert search.best_documents(left.where("false"), right).count() == 0
    assert search.best_documents(left, right.where("false")).count() == 0


def test_search_stops_early():
    """A query whose best documents lead all lists looks only a few of them up."""
    n = 20_000
    ids = np.arange(n)
    impacts = np.repeat(np.where(ids < 20, 1000 - ids, 10), 2)
    shard = search.Shard(ids, np.zeros(n, bool), np.full(n, 2), np.tile([0, 1], n), impacts, 2)
    for _ in range(2):  # a search leaves no marks behind
        best = search.Best(10)
        assert shard.search({0: 3, 1: 5}, best) < 100
        assert best.ids.tolist() == list(range(10)) and best.scores[0] == 8000
