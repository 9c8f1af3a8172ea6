"""Ranked search: the best documents for each of a set of query texts.

A document's score for a query is the sum, over the query's terms, of a weight
that is high for rare terms times an impact that grows with the term's share of
the document. All of it is integer arithmetic, so results are the same on any
number of machines.

Documents are searched in shards. A shard keeps one list per term, ordered by
impact, and answers each query by the best position algorithm (Akbarinia,
Pacitti and Valduriez, "Best Position Algorithms for Top-k Queries", VLDB 2007):
it reads the first places not seen yet in every list and looks the documents
found there up directly, which marks their places in all the other lists. No
unseen document can score more than what the first unseen places add up to.
Once that is strictly below the last score to be returned, the shard is done; on
equality it goes on, as an unseen document could win the tie. A task carries its
best scores over to its next shard, and Spark merges the tasks' results.

Queries are served in blocks, so neither the machines' memory nor the driver's
depends on their number; shards bound it for any number of documents.

Defined results: null or blank texts have no terms and are never found; each
distinct (id, text) row of the queries is a query of its own; repeated documents
are found repeatedly; equal scores are ordered by id, a null id last; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import small_batches, stored

#: (document, term) pairs that a task searches at once, and distinct query terms of a block.
SHARD_PAIRS = 2_000_000
BLOCK_TERMS = 200_000

#: Letters and digits, and all bytes of characters beyond ASCII, belong to terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
_COUNTED = "doc long, n long, terms array<int>, times array<int>"


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """Blocks of (query id, its terms with their counts)."""
    block, terms = [], set()
    for query, text in queries.distinct().toLocalIterator():
        counts = Counter(text_terms(text))
        if block and len(terms | counts.keys()) > BLOCK_TERMS:
            yield block
            block, terms = [], set()
        block.append((query, counts))
        terms |= counts.keys()
    yield block


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(doc, n, terms, times): length of each document with terms, and how often it has each numbered one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if words := text_terms(text):
                    counts = Counter(words)
                    known = counts.keys() & number.keys()
                    rows.append((doc, len(words), [number[t] for t in known], [counts[t] for t in known]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc", "n", "terms", "times"])
    return docs.mapInArrow(count, _COUNTED)


class Best:
    """The ``size`` best (score, document) pairs so far; equal scores by ascending id, null last."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores = self.ids = np.zeros(0, np.int64)
        self.unnamed = np.zeros(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        good = scores >= max(self.last(), 1)
        scores = np.concatenate([self.scores, scores[good]])
        ids, unnamed = np.concatenate([self.ids, ids[good]]), np.concatenate([self.unnamed, unnamed[good]])
        first = np.lexsort((ids, unnamed, -scores))[:self.size]
        self.scores, self.ids, self.unnamed = scores[first], ids[first], unnamed[first]

    def last(self) -> int:
        """What a document must reach to get in."""
        return int(self.scores[-1]) if self.scores.size == self.size else 0


class Shard:
    """Documents with their terms, and each term's documents by falling impact.

    ``terms`` and ``impacts`` hold the pairs of one document after another,
    ``sizes`` how many each document has.
    """

    def __init__(self, ids: np.ndarray, unnamed: np.ndarray, sizes: np.ndarray,
                 terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        self.ids, self.unnamed, self.terms, self.impacts = ids, unnamed, terms, impacts
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(ids.size), sizes)
        order = np.lexsort((-impacts, terms))
        self.list_docs, self.list_impacts = owner[order], impacts[order]
        self.list_first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.place = np.empty(order.size, np.int64)
        self.place[order] = np.arange(order.size)
        self.seen = np.zeros(order.size, bool)
        self.scored = np.zeros(ids.size, bool)
        self.weights = np.zeros(n_terms, np.int64)

    def _look_up(self, docs: np.ndarray, best: Best) -> np.ndarray:
        """Score ``docs`` in full; returns their places in the lists of the query."""
        sizes = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(sizes)
        pairs = np.arange(ends[-1]) + np.repeat(self.first[docs] - ends + sizes, sizes)
        weights = self.weights[self.terms[pairs]]
        total = np.concatenate([[0], np.cumsum(weights * self.impacts[pairs])])
        best.add(total[ends] - total[ends - sizes], self.ids[docs], self.unnamed[docs])
        return self.place[pairs[weights > 0]]

    def search(self, query: dict[int, int], best: Best) -> int:
        """Put the query's best documents into ``best``; returns how many were looked up.

        ``query`` maps terms to weights above zero.
        """
        for term, weight in query.items():
            self.weights[term] = weight
        lists = [(int(self.list_first[t]), int(self.list_first[t + 1]), w) for t, w in query.items()]
        marked, found, depth = [], [], 16
        while True:
            # The first place of each list that has not been seen, and what those places add up to.
            open_, bound = [], 0
            for at, end, weight in lists:
                while at < end and self.seen[at]:
                    ahead = self.seen[at:min(end, at + 4096)]
                    at += ahead.size if ahead.all() else int(ahead.argmin())
                if at < end:
                    open_.append((at, end, weight))
                    bound += weight * int(self.list_impacts[at])
            if not open_ or bound < best.last():
                break
            docs = np.unique(np.concatenate([self.list_docs[at:min(end, at + depth)] for at, end, _ in open_]))
            docs = docs[~self.scored[docs]]
            self.scored[docs] = True
            places = self._look_up(docs, best)
            self.seen[places] = True
            marked.append(places)
            found.append(docs)
            lists, depth = open_, 2 * depth
        for places, docs in zip(marked, found):
            self.seen[places], self.scored[docs] = False, False
        self.weights[list(query)] = 0
        return sum(docs.size for docs in found)


def term_weight(n_docs: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))


def _search_block(docs: DataFrame, block: list[tuple[int | None, Counter]], size: int) -> DataFrame:
    """(query, doc, score): each task's best documents for every query of ``block``."""
    number = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in block))))}
    counted = stored(_count_terms(docs, number), "counted-terms")
    n_docs, n_words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = {row["term"]: term_weight(n_docs, row["count"])  # at most BLOCK_TERMS or one query's terms
              for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    wanted = [{number[t]: times * weight[number[t]] for t, times in counts.items() if weight.get(number[t])}
              for _, counts in block]
    ids = [query for query, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in wanted]

        def look(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            doc, n, terms, times = (table.column(c).combine_chunks() for c in ("doc", "n", "terms", "times"))
            sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
            relative = 25 + 75 * n.to_numpy().astype(np.int64) * n_docs // n_words
            tf = times.flatten().to_numpy().astype(np.int64)
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(relative, sizes))
            shard = Shard(doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False), sizes,
                          terms.flatten().to_numpy(), impacts, len(number))
            for query, found in zip(wanted, best):
                shard.search(query, found)

        parts, pairs = [], 0
        for batch in batches:
            parts.append(batch)
            pairs += len(batch.column(2).flatten())
            if pairs >= SHARD_PAIRS:
                look(parts)
                parts, pairs = [], 0
        if parts:
            look(parts)
        rows = [(query, None if unnamed else int(doc), int(score)) for query, found in zip(ids, best)
                for score, doc, unnamed in zip(found.scores, found.ids, found.unnamed)]
        rows_by = list(zip(*rows)) or [()] * 3
        number_of = [i for i, found in enumerate(best) for _ in range(found.scores.size)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (number_of, *rows_by)],
                                         names=["number", "query", "doc", "score"])

    return counted.mapInArrow(search, "number long, query long, doc long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, size: int = 10, doc_id: str = "doc_id",
                   query_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """(query id, rank, doc id, score): up to ``size`` documents with a score above 0 for each query."""
    small_batches(docs)
    texts = docs.select(F.col(doc_id).cast("long"), text_col)
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
    results = None
    for block in _query_blocks(queries.select(F.col(query_id).cast("long"), text_col)):
        found = (_search_block(texts, block, size).withColumn("rank", F.row_number().over(order))
                 .where(F.col("rank") <= size)
                 .select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score"))
        results = found if results is None else results.unionByName(found)
    return results
