"""Packing of tokenised documents into sequences of a fixed capacity.

Only the histogram of piece lengths reaches one machine; it has at most one
entry per possible length. On it runs a configuration linear program: a
configuration is a multiset of lengths that fits into one sequence, and the
program asks how often to use each so that all pieces are covered by as few
sequences as possible. Multiplicative weights stand for the dual prices of the
lengths; a knapsack dynamic program finds the configuration worth most at the
current prices, and prices fall for lengths that have been served. The
fractional solution is rounded down and the pieces left over are packed by best
fit. Spark then numbers the pieces of each length and looks up their places.

Defined results: a null text counts as empty and still takes its end token; a
document longer than the capacity is cut into full pieces, of which the first
may be shorter; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import small_batches, stored
from quarry.operators.order import running_total

#: How byte-level vocabularies split text before merging.
SPLIT = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
         r"|\s++$|\s+(?!\S)|\s")


@functools.lru_cache(2)
def _encoding(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=dict(added),
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", added: dict[str, int] | None = None) -> DataFrame:
    """(id, piece, start, length, ids): each text's token ids and ``end_id``, cut to ``capacity``.

    ``ranks`` is the content of a byte-level vocabulary file, one "token rank" a
    line; tasks get it with their code. ``added`` maps strings that are one token wherever
    they occur in a text to their ids. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    small_batches(docs)
    schema = f"{id_col} long, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, tuple((added or {}).items()))
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                start, end = 0, (ids.size - 1) % capacity + 1
                for piece in range(-(-ids.size // capacity)):
                    rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + capacity
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[id_col, "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, schema)


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length occurs in the configuration of the highest total price.

    ``lengths`` ascend. An unbounded knapsack over the capacity.
    """
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fits[room]:
            worth = value[room - lengths[:k]] + prices[:k]
            best = int(worth.argmax())
            if worth[best] > value[room]:
                value[room], choice[room] = worth[best], best
    counts, room = np.zeros(lengths.size, np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= lengths[choice[room]]
    return counts


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """The largest length left, then whatever fills the rest best."""
    counts, room = np.zeros(lengths.size, np.int64), capacity
    while True:
        open_ = np.flatnonzero((left > counts) & (lengths <= room))
        if not open_.size:
            return counts
        counts[open_[-1]] += 1
        room -= lengths[open_[-1]]


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = 300,
                   step: float = 0.05) -> list[tuple[int, dict[int, int]]]:
    """[(times, {length: count})]: configurations that use up the histogram exactly."""
    plan: list[tuple[int, dict[int, int]]] = []
    lengths = np.array(sorted(histogram), np.int64)
    need = np.array([histogram[int(x)] for x in lengths], np.int64)
    left = need.copy()

    def use(counts: np.ndarray, times: int) -> None:
        used = counts > 0
        times = min(times, int((left[used] // counts[used]).min()))
        if times > 0:
            left[used] -= times * counts[used]
            plan.append((times, {int(a): int(b) for a, b in zip(lengths[used], counts[used])}))

    open_ = lengths < capacity  # a full piece is a sequence by itself
    if open_.any():
        size, wanted = lengths[open_], need[open_].astype(float)
        weight, served, found = np.ones(size.size), np.zeros(size.size), {}
        for _ in range(rounds):
            counts = best_configuration(size, size * weight, capacity)
            times = (wanted[counts > 0] / counts[counts > 0]).min()
            key = counts.tobytes()
            found[key] = found.get(key, 0.0) + times
            served += times * counts
            weight *= np.exp(-step * times * counts / wanted)
        scale = 1 / max((served / wanted).max(), 1.0)
        for key, times in sorted(found.items(), key=lambda x: -x[1]):
            counts = np.zeros(lengths.size, np.int64)
            counts[open_] = np.frombuffer(key, np.int64)
            use(counts, int(times * scale))
    while left.any():
        use(_best_fit(lengths, left, capacity), int(left.max()))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (length, ...) plus ``sequence_id`` and ``offset``, its place there.

    No length may exceed ``capacity``. Other columns pass unchanged.
    """
    counted = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    histogram = {row["length"]: row["n"] for row in counted}
    before, total = {}, 0
    for length in sorted(histogram):
        before[length] = total
        total += histogram[length]
    places, sequence = [], 0
    for times, counts in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in counts.items():
            for _ in range(count):
                places.append((length, before[length], before[length] + times, sequence, offset))
                before[length] += times
                offset += length
        sequence += times
    # At most (configurations x lengths in one) rows, whatever the number of pieces.
    table = pieces.sparkSession.createDataFrame(
        places, "_length long, _from long, _to long, _sequence long, offset long")
    order = ["length", *[c for c in pieces.columns if c != "length"]]
    ranked = running_total(pieces, order, name="_rank")
    rank = F.col("_rank") - 1
    return (ranked.join(F.broadcast(table), (F.col("length") == F.col("_length"))
                        & (rank >= F.col("_from")) & (rank < F.col("_to")))
            .select(*pieces.columns, (F.col("_sequence") + rank - F.col("_from")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int, added: dict[str, int] | None = None) -> DataFrame:
    """Pieces of all documents with their places; token ids are kept as a checksum.

    The ids themselves follow from ``token_pieces`` whenever they are needed.
    """
    pieces = token_pieces(docs, ranks, capacity, added=added).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), capacity)
