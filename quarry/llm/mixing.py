"""Mixing sources to target weights by budgets that flow down a tree.

The levels (say domain, language, source) make a tree. The root's token budget
is split among its children by weight, theirs among their children, and so on.
A node that cannot use its share, because its documents run out even after
``max_epochs`` passes, leaves the rest to its siblings; only what all siblings
together cannot use goes back to the level above. Each leaf reads its documents
in a seeded order, anew in each epoch, and stops when its budget is used up.

The order is never built for a whole leaf: documents fall into 4,096 ranges of a
seeded hash, whose token sums tell in which range the budget ends, and only
the hashes and token counts of that range are sorted; texts never are.

Defined results: nulls in a level form a node of their own; a null text counts
as empty; a document has one token at least; of identical rows any may be last
in; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import as_rows

RANGES_BITS = 12
MAX_LEAVES = 100_000


def estimated_tokens(text: str = "text") -> Column:
    """About four bytes of UTF-8 make a token."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def fill_shares(budget: float, wanted: list[tuple[float, float]]) -> list[float]:
    """Split ``budget`` by weight among (weight, capacity) siblings, none beyond its capacity."""
    shares, open_ = [0.0] * len(wanted), [i for i, (w, c) in enumerate(wanted) if w > 0 and c > 0]
    while open_ and budget > 1e-9:
        unit = budget / sum(wanted[i][0] for i in open_)
        full = [i for i in open_ if wanted[i][1] <= wanted[i][0] * unit]
        for i in full or open_:
            shares[i] = wanted[i][1] if full else wanted[i][0] * unit
        budget -= sum(shares[i] for i in full or open_)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return shares


def allocate(capacities: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for every leaf path. ``weights`` maps paths of any depth; others weigh 1."""
    def spread(path: tuple, leaves: dict[tuple, float], amount: float) -> dict[tuple, float]:
        if len(next(iter(leaves))) == len(path):
            return {path: amount}
        children: dict[tuple, dict] = {}
        for leaf, capacity in leaves.items():
            children.setdefault(leaf[:len(path) + 1], {})[leaf] = capacity
        shares = fill_shares(amount, [(weights.get(c, 1.0), sum(below.values())) for c, below in children.items()])
        return {k: v for (c, below), share in zip(children.items(), shares) for k, v in spread(c, below, share).items()}

    return spread((), dict(capacities), min(budget, sum(capacities.values()))) if capacities else {}


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], budget_share: float,
        max_epochs: int, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """Selected rows of ``docs`` plus a struct ``mix`` of the levels, ``tokens`` and ``epoch``.

    ``mix`` replaces a column of that name.
    ``levels`` maps names to columns from the root down. The budget is
    ``budget_share`` of all tokens. A row appears once for each epoch it is read in.
    There may be at most ``MAX_LEAVES`` leaves.
    """
    names = list(levels)
    keyed = as_rows(docs, mix=F.struct(
        *[levels[n].cast("string").alias(n) for n in names],
        (estimated_tokens() if tokens is None else tokens).alias("tokens")))
    per_leaf = (keyed.groupBy(*[F.col(f"mix.{n}").alias(n) for n in names])
                .agg(F.sum("mix.tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect())
    if len(per_leaf) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves; use coarser levels")
    there = {tuple(row[n] for n in names): row["tokens"] for row in per_leaf}
    given = allocate({k: v * max_epochs for k, v in there.items()}, weights, budget_share * sum(there.values()))
    plan = []
    for leaf, amount in given.items():
        full, rest = divmod(round(amount), there[leaf])
        plan.append((*leaf, int(full), int(rest)))
    leaves = docs.sparkSession.createDataFrame(
        plan, ", ".join([f"_{i} string" for i in range(len(names))] + ["_full long", "_rest long"]))

    same = F.expr(" AND ".join(f"mix.`{n}` <=> _{i}" for i, n in enumerate(names)))
    # Maps have no hash; the other columns decide.
    hashed = F.struct(*[F.col(f"row.`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind])
    order = F.xxhash64(F.lit(seed), F.col("_full"), hashed)
    read = (keyed.join(F.broadcast(leaves), same).withColumn("_order", order)
            .withColumn("_range", F.shiftrightunsigned("_order", 64 - RANGES_BITS)))
    keys = [f"_{i}" for i in range(len(names))]
    upto = Window.partitionBy(*keys).orderBy("_range")
    ends = (read.where("_rest > 0").groupBy(*keys, "_rest", "_range").agg(F.sum("mix.tokens").alias("n"))
            .withColumn("upto", F.sum("n").over(upto)).where("upto > _rest")
            .groupBy(*keys).agg(F.min(F.struct("_range", (F.col("upto") - F.col("n")).alias("before"))).alias("end"))
            .select(*[F.col(k).alias(f"e{k}") for k in keys], F.col("end._range").alias("_end"),
                    F.col("end.before").alias("_before")))
    same_leaf = F.expr(" AND ".join(f"{k} <=> e{k}" for k in keys))
    # Where in that range the budget ends: at the hash ``cut``, of whose equal rows ``fit`` are still read.
    in_order = Window.partitionBy(*[f"e{k}" for k in keys]).orderBy("_order")
    cuts = (read.join(F.broadcast(ends), same_leaf).where("_range = _end")
            .groupBy(*[f"e{k}" for k in keys], "_rest", "_end", "_before", "_order")
            .agg(F.sum("mix.tokens").alias("n"), F.max("mix.tokens").alias("each"))
            .withColumn("upto", F.col("_before") + F.sum("n").over(in_order)).where("upto > _rest")
            .groupBy(*[f"e{k}" for k in keys], "_end")
            .agg(F.min(F.struct(F.col("_order").alias("cut"), F.expr("(_rest - upto + n) div each").alias("fit"))).alias("_last_in")))
    # One row per leaf, as in the plan above.
    placed = read.join(F.broadcast(cuts), same_leaf, "left")
    before = F.expr("coalesce(_range < _end OR (_range = _end AND _order < _last_in.cut), false)")
    whole = (placed.withColumn("_last", F.col("_full") + before.cast("int"))
             .where("_last > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_last")))))
    equal = Window.partitionBy(*keys).orderBy("_order")
    partly = (placed.where("_order = _last_in.cut AND _last_in.fit > 0").withColumn("_nth", F.row_number().over(equal))
              .where("_nth <= _last_in.fit").withColumn("_epoch", F.col("_full") + 1))
    return (whole.select("row", "mix", "_epoch").unionByName(partly.select("row", "mix", "_epoch"))
            .select(*[f"row.`{c}`" for c in docs.columns if c != "mix"],
                    F.col("mix").withField("epoch", F.col("_epoch")).alias("mix")))
