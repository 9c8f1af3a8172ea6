"""Tiered billing: usage from cumulative meter readings, units per band, exact charges.

A tariff is a table (tariff, tier, lo, hi, component, rate): band (lo, hi]
of each price component, hi NULL for the open top band. Units of a usage x
in a band are 0 when x <= lo, x - lo inside and hi - lo above. Money stays
in decimals throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(38,4)"


def usage_pairs(readings: DataFrame) -> DataFrame:
    """Consecutive readings per account as usage: (account_id, read_at, prev_read_at, usage, tariff).

    NULL readings are dropped and exact repeated rows kept once; ties on
    read_at are ordered by the smaller reading. Usage is the absolute
    difference, so a replaced meter that restarts lower still bills the gap.
    The tariff is the later reading's.
    """
    clean = readings.where(F.col("reading").isNotNull()).distinct()
    w = Window.partitionBy("account_id").orderBy("read_at", "reading", F.col("tariff").asc_nulls_first())
    prev = clean.withColumn("_prev", F.lag("reading").over(w)).withColumn("prev_read_at", F.lag("read_at").over(w))
    return (prev.where(F.col("_prev").isNotNull())
            .select("account_id", "read_at", "prev_read_at",
                    F.abs(F.col("reading") - F.col("_prev")).cast("long").alias("usage"), "tariff"))


def band_units(usage, lo, hi):
    """Units of ``usage`` that fall in band (lo, hi]; NULL hi is unbounded."""
    top = F.when(hi.isNull(), usage).otherwise(F.least(usage, hi))
    return F.when(usage > lo, top - lo).otherwise(F.lit(0)).cast("long")


def with_bands(pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """Every usage pair against every band of its tariff (unknown tariffs drop out).

    The tariff table is a fixed, small price list, so it is broadcast.
    """
    return pairs.join(F.broadcast(bands), "tariff")


def allocate(pairs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """(account_id, read_at, tier, units): one row per pair and band of its tariff."""
    bands = tariffs.select("tariff", "tier", "lo", "hi").distinct()
    return with_bands(pairs, bands).select(
        "account_id", "read_at", "tier", band_units(F.col("usage"), F.col("lo"), F.col("hi")).alias("units"))


def itemize(pairs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """(account_id, read_at, component, tier, units, rate, amount) per pair and tariff row."""
    rows = with_bands(pairs, tariffs.select("tariff", "tier", "lo", "hi", "component", "rate"))
    units = band_units(F.col("usage"), F.col("lo"), F.col("hi"))
    return rows.select("account_id", "read_at", "component", "tier", units.alias("units"), "rate",
                       (units.cast("decimal(20,0)") * F.col("rate")).cast(AMOUNT).alias("amount"))


def bill(pairs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """One row per usage pair with its total charge over all components and bands.

    Each tariff's bands form one array, so a pair is priced in its own row and
    equal pairs stay apart.
    """
    bands = tariffs.groupBy("tariff").agg(F.collect_list(F.struct("lo", "hi", "rate")).alias("_bands"))
    charge = F.aggregate("_bands", F.lit(0).cast(AMOUNT), lambda total, band: (
        total + (band_units(F.col("usage"), band["lo"], band["hi"]).cast("decimal(20,0)") * band["rate"]).cast(AMOUNT)
    ).cast(AMOUNT))
    return with_bands(pairs, bands).select(*pairs.columns, charge.alias("amount"))


def compare(pairs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """(account_id, tariff, amount, difference): all usage of an account priced under every tariff.

    ``difference`` is to what the account owes under the tariffs it had. Usage
    without a known tariff of its own is left out everywhere.
    """
    names = [row["tariff"] for row in tariffs.select("tariff").distinct().orderBy("tariff").collect()]  # a price list
    known = pairs.where(F.col("tariff").isin(names)).select("account_id", "usage", F.col("tariff").alias("own"))
    priced = bill(known.withColumn("tariff", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>"))), tariffs)
    own = F.when(F.col("own") == F.col("tariff"), F.col("amount")).otherwise(F.lit(0).cast(AMOUNT))
    sums = priced.groupBy("account_id", "tariff").agg(F.sum("amount").cast(AMOUNT).alias("amount"), F.sum(own).alias("own"))
    owed = F.sum("own").over(Window.partitionBy("account_id"))
    return sums.select("account_id", "tariff", "amount", (F.col("amount") - owed).cast(AMOUNT).alias("difference"))
