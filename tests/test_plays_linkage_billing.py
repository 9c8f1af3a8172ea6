"""Listening, record-linkage and billing jobs against SQL and recorded values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quarry.operators import billing as ops

from quarry.operators import billing as B
from quarry.plans import billing, linkage, plays
from tests.oracle import assert_same, duckdb_result

SQL_CASES = [
    (plays.read_lookup_artists, plays.READ_LOOKUP_ARTISTS_SQL),
    (plays.canonicalize_artists, plays.CANONICALIZE_ARTISTS_SQL),
    (plays.five_number_summary, plays.FIVE_NUMBER_SUMMARY_SQL),
    (linkage.linkage_missing_stats, linkage.LINKAGE_MISSING_STATS_SQL),
    (linkage.linkage_class_contrast, linkage.LINKAGE_CLASS_CONTRAST_SQL),
    (linkage.link_person_records, linkage.LINK_PERSON_RECORDS_SQL),
    (billing.bill_accounts, billing.BILL_ACCOUNTS_SQL),
    (billing.compare_tariffs, billing.COMPARE_TARIFFS_SQL),
    (billing.allocate_tiers, billing.ALLOCATE_TIERS_SQL),
    (billing.itemized_charges, billing.ITEMIZED_CHARGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf0001, odd, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)
    assert_same(job(spark, odd), sql, odd)


def test_approx_quantiles_rank_error(spark, sf001):
    got = plays.approx_play_quantiles(spark, sf001).toPandas().set_index("artist_id")
    raw = duckdb_result("SELECT artist_id, play_count FROM plays", sf001)
    for artist, grp in raw.groupby("artist_id"):
        vals = sorted(grp.play_count)
        n = len(vals)
        row = got.loc[artist]
        assert row.n == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            assert v in vals
            target = -(-q * n // 1)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _tariff(spark, bounds, rates, component="energy"):
    rows, lo = [], 0
    for tier, (hi, rate) in enumerate(zip(bounds, rates), start=1):
        rows.append(("t", tier, lo, hi, component, Decimal(str(rate))))
        lo = hi
    return rows


def test_recorded_bills(spark):
    """Bills recorded for the worksheet tariffs: 17/31/open at 2.2/2.9/3.6 and others."""
    schema = "tariff string, tier int, lo bigint, hi bigint, component string, rate decimal(18,4)"
    cases = [
        ((17, 31, None), (2.2, 2.9, 3.6), [(8, "17.6"), (20, "46.1"), (100, "326.4")]),
        ((36, 60, None), (2.9, 3.85, 6.7), [(19, "55.1")]),
        ((23, 40, None), (3.1, 3.72, 4.65), [(10, "31.0")]),
    ]
    for bounds, rates, expected in cases:
        tariffs = spark.createDataFrame(_tariff(spark, bounds, rates), schema)
        pairs = spark.createDataFrame([(i, None, None, u, "t") for i, (u, _) in enumerate(expected)],
                                      "account_id long, read_at timestamp_ntz, prev_read_at timestamp_ntz, "
                                      "usage long, tariff string").withColumn("read_at", B.F.current_timestamp().cast("timestamp_ntz"))
        got = {r["account_id"]: r["amount"] for r in B.bill(pairs.drop("prev_read_at"), tariffs).collect()}
        for i, (_, amount) in enumerate(expected):
            assert got[i] == Decimal(amount).quantize(Decimal("0.0001"))


def test_two_component_bill_and_bands(spark):
    schema = "tariff string, tier int, lo bigint, hi bigint, component string, rate decimal(18,4)"
    rows = _tariff(spark, (17, 31, None), (1.75, 2.3, 3.0), "energy") + \
        _tariff(spark, (17, 31, None), (0.45, 0.6, 0.6), "network")
    tariffs = spark.createDataFrame(rows, schema)
    pairs = spark.createDataFrame([(1, 20, "t")], "account_id long, usage long, tariff string") \
        .withColumn("read_at", B.F.lit(None).cast("timestamp_ntz"))
    items = {(r["component"], r["tier"]): r["amount"] for r in B.itemize(pairs, tariffs).collect()}
    assert items[("energy", 1)] == Decimal("29.7500") and items[("energy", 2)] == Decimal("6.9000")
    assert items[("network", 1)] == Decimal("7.6500") and items[("network", 2)] == Decimal("1.8000")
    assert sum(items.values()) == Decimal("46.1000")
    for usage, want in [(0, (0, 0, 0)), (17, (17, 0, 0)), (20, (17, 3, 0)), (31, (17, 14, 0)), (32, (17, 14, 1))]:
        p = spark.createDataFrame([(1, usage, "t")], "account_id long, usage long, tariff string") \
            .withColumn("read_at", B.F.lit(None).cast("timestamp_ntz"))
        got = sorted((r["tier"], r["units"]) for r in B.allocate(p, tariffs).collect())
        assert tuple(u for _, u in got) == want


def test_units_sum_to_usage(spark, sf001):
    units = billing.allocate_tiers(spark, sf001).groupBy("account_id", "read_at").sum("units")
    bills = billing.bill_accounts(spark, sf001)
    joined = bills.join(units, ["account_id", "read_at"])
    assert joined.where("usage != `sum(units)`").count() == 0


def test_readings_at_one_instant_are_billed_apart(spark):
    # Made-up readings: three at the same time make two equal pairs.
    readings = spark.sql("""SELECT 1L AS account_id, 'a' AS tariff, timestamp_ntz'2024-01-01 00:00:00' AS read_at, r AS reading
                            FROM VALUES (10L), (20L), (30L) AS t(r)""")
    tariffs = spark.sql("SELECT 'a' AS tariff, 1 AS tier, 0L AS lo, CAST(NULL AS BIGINT) AS hi, 'energy' AS component, "
                        "CAST(2 AS DECIMAL(18,4)) AS rate")
    rows = ops.bill(ops.usage_pairs(readings), tariffs).collect()
    assert [float(r["amount"]) for r in rows] == [20.0, 20.0]


def test_recommended_artists_are_new_and_best(spark, sf0001, tmp_path):
    rows = plays.recommend_artists(spark, sf0001, output=str(tmp_path / "vectors")).collect()
    vectors = lambda name, key: {r[key]: r["features"] for r in spark.read.parquet(str(tmp_path / f"vectors_{name}")).collect()}
    artists, listeners = vectors("artists", "item"), vectors("listeners", "user")
    had: dict[int, set] = {}
    for r in plays.canonicalize_artists(spark, sf0001).collect():
        had.setdefault(r["listener_id"], set()).add(r["artist_id"])
    got: dict[int, dict] = {}
    for r in rows:
        got.setdefault(r["listener_id"], {})[r["artist_id"]] = r["score"]
    assert sum(len(x) for x in got.values()) == len(rows)
    for listener, played in had.items():
        left = {a: sum(x * y for x, y in zip(listeners[listener], v)) for a, v in artists.items() if a not in played}
        want = sorted(left.values(), reverse=True)[:10]
        found = got.get(listener, {})
        assert not played & found.keys()
        assert sorted(found.values(), reverse=True) == pytest.approx(want, abs=1e-5)
