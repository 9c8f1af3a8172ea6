"""Billing jobs over ``meter_readings`` and the ``tariffs`` price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import billing as B
from quarry.session import fresh_path
from quarry.sources.tables import load

PAIRS_SQL = """p AS (SELECT account_id, read_at,
      lag(read_at) OVER w AS prev_read_at, abs(reading - lag(reading) OVER w) AS usage, tariff
    FROM (SELECT DISTINCT * FROM meter_readings WHERE reading IS NOT NULL)
    WINDOW w AS (PARTITION BY account_id ORDER BY read_at, reading, tariff NULLS FIRST)),
u AS (SELECT * FROM p WHERE prev_read_at IS NOT NULL AND tariff IN (SELECT tariff FROM tariffs))"""

UNITS_SQL = "CASE WHEN usage > lo THEN (CASE WHEN hi IS NULL THEN usage ELSE least(usage, hi) END) - lo ELSE 0 END"

ITEMIZED_CHARGES_SQL = f"""WITH {PAIRS_SQL}
SELECT account_id, read_at, component, tier, CAST({UNITS_SQL} AS BIGINT) AS units, rate,
       CAST(CAST({UNITS_SQL} AS DECIMAL(20,0)) * rate AS DECIMAL(38,4)) AS amount
FROM u JOIN tariffs USING (tariff)"""

ALLOCATE_TIERS_SQL = f"""WITH {PAIRS_SQL}
SELECT account_id, read_at, tier, CAST({UNITS_SQL} AS BIGINT) AS units
FROM u JOIN (SELECT DISTINCT tariff, tier, lo, hi FROM tariffs) b USING (tariff)"""

BILL_ACCOUNTS_SQL = f"""WITH {PAIRS_SQL}
SELECT account_id, read_at, prev_read_at, CAST(usage AS BIGINT) AS usage, tariff,
       CAST(sum(CAST({UNITS_SQL} AS DECIMAL(20,0)) * rate) AS DECIMAL(38,4)) AS amount
FROM u JOIN tariffs USING (tariff) GROUP BY 1, 2, 3, 4, 5"""


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_pairs(load(spark, data_dir, "meter_readings", "account_id", "tariff", "read_at", "reading"))


def _tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tariffs")


def bill_accounts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bill every pair of consecutive readings under its tariff; written as a table."""
    path = output or fresh_path(spark, "bills")
    B.bill(_pairs(spark, data_dir), _tariffs(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def allocate_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each billed usage per tariff band, empty bands included."""
    return B.allocate(_pairs(spark, data_dir), _tariffs(spark, data_dir))


def itemized_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, rate and exact amount per billed usage, band and price component."""
    return B.itemize(_pairs(spark, data_dir), _tariffs(spark, data_dir))


COMPARE_TARIFFS_SQL = f"""WITH {PAIRS_SQL},
priced AS (SELECT u.account_id, u.tariff AS own, t.tariff,
                  CAST(sum(CAST({UNITS_SQL} AS DECIMAL(20,0)) * rate) AS DECIMAL(38,4)) AS amount
           FROM u, tariffs t GROUP BY 1, 2, 3),
sums AS (SELECT account_id, tariff, sum(amount) AS amount,
                sum(CASE WHEN own = tariff THEN amount ELSE 0 END) AS own FROM priced GROUP BY 1, 2)
SELECT account_id, tariff, CAST(amount AS DECIMAL(38,4)) AS amount,
       CAST(amount - sum(own) OVER (PARTITION BY account_id) AS DECIMAL(38,4)) AS difference FROM sums"""


def compare_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account would have paid under every tariff, against what it was billed."""
    return B.compare(_pairs(spark, data_dir), _tariffs(spark, data_dir))
