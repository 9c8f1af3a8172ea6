"""Loading the stored Parquet tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Callers pass
the columns they need so the scan reads only those (the projection reaches
the Parquet reader as ``ReadSchema``); filters applied afterwards are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """The table as the source of a stream, whether it is one file or a folder of parts.

    A stream takes a single file only by a pattern, so this one matches the table alone.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


# Column lists used across jobs, in table order.
CONNECTION_NUMERIC = [
    "duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent",
    "hot", "failed_logins", "logged_in", "conn_count", "srv_count",
    "serror_rate", "rerror_rate", "same_srv_rate", "diff_srv_rate",
]
CONNECTION_TEXT = ["protocol", "service", "flag", "label"]
LINKAGE_SCORES = [
    "s_given1", "s_given2", "s_family1", "s_family2", "s_sex", "s_day",
    "s_month", "s_year", "s_zip",
]
