"""Writing results: Parquet tables, JSON Lines, text lines and small reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("quarry")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store a table; by default fail when the path exists. Returns it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store rows as JSON Lines (one object per row; NULL fields are left out)."""
    df.write.mode(mode).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Store one line per row from a string column."""
    df.select(column).write.mode(mode).text(path)


def write_report(spark: SparkSession, path: str, figures: dict) -> dict:
    """Log a job's figures and store them as one JSON line at ``path``."""
    log.warning("report %s: %s", path, json.dumps(figures, sort_keys=True))
    spark.createDataFrame([(json.dumps(figures, sort_keys=True),)], "value string") \
        .coalesce(1).write.text(path)
    return figures
