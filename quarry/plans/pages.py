"""Jobs over stored web pages (``pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import extract_link_text
from quarry.sources.tables import load


def navigation_links(spark: SparkSession, data_dir: str, ancestor: str = "nav",
                     suffix: str | None = None) -> DataFrame:
    """Every link inside the pages' navigation blocks: page, href and link text."""
    return extract_link_text(load(spark, data_dir, "pages", "page_id", "url", "html"), ancestor, suffix)


def match_places(pages: DataFrame, shops: DataFrame, suffix: str) -> DataFrame:
    """Places of one kind that pages list as links, each looked up by name among the shops.

    One row per link text that ends with ``suffix``: place, links, shops and shop_id, the smallest id of those shops.
    """
    places = extract_link_text(pages, "div", suffix).groupBy(F.col("text").alias("place")).agg(F.count(F.lit(1)).alias("links"))
    named = (shops.where(F.endswith(F.trim("name"), F.lit(suffix))).groupBy(F.trim("name").alias("place"))
             .agg(F.count(F.lit(1)).alias("shops"), F.min("_id").alias("shop_id")))
    return places.join(named, "place", "left").select("place", "links", F.coalesce("shops", F.lit(0)).alias("shops"), "shop_id")
