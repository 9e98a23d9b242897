"""Landed campaign-list pages.

A list request is paged; the client stops at the first empty page, so a stray
non-empty page after it was never read and must not count.  An error response
lands as a page 0 with NULL `campaigns`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.times import iso_wall_time, list_cutoff
from adtrail.schemas import LIST_ENTRY_COLUMNS


def kept_pages(pages: DataFrame) -> DataFrame:
    """Pages below each fetch's lowest empty or NULL page."""
    empty = F.col("campaigns").isNull() | (F.size("campaigns") == 0)
    stops = pages.where(empty).groupBy("fetch_id").agg(F.min("page").alias("stop_page"))
    joined = pages.join(stops, "fetch_id", "left")
    return joined.where(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))).drop("stop_page")


def list_entries(pages: DataFrame) -> DataFrame:
    """One row per listed campaign of the kept pages, with its position in the page."""
    exploded = kept_pages(pages).select("fetch_id", "page", F.posexplode("campaigns").alias("pos", "c"))
    return exploded.select(
        "fetch_id",
        "page",
        "pos",
        F.col("c.id").alias("id"),
        F.col("c.name").alias("name"),
        F.col("c.is_api_campaign").alias("is_api_campaign"),
        F.col("c.tags").alias("tags"),
        F.col("c.last_edited").alias("last_edited"),
    )


def incremental_fetches(pages: DataFrame, day) -> DataFrame:
    """Pages of the incremental (edit-filtered) fetches made on `day`."""
    d = F.lit(day).cast("date")
    return pages.where(F.col("edited_after").isNotNull() & (F.to_date("fetched_at") == d))


def full_fetches(pages: DataFrame) -> DataFrame:
    """Pages of full listings (no edit filter)."""
    return pages.where(F.col("edited_after").isNull())


def incremental_entries(pages: DataFrame, day) -> DataFrame:
    """Entries of `day`'s incremental listing edited strictly after 15:00 two days before."""
    d = F.lit(day).cast("date")
    entries = list_entries(incremental_fetches(pages, day))
    return entries.where(iso_wall_time(F.col("last_edited")) > list_cutoff(d)).select(*LIST_ENTRY_COLUMNS)
