"""Choice of one landed response per key.

Responses are landed as rows `(key..., fetched_at, payload)`; an API call may be
repeated, so each key keeps its latest fetch, ties going to the greatest payload.
The choice is one hash-partitioned aggregation with map-side partial combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.payloads import is_json_object


def latest_fetch(df: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """One row per key: the `(fetched_at, payload)` of its latest fetch, ties to the greatest payload."""
    rows = df.where(F.col("payload").isNotNull())
    if where is not None:
        rows = rows.where(where)
    pick = F.max(F.struct("fetched_at", "payload")).alias("latest")
    return rows.groupBy(*keys).agg(pick).select(*keys, "latest.fetched_at", "latest.payload")


def latest_series(series: DataFrame, day=None) -> DataFrame:
    """`(id, date, fetched_at, payload)` per campaign-day; optionally one day only."""
    if day is not None:
        series = series.where(F.col("date") == F.lit(day).cast("date"))
    return latest_fetch(series, ["id", "date"])


def latest_details(details: DataFrame, valid_only: bool) -> DataFrame:
    """`(id, fetched_at, payload)` per campaign; with `valid_only`, among valid JSON objects."""
    return latest_fetch(details, ["id"], is_json_object(F.col("payload")) if valid_only else None)
