"""Approximate session statistics: distinct visitors, revenue quantiles, sampling and top tags.

All are single aggregations with map-side partial state (HyperLogLog sketches,
quantile summaries, counts), so a hot tag never gathers its rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.times import compact_day

# Relative standard deviation of the distinct-visitor sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summaries (rank error about n / accuracy).
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def _tag_keys():
    src = F.col("trafficSource")
    return [
        compact_day(F.col("date")).alias("date"),
        src["source"].alias("source"),
        src["medium"].alias("medium"),
        src["campaign"].alias("campaign"),
    ]


def visitor_sketches(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """A HyperLogLog sketch of the visitors per session day and traffic-source triple.

    Most tags have a few visitors a day.  Their sketches stay as small as these are few,
    and only those of busy tags grow to the full size that `rsd` asks for."""
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    visitor = F.when(F.col("fullVisitorId").isNotNull(), F.xxhash64("fullVisitorId"))
    keyed = sessions.select(*_tag_keys(), visitor.alias("visitor"))
    return keyed.groupBy("date", "source", "medium", "campaign").agg(F.hll_sketch_agg("visitor", size).alias("visitors"))


def approx_distinct_visitors_by_tag(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visitors per session day and traffic-source triple."""
    est = F.greatest(F.hll_sketch_estimate("visitors"), F.lit(1)).cast("bigint")
    return visitor_sketches(sessions, rsd).select("date", "source", "medium", "campaign", est.alias("visitors_est"))


def approx_revenue_quantiles_by_source(sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of session revenue per traffic source."""
    rev = F.col("totals.totalTransactionRevenue")
    rows = sessions.where(rev.isNotNull()).select(F.col("trafficSource.source").alias("source"), rev.alias("rev"))
    q = F.percentile_approx("rev", list(QUANTILES), accuracy)
    out = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("source", "n", *[F.col("q")[i].cast("bigint").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])


def sampled_session_kpis(sessions: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Daily sessions and revenue scaled up from a Bernoulli sample of sessions."""
    kept = sessions.sample(withReplacement=False, fraction=fraction, seed=seed)
    day = compact_day(F.col("date"))
    out = kept.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("totals.totalTransactionRevenue"), F.lit(0)).alias("rev")
    )
    return out.select("date", (F.col("n") / fraction).alias("sessions_est"), (F.col("rev") / fraction).cast("double").alias("revenue_est"))


def top_session_tags(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Per session day, the `k` traffic-source triples with the most sessions.

    Counts are exact (a partial aggregation to one row per day and triple), and
    the per-day ranking runs as a grouped limit, so each day keeps only `k`
    candidates per partition before its final sort."""
    counts = sessions.groupBy(*_tag_keys()).agg(F.count(F.lit(1)).alias("count_est"))
    w = Window.partitionBy("date").orderBy(F.col("count_est").desc(), "source", "medium", "campaign")
    ranked = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    return ranked.select("date", "source", "medium", "campaign", "count_est")
