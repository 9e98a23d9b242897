"""Access to the input tables of a workload folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "campaign_pages",
    "campaign_catalog",
    "campaign_details",
    "campaign_series",
    "metric_history",
    "report_history",
    "web_sessions",
    "bi_conversions",
    "api_recordings",
)


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<name>.parquet` tables lazily; each access is a fresh scan."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
