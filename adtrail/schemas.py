"""Declared table layouts."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Counters of one push platform, stored as a nested record.
PUSH_FIELDS = ("sent", "direct_opens", "total_opens", "bounces", "body_clicks")
PUSH_STRUCT = StructType([StructField(f, LongType()) for f in PUSH_FIELDS])
PUSH_CHANNELS = ("ios_push", "android_push")

# Flat counters of the metrics table, in declared order.
FLAT_COUNTERS = (
    "sent",
    "impressions",
    "clicks",
    "first_button_clicks",
    "second_button_clicks",
    "opens",
    "unique_opens",
    "unique_clicks",
    "delivered",
)
# Integer outcomes reported per variation, or per campaign for multi-channel sends.
OUTCOME_COUNTERS = ("conversions", "conversions1", "conversions2", "conversions3", "unique_recipients")

TAG_COLUMNS = ("utm_campaign_source", "utm_campaign_medium", "utm_campaign_name")

METRICS_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("id", StringType()),
        StructField("channel", StringType()),
        StructField("original_name", StringType()),
        *[StructField(c, StringType()) for c in TAG_COLUMNS],
        StructField("variation_name", StringType()),
        *[StructField(c, PUSH_STRUCT) for c in PUSH_CHANNELS],
        *[StructField(c, LongType()) for c in FLAT_COUNTERS],
        *[StructField(c, LongType()) for c in OUTCOME_COUNTERS],
        StructField("revenue", DoubleType()),
    ]
)
METRIC_COLUMNS = tuple(f.name for f in METRICS_SCHEMA.fields)

# Columns a report row takes from its metric rows, besides the keys.
REPORT_KEYS = ("date", "id", "original_name", *TAG_COLUMNS)
REPORT_VALUE_COLUMNS = ("channel", *PUSH_CHANNELS, *FLAT_COUNTERS, *OUTCOME_COUNTERS, "revenue")
REPORT_KPI_COLUMNS = ("GA_visit", "GA_bounces", "GA_transaction", "GA_revenue", "BI_conversion", "BI_revenue")

REPORT_SCHEMA = StructType(
    [f for f in METRICS_SCHEMA.fields if f.name != "variation_name"]
    + [StructField(c, LongType()) for c in REPORT_KPI_COLUMNS]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

# The older per-push layout: timestamp date, no id, misspelt variation column, integer revenue.
PUSH_METRICS_SCHEMA = StructType(
    [
        StructField("date", TimestampNTZType()),
        StructField("channel", StringType()),
        StructField("original_name", StringType()),
        *[StructField(c, StringType()) for c in TAG_COLUMNS],
        StructField("varation_name", StringType()),
        *[StructField(c, PUSH_STRUCT) for c in PUSH_CHANNELS],
        *[StructField(c, LongType()) for c in OUTCOME_COUNTERS],
        StructField("revenue", LongType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("last_edited", TimestampNTZType()),
        StructField("is_api_campaign", BooleanType()),
    ]
)
CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)

LIST_ENTRY_COLUMNS = ("fetch_id", "page", "pos", "id", "name", "is_api_campaign", "tags", "last_edited")

# Daily statistics response.  Variation entries and outcomes stay variants so that
# absent, null, quoted and fractional values remain distinguishable; the channel map
# keeps the payload's key order.
SERIES_PAYLOAD_SCHEMA = (
    "struct<data: array<struct<time: string, messages: map<string, array<variant>>, "
    "conversions: variant, conversions1: variant, conversions2: variant, conversions3: variant, "
    "unique_recipients: variant, revenue: variant>>, message: string>"
)

DETAILS_PAYLOAD_SCHEMA = (
    "struct<created_at: string, updated_at: string, first_sent: string, last_sent: string, "
    "archived: boolean, draft: boolean, name: string, description: string, schedule_type: string, "
    "channels: array<string>, tags: array<string>, messages: map<string, string>, message: string>"
)
