"""Checks and decoding of landed JSON responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.schemas import DETAILS_PAYLOAD_SCHEMA, SERIES_PAYLOAD_SCHEMA


def is_json_object(payload: Column) -> Column:
    """True for a complete JSON object; false for invalid or non-object JSON."""
    return F.json_object_keys(payload).isNotNull()


def series(payload: Column) -> Column:
    return F.from_json(payload, SERIES_PAYLOAD_SCHEMA)


def details(payload: Column) -> Column:
    return F.from_json(payload, DETAILS_PAYLOAD_SCHEMA)
