"""The streamed catalog, with the pages of a fetch arriving one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from adtrail.schemas import CATALOG_SCHEMA
from adtrail.streaming.pipelines import catalog_upsert_stream

PAGE = (
    "fetch_id long, fetched_at timestamp_ntz, edited_after string, page int, "
    "campaigns array<struct<id: string, name: string, is_api_campaign: boolean, tags: array<string>, last_edited: string>>"
)
AT = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 3, 1, 0)])
def test_a_stray_page_stays_out_in_any_order(spark, scratch_dir, order):
    # Made-up pages: the first fetch ends at page 1, so that its page 2 is a stray one.
    entry = lambda cid, name, day: (cid, name, False, None, f"2024-03-0{day}T10:00:00+00:00")
    pages = [
        (1, AT, None, 0, [entry("a", "first", 1), entry("b", "new", 1)]),
        (1, AT, None, 1, []),
        (1, AT, None, 2, [entry("a", "stray", 9), entry("c", "stray", 9)]),
        (2, AT, None, 0, [entry("a", "second", 2)]),
        (3, AT, None, 0, None),
    ]
    catalog = spark.createDataFrame([("a", "old", None, AT, False), ("z", "kept", None, AT, False)], CATALOG_SCHEMA)
    for i in order:
        spark.createDataFrame([pages[i]], PAGE).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        source = spark.readStream.schema(PAGE).parquet(f"{scratch_dir}/in")
        got = catalog_upsert_stream(source, catalog, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert {(r["id"], r["name"]) for r in got.collect()} == {("a", "second"), ("b", "new"), ("z", "kept")}
    assert got.count() == 3
