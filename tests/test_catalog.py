"""Catalog maintenance laws and rename handling on the sample tables and made-up rows."""

from __future__ import annotations

import datetime as dt


from adtrail import Tables
from adtrail.operators import catalog as K
from adtrail.schemas import CATALOG_SCHEMA
from adtrail.sources.pages import list_entries

DAY = dt.date(2024, 3, 12)


def test_new_campaigns_empty_after_append(spark, sf001):
    t = Tables(spark, sf001)
    assert K.new_campaigns(t.campaign_pages, t.campaign_catalog, DAY).count() > 0
    appended = K.campaign_catalog_append(t.campaign_pages, t.campaign_catalog, DAY)
    assert K.new_campaigns(t.campaign_pages, appended, DAY).count() == 0


def test_sync_adds_each_id_once_and_second_run_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    once = K.catalog_sync(t.campaign_pages, t.campaign_catalog, DAY)
    added = once.count() - t.campaign_catalog.count()
    assert added == once.select("id").distinct().count() - t.campaign_catalog.select("id").distinct().count()
    twice = K.catalog_sync(t.campaign_pages, once, DAY)
    assert twice.count() == once.count()


def page_entry(cid, name="", ts="2024-03-01T10:00:00+00:00"):
    return (cid, name or cid.upper(), False, ["ignored"], ts)


def test_list_scan_stops_at_first_empty_page(spark):
    entry = page_entry
    rows = [
        (1, dt.datetime(2024, 3, 2), None, 0, [entry("a"), entry("b")]),
        (1, dt.datetime(2024, 3, 2), None, 1, []),
        (1, dt.datetime(2024, 3, 2), None, 2, [entry("stray")]),
        (2, dt.datetime(2024, 3, 2), None, 0, None),
        (3, dt.datetime(2024, 3, 2), None, 0, [entry("c")]),
    ]
    schema = ("fetch_id bigint, fetched_at timestamp_ntz, edited_after string, page int, "
              "campaigns array<struct<id:string,name:string,is_api_campaign:boolean,tags:array<string>,last_edited:string>>")
    got = sorted((r["fetch_id"], r["pos"], r["id"]) for r in list_entries(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (3, 0, "c")]


def test_rename_update_records_each_rename_in_edit_order(spark):
    # Made-up catalog and listing.
    catalog = spark.createDataFrame(
        [("c1", "old", ["crm"], dt.datetime(2024, 1, 1), False), ("c2", "same", None, dt.datetime(2024, 1, 1), True)],
        CATALOG_SCHEMA,
    )
    entry = page_entry
    pages = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 2), None, 0, [
            entry("c1", "newer", "2024-03-01T12:00:00.5+00:00"),
            entry("c1", "new", "2024-03-01T10:00:00+00:00"),
            entry("c2", "renamed", "2024-03-01T10:00:00+00:00"),
            entry("zz", "unknown", "2024-03-01T10:00:00+00:00"),
        ])],
        "fetch_id bigint, fetched_at timestamp_ntz, edited_after string, page int, "
        "campaigns array<struct<id:string,name:string,is_api_campaign:boolean,tags:array<string>,last_edited:string>>",
    )
    got = {r["id"]: r for r in K.campaign_rename_update(catalog, pages).collect()}
    assert set(got) == {"c1", "c2"}
    assert got["c1"]["name"] == "newer" and got["c1"]["tags"] == ["crm", "Name changes: old", "Name changes: new"]
    assert got["c1"]["last_edited"] == dt.datetime(2024, 3, 1, 12, 0, 0, 500000)
    assert got["c2"]["name"] == "renamed" and got["c2"]["tags"] is None and got["c2"]["is_api_campaign"] is True
