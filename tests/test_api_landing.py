"""Landing of API responses, from a made-up service and from recorded replies."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb

from adtrail.plans import jobs
from adtrail.sources.api import ATTEMPTS, land_campaign_data, live_client

DAY = dt.date(2024, 3, 5)


def made_up_service():
    """Ten full pages of two campaigns each; the made-up ids say how a campaign's requests end."""

    def fetch(request: str) -> tuple[int, str | None]:
        path, query = request.split("?")
        if path.endswith("list"):
            page = int(query.split("&")[0].removeprefix("page="))
            assert query.endswith("last_edit.time[gt]=2024-03-03T15:00:00")
            rows = [{"id": f"c{page}", "name": f"240305_sale {page}$1$crm$2"}, {"id": ["", "broken", "refused"][page % 3], "name": "240304_other"}]
            return 200, json.dumps({"campaigns": rows if page < 10 or page == 11 else []})
        if "refused" in query:
            return 429, '{"message": "Rate limit exceeded"}'
        return 200, '{"data": [' if "broken" in query else json.dumps({"asked": query})

    return fetch


def test_waves_end_at_the_first_empty_page(spark, scratch_dir):
    runs = spark.createDataFrame([(7, DAY)], "run_id long, day date")
    catalog = spark.createDataFrame([("stored", "240305_x"), ("stored", "240305_x"), ("old", "240301_x"), (None, "240305_x")], "id string, name string")
    out = land_campaign_data(runs, catalog, live_client(made_up_service(), 3), scratch_dir).collect()
    assert sum(r["kind"] == "list" for r in out) == 11 and all(r["attempts"] == 1 for r in out if r["kind"] == "list")
    failed = {r["request"]: (r["attempts"], r["last_status"]) for r in out if not r["landed"]}
    assert failed == {"campaigns/details?campaign_id=broken": (ATTEMPTS, 200), "campaigns/details?campaign_id=refused": (ATTEMPTS, 429)}
    pages = spark.read.parquet(f"{scratch_dir}/campaign_pages").collect()
    assert sorted((r["fetch_id"], r["page"], len(r["campaigns"])) for r in pages) == [(7, i, 2 if i < 10 else 0) for i in range(11)]
    listed = {f"c{i}" for i in range(10)}
    assert {r["id"] for r in spark.read.parquet(f"{scratch_dir}/campaign_details").collect()} == listed
    series = spark.read.parquet(f"{scratch_dir}/campaign_series").collect()
    assert {(r["id"], r["date"]) for r in series} == {(i, DAY) for i in listed | {"stored"}} and len(series) == 11
    assert land_campaign_data(runs.where("false"), catalog, live_client(made_up_service(), 3), scratch_dir).count() == 0


def test_recorded_runs_match_a_sequential_client(spark, sf001, scratch_dir):
    out = {(r["run_id"], r["request"]): r for r in jobs.api_response_landing(spark, sf001, scratch_dir).collect()}
    replies: dict = {}
    rows = duckdb.sql(f"SELECT run_id, day, request, status, body FROM '{os.path.join(sf001, 'api_recordings.parquet')}' ORDER BY attempt").fetchall()
    for run, day, request, status, body in rows:
        replies.setdefault((run, request), []).append((status, body))

    def first_usable(run: int, request: str, key: str | None = None) -> dict | None:
        for status, body in replies.get((run, request), []):
            try:
                reply = json.loads(body) if status == 200 else None
            except (TypeError, ValueError):
                continue
            if isinstance(reply, dict) and (key is None or reply.get(key) is not None):
                return reply
        return None

    wanted: dict = {}
    catalog = duckdb.sql(f"SELECT DISTINCT id, name FROM '{os.path.join(sf001, 'campaign_catalog.parquet')}'").fetchall()
    for run, day in sorted({(r[0], r[1]) for r in rows}):
        listed, page = [], 0
        while True:
            request = f"campaigns/list?page={page}&last_edit.time[gt]={day - dt.timedelta(days=2)}T15:00:00"
            reply = first_usable(run, request, "campaigns")
            wanted[run, request] = reply is not None
            if not reply or not reply["campaigns"]:
                break
            listed += [(c["id"], c["name"]) for c in reply["campaigns"] if c["id"]]
            page += 1
        asked = [f"campaigns/details?campaign_id={i}" for i, _ in listed]
        asked += [f"campaigns/data_series?campaign_id={i}&length=1&ending_at={day}" for i, n in listed + catalog if i and n and n.startswith(day.strftime("%y%m%d_"))]
        wanted |= {(run, request): first_usable(run, request) is not None for request in asked}
    assert {k: r["landed"] for k, r in out.items()} == wanted
    assert 0 < sum(not x for x in wanted.values()) < len(wanted) / 10
    landed = sum(x for (_, request), x in wanted.items() if "/details" in request)
    assert spark.read.parquet(f"{scratch_dir}/campaign_details").count() == landed
