"""Landing of campaign-API responses as raw tables.

A load runs in waves, as each needs what the one before it found: list pages until the
first empty one, then the details of every listed campaign and the day's statistics of
its one-off campaigns.  A wave is a DataFrame of requests that a client answers in
parallel; what was refused is sent again in the next attempt.  Only the first usable
reply to a request lands, and each attempt is kept on shared storage, so that a lost
executor repeats no request that was answered before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.payloads import is_json_object
from adtrail.functions.tags import one_off_day
from adtrail.functions.times import list_cutoff
from adtrail.scratch import stored
from adtrail.sinks.writers import append
from adtrail.sources.pages import list_entries

#: Answers requests (`run_id`, `request`, `attempt`): the same columns with `received_at`, `status` and `body`.
Client = Callable[[DataFrame], DataFrame]

REPLY_SCHEMA = "run_id long, request string, attempt int, received_at timestamp_ntz, status int, body string"
LIST_REPLY = "campaigns array<struct<id: string, name: string, is_api_campaign: boolean, tags: array<string>, last_edited: string>>"
ATTEMPTS = 4
PAGES_AT_ONCE = 8


def live_client(fetch: Callable[[str], tuple[int, str | None]], tasks: int) -> Client:
    """A client that calls `fetch` for each request's path and query, in `tasks` tasks.

    `fetch` returns the HTTP status and the body; credentials, time limits and the pace of
    a task are its own affair."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [(*fetch(request), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for request in batch["request"]]
            status, body, at = zip(*replies) if replies else ((), (), ())
            yield batch[["run_id", "request", "attempt"]].assign(received_at=pd.Series(at, batch.index, "datetime64[us]"), status=status, body=body)

    return lambda requests: requests.repartition(tasks).mapInPandas(call, REPLY_SCHEMA)


def recorded_client(recordings: DataFrame) -> Client:
    """A client that answers from recorded replies; requests that were not recorded get none."""
    replies = recordings.select("run_id", "request", "attempt", "received_at", "status", "body")
    return lambda requests: replies.join(requests, ["run_id", "request", "attempt"], "left_semi")


def _asked(requests: DataFrame, client: Client, usable: Column) -> DataFrame:
    """`requests` (run_id, request and more) with `attempts`, the last one's `last_status`, and from the
    first usable reply `body` and `received_at`; without one, `body` is NULL and the last reply tells the time."""
    left, waves = requests.select("run_id", "request"), []
    for attempt in range(ATTEMPTS):
        replies = stored(client(left.withColumn("attempt", F.lit(attempt))).withColumn("usable", (F.col("status") == 200) & F.coalesce(usable, F.lit(False))))
        waves.append(replies)
        left = stored(left.join(replies.where("usable"), ["run_id", "request"], "left_anti"))
        if left.isEmpty():
            break
    first = F.min(F.when(F.col("usable"), F.struct("attempt", "received_at", "body")))
    outcome = reduce(DataFrame.unionByName, waves).groupBy("run_id", "request").agg(
        F.count("*").alias("attempts"), F.max_by("status", "attempt").alias("last_status"), F.max_by("received_at", "attempt").alias("last_at"), first.alias("reply")
    )
    known = requests.join(outcome, ["run_id", "request"], "left").fillna(0, "attempts")
    return stored(known.select("*", F.coalesce("reply.received_at", "last_at").alias("received_at"), "reply.body").drop("reply", "last_at"))


def _listed(runs: DataFrame, client: Client) -> DataFrame:
    """The list pages of each run (run_id, day) up to its first empty or unanswered one."""
    edited_after = F.date_format(list_cutoff(F.col("day")), "yyyy-MM-dd'T'HH:mm:ss")
    usable = is_json_object(F.col("body")) & F.from_json("body", LIST_REPLY)["campaigns"].isNotNull()
    open_runs, pages, start = runs, [], 0
    while not pages or not open_runs.isEmpty():
        page = F.explode(F.sequence(F.lit(start), F.lit(start + PAGES_AT_ONCE - 1)))
        wanted = open_runs.withColumns({"edited_after": edited_after, "page": page})
        request = F.format_string("campaigns/list?page=%d&last_edit.time[gt]=%s", "page", "edited_after")
        answered = _asked(wanted.withColumn("request", request), client, usable).withColumn("campaigns", F.from_json("body", LIST_REPLY)["campaigns"])
        ends = answered.where("campaigns is null or size(campaigns) = 0").groupBy("run_id").agg(F.min("page").alias("end"))
        pages.append(answered.join(ends, "run_id", "left").where("end is null or page <= end").drop("end"))
        open_runs, start = stored(open_runs.join(ends, "run_id", "left_anti")), start + PAGES_AT_ONCE
    return reduce(DataFrame.unionByName, pages)


def land_campaign_data(runs: DataFrame, catalog: DataFrame, client: Client, target: str) -> DataFrame:
    """Loads the campaign data of each run (`run_id`, `day`) and appends it to the raw tables
    `campaign_pages`, `campaign_details` and `campaign_series` in the folder `target`.

    Returns one row per request: `run_id`, `day`, `kind` (`list`, `details` or `series`),
    `request`, `attempts`, `last_status` and whether it `landed`.  A request without a usable
    reply after `ATTEMPTS` attempts lands nothing, but for a list page, which lands without
    campaigns and ends its listing.  One-off campaigns are those of the catalog and those
    just listed; empty ids are not asked for."""
    runs = stored(runs.select(F.col("run_id").cast("long"), "day").distinct())
    pages = _listed(runs, client)
    landed = pages.where("attempts > 0").select(
        F.col("run_id").alias("fetch_id"), F.col("received_at").alias("fetched_at"), "edited_after", "page", "campaigns"
    )
    append(landed, f"{target}/campaign_pages", ())

    listed = list_entries(landed).where("id <> ''").select(F.col("fetch_id").alias("run_id"), "id", "name").join(runs, "run_id")
    details = listed.select("run_id", "day", "id").distinct().withColumn("request", F.concat(F.lit("campaigns/details?campaign_id="), "id"))
    details = _asked(details, client, is_json_object(F.col("body")))
    append(details.where("body is not null").select("id", F.col("received_at").alias("fetched_at"), F.col("body").alias("payload")), f"{target}/campaign_details", ())

    sent = one_off_day(F.col("name"))
    known = catalog.where("id <> ''").select("id", sent.alias("day")).join(runs, "day")
    one_off = known.unionByName(listed.where(sent == F.col("day")).drop("name"))
    request = F.format_string("campaigns/data_series?campaign_id=%s&length=1&ending_at=%s", "id", F.col("day").cast("string"))
    series = _asked(one_off.select("run_id", "day", "id").distinct().withColumn("request", request), client, is_json_object(F.col("body")))
    append(
        series.where("body is not null").select("id", F.col("day").alias("date"), F.col("received_at").alias("fetched_at"), F.col("body").alias("payload")),
        f"{target}/campaign_series",
        (),
    )
    outcome = lambda rows, kind: rows.select("run_id", "day", F.lit(kind).alias("kind"), "request", "attempts", "last_status", F.col("body").isNotNull().alias("landed"))
    return outcome(pages, "list").unionByName(outcome(details, "details")).unionByName(outcome(series, "series"))
