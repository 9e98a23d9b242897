"""Decoding of daily statistics responses.

A response's `data[0].messages` maps each channel to a list of variation
entries.  With one channel key, every variation becomes a metric row; with two
or more keys, the campaign yields one row built from the first entry of each
push platform.  All decoding is column expressions over the parsed payload
(higher-order functions over the entry arrays), so it runs without a shuffle
and without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import counters as C
from adtrail.functions.payloads import is_json_object, series
from adtrail.functions.rows import built_once, evaluate_once
from adtrail.functions.tags import CONTROL_GROUP, utm_tags, variation_utm_tag
from adtrail.schemas import OUTCOME_COUNTERS, PUSH_FIELDS

IN_APP = "trigger_in_app_message"
EMAIL = "email"
WEBHOOK = "webhook"
HANDLED_CHANNELS = ("ios_push", "android_push", WEBHOOK, EMAIL, IN_APP)
EMAIL_COUNTERS = ("sent", "opens", "unique_opens", "clicks", "unique_clicks", "delivered")
IN_APP_COUNTERS = ("impressions", "clicks", "first_button_clicks", "second_button_clicks")
ALL_COUNTERS = (
    "sent",
    "direct_opens",
    "total_opens",
    "bounces",
    "body_clicks",
    "opens",
    "unique_opens",
    "clicks",
    "unique_clicks",
    "delivered",
    "impressions",
    "first_button_clicks",
    "second_button_clicks",
    *OUTCOME_COUNTERS,
)

# Counters each handled channel reads from a variation entry, besides the outcomes.
CHANNEL_COUNTERS = {
    "ios_push": PUSH_FIELDS,
    "android_push": PUSH_FIELDS,
    WEBHOOK: ("sent",),
    EMAIL: EMAIL_COUNTERS,
    IN_APP: IN_APP_COUNTERS,
}


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def parse(named: DataFrame) -> DataFrame:
    """Adds decoding columns to rows `(id, date, payload, ...)`:
    `valid`, `has_data`, `d0` (first data element), `keys` (channel keys in
    payload order) and `n_keys`."""
    decoded = evaluate_once(named, valid=is_json_object(F.col("payload")), _p=series(F.col("payload")))
    return (
        decoded.withColumn("has_data", F.coalesce(F.size(F.col("_p.data")) > 0, F.lit(False)))
        .withColumn("d0", F.get(F.col("_p.data"), 0))
        .withColumn("keys", F.map_keys(F.col("d0.messages")))
        .withColumn("n_keys", F.coalesce(F.size("keys"), F.lit(0)))
        .drop("_p")
    )


def with_tags(df: DataFrame, name: str = "name") -> DataFrame:
    src, med, camp, _ = utm_tags(F.col(name))
    return (
        df.withColumn("utm_campaign_source", src)
        .withColumn("utm_campaign_medium", med)
        .withColumn("utm_campaign_name", camp)
    )


ENTRY_FIELDS = (*ALL_COUNTERS, "revenue")


def _entry_cells(e: Column, i: Column) -> Column:
    """First stage: each raw field of a variation entry read once."""
    name = F.try_variant_get(e, "$.variation_name", "string")
    return F.struct(i.alias("pos"), name.alias("name"), C.cells(e, ENTRY_FIELDS).alias("c"))


def _entry_view(r: Column, channel: Column) -> Column:
    """Second stage: everything the single-channel path needs from one entry."""
    c = r["c"]
    control = F.coalesce(r["name"] == F.lit(CONTROL_GROUP), F.lit(False))
    activity = F.when(channel == IN_APP, c["impressions"]).otherwise(c["sent"])
    act_value = C.raw_int(activity)
    read_bad = F.lit(False)
    for ch, cols in CHANNEL_COUNTERS.items():
        flags = [C.bad_string(c[f]) for f in (*cols, *OUTCOME_COUNTERS)]
        read_bad = F.when(channel == ch, _any(flags)).otherwise(read_bad)
    live = ~control & activity["p"]
    void = live & (act_value.isNull() | ((act_value != 0) & read_bad))
    keep = live & F.coalesce(act_value != 0, F.lit(False)) & ~void
    return F.struct(
        r["pos"].alias("pos"),
        r["name"].alias("name"),
        control.alias("control"),
        void.alias("void"),
        keep.alias("keep"),
        *[C.metric_int(c[f]).alias(f) for f in ALL_COUNTERS],
        C.metric_double(c["revenue"]).alias("revenue"),
    )


def single_channel(parsed: DataFrame) -> DataFrame:
    """Rows with exactly one channel key gain `channel`, `views` (one struct per
    entry) and `single_reason` (NULL when the payload flattens)."""
    channel = F.get(F.col("keys"), 0)
    entries = F.col("d0.messages")[channel]
    df = parsed.where(F.col("valid") & F.col("has_data") & (F.col("n_keys") == 1))
    df = df.withColumn("channel", channel)
    raw = built_once("entry_cells", lambda: F.transform(F.coalesce(entries, F.array()), _entry_cells))
    views = built_once("entry_views", lambda: F.transform("raw", lambda r: _entry_view(r, F.col("channel"))))
    df = evaluate_once(df, raw=raw)
    df = evaluate_once(df, views=views).drop("raw")
    handled = F.col("channel").isin(*HANDLED_CHANNELS)
    entry_void = F.exists("views", lambda v: v["void"])
    unhandled_void = F.exists("views", lambda v: ~v["control"])
    reason = F.when(handled & entry_void, F.lit("bad_counter")).when(~handled & unhandled_void, F.lit("unhandled_channel"))
    return df.withColumn("single_reason", reason)


def variation_rows(single: DataFrame) -> DataFrame:
    """25-column metric rows of the kept variations of handled single-channel payloads."""
    ok = single.where(F.col("single_reason").isNull() & F.col("channel").isin(*HANDLED_CHANNELS))
    v = ok.select("*", F.explode("views").alias("v")).where(F.col("v.keep"))
    ch = F.col("channel")

    def on(channels, c):
        return F.when(ch.isin(*channels), F.col(f"v.{c}"))

    def push(platform):
        return F.when(ch == platform, F.struct(*[F.col(f"v.{c}").alias(c) for c in PUSH_FIELDS]))

    name = F.col("v.name")
    return v.select(
        F.col("date"),
        F.col("id"),
        ch.alias("channel"),
        F.col("name").alias("original_name"),
        F.col("utm_campaign_source"),
        F.col("utm_campaign_medium"),
        variation_utm_tag(name, F.col("utm_campaign_name")).alias("utm_campaign_name"),
        F.when(name.isNull() | (name == ""), F.lit("")).otherwise(name).alias("variation_name"),
        push("ios_push").alias("ios_push"),
        push("android_push").alias("android_push"),
        on((WEBHOOK, EMAIL), "sent").alias("sent"),
        on((IN_APP,), "impressions").alias("impressions"),
        on((EMAIL, IN_APP), "clicks").alias("clicks"),
        on((IN_APP,), "first_button_clicks").alias("first_button_clicks"),
        on((IN_APP,), "second_button_clicks").alias("second_button_clicks"),
        on((EMAIL,), "opens").alias("opens"),
        on((EMAIL,), "unique_opens").alias("unique_opens"),
        on((EMAIL,), "unique_clicks").alias("unique_clicks"),
        on((EMAIL,), "delivered").alias("delivered"),
        *[F.col(f"v.{c}").alias(c) for c in OUTCOME_COUNTERS],
        F.col("v.revenue").alias("revenue"),
    )


def _walk_cells(k: Column, messages: Column) -> Column:
    """First stage of the walk: the first entry of channel `k`, each field read once."""
    lst = messages[k]
    return F.struct(k.alias("k"), lst.isNull().alias("missing"), C.cells(F.get(lst, 0), PUSH_FIELDS).alias("c"))


def _walk_step(r: Column) -> Column:
    """Second stage: the entry as the multi-channel walk reads it."""
    c = r["c"]
    sent_value = C.raw_int(c["sent"])
    read_bad = _any([C.bad_string(c[f]) for f in PUSH_FIELDS])
    void = r["missing"] | sent_value.isNull() | ((sent_value != 0) & read_bad)
    return F.struct(
        r["k"].alias("k"),
        sent_value.alias("sent_value"),
        void.alias("void"),
        *[C.metric_int(c[f]).alias(f) for f in PUSH_FIELDS],
    )


def _reached(platform: str):
    return lambda s: (s["k"] == F.lit(platform)) & F.coalesce(s["sent_value"] != 0, F.lit(False))


def multi_channel(parsed: DataFrame) -> DataFrame:
    """Rows with two or more channel keys gain `walk` (the walked first entries),
    `multi_void`, the campaign-level outcome cells `oc` and the two push structs."""
    messages = F.col("d0.messages")
    df = parsed.where(F.col("valid") & F.col("has_data") & (F.col("n_keys") >= 2))
    empties = F.transform("keys", lambda k: F.coalesce(F.size(messages[k]) == 0, F.lit(False)))
    stop = F.array_position(empties, True)
    walked = F.when(stop == 0, F.col("keys")).otherwise(F.slice(F.col("keys"), 1, (stop - 1).cast("int")))
    walk_raw = built_once("walk_cells", lambda: F.transform(walked, lambda k: _walk_cells(k, messages)))
    walk = built_once("walk_steps", lambda: F.transform("walk_raw", _walk_step))
    oc = built_once("outcome_cells", lambda: F.struct(*[C.cell(F.col(f"d0.{f}")).alias(f) for f in (*OUTCOME_COUNTERS, "revenue")]))
    df = evaluate_once(df, walk_raw=walk_raw)
    df = evaluate_once(df, walk=walk, oc=oc).drop("walk_raw")
    outcome_bad = built_once(
        "outcome_bad",
        lambda: _any([C.bad_string(F.col(f"oc.{f}")) for f in OUTCOME_COUNTERS]) | C.bad_number_string(F.col("oc.revenue")),
    )
    df = df.withColumn("multi_void", F.exists("walk", lambda s: s["void"]) | outcome_bad)
    for platform in ("ios_push", "android_push"):
        reached = F.get(F.filter("walk", _reached(platform)), 0)
        df = df.withColumn(platform, F.when(reached.isNotNull(), F.struct(*[reached[c].alias(c) for c in PUSH_FIELDS])))
    return df


def multi_channel_rows(multi: DataFrame) -> DataFrame:
    """25-column rows of multi-channel payloads that reached a push platform."""
    ok = multi.where(~F.col("multi_void") & (F.col("ios_push").isNotNull() | F.col("android_push").isNotNull()))
    nulls = {c: F.lit(None).cast("bigint") for c in ("sent", "impressions", "clicks", "first_button_clicks",
                                                      "second_button_clicks", "opens", "unique_opens",
                                                      "unique_clicks", "delivered")}
    return ok.select(
        F.col("date"),
        F.col("id"),
        F.array_join("keys", ",").alias("channel"),
        F.col("name").alias("original_name"),
        F.col("utm_campaign_source"),
        F.col("utm_campaign_medium"),
        F.col("utm_campaign_name"),
        F.lit(None).cast("string").alias("variation_name"),
        F.col("ios_push"),
        F.col("android_push"),
        *[v.alias(c) for c, v in nulls.items()],
        *[C.metric_int(F.col(f"oc.{c}")).alias(c) for c in OUTCOME_COUNTERS],
        C.metric_double(F.col("oc.revenue")).alias("revenue"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """`(date, id, reason)` for payloads that cannot be flattened."""
    bad_payload = parsed.where(~F.col("valid")).select("date", "id", F.lit("bad_payload").alias("reason"))
    empty = parsed.where(F.col("valid") & F.col("has_data") & (F.col("n_keys") == 0)).select(
        "date", "id", F.lit("empty_messages").alias("reason")
    )
    single = single_channel(parsed).where(F.col("single_reason").isNotNull()).select(
        "date", "id", F.col("single_reason").alias("reason")
    )
    multi = multi_channel(parsed).where(F.col("multi_void")).select("date", "id", F.lit("walk_failed").alias("reason"))
    return bad_payload.unionByName(empty).unionByName(single).unionByName(multi).distinct()
