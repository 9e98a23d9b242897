"""Campaign catalog maintenance from landed list pages.

The catalog holds one row per campaign (id, name, tags, last_edited,
is_api_campaign).  New campaigns are found with an anti join on id, so stored
ids never travel to the driver; renames are applied per id in edit order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.times import iso_wall_time
from adtrail.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, LIST_ENTRY_COLUMNS
from adtrail.sources.pages import full_fetches, incremental_entries, list_entries

# Tag recorded on a campaign each time it is renamed, followed by the old name.
RENAME_TAG_PREFIX = "Name changes: "


def _as_catalog_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        "id",
        "name",
        "tags",
        iso_wall_time(F.col("last_edited")).alias("last_edited"),
        "is_api_campaign",
    )


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])


def new_campaigns(pages: DataFrame, catalog: DataFrame, day) -> DataFrame:
    """Entries of `day`'s incremental listing whose id the catalog lacks, repeats kept."""
    entries = incremental_entries(pages, day)
    return entries.join(catalog.select("id"), "id", "left_anti").select(*LIST_ENTRY_COLUMNS)


def _latest_per_id(rows: DataFrame) -> DataFrame:
    """One catalog row per id: latest last_edited, ties to the greatest name."""
    pick = F.max(F.struct("last_edited", "name", "tags", "is_api_campaign")).alias("w")
    return rows.groupBy("id").agg(pick).select("id", "w.name", "w.tags", "w.last_edited", "w.is_api_campaign")


def new_catalog_rows(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows to add: one per id absent from the catalog."""
    fresh = _as_catalog_rows(entries).join(catalog.select("id"), "id", "left_anti")
    return _conform(_latest_per_id(fresh))


def catalog_sync(pages: DataFrame, catalog: DataFrame, day) -> DataFrame:
    """The catalog plus the campaigns `day`'s incremental listing adds, once per id."""
    added = new_catalog_rows(incremental_entries(pages, day), catalog)
    return _conform(catalog).unionByName(added)


def catalog_full_refresh(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog plus every campaign of the full listings it lacks, once per id."""
    added = new_catalog_rows(list_entries(full_fetches(pages)), catalog)
    return _conform(catalog).unionByName(added)


def listed_as_catalog_rows(entries: DataFrame) -> DataFrame:
    """Listing entries as catalog rows, last_edited read as wall time."""
    return _conform(_as_catalog_rows(entries))


def campaign_catalog_append(pages: DataFrame, catalog: DataFrame, day) -> DataFrame:
    """The catalog plus `day`'s new listing entries exactly as fetched, repeats included."""
    return _conform(catalog).unionByName(listed_as_catalog_rows(new_campaigns(pages, catalog, day)))


def _listed(pages: DataFrame) -> DataFrame:
    entries = list_entries(pages)
    return entries.withColumn("ts", iso_wall_time(F.col("last_edited"))).where(F.col("ts").isNotNull())


def campaign_rename_update(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Applies every listed edit of a stored campaign in edit order (ties by name):
    each sets name and last_edited, and a changed name first records the old
    one in tags.  Ids never listed are unchanged; nothing is inserted."""
    listed = _listed(pages).select("id", "ts", "name").distinct().join(catalog.select("id").distinct(), "id", "left_semi")
    edits = listed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("ts", "name"))).alias("edits"))
    rows = catalog.join(edits, "id", "left")
    start = F.struct(F.col("name").alias("cur"), F.col("tags").alias("tags"))

    def step(acc, u):
        changed = acc["cur"].isNotNull() & ~u["name"].eqNullSafe(acc["cur"])
        tags = F.when(changed & acc["tags"].isNotNull(), F.array_append(acc["tags"], F.concat(F.lit(RENAME_TAG_PREFIX), acc["cur"]))).otherwise(acc["tags"])
        return F.struct(u["name"].alias("cur"), tags.alias("tags"))

    applied = F.aggregate(F.col("edits"), start, step)
    has = F.col("edits").isNotNull() & (F.size("edits") > 0)
    out = rows.select(
        "id",
        F.when(has, applied["cur"]).otherwise(F.col("name")).alias("name"),
        F.when(has, applied["tags"]).otherwise(F.col("tags")).alias("tags"),
        F.when(has, F.element_at("edits", -1)["ts"]).otherwise(F.col("last_edited")).alias("last_edited"),
        "is_api_campaign",
    )
    return _conform(out)


def catalog_rename_history(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Every rename that `campaign_rename_update` makes to a stored campaign: `id`, `old_name`,
    `new_name` and the edit's time, `edited_at`.

    Repeated rows and listings add nothing, a rename that is later undone gives two rows, and a
    name that is missing before or after an edit is no rename."""
    edits = _listed(pages).select("id", "ts", "name").distinct().join(catalog.select("id").distinct(), "id", "left_semi")
    order = Window.partitionBy("id").orderBy("ts", F.asc_nulls_first("name"))
    edits = edits.select("id", "ts", "name", F.lag("name").over(order).alias("before"), (F.row_number().over(order) == 1).alias("first"))
    start = catalog.select(F.col("id").alias("stored_id"), F.col("name").alias("stored_name")).distinct()
    steps = edits.join(start, F.col("first") & (F.col("id") == F.col("stored_id")), "left")
    old = F.when(F.col("first"), F.col("stored_name")).otherwise(F.col("before"))
    renames = steps.select("id", old.alias("old_name"), F.col("name").alias("new_name"), F.col("ts").alias("edited_at"))
    return renames.where("old_name <> new_name").distinct()


def stale_catalog_names(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored names that differ from the campaign's most recent listing."""
    latest = _listed(pages).groupBy("id").agg(F.max(F.struct("ts", "name")).alias("w"))
    stored = catalog.select("id", F.col("name").alias("stored_name")).distinct()
    joined = stored.join(latest, "id")
    differs = F.col("stored_name").isNull() | (F.col("stored_name") != F.col("w.name"))
    return joined.where(differs).select(
        "id", "stored_name", F.col("w.name").alias("listed_name"), F.col("w.ts").alias("listed_edited")
    )


def catalog_upsert(catalog: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per id of the catalog or the listing: the greatest last_edited wins,
    ties preferring a listed entry, then the greatest name."""
    stored = _conform(catalog).withColumn("listed", F.lit(0))
    fresh = _conform(listed).withColumn("listed", F.lit(1))
    both = stored.unionByName(fresh)
    pick = F.max(F.struct("last_edited", "listed", "name", "tags", "is_api_campaign")).alias("w")
    out = both.groupBy("id").agg(pick)
    return out.select("id", "w.name", "w.tags", "w.last_edited", "w.is_api_campaign").select(*CATALOG_COLUMNS)


# Reference SQL (DuckDB) pieces over the landed list pages: kept entries and their wall times.
# All catalog reference SQL below are templates for str.format.
LIST_ENTRIES_SQL = """
WITH stops AS (
  SELECT fetch_id, min(page) AS stop FROM campaign_pages WHERE campaigns IS NULL OR len(campaigns) = 0 GROUP BY fetch_id),
kept AS (SELECT p.* FROM campaign_pages p LEFT JOIN stops s USING (fetch_id) WHERE s.stop IS NULL OR p.page < s.stop),
exploded AS (
  SELECT fetch_id, fetched_at, edited_after, page, unnest(range(len(campaigns))) AS pos, unnest(campaigns) AS c FROM kept),
entries AS (
  SELECT fetch_id, fetched_at, edited_after, page, pos::INTEGER AS pos, c.id AS id, c.name AS name,
    c.is_api_campaign AS is_api_campaign, c.tags AS tags, c.last_edited AS last_edited,
    TRY_CAST(replace(nullif(regexp_extract(c.last_edited,
      '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?$', 1), ''),
      'T', ' ') AS TIMESTAMP) AS ts
  FROM exploded)
"""

_INCREMENTAL = """
incremental AS (
  SELECT * FROM entries WHERE edited_after IS NOT NULL AND fetched_at::DATE = DATE '{day}'
    AND ts > DATE '{day}' - INTERVAL 2 DAY + INTERVAL 15 HOUR)
"""
_ENTRY_COLUMNS = "fetch_id, page, pos, id, name, is_api_campaign, tags, last_edited"
_BEST = """
SELECT id, arg_max(struct_pack(name := name, tags := tags, last_edited := ts, is_api_campaign := is_api_campaign),
  struct_pack(t := coalesce(ts, TIMESTAMP '0001-01-01'), n := name)) AS w
FROM fresh GROUP BY id
"""

# Reference SQL (DuckDB) of day `{day}`'s incremental listing.
LIST_INCREMENTAL_SQL = LIST_ENTRIES_SQL + "," + _INCREMENTAL + f"SELECT {_ENTRY_COLUMNS} FROM incremental"

# Reference SQL (DuckDB) of the entries of day `{day}`'s listing whose id the catalog lacks.
NEW_CAMPAIGNS_SQL = (
    LIST_ENTRIES_SQL + "," + _INCREMENTAL
    + f"SELECT {_ENTRY_COLUMNS} FROM incremental WHERE id NOT IN (SELECT id FROM campaign_catalog WHERE id IS NOT NULL)"
)

# Reference SQL (DuckDB) of the catalog after day `{day}`'s sync.
CATALOG_SYNC_SQL = (
    LIST_ENTRIES_SQL + "," + _INCREMENTAL
    + ", fresh AS (SELECT * FROM incremental WHERE id NOT IN (SELECT id FROM campaign_catalog WHERE id IS NOT NULL)), best AS ("
    + _BEST + ") SELECT id, name, tags, last_edited, is_api_campaign FROM campaign_catalog "
    "UNION ALL SELECT id, w.name, w.tags, w.last_edited, w.is_api_campaign FROM best"
)

# Reference SQL (DuckDB) of the catalog after a full refresh.
CATALOG_FULL_REFRESH_SQL = (
    LIST_ENTRIES_SQL
    + ", fresh AS (SELECT * FROM entries WHERE edited_after IS NULL AND id NOT IN (SELECT id FROM campaign_catalog WHERE id IS NOT NULL)), best AS ("
    + _BEST + ") SELECT id, name, tags, last_edited, is_api_campaign FROM campaign_catalog "
    "UNION ALL SELECT id, w.name, w.tags, w.last_edited, w.is_api_campaign FROM best"
)

# Reference SQL (DuckDB) of the catalog with day `{day}`'s new entries appended as fetched.
CATALOG_APPEND_SQL = (
    LIST_ENTRIES_SQL + "," + _INCREMENTAL
    + "SELECT id, name, tags, last_edited, is_api_campaign FROM campaign_catalog UNION ALL "
    "SELECT id, name, tags, ts AS last_edited, is_api_campaign FROM incremental "
    "WHERE id NOT IN (SELECT id FROM campaign_catalog WHERE id IS NOT NULL)"
)

# Reference SQL (DuckDB) of the renames that listed edits make to stored names.
RENAME_HISTORY_SQL = (
    LIST_ENTRIES_SQL
    + """, edits AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, name NULLS FIRST) AS n
  FROM (SELECT DISTINCT id, ts, name FROM entries WHERE ts IS NOT NULL)),
steps AS (
  SELECT e.id, c.name AS old_name, e.name AS new_name, e.ts FROM edits e JOIN campaign_catalog c ON c.id = e.id WHERE n = 1
  UNION ALL
  SELECT e.id, p.name, e.name, e.ts FROM edits e JOIN edits p ON p.id = e.id AND p.n = e.n - 1
  WHERE e.id IN (SELECT id FROM campaign_catalog))
SELECT DISTINCT id, old_name, new_name, ts AS edited_at FROM steps WHERE old_name <> new_name
"""
)

# Reference SQL (DuckDB) of stored names that differ from the latest listing.
STALE_NAMES_SQL = (
    LIST_ENTRIES_SQL
    + """, latest AS (
  SELECT id, arg_max(struct_pack(name := name, ts := ts), struct_pack(t := ts, n := name)) AS w
  FROM entries WHERE ts IS NOT NULL GROUP BY id)
SELECT c.id, c.name AS stored_name, l.w.name AS listed_name, l.w.ts AS listed_edited
FROM (SELECT DISTINCT id, name FROM campaign_catalog) c JOIN latest l ON c.id = l.id
WHERE c.name IS NULL OR c.name <> l.w.name
"""
)
