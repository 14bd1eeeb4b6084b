"""Jobs over the feed lake: extraction, listings and feed health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.jobs import common
from starfeed.sources import feeds, tables


def feed_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every feed object, with the feed date, platform and restaurant
    of its key."""
    return common.extracted(spark, root)


def feed_manifest(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Objects last modified on ``day`` (default: the latest feed date)."""
    day = day or common.latest_feed_date(spark, root)
    return feeds.manifest(tables.feed_objects(spark, root), day)


def busiest_feed(spark: SparkSession, root: str, day: dt.date) -> tuple[str, str]:
    """(platform, restaurant) of the feed of ``day`` with the most elements."""
    records = feeds.extract_date(tables.feed_records(spark, root), day)
    row = (records.groupBy("source_platform", "source_restaurant").count()
           .orderBy(F.desc("count"), "source_platform", "source_restaurant").first())
    if row is None:
        raise ValueError(f"no feed elements on {day}")
    return row["source_platform"], row["source_restaurant"]


def feed_lookup(spark: SparkSession, root: str, platform: str | None = None,
                restaurant: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Elements of one platform's feed for one restaurant and day, as the feed host
    serves them. Defaults to the largest feed of the latest feed date."""
    day = day or common.latest_feed_date(spark, root)
    if platform is None or restaurant is None:
        platform, restaurant = busiest_feed(spark, root, day)
    return feeds.lookup(tables.feed_records(spark, root), platform, restaurant, day)


def feed_status_report(spark: SparkSession, root: str) -> DataFrame:
    """ok, missing, empty or malformed for every expected feed of every feed date."""
    return feeds.status_report(tables.feed_subscriptions(spark, root),
                               tables.feed_objects(spark, root),
                               tables.feed_records(spark, root))


def late_feed_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed objects uploaded on a later day than their key's date."""
    return feeds.late_feeds(tables.feed_objects(spark, root))


# Reference SQL (DuckDB dialect) for the jobs above, over the lake tables as views.
_LAYOUT = (r"regexp_full_match(object_key, '([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/(.*)_"
           r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.json') AND substr(object_key, 1, 10) = "
           r"regexp_extract(object_key, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) "
           r"AND TRY_CAST(substr(object_key, 1, 10) AS DATE) IS NOT NULL")

FEED_EXTRACT_SQL = rf"""
SELECT object_key, element_pos,
       CAST(substr(object_key, 1, 10) AS DATE) AS feed_date,
       regexp_extract(object_key, '^[^/]+/([^/]+)/', 1) AS source_platform,
       regexp_extract(object_key, '^[^/]+/[^/]+/(.*)_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\.json$', 1)
         AS source_restaurant,
       body
FROM feed_records
WHERE {_LAYOUT}
"""

LATE_FEED_REPORT_SQL = rf"""
SELECT object_key,
       CAST(substr(object_key, 1, 10) AS DATE) AS feed_date,
       regexp_extract(object_key, '^[^/]+/([^/]+)/', 1) AS source_platform,
       regexp_extract(object_key, '^[^/]+/[^/]+/(.*)_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\.json$', 1)
         AS source_restaurant,
       last_modified,
       CAST(date_diff('day', CAST(substr(object_key, 1, 10) AS DATE),
                      CAST(last_modified AS DATE)) AS INTEGER) AS days_late
FROM feed_objects
WHERE {_LAYOUT}
  AND CAST(last_modified AS DATE) > CAST(substr(object_key, 1, 10) AS DATE)
"""

FEED_MANIFEST_SQL = rf"""
WITH d AS (SELECT max(CAST(substr(object_key, 1, 10) AS DATE)) AS day
           FROM feed_objects WHERE {_LAYOUT})
SELECT object_key, last_modified, size_bytes
FROM feed_objects, d
WHERE last_modified >= CAST(d.day AS TIMESTAMP)
  AND last_modified < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
"""

FEED_STATUS_REPORT_SQL = rf"""
WITH dates AS (
  SELECT DISTINCT CAST(substr(object_key, 1, 10) AS DATE) AS feed_date
  FROM feed_objects WHERE {_LAYOUT}),
expected AS (
  SELECT DISTINCT
    strftime(d.feed_date, '%Y-%m-%d') || '/' || s.platform || '/' || lower(s.restaurant_name)
      || '_' || strftime(d.feed_date, '%Y-%m-%d') || '.json' AS object_key,
    d.feed_date, s.platform, lower(s.restaurant_name) AS restaurant
  FROM feed_subscriptions s
  JOIN dates d ON d.feed_date >= s.active_from
              AND (s.active_until IS NULL OR d.feed_date <= s.active_until)),
counts AS (SELECT object_key, count(*) AS n FROM feed_records GROUP BY object_key)
SELECT e.object_key, e.feed_date, e.platform, e.restaurant,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'ok'
            WHEN o.object_key IS NULL THEN 'missing'
            WHEN regexp_full_match(o.body, '[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*') THEN 'empty'
            ELSE 'malformed' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS elements
FROM expected e
LEFT JOIN counts c ON c.object_key = e.object_key
LEFT JOIN feed_objects o ON o.object_key = e.object_key
"""

FEED_LOOKUP_SQL = rf"""
WITH d AS (SELECT max(CAST(substr(object_key, 1, 10) AS DATE)) AS day
           FROM feed_objects WHERE {_LAYOUT}),
feeds AS (
  SELECT object_key, count(*) AS n,
         regexp_extract(object_key, '^[^/]+/([^/]+)/', 1) AS platform,
         regexp_extract(object_key, '^[^/]+/[^/]+/(.*)_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\.json$', 1)
           AS restaurant
  FROM feed_records, d
  WHERE {_LAYOUT} AND CAST(substr(object_key, 1, 10) AS DATE) = d.day
  GROUP BY object_key),
busiest AS (SELECT platform, restaurant FROM feeds
            ORDER BY n DESC, platform, restaurant LIMIT 1)
SELECT r.object_key, r.element_pos, r.body
FROM feed_records r, busiest b, d
WHERE r.object_key = strftime(d.day, '%Y-%m-%d') || '/' || b.platform || '/'
                     || lower(b.restaurant) || '_' || strftime(d.day, '%Y-%m-%d') || '.json'
"""
