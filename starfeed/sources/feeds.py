"""The booking-feed lake: object keys, extraction and feed health reports.

Platforms upload one JSON array per platform, restaurant and day under the key
``{date}/{platform}/{restaurant}_{date}.json``. These functions work on the lake
listing (``feed_objects``: key, last_modified, size_bytes and, for objects that
hold no array elements, their text) and on the array elements
(``feed_records``: key, element_pos, body), whether those came from the lake
tables or from reading the files with :mod:`starfeed.sources.files`.

Nothing here parses a record; everything is a scan, a filter on the key, or a
small aggregate keyed by object, so Parquet pushes the key and date filters
down to the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# D/PLATFORM/RESTAURANT_D.json: both dates equal, no slash in the platform, and the
# restaurant running from the second slash to the last underscore.
FEED_KEY_PATTERN = "^([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\\.json\\z"

EXTRACT_COLUMNS = ("object_key", "element_pos", "feed_date", "source_platform",
                   "source_restaurant", "body")


# Length of the key's tail "_YYYY-MM-DD.json".
_TAIL = len("_2026-01-01.json")


def key_parts(key: F.Column) -> dict[str, F.Column]:
    """feed_date, source_platform and source_restaurant of a layout key, else nulls.

    One anchored match decides whether the key follows the layout; the parts are
    then cut out by position, which is cheaper than a regular expression per part.
    """
    head = F.substring(key, 1, 10)
    tail_date = F.substring(key, -(_TAIL - 1), 10)
    day = head.try_cast("date")
    is_feed = F.coalesce(key.rlike(FEED_KEY_PATTERN) & (head == tail_date) & day.isNotNull(),
                         F.lit(False))
    platform = F.split_part(key, F.lit("/"), F.lit(2))
    start = F.lit(10 + 1 + 1) + F.length(platform) + F.lit(1)
    restaurant = F.substring(key, start, F.length(key) - start - F.lit(_TAIL - 1))
    return {
        "is_feed": is_feed,
        "feed_date": F.when(is_feed, day),
        "source_platform": F.when(is_feed, platform),
        "source_restaurant": F.when(is_feed, restaurant),
    }


def feed_key(day: F.Column, platform: F.Column, restaurant_name: F.Column) -> F.Column:
    """The object key under which the feed of a platform, restaurant and day is expected."""
    day_text = F.date_format(day, "yyyy-MM-dd")
    return F.concat(day_text, F.lit("/"), platform, F.lit("/"), F.lower(restaurant_name),
                    F.lit("_"), day_text, F.lit(".json"))


def extract(records: DataFrame) -> DataFrame:
    """Every element of every layout-conforming feed object, with its origin.

    Keys outside the layout (copies such as ``name_D (1).json``, ``_SUCCESS``,
    manifests) are not feeds and are left out. Nothing is parsed or removed.
    """
    parts = key_parts(F.col("object_key"))
    return (records
            .select("object_key", "element_pos", "body", *[v.alias(k) for k, v in parts.items()])
            .filter(F.col("is_feed"))
            .select(*EXTRACT_COLUMNS))


def extract_date(records: DataFrame, day: dt.date | str) -> DataFrame:
    """The elements of the feed objects keyed by one date.

    The key starts with its date, so the filter is a prefix match that Parquet can
    push down to the scan; the layout check follows.
    """
    day_text = _day_text(day)
    return extract(records.filter(F.col("object_key").startswith(day_text + "/")))


def manifest(objects: DataFrame, day: dt.date | str) -> DataFrame:
    """Objects last modified on ``day``, as listed; contents are not read."""
    start = dt.datetime.combine(_as_date(day), dt.time())
    end = start + dt.timedelta(days=1)
    ts = F.col("last_modified")
    return (objects
            .filter((ts >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
                    & (ts < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")))
            .select("object_key", "last_modified", "size_bytes"))


def lookup(records: DataFrame, platform: str, restaurant_name: str,
           day: dt.date | str) -> DataFrame:
    """Elements of one platform's feed for one restaurant and day, unparsed."""
    day_text = _day_text(day)
    key = f"{day_text}/{platform}/{restaurant_name.lower()}_{day_text}.json"
    return (records.filter(F.col("object_key") == F.lit(key))
            .select("object_key", "element_pos", "body"))


def late_feeds(objects: DataFrame) -> DataFrame:
    """Feed objects uploaded on a later day than the date in their key."""
    parts = key_parts(F.col("object_key"))
    return (objects
            .select("object_key", "last_modified", *[v.alias(k) for k, v in parts.items()])
            .filter(F.col("is_feed"))
            .withColumn("days_late", F.datediff(F.to_date("last_modified"), F.col("feed_date")))
            .filter(F.col("days_late") >= 1)
            .select("object_key", "feed_date", "source_platform", "source_restaurant",
                    "last_modified", F.col("days_late").cast("int").alias("days_late")))


EMPTY_ARRAY_PATTERN = "^[ \\t\\r\\n]*\\[[ \\t\\r\\n]*\\][ \\t\\r\\n]*$"


def feed_dates(objects: DataFrame) -> DataFrame:
    """The distinct dates of layout keys in the listing."""
    parts = key_parts(F.col("object_key"))
    return (objects.select(parts["feed_date"].alias("feed_date"))
            .filter(F.col("feed_date").isNotNull()).distinct())


def expected_feeds(subscriptions: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per distinct key expected on a feed date by a subscription.

    Each subscription's active days are generated with ``sequence`` and then
    equi-joined with the feed dates, so no subscription is paired with a day
    outside its range and no theta or cross join is planned.
    """
    bounds = dates.agg(F.min("feed_date").alias("lo"), F.max("feed_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return subscriptions.sparkSession.createDataFrame(
            [], "object_key string, feed_date date, platform string, restaurant string")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    first = F.greatest(F.col("active_from"), lo)
    last = F.least(F.coalesce(F.col("active_until"), hi), hi)
    days = (subscriptions
            .filter(first <= last)
            .select("platform", "restaurant_name",
                    F.explode(F.sequence(first, last)).alias("feed_date")))
    return (days.join(dates, "feed_date", "inner")
            .select(feed_key(F.col("feed_date"), F.col("platform"), F.col("restaurant_name"))
                    .alias("object_key"),
                    "feed_date", "platform",
                    F.lower(F.col("restaurant_name")).alias("restaurant"))
            .dropDuplicates(["object_key"]))


def status_report(subscriptions: DataFrame, objects: DataFrame, records: DataFrame) -> DataFrame:
    """ok, missing, empty or malformed, with the element count, for every expected feed
    of every feed date in the listing."""
    return status_report_for(subscriptions, objects, records, feed_dates(objects))


def status_report_for(subscriptions: DataFrame, objects: DataFrame, records: DataFrame,
                      dates: DataFrame) -> DataFrame:
    """The status report restricted to the feed dates in ``dates`` (column feed_date)."""
    expected = expected_feeds(subscriptions, dates)
    counts = (records.join(expected.select("object_key"), "object_key", "left_semi")
              .groupBy("object_key").agg(F.count(F.lit(1)).alias("elements")))
    listed = objects.select("object_key", F.col("body").alias("_body"),
                            F.lit(True).alias("_listed"))
    elements = F.coalesce(F.col("elements"), F.lit(0)).cast("bigint")
    status = (F.when(elements > 0, F.lit("ok"))
              .when(F.col("_listed").isNull(), F.lit("missing"))
              .when(F.coalesce(F.col("_body").rlike(EMPTY_ARRAY_PATTERN), F.lit(False)),
                    F.lit("empty"))
              .otherwise(F.lit("malformed")))
    return (expected
            .join(counts, "object_key", "left")
            .join(listed, "object_key", "left")
            .select("object_key", "feed_date", "platform", "restaurant",
                    status.alias("status"), elements.alias("elements")))


def _as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _day_text(day: dt.date | str) -> str:
    return _as_date(day).isoformat()
