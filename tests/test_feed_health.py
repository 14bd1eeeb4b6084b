"""Feed status and late uploads on a small invented lake."""

import datetime as dt

from starfeed.sources import feeds


def test_status_and_late_feeds(spark):
    # Invented lake listing: one good feed, an empty one, an error body, a zero-byte
    # object, a copy outside the layout and a late upload; one expected feed is absent.
    day = dt.date(2026, 3, 1)
    objects = spark.createDataFrame([
        ("2026-03-01/fork/resx_2026-03-01.json", dt.datetime(2026, 3, 1, 5), 10, None),
        ("2026-03-01/fork/resy_2026-03-01.json", dt.datetime(2026, 3, 1, 5), 2, " [ ]\n"),
        ("2026-03-01/fork/resz_2026-03-01.json", dt.datetime(2026, 3, 3, 5), 20,
         '{"error": "none"}'),
        ("2026-03-01/open/resx_2026-03-01.json", dt.datetime(2026, 3, 1, 5), 0, ""),
        ("2026-03-01/fork/resx_2026-03-01 (1).json", dt.datetime(2026, 3, 1, 6), 10, None),
    ], "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string")
    records = spark.createDataFrame([
        ("2026-03-01/fork/resx_2026-03-01.json", 0, '{"a": 1}'),
        ("2026-03-01/fork/resx_2026-03-01.json", 1, '{"a": 2}'),
        ("2026-03-01/fork/resx_2026-03-01 (1).json", 0, '{"a": 1}'),
    ], "object_key string, element_pos int, body string")
    subscriptions = spark.createDataFrame([
        (1, "fork", "101", "ResX", day, None),
        (2, "fork", "102", "resy", day, None),
        (3, "fork", "103", "resz", day, day),
        (4, "open", "101", "resx", day, None),
        (5, "open", "104", "resw", day, None),
        (6, "fork", "105", "later", dt.date(2026, 3, 2), None),
    ], "subscription_id bigint, platform string, restaurant_id string, "
       "restaurant_name string, active_from date, active_until date")

    report = {r["object_key"]: (r["status"], r["elements"]) for r in
              feeds.status_report(subscriptions, objects, records).collect()}
    assert report == {
        "2026-03-01/fork/resx_2026-03-01.json": ("ok", 2),
        "2026-03-01/fork/resy_2026-03-01.json": ("empty", 0),
        "2026-03-01/fork/resz_2026-03-01.json": ("malformed", 0),
        "2026-03-01/open/resx_2026-03-01.json": ("malformed", 0),
        "2026-03-01/open/resw_2026-03-01.json": ("missing", 0),
    }
    late = [(r["object_key"], r["days_late"]) for r in feeds.late_feeds(objects).collect()]
    assert late == [("2026-03-01/fork/resz_2026-03-01.json", 2)]
    extracted = feeds.extract(records).collect()
    assert {r["object_key"] for r in extracted} == {"2026-03-01/fork/resx_2026-03-01.json"}
    assert {(r["source_platform"], r["source_restaurant"]) for r in extracted} == {
        ("fork", "resx")}
