"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from starfeed.jobs import lake, star

TABLES = ("feed_objects", "feed_records", "feed_subscriptions", "loaded_platforms",
          "loaded_restaurants", "loaded_customers", "loaded_payments", "loaded_reservations")

CASES = [
    (lake.feed_extract, lake.FEED_EXTRACT_SQL),
    (lake.feed_manifest, lake.FEED_MANIFEST_SQL),
    (lake.feed_lookup, lake.FEED_LOOKUP_SQL),
    (lake.late_feed_report, lake.LATE_FEED_REPORT_SQL),
    (lake.feed_status_report, lake.FEED_STATUS_REPORT_SQL),
    (star.restaurant_day_report, star.RESTAURANT_DAY_REPORT_SQL),
    (star.check_primary_key, star.CHECK_PRIMARY_KEY_SQL),
    (star.check_foreign_key, star.CHECK_FOREIGN_KEY_SQL),
]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    return str(value) if value is not None else None


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    want = con.execute(sql).fetchall()
    got = job(spark, root).collect()
    assert _rows(got) == _rows(want)
