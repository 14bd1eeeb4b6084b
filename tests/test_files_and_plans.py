"""Feed-file splitting, and what the physical plans may and may not contain."""

import os
import re

from starfeed.jobs import common
from starfeed.operators import conform, validate
from starfeed.plans import star_load
from starfeed.sources import feeds, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_stays_in_the_jvm(spark, sf0001):
    plan = _plan(validate.accepted(validate.annotate(
        feeds.extract(tables.feed_records(spark, sf0001)))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_texts_are_not_cast_to_numbers(spark, sf0001):
    """A cast that fails costs more than all other checks of a field, so only numbers are read as numbers."""
    limit = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        plan = _plan(common.annotated(spark, sf0001))
    finally:
        spark.conf.set(limit, before)
    reads = re.findall(r"(\w*) ?\w*variant_get\(f_\w+#\d+, \$, Decimal", plan)
    assert len(reads) == 4 and set(reads) == {"THEN"}


def test_date_filter_reaches_the_scan(spark, sf0001):
    day = common.latest_feed_date(spark, sf0001)
    plan = _plan(feeds.extract_date(tables.feed_records(spark, sf0001), day))
    assert "PushedFilters: [IsNotNull(object_key), StringStartsWith(object_key," in plan


def test_load_has_no_nested_loop_or_cartesian_join(spark, sf0001):
    batch = conform.loadable(conform.conformed(common.accepted(spark, sf0001)))
    outcome = star_load.load(batch, common.loaded(spark, sf0001))
    for df in (outcome.star.reservations, outcome.counts()):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan


def test_star_view_reads_only_needed_dimension_columns(spark, sf0001):
    from starfeed.operators import reports
    from starfeed.sources.tables import loaded_star
    plan = _plan(reports.star_view(loaded_star(spark, sf0001)))
    scans = [line for line in plan.splitlines() if "loaded_customers" in line]
    assert scans and all("customer_phone" not in line for line in scans)


def test_manifest_filter_reaches_the_scan(spark, sf0001):
    import datetime as dt
    plan = _plan(feeds.manifest(tables.feed_objects(spark, sf0001), dt.date(2026, 3, 10)))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and "GreaterThanOrEqual(last_modified" in scan[0]
    assert "LessThan(last_modi" in scan[0]
    assert "body" not in scan[0].split("ReadSchema")[-1]
