"""Jobs that write: the stage, table creation and warehouse loads.

Each job works in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``): it starts a warehouse there from the given
``loaded_`` tables, runs the load, and returns the resulting table. The stage
and quarantine live beside it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.jobs import common
from starfeed.functions.frames import materialize
from starfeed.operators import conform, guests, validate
from starfeed.plans import daily, star_load
from starfeed.plans.warehouse import Warehouse
from starfeed.session import scratch_path
from starfeed.sources import feeds, stage, tables


@dataclass(frozen=True)
class Workspace:
    warehouse: Warehouse
    stage_root: str
    quarantine_root: str


def workspace(spark: SparkSession, root: str, seed: bool = True, audited: bool = False) -> Workspace:
    """A fresh warehouse (started from the ``loaded_`` tables), stage and quarantine."""
    base = scratch_path(spark, "work")
    warehouse = Warehouse(spark, f"{base}/warehouse", audited)
    if seed:
        warehouse.seed_from(common.loaded(spark, root))
    return Workspace(warehouse, f"{base}/stage", f"{base}/quarantine")


def lake(spark: SparkSession, root: str) -> daily.Lake:
    return daily.Lake(tables.feed_objects(spark, root), tables.feed_records(spark, root),
                      tables.feed_subscriptions(spark, root))


def stage_all_dates(spark: SparkSession, root: str, stage_root: str) -> None:
    """Write the stage of every feed date in one job (dates not present are kept)."""
    accepted = common.accepted(spark, root)
    stage.write_stage_dates(accepted.withColumn("load_date", F.col("feed_date")), stage_root)


def stage_valid_records(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Stage the valid records of ``day`` (default: latest feed date) and read them back."""
    day = day or common.latest_feed_date(spark, root)
    ws = workspace(spark, root, seed=False)
    accepted = validate.accepted(validate.annotate(
        feeds.extract_date(tables.feed_records(spark, root), day)))
    stage.write_stage(accepted, ws.stage_root, day)
    return stage.read_stage(spark, ws.stage_root, day)


def stage_scan(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Stage every feed date, then read back only ``day`` (default: latest feed date)."""
    day = day or common.latest_feed_date(spark, root)
    ws = workspace(spark, root, seed=False)
    stage_all_dates(spark, root, ws.stage_root)
    return stage.read_stage(spark, ws.stage_root, day)


def create_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the missing warehouse tables; describe every table's columns after."""
    ws = workspace(spark, root)
    ws.warehouse.create_missing()
    rows = []
    for spec in S.STAR_TABLES:
        actual = ws.warehouse.stored_types(spec.name)
        for position, column in enumerate(spec.columns, start=1):
            rows.append((spec.name, position, column.name, actual[column.name], column.not_null))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "not_null boolean")


def star_load_batch(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Load the loadable records of ``day`` (default: latest feed date); the facts after."""
    day = day or common.latest_feed_date(spark, root)
    ws = workspace(spark, root)
    ws.warehouse.load(loadable_of(spark, root, day), day)
    return ws.warehouse.read("reservations")


def daily_feed_to_star(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Run one feed date end to end (default: latest feed date); the facts after."""
    day = day or common.latest_feed_date(spark, root)
    ws = workspace(spark, root)
    daily.run_day(spark, lake(spark, root), ws.warehouse, ws.stage_root, ws.quarantine_root, day)
    return ws.warehouse.read("reservations")


def _caught_up(spark: SparkSession, root: str, audited: bool = False) -> tuple[Workspace, list[daily.DayReport]]:
    ws = workspace(spark, root, audited=audited)
    reports = daily.catch_up(spark, lake(spark, root), ws.warehouse, ws.stage_root,
                             ws.quarantine_root)
    return ws, reports


def catch_up_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every feed date in ascending order; the facts after the last date."""
    ws, _ = _caught_up(spark, root)
    return ws.warehouse.read("reservations")


def daily_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed date of a day-by-day catch-up: what came in and what each table gained."""
    _, reports = _caught_up(spark, root)
    return daily.reports_frame(spark, reports)


def fact_key_history(spark: SparkSession, root: str) -> DataFrame:
    """Which keys each day of a catch-up changed on facts that were there before it.

    The load writes these changes beside the facts, once, also when it is stopped and run again.
    """
    ws, _ = _caught_up(spark, root)
    return ws.warehouse.key_changes()


def audit_every_load(spark: SparkSession, root: str) -> DataFrame:
    """Which repeated, missing and dangling keys each day of a catch-up left in the warehouse.

    The load writes the audit beside the tables, once, also when it is stopped and run again.
    """
    ws, reports = _caught_up(spark, root, audited=True)
    return ws.warehouse.key_audit([report.feed_date for report in reports])


def merge_split_guests(spark: SparkSession, root: str) -> DataFrame:
    """Which customer rows are one guest, with the facts of each row before they are merged.

    The facts of the whole batch, loaded at once, are written with each guest's lowest id.
    """
    after = star_load.load(materialize(common.batch(spark, root)), common.loaded(spark, root)).star
    facts, merged = materialize(after.reservations), materialize(guests.merge_guests(after.customers))
    workspace(spark, root, seed=False).warehouse.append("reservations",
                                                        guests.facts_by_guest(facts, merged))
    sizes = merged.groupBy("guest_id").agg(F.count("*").alias("guest_rows"))
    held = facts.groupBy("customer_id").agg(F.count("*").alias("facts"))
    return merged.join(sizes, "guest_id").join(held, "customer_id", "left").select(
        "customer_id", "guest_id", "guest_rows", F.coalesce("facts", F.lit(0)).alias("facts"))


def loadable_of(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The loadable records of one feed date; only that date's keys are read."""
    accepted = validate.accepted(validate.annotate(
        feeds.extract_date(tables.feed_records(spark, root), day)))
    return conform.loadable(conform.conformed(accepted))
