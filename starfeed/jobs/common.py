"""Shared inputs of the jobs: the lake and warehouse tables of one data folder.

Every job takes ``(spark, root)``, where ``root`` is a folder holding the lake
tables (``feed_objects``, ``feed_records``, ``feed_subscriptions``) and the
warehouse as loaded so far (the five ``loaded_`` tables), and returns a
DataFrame. The derived frames below are lazy; Spark plans each job as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.operators import conform, validate
from starfeed.sources import feeds, tables
from starfeed.sources.tables import Star


def extracted(spark: SparkSession, root: str) -> DataFrame:
    return feeds.extract(tables.feed_records(spark, root))


def annotated(spark: SparkSession, root: str) -> DataFrame:
    return validate.annotate(extracted(spark, root))


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return validate.accepted(annotated(spark, root))


def conformed(spark: SparkSession, root: str) -> DataFrame:
    return conform.conformed(accepted(spark, root))


def batch(spark: SparkSession, root: str) -> DataFrame:
    """The loadable batch of every feed date."""
    return conform.loadable(conformed(spark, root))


def loaded(spark: SparkSession, root: str) -> Star:
    return tables.loaded_star(spark, root)


def latest_feed_date(spark: SparkSession, root: str) -> dt.date:
    """The most recent feed date in the lake listing: the day a daily run would load."""
    row = feeds.feed_dates(tables.feed_objects(spark, root)).agg(F.max("feed_date")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no feed objects under {root}")
    return row[0]
