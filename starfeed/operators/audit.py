"""Integrity audits of the warehouse.

Parquet tables do not enforce primary or foreign keys, so they are audited:

* :func:`duplicate_keys` - primary-key values held by two or more rows;
* :func:`broken_foreign_keys` - fact keys that are null or point to no row.

Both are aggregations keyed by the audited value, with partial aggregation
before the shuffle, so a value that occurs very often costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.sources.tables import Star

PRIMARY_KEYS = (
    ("restaurants", "restaurant_id"),
    ("platforms", "platform_id"),
    ("customers", "customer_id"),
    ("payments", "payment_id"),
    ("reservations", "reservation_id"),
)

FOREIGN_KEYS = (
    ("restaurant_id", "restaurants", "restaurant_id"),
    ("platform", "platforms", "platform_id"),
    ("customer_id", "customers", "customer_id"),
    ("payment", "payments", "payment_id"),
)


def duplicate_keys(star: Star) -> DataFrame:
    """(table_name, key_value, copies) for every key value held by 2+ rows; nulls skipped."""
    out = None
    for table, key in PRIMARY_KEYS:
        part = (star.table(table).filter(F.col(key).isNotNull())
                .groupBy(F.col(key).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1)
                .select(F.lit(table).alias("table_name"), "key_value", "copies"))
        out = part if out is None else out.unionByName(part)
    return out


def broken_foreign_keys(star: Star) -> DataFrame:
    """(fk_column, kind, key_value, rows): orphan values, and one row for nulls."""
    facts = star.reservations
    out = None
    for column, table, key in FOREIGN_KEYS:
        ids = star.table(table).select(F.col(key).alias("_id"))
        orphans = (facts.filter(F.col(column).isNotNull())
                   .groupBy(F.col(column).alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .join(ids, F.col("key_value") == F.col("_id"), "left_anti")
                   .select(F.lit(column).alias("fk_column"), F.lit("orphan").alias("kind"),
                           F.col("key_value").cast("bigint").alias("key_value"), "rows"))
        nulls = (facts.agg(F.count_if(F.col(column).isNull()).alias("rows"))
                 .filter(F.col("rows") > 0)
                 .select(F.lit(column).alias("fk_column"), F.lit("null").alias("kind"),
                         F.lit(None).cast("bigint").alias("key_value"), "rows"))
        part = orphans.unionByName(nulls)
        out = part if out is None else out.unionByName(part)
    return out
