"""Reading the lake listing and the warehouse tables from a folder of Parquet files.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. The
lake is described by three tables: ``feed_objects`` (the object listing, with
the full text of objects that hold no array elements), ``feed_records`` (one
row per array element of every feed object) and ``feed_subscriptions`` (which
feeds are expected). The warehouse as loaded so far is the five ``loaded_``
tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed import schema as S


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def feed_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_objects")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def feed_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_subscriptions")


@dataclass(frozen=True)
class Star:
    """The five warehouse tables as DataFrames with the declared columns."""

    restaurants: DataFrame
    platforms: DataFrame
    customers: DataFrame
    payments: DataFrame
    reservations: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Star":
        return replace(self, **{name: df})

    def items(self):
        return [(t.name, self.table(t.name)) for t in S.STAR_TABLES]


def conform_table(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Select the declared columns of a table, cast to the declared types."""
    return df.select([F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])


def loaded_star(spark: SparkSession, root: str, prefix: str = "loaded_") -> Star:
    """The warehouse as previously loaded, read from ``<prefix><table>`` datasets."""
    return Star(**{
        spec.name: conform_table(read_table(spark, root, prefix + spec.name), spec)
        for spec in S.STAR_TABLES
    })


def empty_table(spark: SparkSession, spec: S.TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.ddl)
