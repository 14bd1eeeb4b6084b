"""An audit of the warehouse's keys that every load keeps up to date.

It counts the problems that :mod:`starfeed.operators.audit` finds: primary keys that are repeated,
and keys of facts that are null or point to no row. What is stored for a load is by how much each of
its days changed each count, so the audit as of any date is a sum over a few rows per day. The changes
follow from when rows came to be and when keys of facts changed, for all days of a load together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.operators.audit import FOREIGN_KEYS, PRIMARY_KEYS
from starfeed.plans.day_loads import BEFORE, DayLoads
from starfeed.sources.tables import Star

#: ``changed_on`` is :data:`BEFORE` for what the tables held before the first audited load.
AUDIT_CHANGES = ("changed_on date, table_name string, column_name string, problem string, "
                 "key_values bigint, problem_rows bigint")
_SERIES = ["table_name", "column_name", "problem"]
_PROBLEMS = ([(table, key, "repeated") for table, key in PRIMARY_KEYS]
             + [("reservations", column, problem) for column, _, _ in FOREIGN_KEYS
                for problem in ("null", "orphan")])


def audit_changes(loads: DayLoads, before: Star, key_changes: DataFrame) -> DataFrame:
    """By how much each day of ``loads`` changed each count, after what ``before`` held.

    ``key_changes`` are those of the same loads, see :func:`starfeed.plans.day_loads.key_changes`.
    """
    long_ago = F.lit(BEFORE).cast("date")
    none = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def events(rows: DataFrame, table: str, column: str, foreign: bool, value, day, n, there=none) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit(foreign).alias("foreign"), F.col(value).cast("string").alias("value"),
                           day.alias("changed_on"), n.alias("n"), there.alias("there"))

    found = []
    for table, key in PRIMARY_KEYS:
        for rows, day in ((before.table(table), long_ago), (loads.added[table], F.col("loaded_on"))):
            found.append(events(rows.where(F.col(key).isNotNull()), table, key, False, key, day, one))
    born = loads.added["reservations"].select("reservation_id", F.col("loaded_on").alias("feed_date")).join(
        loads.keys, ["reservation_id", "feed_date"], "left")
    for column, table, key in FOREIGN_KEYS:
        changed = key_changes.where(F.col("key_column") == column)
        fact_key = ("reservations", column, True)
        found += [
            events(before.reservations, *fact_key, column, long_ago, one),
            events(born, *fact_key, f"new_{column}", F.col("feed_date"), one),
            events(changed, *fact_key, "old_key", F.col("changed_on"), -F.col("fact_rows")),
            events(changed, *fact_key, "new_key", F.col("changed_on"), F.col("fact_rows")),
            events(before.table(table).where(F.col(key).isNotNull()), *fact_key, key, long_ago, none, one),
            events(loads.added[table].where(F.col(key).isNotNull()), *fact_key, key, F.col("loaded_on"), none, one)]

    # One row for each value and day is left before the windows, however many rows hold the value.
    of_value = Window.partitionBy("table_name", "column_name", "foreign", "value").orderBy("changed_on")
    by_day = reduce(DataFrame.unionByName, found).groupBy(
        "table_name", "column_name", "foreign", "value", "changed_on").agg(
        F.sum("n").alias("n"), F.max("there").alias("there"))
    states = (by_day.withColumn("held", F.sum("n").over(of_value))
              .withColumn("exists", F.max("there").over(of_value) == 1)
              .withColumn("wrong", F.when(F.col("foreign"), (F.col("held") > 0) & ~F.col("exists"))
                          .otherwise(F.col("held") > 1))
              .withColumn("problem_rows", F.when(F.col("wrong"), F.col("held")).otherwise(none))
              .withColumn("key_values", (F.col("wrong") & F.col("value").isNotNull()).cast("bigint")))
    problem = (F.when(~F.col("foreign"), "repeated").when(F.col("value").isNull(), "null").otherwise("orphan"))
    steps = states.select("changed_on", "table_name", "column_name", problem.alias("problem"), *[
        (F.col(c) - F.lag(c, 1, 0).over(of_value)).alias(c) for c in ("key_values", "problem_rows")])
    return (steps.where("key_values <> 0 or problem_rows <> 0").groupBy("changed_on", *_SERIES)
            .agg(F.sum("key_values").alias("key_values"), F.sum("problem_rows").alias("problem_rows")))


def audit_as_of(changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """The problems in the tables after the load of each of ``days``, one row for each that occurs."""
    spark = changes.sparkSession
    wanted = spark.createDataFrame([(day, *series) for day in days for series in _PROBLEMS],
                                   "changed_on date, table_name string, column_name string, problem string")
    until = Window.partitionBy(*_SERIES).orderBy("changed_on")
    totals = (changes.select(*wanted.columns, "key_values", "problem_rows", F.lit(False).alias("wanted"))
              .unionByName(wanted.select("*", F.lit(0).alias("key_values"), F.lit(0).alias("problem_rows"),
                                         F.lit(True).alias("wanted"))))
    return (totals.withColumn("key_values", F.sum("key_values").over(until))
            .withColumn("problem_rows", F.sum("problem_rows").over(until))
            .where("wanted and problem_rows > 0")
            .select(F.col("changed_on").alias("feed_date"), *_SERIES, "key_values", "problem_rows"))
