"""Loading many feed dates at once, with the result of loading them one after another.

A day's load depends on the tables that the day before left, but only through *when* a row came
to be. That can be computed for all days together:

* a dimension row is new on the first day on which its values occur, if the table lacks them;
  numbering the new rows by day, then by value, gives every row the id that its day would give it;
* ids only grow, so the lowest id for a lookup value never changes once there is one: a record finds
  it if it was there by the record's own day;
* a fact is new on the first day that has its reservation id, and ends with the keys of the last day
  on which its id found any.

So the work grows with the records and not with the number of days, and the history of every
key falls out of the same rows: see :func:`key_changes`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.functions.frames import at_once, materialize
from starfeed.operators import dimensions as D
from starfeed.operators import keymaps as K
from starfeed.operators.keys import assign_dense_ids, next_id_after
from starfeed.sources.tables import Star

#: The date on which rows count as loaded that were there before.
BEFORE = "0001-01-01"
DIMENSIONS = {"payments": D.PAYMENT_DIM, "customers": D.CUSTOMER_DIM,
              "restaurants": D.RESTAURANT_DIM, "platforms": D.PLATFORM_DIM}
#: The dimension and its id column behind each key of a fact.
KEY_SOURCES = {"payment": ("payments", "payment_id"), "platform": ("platforms", "platform_id"),
               "restaurant_id": ("restaurants", "restaurant_id"),
               "customer_id": ("customers", "customer_id")}
KEY_CHANGES = ("changed_on date, reservation_id string, key_column string, old_key bigint, "
               "new_key bigint, fact_rows bigint")


@dataclass(frozen=True)
class DayLoads:
    """What the days add to each table, with ``loaded_on``; and the keys that each day resolved.

    ``keys`` has one row for each reservation id and day on which it was sent, a null where a key
    found nothing. New facts come with their keys still empty.
    """

    added: dict[str, DataFrame]
    keys: DataFrame


def load_days(batch: DataFrame, star: Star) -> DayLoads:
    """Load every ``feed_date`` of a conformed batch in ascending order onto ``star``.

    New facts are stamped with the batch's ``load_date``, where it has one, else with the day.
    """
    added = dict(zip(DIMENSIONS, at_once(batch.sparkSession, *[
        partial(_new_rows, batch, star.table(name), spec) for name, spec in DIMENSIONS.items()]), strict=True))
    return DayLoads(added | {"reservations": _new_facts(batch, star.reservations)},
                    materialize(_keys_by_day(batch, star, added)))


def _first_days(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows of the first ``feed_date`` that has their ``columns``; a null equals nothing, so it is new
    every time."""
    first = F.min("feed_date").over(Window.partitionBy(*columns))
    unknown = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return rows.withColumn("_first", first).where(unknown | (F.col("feed_date") == F.col("_first"))
                                                  ).drop("_first")


def _new_rows(batch: DataFrame, table: DataFrame, spec: D.DimensionSpec) -> DataFrame:
    named = batch.select("feed_date", *[F.col(c).alias(name) for c, name in
                                        zip(spec.batch_columns, spec.columns, strict=True)])
    if spec.id_column is None:
        rows = named.groupBy("feed_date", *spec.loaded_on).agg(
            *[F.min(c).alias(c) for c in spec.columns if c not in spec.loaded_on])
    else:
        rows = named.distinct()
    fresh = _first_days(D.unloaded(rows, table, spec.loaded_on), spec.loaded_on)
    if spec.id_column:
        fresh = assign_dense_ids(fresh, ["feed_date", *spec.columns], spec.id_column,
                                 next_id_after(table, spec.id_column))
    else:
        fresh = materialize(fresh)
    return fresh.select(*S.STAR_BY_NAME[spec.table].column_names,
                        F.col("feed_date").alias("loaded_on"))


def _new_facts(batch: DataFrame, reservations: DataFrame) -> DataFrame:
    first = batch.groupBy("reservation_id").agg(F.min("feed_date").alias("feed_date")).join(
        reservations.select("reservation_id"), "reservation_id", "left_anti")
    fresh = batch.join(first, ["reservation_id", "feed_date"], "left_semi")
    keys = {name: F.lit(None).cast("bigint").alias(name) for name in S.FACT_KEY_COLUMNS}
    if "load_date" not in batch.columns:
        fresh = fresh.withColumn("load_date", F.col("feed_date"))
    return fresh.select(*[keys.get(name, F.col(name)) for name in S.FACT_COLUMNS],
                        F.col("feed_date").alias("loaded_on"))


def _keys_by_day(batch: DataFrame, star: Star, added: dict[str, DataFrame]) -> DataFrame:
    found = []
    for key, (name, id_column) in KEY_SOURCES.items():
        spec = DIMENSIONS[name]
        rows = star.table(name).withColumn("loaded_on", F.lit(BEFORE).cast("date")).unionByName(
            added[name])
        lowest = rows.groupBy(*spec.looked_up_on).agg(F.min(id_column).alias("_id"),
                                                      F.min("loaded_on").alias("_since"))
        sent = dict(zip(spec.columns, spec.batch_columns, strict=True))
        records = batch.select("reservation_id", "feed_date", *[
            F.col(sent[c]).alias(c) for c in spec.looked_up_on]).distinct()
        found.append(records.join(lowest, list(spec.looked_up_on)).where("_since <= feed_date").select(
            "reservation_id", "feed_date", F.lit(key).alias("_key"), "_id"))
    sent_on = batch.select("reservation_id", "feed_date", F.lit(None).cast("string").alias("_key"),
                           F.lit(None).cast("bigint").alias("_id"))
    return reduce(DataFrame.unionByName, found, sent_on).groupBy("reservation_id", "feed_date").agg(*[
        F.min(F.when(F.col("_key") == key, F.col("_id"))).alias(f"new_{key}")
        for key in S.FACT_KEY_COLUMNS])


def last_keys(loads: DayLoads) -> DataFrame:
    """Each reservation id with the keys found last, as :func:`keymaps.apply_keys` takes them."""
    return loads.keys.groupBy("reservation_id").agg(*[
        F.max_by(f"new_{key}", F.when(F.col(f"new_{key}").isNotNull(), F.col("feed_date"))
                 ).alias(f"new_{key}") for key in S.FACT_KEY_COLUMNS])


def key_changes(loads: DayLoads, reservations: DataFrame) -> DataFrame:
    """The keys that each day's load changed on facts that were there before it.

    One row for each day, reservation id, key column and old key, with the number of ``fact_rows``
    that changed this way. ``reservations`` are the facts before all of these loads.
    """
    def long(rows: DataFrame, prefix: str, *others: str) -> DataFrame:
        return rows.unpivot(["reservation_id", *others], [prefix + key for key in S.FACT_KEY_COLUMNS],
                            "key_column", "key").withColumn(
            "key_column", F.substring("key_column", len(prefix) + 1, 100))

    ids = loads.keys.groupBy("reservation_id").agg(F.min("feed_date").alias("first_sent"))
    earlier = reservations.join(ids, "reservation_id", "left_semi")
    # What the first key that an id finds replaces: stored keys, or nothing in a fact of these loads.
    stored = long(earlier, "").groupBy("reservation_id", "key_column", F.col("key").alias("old_key")).agg(
        F.count("*").alias("fact_rows"), F.lit(None).cast("date").alias("added_on"))
    added = loads.added["reservations"].groupBy("reservation_id").agg(
        F.count("*").alias("fact_rows"), F.min("loaded_on").alias("added_on")).select(
        "reservation_id", F.explode(F.array(*map(F.lit, S.FACT_KEY_COLUMNS))).alias("key_column"),
        F.lit(None).cast("bigint").alias("old_key"), "fact_rows", "added_on")
    initial = stored.unionByName(added)

    of_id = Window.partitionBy("reservation_id", "key_column").orderBy("feed_date")
    found = long(loads.keys, "new_", "feed_date").where("key is not null").withColumn(
        "before", F.lag("key").over(of_id))
    first = found.where("before is null").join(initial, ["reservation_id", "key_column"]).where(
        "not old_key <=> key and (added_on is null or added_on < feed_date)")
    rows = initial.groupBy("reservation_id", "key_column").agg(F.sum("fact_rows").alias("fact_rows"))
    later = found.where("before <> key").withColumnRenamed("before", "old_key").join(
        rows, ["reservation_id", "key_column"])
    columns = [F.col("feed_date").alias("changed_on"), "reservation_id", "key_column", "old_key",
               F.col("key").alias("new_key"), "fact_rows"]
    return first.select(*columns).union(later.select(*columns))


def facts_after(loads: DayLoads, reservations: DataFrame) -> DataFrame:
    """The facts after the last day."""
    return K.apply_keys(reservations.unionByName(loads.added["reservations"].drop("loaded_on")),
                        last_keys(loads))
