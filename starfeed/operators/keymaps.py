"""Foreign-key resolution: key maps from batch records to dimension ids, and the
updates that write the resolved keys onto the facts.

A key map pairs every batch record with each dimension row it matches; a record
can match none or several (a payment that differs only in method or in how the
tip and fee split the total matches several). The facts take, per reservation
id, the lowest id any record with that id matched, over the whole batch; where
no record matched, a fact keeps the key it had. This is the same for a fact
loaded earlier and for one added by this batch.

The four resolutions are independent, so :func:`lowest_keys` computes them in one
aggregation over a union of the four maps and :func:`apply_keys` writes all four
with one join, instead of four passes over the facts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.operators.dimensions import (CUSTOMER_DIM, PAYMENT_DIM, PLATFORM_DIM, RESTAURANT_DIM,
                                           DimensionSpec)
from starfeed.sources.tables import Star

MAP_COLUMNS = ("object_key", "element_pos", "reservation_id")


def payment_key_map(batch: DataFrame, payments: DataFrame) -> DataFrame:
    """Batch records paired with payments of equal card, amount paid and total."""
    dim = payments.select("payment_id", *PAYMENT_DIM.looked_up_on)
    return (batch.select(*MAP_COLUMNS, *PAYMENT_DIM.looked_up_on)
            .join(dim, list(PAYMENT_DIM.looked_up_on), "inner")
            .select(*MAP_COLUMNS, "payment_id"))


def customer_key_map(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Batch records paired with customers of exactly equal name, phone and email."""
    dim = customers.select("customer_id", *CUSTOMER_DIM.looked_up_on)
    return (batch.select(*MAP_COLUMNS, *CUSTOMER_DIM.looked_up_on)
            .join(dim, list(CUSTOMER_DIM.looked_up_on), "inner")
            .select(*MAP_COLUMNS, "customer_id"))


def restaurant_key_map(batch: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Batch records paired with restaurant rows of equal id and exactly equal name."""
    dim = restaurants.select(*RESTAURANT_DIM.looked_up_on)
    return (batch.select(*MAP_COLUMNS, *RESTAURANT_DIM.looked_up_on)
            .join(dim, list(RESTAURANT_DIM.looked_up_on), "inner")
            .select(*MAP_COLUMNS, "restaurant_id"))


def platform_key_map(batch: DataFrame, platforms: DataFrame) -> DataFrame:
    """Batch records paired with the platform whose name equals theirs exactly."""
    dim = platforms.select("platform_id", F.col("platform_name").alias("platform"))
    return (batch.select(*MAP_COLUMNS, "platform")
            .join(dim, "platform", "inner")
            .select(*MAP_COLUMNS, "platform_id"))


def key_maps(batch: DataFrame, star: Star) -> dict[str, DataFrame]:
    """The four maps, keyed by the fact column each one resolves."""
    return {
        "payment": payment_key_map(batch, star.payments).withColumnRenamed("payment_id", "id"),
        "platform": platform_key_map(batch, star.platforms).withColumnRenamed("platform_id", "id"),
        "restaurant_id": restaurant_key_map(batch, star.restaurants)
        .withColumnRenamed("restaurant_id", "id"),
        "customer_id": customer_key_map(batch, star.customers)
        .withColumnRenamed("customer_id", "id"),
    }


def lowest_ids(star: Star) -> Star:
    """The dimensions with one row, that of the lowest id, for each value they are looked up on."""
    def reduced(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
        return rows.groupBy(*spec.looked_up_on).agg(F.min(spec.id_column).alias(spec.id_column))

    return replace(star, payments=reduced(star.payments, PAYMENT_DIM),
                   customers=reduced(star.customers, CUSTOMER_DIM),
                   platforms=reduced(star.platforms, PLATFORM_DIM),
                   restaurants=star.restaurants.select(*RESTAURANT_DIM.looked_up_on).distinct())


def lowest_keys(batch: DataFrame, star: Star,
                columns: tuple[str, ...] = S.FACT_KEY_COLUMNS) -> DataFrame:
    """Per batch reservation id, the lowest id each requested map gives (null if none).

    One row per reservation id that has at least one match in any requested map. Each dimension
    is reduced first, so a record meets at most one row however many share its lookup values.
    """
    maps = key_maps(batch, lowest_ids(star))
    long = None
    for column in columns:
        part = maps[column].select("reservation_id", F.lit(column).alias("slot"), "id")
        long = part if long is None else long.unionByName(part)
    return long.groupBy("reservation_id").agg(*[
        F.min(F.when(F.col("slot") == F.lit(column), F.col("id"))).alias(f"new_{column}")
        for column in columns])


def apply_keys(facts: DataFrame, lowest: DataFrame,
               columns: tuple[str, ...] = S.FACT_KEY_COLUMNS) -> DataFrame:
    """Facts with each key in ``columns`` replaced by the lowest mapped id, where any."""
    joined = facts.join(lowest, "reservation_id", "left")
    out = []
    for name in S.FACT_COLUMNS:
        if name in columns:
            out.append(F.coalesce(F.col(f"new_{name}"), F.col(name)).cast("bigint").alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def backfill(facts: DataFrame, batch: DataFrame, star: Star,
             columns: tuple[str, ...] = S.FACT_KEY_COLUMNS) -> DataFrame:
    """Facts after setting ``columns`` from the key maps of ``batch`` against ``star``."""
    return apply_keys(facts, lowest_keys(batch, star, columns), columns)
