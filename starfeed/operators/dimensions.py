"""Dimension maintenance: de-duplication, "already loaded" checks and new rows.

Each dimension has up to three notions of "the same row", and for payments all
three differ:

=============  ======================  ======================  =====================
dimension      distinct in a batch on  already loaded on       looked up on
=============  ======================  ======================  =====================
payments       all six values          method, card, total     card, paid, total
customers      name, phone, email      same                    same
restaurants    id (lowest name wins)   id                      id and name
platforms      name                    name                    name
=============  ======================  ======================  =====================

"Already loaded" is a left anti join against the table, so re-running a load
after a stop recognises rows it wrote before and adds nothing twice. New rows
of platforms, customers and payments get dense ids that continue from the
table's largest id (see :mod:`starfeed.operators.keys`). Joins against the
dimension tables are left to the planner: adaptive execution broadcasts a side
only after measuring it, and otherwise shuffles both sides on the join key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.operators.keys import assign_dense_ids, next_id_after


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    id_column: str | None
    columns: tuple[str, ...]
    loaded_on: tuple[str, ...]
    looked_up_on: tuple[str, ...]
    batch_columns: tuple[str, ...]

    def ordered(self) -> list[str]:
        return list(self.columns)


PAYMENT_DIM = DimensionSpec(
    "payments", "payment_id",
    ("payment_method", "card_last_four", "amount_paid", "tip_amount", "service_fee",
     "total_amount"),
    loaded_on=("payment_method", "card_last_four", "total_amount"),
    looked_up_on=("card_last_four", "amount_paid", "total_amount"),
    batch_columns=("payment_method", "card_last_four", "amount_paid", "tip_amount",
                   "service_fee", "total_amount"))

CUSTOMER_DIM = DimensionSpec(
    "customers", "customer_id",
    ("customer_name", "customer_phone", "customer_email"),
    loaded_on=("customer_name", "customer_phone", "customer_email"),
    looked_up_on=("customer_name", "customer_phone", "customer_email"),
    batch_columns=("customer_name", "customer_phone", "customer_email"))

RESTAURANT_DIM = DimensionSpec(
    "restaurants", None, ("restaurant_id", "restaurant_name"),
    loaded_on=("restaurant_id",), looked_up_on=("restaurant_id", "restaurant_name"),
    batch_columns=("restaurant_id", "restaurant_name"))

PLATFORM_DIM = DimensionSpec(
    "platforms", "platform_id", ("platform_name",),
    loaded_on=("platform_name",), looked_up_on=("platform_name",),
    batch_columns=("platform",))


def distinct_payments(batch: DataFrame) -> DataFrame:
    return batch.select(*PAYMENT_DIM.columns).distinct()


def distinct_customers(batch: DataFrame) -> DataFrame:
    return batch.select(*CUSTOMER_DIM.columns).distinct()


def unloaded(candidates: DataFrame, table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Candidate rows whose ``keys`` equal no table row (a null never matches)."""
    existing = table.select(*keys)
    cond = [candidates[k] == existing[k] for k in keys]
    return candidates.join(existing, cond, "left_anti")


def _numbered(rows: DataFrame, spec: DimensionSpec, table: DataFrame) -> DataFrame:
    start = next_id_after(table, spec.id_column)
    numbered = assign_dense_ids(rows, spec.ordered(), spec.id_column, start)
    return numbered.select(spec.id_column, *spec.columns)


def new_payments(batch: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct batch payments whose method, card and total are not yet stored, with ids."""
    fresh = unloaded(distinct_payments(batch), payments, PAYMENT_DIM.loaded_on)
    return _numbered(fresh, PAYMENT_DIM, payments)


def new_customers(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct batch customers not yet stored (exact name, phone and email), with ids."""
    fresh = unloaded(distinct_customers(batch), customers, CUSTOMER_DIM.loaded_on)
    return _numbered(fresh, CUSTOMER_DIM, customers)


def new_platforms(batch: DataFrame, platforms: DataFrame) -> DataFrame:
    """Batch platform names not yet stored (exact match), with ids in name order."""
    names = batch.select(F.col("platform").alias("platform_name")).distinct()
    fresh = unloaded(names, platforms, PLATFORM_DIM.loaded_on)
    return _numbered(fresh, PLATFORM_DIM, platforms)


def new_restaurants(batch: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Batch restaurant ids not yet stored, each under the lowest name the batch gives it."""
    per_id = batch.groupBy("restaurant_id").agg(F.min("restaurant_name").alias("restaurant_name"))
    fresh = unloaded(per_id, restaurants, RESTAURANT_DIM.loaded_on)
    return fresh.select(*S.RESTAURANTS.column_names)
