"""Recognising the customer rows that belong to one guest.

The customer dimension matches exactly, so a guest who changes a phone number or spells an email
address differently becomes a new row. Rows with the same email (ignoring the case of A-Z), or the
same name and phone, are linked, and all rows that links join are one guest.

A value that very many rows share links each of them to the lowest row that has it, so links are as
few as rows, and chains of links are shortened in rounds in which no group is ever gathered.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.functions.frames import materialize

#: What links rows: the parts of each key; a row in which one is empty isn't linked by it.
LINKED_BY = (("_email",), ("customer_name", "customer_phone"))


def links(customers: DataFrame) -> DataFrame:
    """Each row (``a``) with the lowest row (``b``) that shares one of its keys, where that is another."""
    rows = customers.withColumn("_email", F.translate(
        "customer_email", string.ascii_uppercase, string.ascii_lowercase))
    found = []
    for parts in LINKED_BY:
        filled = rows.where(reduce(lambda x, y: x & y, [F.col(part) != "" for part in parts]))
        lowest = filled.groupBy(*parts).agg(F.min("customer_id").alias("b"))
        found.append(filled.join(lowest, list(parts)).where("customer_id <> b").select(
            F.col("customer_id").alias("a"), "b"))
    return reduce(DataFrame.union, found).distinct()


def joined_groups(edges: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between different numbers, each linked ``id`` with the lowest that it
    reaches, ``lowest``.

    In each round, every id first points its higher neighbours, then its lower ones, to the lowest of
    all it knows; the links end as stars around the lowest ids, and then stay as they are.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        known = both.groupBy("id").agg(F.min("other").alias("least"))
        higher = both.where("other > id").join(known, "id").select(
            F.col("other").alias("high"), F.least("id", "least").alias("low")).distinct()
        lowest = higher.groupBy("high").agg(F.min("low").alias("least"))
        lower = higher.join(lowest, "high")
        after = materialize(lower.select("high", F.col("least").alias("low")).union(
            lower.where("low > least").select("low", "least")).distinct())
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("high").alias("id"), F.col("low").alias("lowest"))
        edges = after


def merge_guests(customers: DataFrame) -> DataFrame:
    """``customer_id`` with ``guest_id``, the lowest id of the guest's rows."""
    groups = joined_groups(links(customers))
    return customers.select("customer_id").join(groups, F.col("customer_id") == F.col("id"), "left").select(
        "customer_id", F.coalesce("lowest", "customer_id").alias("guest_id"))


def facts_by_guest(facts: DataFrame, guests: DataFrame) -> DataFrame:
    """The facts with the ``guest_id`` in place of each ``customer_id`` that a customer row has."""
    merged = facts.join(guests, "customer_id", "left")
    return merged.withColumn("customer_id", F.coalesce("guest_id", "customer_id")).select(*facts.columns)
