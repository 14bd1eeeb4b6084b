"""The states in which reservations were sent over time, which the fact table does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("status", "reservation_date", "party_size", "special_request")


def sent_states(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Every state sent with its date: stored facts on their load date, records on their feed date."""
    return facts.select("reservation_id", F.col("load_date").alias("sent_on"), "updated_at",
                        *STATE).unionByName(
        batch.select("reservation_id", F.col("feed_date").alias("sent_on"), "updated_at", *STATE))


def state_periods(sent: DataFrame) -> DataFrame:
    """One row per reservation and period in which its state stayed the same.

    Of several states sent on one date the one updated last counts, then the greatest. The
    last period of a reservation has no ``valid_to``. One shuffle by reservation serves all steps.
    """
    state = F.struct(*STATE)
    days = sent.repartition("reservation_id").groupBy("reservation_id", "sent_on").agg(
        F.max(F.struct("updated_at", state.alias("state"))).alias("last"))
    in_order = Window.partitionBy("reservation_id").orderBy("sent_on")
    changes = days.select("reservation_id", F.col("sent_on").alias("valid_from"),
                          F.col("last.state").alias("state"),
                          F.lag("last.state").over(in_order).alias("before")).where(
        ~F.col("state").eqNullSafe(F.col("before")))
    following = Window.partitionBy("reservation_id").orderBy("valid_from")
    return changes.select("reservation_id", "valid_from",
                          F.lead("valid_from").over(following).alias("valid_to"), "state.*")
