"""Monitoring reports over batches and the warehouse.

All are grouped aggregations with partial aggregation before the shuffle, so a
hot group (one restaurant or platform holding a large share of bookings) costs
one partial row per task rather than all its rows in one task. The estimates
use Spark's mergeable sketches (HyperLogLog++ and the quantile summary), which
are combined map-side in the same way.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.operators.conform import TRIM_CHARACTERS

# Relative standard deviation of the distinct-guest estimate.
GUEST_ESTIMATE_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def payment_match_ambiguity(batch: DataFrame, payment_map: DataFrame) -> DataFrame:
    """Per feed date: loadable records, those matching no payment, and several."""
    matches = (payment_map.groupBy("object_key", "element_pos")
               .agg(F.count_distinct("payment_id").alias("_ids")))
    joined = batch.select("object_key", "element_pos", "feed_date").join(
        matches, ["object_key", "element_pos"], "left")
    ids = F.coalesce(F.col("_ids"), F.lit(0))
    return joined.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ids == 0).alias("no_match"),
        F.count_if(ids >= 2).alias("several"))


def star_view(star) -> DataFrame:
    """Every fact with its restaurant, platform, customer and payment attributes.

    Each dimension is reduced to one row per id before the join, so a fact is
    never repeated; a null or dangling key gives nulls.
    """
    restaurants = star.restaurants.groupBy("restaurant_id").agg(
        F.min("restaurant_name").alias("restaurant_name"))
    platforms = star.platforms.groupBy(F.col("platform_id").alias("platform")).agg(
        F.min("platform_name").alias("platform_name"))
    customers = star.customers.select("customer_id", "customer_name", "customer_email")
    payments = star.payments.select(F.col("payment_id").alias("payment"),
                                    "payment_method", "total_amount")
    return (star.reservations
            .join(restaurants, "restaurant_id", "left")
            .join(platforms, "platform", "left")
            .join(customers, "customer_id", "left")
            .join(payments, "payment", "left")
            .select("reservation_id", "status", "reservation_date", "party_size", "load_date",
                    "restaurant_id", "restaurant_name", "platform_name", "customer_name",
                    "customer_email", "payment_method", "total_amount"))


def rejection_reasons(annotated: DataFrame, conformed_rows: DataFrame) -> DataFrame:
    """Rejected elements per feed date, platform and reason, contract and column limits."""
    # explode_outer, then a filter on the exploded value: a plain explode of a derived
    # array makes the optimizer push a size check below the derivation and run it twice.
    contract = (annotated.select("feed_date", "source_platform",
                                 F.explode_outer("reasons").alias("reason")))
    limits = (conformed_rows.select("feed_date", "source_platform",
                                    F.explode_outer("violations").alias("_column"))
              .select("feed_date", "source_platform",
                      F.concat(F.lit("limit_"), F.col("_column")).alias("reason")))
    return (contract.unionByName(limits).filter(F.col("reason").isNotNull())
            .groupBy("feed_date", "source_platform", "reason")
            .agg(F.count(F.lit(1)).alias("elements")))


def resent_reservations(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Reservation ids both stored and sent again, with both sides' statuses."""
    stored = facts.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.array_sort(F.collect_set(F.trim(F.col("status"), F.lit(TRIM_CHARACTERS))))
        .alias("stored_statuses"))
    sent = batch.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("sent_rows"),
        F.array_sort(F.collect_set("status")).alias("sent_statuses"))
    return (stored.join(sent, "reservation_id", "inner")
            .select("reservation_id", "stored_rows", "sent_rows", "stored_statuses",
                    "sent_statuses",
                    (F.size(F.array_except("sent_statuses", "stored_statuses")) > 0)
                    .alias("status_changed")))


def ascii_lower(text):
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shared_emails(customers: DataFrame) -> DataFrame:
    """Emails (ASCII lower case) held by two or more customer rows."""
    return (customers.groupBy(ascii_lower(F.col("customer_email")).alias("email"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_distinct("customer_name").alias("distinct_names"),
                 F.count_distinct("customer_phone").alias("distinct_phones"))
            .filter(F.col("customers") >= 2))


def guests_per_restaurant(batch: DataFrame) -> DataFrame:
    """Bookings and an estimate of distinct guests per restaurant."""
    guest = F.struct("customer_name", "customer_phone", "customer_email")
    return batch.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct(guest, GUEST_ESTIMATE_RSD).cast("double")
        .alias("guests_estimate"))


def total_quantiles(batch: DataFrame) -> DataFrame:
    """Bookings and estimated median and 90th percentile of the total per platform."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9],
                            QUANTILE_ACCURACY)
    return (batch.groupBy("platform")
            .agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
            .select("platform", "bookings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def rejection_trend(annotated: DataFrame) -> DataFrame:
    """Rejected elements per platform and feed date, beside the shares of this week and the last.

    A week is the seven calendar days that end on the date; days without elements add nothing.
    """
    daily = annotated.groupBy("feed_date", "source_platform").agg(
        F.count(F.lit(1)).alias("elements"), F.count_if(~F.col("valid")).alias("rejected"))
    by_day = Window.partitionBy("source_platform").orderBy(F.unix_date("feed_date"))
    week, previous = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-13, -7)
    return daily.select(
        "feed_date", "source_platform", "elements", "rejected",
        F.sum("elements").over(week).alias("week_elements"),
        F.sum("rejected").over(week).alias("week_rejected"),
        (F.sum("rejected").over(week) / F.sum("elements").over(week)).alias("week_share"),
        (F.sum("rejected").over(previous) / F.sum("elements").over(previous))
        .alias("previous_week_share"))


def restaurant_days(star) -> DataFrame:
    """Bookings, cancellations, expected guests and amounts per restaurant and visit day.

    A reservation stored several times counts by its latest row. ``unpriced`` counts bookings
    that stand but whose amount is unknown.
    """
    latest = star.reservations.groupBy("reservation_id").agg(F.max(F.struct(
        "load_date", "updated_at", "restaurant_id", "status", "reservation_date", "party_size",
        "payment")).alias("fact")).select("fact.*")
    payments = star.payments.select(F.col("payment_id").alias("payment"), "total_amount")
    stands = ~F.col("status").eqNullSafe("cancelled")
    days = latest.join(payments, "payment", "left").groupBy(
        "restaurant_id", F.to_date("reservation_date").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(~stands).alias("cancelled"),
        F.coalesce(F.sum(F.when(stands, F.col("party_size"))), F.lit(0)).alias("guests"),
        F.coalesce(F.sum(F.when(stands, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")
        .alias("total_amount"),
        F.count_if(stands & F.col("total_amount").isNull()).alias("unpriced"))
    names = star.restaurants.groupBy("restaurant_id").agg(
        F.min("restaurant_name").alias("restaurant_name"))
    return days.join(names, "restaurant_id", "left").select(
        "restaurant_id", "visit_date", "restaurant_name", "bookings", "cancelled", "guests",
        "total_amount", "unpriced")
