"""Conforming accepted records to the warehouse columns.

The contract is looser than the tables: a record can be valid and still not fit
a column. This module takes the accepted (normalised) records and

* trims white space from the text fields and turns '' and 'NULL' into null;
* casts the restaurant id and card digits to integers (leading zeros are lost);
* rounds the four amounts once to two places, halves away from zero;
* checks the column limits (not null, width, numeric, decimal range);
* and produces the loadable batch, the typed rows a load works on.

All steps are narrow projections; the only row selection is the final limit
check, done with :func:`starfeed.functions.frames.keep_where`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.functions.frames import keep_where, keep_where_not

# Text fields that are trimmed and cleared of null tokens, with where they sit in
# the staged record.
TRIMMED_FIELDS = {
    "restaurant_id": "restaurant_id",
    "restaurant_name": "restaurant_name",
    "platform": "platform",
    "status": "status",
    "customer_name": "customer_name",
    "customer_phone": "customer_phone",
    "customer_email": "customer_email",
    "special_requests": "special_requests",
    "payment_method": "payment.payment_method",
    "card_last_four": "payment.card_last_four",
}

# Leading and trailing white space that trimming removes; other white space stays.
TRIM_CHARACTERS = " \t\r\n"
NULL_TOKENS = ("", "NULL")
INT_TEXT_PATTERN = "^[+-]?[0-9]+\\z"

# Column limits, in the order violations are listed: (column, maximum length or None).
COLUMN_LIMITS = (
    ("restaurant_id", None),
    ("restaurant_name", 50),
    ("platform", 50),
    ("status", 10),
    ("customer_name", 100),
    ("customer_phone", 50),
    ("customer_email", 50),
    ("payment_method", 10),
    ("card_last_four", None),
    ("amount_paid", None),
    ("tip_amount", None),
    ("service_fee", None),
    ("total_amount", None),
)

MONEY_TYPE = "decimal(10,2)"

LOADABLE_COLUMNS = (
    "object_key", "element_pos", "feed_date", "reservation_id", "restaurant_id",
    "restaurant_name", "platform", "status", "reservation_date", "party_size",
    "customer_name", "customer_phone", "customer_email", "special_request",
    "created_at", "updated_at", "payment_method", "card_last_four",
    "amount_paid", "tip_amount", "service_fee", "total_amount",
)

FACT_ATTRIBUTES = ("reservation_id", "status", "reservation_date", "party_size",
                   "special_request", "created_at", "updated_at")


def trimmed(text: Column) -> Column:
    """Text without leading or trailing spaces, tabs, CR or LF; '' and 'NULL' become null."""
    t = F.trim(text, F.lit(TRIM_CHARACTERS))
    return F.when(~t.isin(*NULL_TOKENS), t)


def int_from_text(text: Column) -> Column:
    """The integer an optional sign and digits spell, when it fits 32 bits; else null."""
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))


def money(text: Column) -> Column:
    """An exact decimal text rounded once to two places, halves away from zero; null
    when the rounded value needs more than eight integer digits.

    Very long texts are cut first, as parsing them is costly: half a unit shows in the third place.
    Of those that keep a power of ten, only tiny ones are stored.
    """
    digits, power = F.substring_index(text, "e", 1), F.substring_index(text, "e", -1)
    whole = F.substring_index(text, ".", 1)
    tiny = F.length(digits) + power.try_cast("bigint") < -2
    return (F.when(text.contains("e"), F.when(tiny, F.lit(0)))
            .when(F.length(text) <= 40, text.try_cast(MONEY_TYPE))
            .when(F.length(whole) <= 20,
                  F.substring(text, F.lit(1), F.length(whole) + 4).try_cast(MONEY_TYPE))
            .cast(MONEY_TYPE))


def trim_null_tokens(accepted: DataFrame) -> DataFrame:
    """The ten text fields of accepted records, trimmed, with null tokens cleared."""
    return accepted.select("object_key", "element_pos",
                           *[trimmed(F.col(src)).alias(name)
                             for name, src in TRIMMED_FIELDS.items()])


def cast_int_string(trimmed_fields: DataFrame) -> DataFrame:
    return trimmed_fields.select(
        "object_key", "element_pos",
        int_from_text(F.col("restaurant_id")).cast("bigint").alias("restaurant_id"),
        int_from_text(F.col("card_last_four")).alias("card_last_four"))


def cast_money(accepted: DataFrame) -> DataFrame:
    return accepted.select("object_key", "element_pos",
                           *[money(F.col(f"payment.{n}")).alias(n) for n in S.AMOUNT_FIELDS])


def conformed(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records with every conforming step applied, one row per record.

    Columns: the loadable columns plus ``violations`` (the column limits the row
    breaks, in order), ``limits_ok``, the key's platform and restaurant, and any
    ``keep`` columns.
    """
    typed = accepted.select(
        "object_key", "element_pos", "feed_date", "source_platform", "source_restaurant",
        "reservation_id",
        int_from_text(trimmed(F.col("restaurant_id"))).cast("bigint").alias("restaurant_id"),
        trimmed(F.col("restaurant_name")).alias("restaurant_name"),
        trimmed(F.col("platform")).alias("platform"),
        trimmed(F.col("status")).alias("status"),
        F.col("date_time").alias("reservation_date"),
        "party_size",
        trimmed(F.col("customer_name")).alias("customer_name"),
        trimmed(F.col("customer_phone")).alias("customer_phone"),
        trimmed(F.col("customer_email")).alias("customer_email"),
        trimmed(F.col("special_requests")).alias("special_request"),
        "created_at", "updated_at",
        trimmed(F.col("payment.payment_method")).alias("payment_method"),
        int_from_text(trimmed(F.col("payment.card_last_four"))).alias("card_last_four"),
        *[money(F.col(f"payment.{n}")).alias(n) for n in S.AMOUNT_FIELDS],
        *keep)
    violations = F.array_compact(F.array(*[
        F.when(F.col(name).isNull()
               | (F.length(F.col(name)) > F.lit(width) if width else F.lit(False)),
               F.lit(name))
        for name, width in COLUMN_LIMITS]))
    return (typed.withColumn("violations", violations)
            .withColumn("limits_ok", F.size("violations") == 0))


def column_limits(conformed_rows: DataFrame) -> DataFrame:
    return conformed_rows.select("object_key", "element_pos", "violations",
                                 F.col("limits_ok").alias("ok"))


def loadable(conformed_rows: DataFrame) -> DataFrame:
    """Rows that fit every column, typed as the load expects."""
    return keep_where(conformed_rows, "limits_ok").select(*LOADABLE_COLUMNS)


def limit_rejects(conformed_rows: DataFrame) -> DataFrame:
    """Valid records that break a column limit, with their violations."""
    return keep_where_not(conformed_rows, "limits_ok")


def project_fact(batch: DataFrame) -> DataFrame:
    """The seven reservation attributes a new fact takes from a loadable record."""
    return batch.select("object_key", "element_pos", *FACT_ATTRIBUTES)
