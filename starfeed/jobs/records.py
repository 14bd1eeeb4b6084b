"""Jobs that validate and conform feed records.

Those that set records aside or stage them write to a fresh folder under the session's shared
checkpoint folder; the data folder itself is only read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starfeed.functions.frames import materialize
from starfeed.jobs import common, loads
from starfeed.operators import conform, validate
from starfeed.plans import daily
from starfeed.schema import BOOKING_CONTRACT, Field, staged_type
from starfeed.sources import stage

log = logging.getLogger(__name__)

# What was booked besides a table; platforms send it, the booking contract leaves it out.
EXPERIENCE = Field("experience", "object", fields=(
    Field("name"), Field("description"), Field("prepaid", "flag"), Field("price", "amount"), Field("currency")))


def validate_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stage the valid records and quarantine the others, by date; the decision on each element."""
    ws = loads.workspace(spark, root, seed=False)
    annotated = materialize(common.annotated(spark, root))
    stage.write_stage_dates(
        validate.accepted(annotated).withColumn("load_date", F.col("feed_date")), ws.stage_root)
    stage.write_quarantine_dates(validate.quarantined(annotated), ws.quarantine_root)
    decisions = validate.decisions(annotated)
    for row in decisions.groupBy("valid").count().collect():
        log.info("%d records %s", row["count"], "valid" if row["valid"] else "rejected")
    return decisions


def stage_declared_contract(spark: SparkSession, root: str,
                            contract: tuple[Field, ...] = (*BOOKING_CONTRACT, EXPERIENCE)) -> DataFrame:
    """Stage the records that fit a contract with the booked experience, quarantine the others, and
    return what was booked.

    The stage holds all fields of ``contract``, with where each record came from.
    """
    ws = loads.workspace(spark, root, seed=False)
    annotated = materialize(validate.annotate(common.extracted(spark, root), contract))
    origin = StructType([StructField("object_key", StringType()), StructField("element_pos", IntegerType())])
    record = StructType(origin.fields + staged_type(contract).fields)
    stage.write_stage_dates(
        validate.accepted(annotated, contract=contract).withColumn("load_date", F.col("feed_date")),
        ws.stage_root, columns=record.names)
    stage.write_quarantine_dates(validate.quarantined(annotated), ws.quarantine_root)
    booked = F.col("experience")
    return stage.read_stage(spark, ws.stage_root, record=record).select(
        "object_key", "element_pos", F.col("load_date").alias("feed_date"), "reservation_id",
        booked["name"].alias("experience_name"), booked["description"].alias("experience_description"),
        booked["prepaid"].alias("prepaid"), booked["price"].alias("price"), booked["currency"].alias("currency"))


def validate_accept(spark: SparkSession, root: str) -> DataFrame:
    return common.accepted(spark, root)


def validate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected elements to a quarantine by feed date, and read it back."""
    ws = loads.workspace(spark, root, seed=False)
    stage.write_quarantine_dates(validate.quarantined(common.annotated(spark, root)),
                                 ws.quarantine_root)
    return stage.read_quarantine(spark, ws.quarantine_root).select(
        *validate.ORIGIN_COLUMNS, "body", "reasons")


def validation_counts(spark: SparkSession, root: str) -> DataFrame:
    return validate.counts(common.annotated(spark, root))


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return validate.required_view(common.annotated(spark, root))


def check_string(spark: SparkSession, root: str) -> DataFrame:
    return validate.string_view(common.annotated(spark, root))


def check_uuid(spark: SparkSession, root: str) -> DataFrame:
    return validate.uuid_view(common.annotated(spark, root))


def check_int_range(spark: SparkSession, root: str) -> DataFrame:
    return validate.int_range_view(common.annotated(spark, root))


def check_email(spark: SparkSession, root: str) -> DataFrame:
    return validate.email_view(common.annotated(spark, root))


def check_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return validate.timestamp_view(common.annotated(spark, root))


def check_decimal(spark: SparkSession, root: str) -> DataFrame:
    return validate.decimal_view(common.annotated(spark, root))


def check_nested(spark: SparkSession, root: str) -> DataFrame:
    return validate.nested_view(common.annotated(spark, root))


def trim_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    return conform.trim_null_tokens(common.accepted(spark, root))


def cast_int_string(spark: SparkSession, root: str) -> DataFrame:
    return conform.cast_int_string(conform.trim_null_tokens(common.accepted(spark, root)))


def cast_money(spark: SparkSession, root: str) -> DataFrame:
    return conform.cast_money(common.accepted(spark, root))


def check_column_limits(spark: SparkSession, root: str) -> DataFrame:
    """Check valid records against the columns; those that do not fit join the quarantine."""
    ws = loads.workspace(spark, root, seed=False)
    annotated = materialize(common.annotated(spark, root))
    conformed = materialize(conform.conformed(validate.accepted(annotated, keep=("body",)),
                                              keep=("body",)))
    stage.write_quarantine_dates(validate.quarantined(annotated).unionByName(
        daily.limit_rejects_for_quarantine(conformed)), ws.quarantine_root)
    return conform.column_limits(conformed)


def loadable_batch(spark: SparkSession, root: str) -> DataFrame:
    return common.batch(spark, root)


def project_fact(spark: SparkSession, root: str) -> DataFrame:
    return conform.project_fact(common.batch(spark, root))
