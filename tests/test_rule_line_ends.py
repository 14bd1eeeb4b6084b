"""Values that end in a line break, and amounts with long exponents, on invented values."""

import pytest
from pyspark.sql import functions as F

from starfeed.functions import rules


def text_kind():
    return F.lit("STRING")


def absent(kind):
    return F.lit(None).cast(kind)


@pytest.mark.parametrize(("read", "good"), [
    (rules.canonical_uuid, "123e4567-e89b-12d3-a456-426614174000"),
    (rules.normalised_email, "g@example.com"),
    (rules.iso_text_to_timestamp, "2025-04-12"),
    (lambda t: rules.whole_number(t, text_kind(), absent("decimal(38,18)"),
                                   absent("boolean")), "4"),
    (lambda t: rules.decimal_numeral(t, text_kind(), absent("string"), absent("string")), "4.50"),
])
def test_a_trailing_line_break_is_not_accepted(spark, read, good):
    rows = spark.createDataFrame([(good,), (good + "\n",)], "t string")
    assert [r[0] is None for r in rows.select(read(F.col("t"))).collect()] == [False, True]


def test_amounts_with_exponents_are_written_out_or_keep_a_power_of_ten(spark):
    rows = spark.createDataFrame([("1e1200",), ("1e99999999999",), ("1234567890123456789e0",)], "t string")
    numerals = rows.select(rules.decimal_numeral(
        F.col("t"), text_kind(), absent("string"), absent("string")).alias("n"))
    found = [r.plain for r in rules.with_plain_decimals(numerals, {"n": "plain"}).collect()]
    assert found == ["1" + "0" * 1200, "1e99999999999", "1234567890123456789"]
