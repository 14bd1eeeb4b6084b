"""Amounts of any size stay exact, and feed files of any shape are read or passed over.

The records and files are made up for the tests.
"""

import copy
import json
import random
from decimal import Context, Decimal

import pytest
from pyspark.sql import functions as F

from starfeed.operators import conform, validate
from tests.test_rule_cases import BASE

NUMERALS = ["1e400", "123456789.123456789e0", "0." + "1234567890" * 4 + "123", "7" * 43, "-1.50e-3", "0e9",
            "12.5E+2", "60.300000000000004", "1e-999999999", "12.5e9999999", "99999999.994", "99999999.995",
            "-0.0", "1e999999", "1e1000000", "5e-2000000"]


def plain(numeral: str) -> str:
    sign, digits, exponent = Decimal(numeral).as_tuple()
    text = "".join(map(str, digits)).lstrip("0")
    kept = text.rstrip("0")
    power = exponent + len(text) - len(kept)
    if not kept:
        return "0"
    before, after = max(len(kept) + power, 1), max(-power, 0)
    if before + after > 1_000_000:
        return "-" * sign + f"{kept}e{power}"
    return "-" * sign + format(Decimal((0, tuple(map(int, kept)), power)), "f")


@pytest.mark.parametrize("as_text", [False, True])
def test_amounts_keep_their_value(spark, as_text):
    rows = []
    for i, numeral in enumerate(NUMERALS):
        record = copy.deepcopy(BASE)
        record["payment"]["amount_paid"] = record["payment"]["total_amount"] = "@"
        # Other places that look like the amount but aren't.
        record["special_requests"] = 'say "amount_paid": 5, please'
        record["experience"] = {"amount_paid": 3e300, 'x"amount_paid': 1}
        sent = json.dumps(numeral) if as_text else numeral
        rows.append((i, json.dumps(record).replace('"@"', sent)))
    df = spark.createDataFrame(rows, "element_pos int, body string").select(
        F.lit("k").alias("object_key"), "element_pos", F.lit("2026-03-01").cast("date").alias("feed_date"),
        F.lit("p").alias("source_platform"), F.lit("r").alias("source_restaurant"), "body")
    annotated = validate.annotate(df).cache()
    found = annotated.orderBy("element_pos").collect()
    assert [r.amount_paid for r in found] == [plain(n) for n in NUMERALS]
    assert all(r.valid for r in found)
    stored = conform.conformed(validate.accepted(annotated)).orderBy("element_pos").collect()
    for numeral, row in zip(NUMERALS, stored, strict=True):
        exact = Decimal(numeral)
        if exact.adjusted() < -5:
            want = Decimal(0)
        else:
            want = None if exact.adjusted() > 9 else exact.quantize(
                Decimal("0.01"), "ROUND_HALF_UP", Context(prec=60))
        if want is not None and abs(want) >= 10**8:
            want = None
        assert row.amount_paid == want, numeral
        assert ("amount_paid" in row.violations) == (want is None)
