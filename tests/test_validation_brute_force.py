"""The Spark validation against a plain-Python reading of the contract, on the given
tables and on the copy with nulls, repeats and odd rows."""

import pytest

from starfeed.operators import validate
from starfeed.sources import feeds, tables

from contract_model import AMOUNTS, decide


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_every_element_matches_the_model(spark, request, which):
    root = request.getfixturevalue(which)
    annotated = validate.annotate(feeds.extract(tables.feed_records(spark, root)))
    cols = ["object_key", "element_pos", "body", "reasons", "missing", "reservation_id",
            "party_size", "customer_email", "date_time", "created_at", "updated_at", *AMOUNTS]
    rows = annotated.select(*cols).collect()
    assert rows
    mismatches = []
    for row in rows:
        want = decide(row["body"])
        got = {"reasons": list(row["reasons"])}
        if want["reasons"] != got["reasons"]:
            mismatches.append((row["object_key"], row["element_pos"], want["reasons"],
                               got["reasons"]))
            continue
        if want["reasons"] == ["not_an_object"]:
            continue
        for field in ["missing", "reservation_id", "party_size", "customer_email", "date_time",
                      "created_at", "updated_at", *AMOUNTS]:
            g = row[field]
            g = list(g) if field == "missing" else g
            if g != want[field]:
                mismatches.append((row["object_key"], row["element_pos"], field, want[field], g))
    assert not mismatches, mismatches[:10]


def test_fields_are_read_together(spark):
    records = spark.createDataFrame(
        [("2026-03-01/fork/resx_2026-03-01.json", 0, '{"payment": "cash"}'),
         ("2026-03-01/fork/resx_2026-03-01.json", 1, '{"payment": {"payment_method": null}}')],
        "object_key string, element_pos int, body string")
    annotated = validate.annotate(feeds.extract(records))
    assert [row.nested_ok for row in annotated.orderBy("element_pos").collect()] == [False, False]
    plan = annotated._jdf.queryExecution().optimizedPlan().toString()
    assert "$.customer_name" not in plan and "$.payment.card_last_four" not in plan
