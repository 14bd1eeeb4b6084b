"""Contracts that a user declares: the staged records against a plain-Python reading of them."""

import json

import pytest
from pyspark.sql import functions as F

from contract_model import amount_value, decide, parse_object
from starfeed.jobs import records
from starfeed.operators import validate
from starfeed.schema import Field
from starfeed.sources import feeds, tables


def booked(body: str):
    record = parse_object(body)
    found = record.get("experience") if record and not decide(body)["reasons"] else None
    if not isinstance(found, dict):
        return None
    texts = [found.get(name) for name in ("name", "description", "currency")]
    price = amount_value(found.get("price"))
    if not all(isinstance(t, str) for t in texts) or not isinstance(found.get("prepaid"), bool) or price is None:
        return None
    return (decide(body)["reservation_id"], texts[0], texts[1], found["prepaid"], price, texts[2])


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_staged_experiences_match_the_model(spark, request, which):
    root = request.getfixturevalue(which)
    want = []
    for row in feeds.extract(tables.feed_records(spark, root)).collect():
        found = booked(row.body)
        if found:
            want.append((row.object_key, row.element_pos, row.feed_date, *found))
    got = [tuple(r) for r in records.stage_declared_contract(spark, root).collect()]
    assert want
    assert sorted(got, key=repr) == sorted(want, key=repr)


CONTRACT = (
    Field("id", "uuid", nullable=True),
    Field("valid", "flag"),                           # named like a column of the result
    Field("total", "amount", optional=True),
    Field("seats", "whole_number", low=2),
    Field("venue", "object", optional=True, fields=(
        Field("id"), Field("total", "amount"),        # named like fields above
        Field("room", "object", nullable=True, fields=(Field("opened", "timestamp"), Field("vip", "flag", optional=True))))),
)
ID = "3f2b8c1e-7a4d-4e9b-8c55-0a1b2c3d4e5f"
ROOM = {"opened": "2026-03-01T10:00:00"}
# Records made up for the test: what is sent, and the checks that it fails.
CASES = [
    ({"id": ID, "valid": True, "total": "1.50", "seats": 2, "venue": {"id": "", "total": 3e300, "room": ROOM}}, []),
    ({"id": None, "valid": False, "seats": 3}, []),
    ({"id": None, "valid": False, "seats": 3, "total": None, "venue": None}, []),
    ({"id": None, "valid": False, "seats": 3, "venue": {"id": "x", "total": 1, "room": None}}, []),
    ({"valid": True, "seats": 2}, ["check_required", "check_uuid"]),
    ({"id": ID, "valid": "true", "seats": 1}, ["check_int_range", "check_boolean"]),
    ({"id": ID, "valid": None, "seats": 2}, ["check_required", "check_boolean"]),
    ({"id": ID, "valid": True, "seats": 2, "total": "much"}, ["check_decimal"]),
    ({"id": ID, "valid": True, "seats": 2, "venue": []}, ["check_decimal", "check_nested"]),
    ({"id": ID, "valid": True, "seats": 2, "venue": {"id": "x", "total": None, "room": ROOM}},
     ["check_decimal", "check_nested"]),
    ({"id": ID, "valid": True, "seats": 2, "venue": {"id": "x", "total": 1}}, ["check_nested"]),
    ({"id": ID, "valid": True, "seats": 2, "venue": {"id": "x", "total": 1, "room": {**ROOM, "vip": 1}}}, ["check_nested"]),
]


def test_nested_nullable_and_optional_fields(spark):
    rows = [(i, json.dumps(record)) for i, (record, _) in enumerate(CASES)]
    elements = spark.createDataFrame(rows, "element_pos int, body string").select(
        F.lit("k").alias("object_key"), "element_pos", F.lit("2026-03-01").cast("date").alias("feed_date"),
        F.lit("p").alias("source_platform"), F.lit("r").alias("source_restaurant"), "body")
    annotated = validate.annotate(elements, CONTRACT)
    found = {r.element_pos: list(r.reasons) for r in validate.quarantined(annotated).collect()}
    assert found == {i: reasons for i, (_, reasons) in enumerate(CASES) if reasons}
    staged = {r.element_pos: r for r in validate.accepted(annotated, contract=CONTRACT).collect()}
    assert sorted(staged) == [0, 1, 2, 3]
    first = staged[0]
    assert (first.id, first.valid, first.total, first.seats, first.venue.id) == (ID, True, "1.5", 2, "")
    assert first.venue.total == "3" + "0" * 300 and first.venue.room.opened.hour == 10
    assert staged[1].venue is None and staged[2].total is None and staged[3].venue.room is None


def test_declarations_that_cannot_be_checked_are_refused(spark, sf0001):
    with pytest.raises(ValueError, match="no rule"):
        Field("id", "number")
    with pytest.raises(ValueError, match="can't be declared"):
        Field("a.b")
    with pytest.raises(ValueError, match="twice"):
        validate.annotate(feeds.extract(tables.feed_records(spark, sf0001)), (Field("id"), Field("ID")))
