"""One-field changes to a base record and the checks they fail."""

import copy
import json

import pytest

from starfeed.operators import validate

# An invented booking record used as the base of every case.
BASE = {
    "reservation_id": "3f2b8c1e-7a4d-4e9b-8c55-0a1b2c3d4e5f",
    "restaurant_id": "101", "restaurant_name": "resx", "platform": "fork",
    "status": "confirmed", "date_time": "2025-04-12T19:30:00.123456", "party_size": 4,
    "customer_name": "Guest 1", "customer_phone": "555-0100x12",
    "customer_email": "guest1@example.com", "special_requests": "",
    "created_at": "2025-03-20T10:00:00", "updated_at": "2025-03-22T10:00:00",
    "experience": {"name": "Set Menu", "price": 50.1},
    "payment": {"payment_method": "card", "card_last_four": "4242", "amount_paid": 50.1,
                "tip_amount": 8.1, "service_fee": 2.1, "total_amount": 60.300000000000004},
}

ABSENT = object()


def variant(path, value):
    rec = copy.deepcopy(BASE)
    target = rec
    *parents, last = path.split(".")
    for p in parents:
        target = target[p]
    if value is ABSENT:
        del target[last]
    else:
        target[last] = value
    return json.dumps(rec)


CASES = [
    ("special_requests", None, []),
    ("extra_field", "x", []),
    ("special_requests", ABSENT, ["check_required", "check_string"]),
    ("status", None, ["check_required", "check_string"]),
    ("status", "unknown", []),
    ("customer_phone", "", []),
    ("restaurant_id", 101, ["check_string"]),
    ("reservation_id", "3F2B8C1E-7A4D-4E9B-8C55-0A1B2C3D4E5F", []),
    ("reservation_id", "3f2b8c1e7a4d4e9b8c550a1b2c3d4e5f", []),
    ("reservation_id", "{3f2b8c1e-7a4d-4e9b-8c55-0a1b2c3d4e5f}", []),
    ("reservation_id", "urn:uuid:3f2b8c1e-7a4d-4e9b-8c55-0a1b2c3d4e5f", []),
    ("reservation_id", "not-a-uuid", ["check_uuid"]),
    ("reservation_id", "3f2b8c1e7a4d4e9b8c550a1b2c3d4e5", ["check_uuid"]),
    ("party_size", 1, []), ("party_size", 49, []), ("party_size", "4", []),
    ("party_size", 4.0, []), ("party_size", True, []),
    ("party_size", 0, ["check_int_range"]), ("party_size", 50, ["check_int_range"]),
    ("party_size", 4.5, ["check_int_range"]), ("party_size", "four", ["check_int_range"]),
    ("customer_email", "A.b+c@EXAMPLE.com", []),
    ("customer_email", "guest.example.com", ["check_email"]),
    ("customer_email", "a@b", ["check_email"]),
    ("customer_email", "a..b@example.com", ["check_email"]),
    ("date_time", "2025-04-12 19:30", []), ("date_time", "2025-04-12T19:30:00Z", []),
    ("date_time", "2025-04-12T19:30:00+02:00", []), ("date_time", "2025-04-12", []),
    ("date_time", 1744486200, []), ("date_time", 1744486200000, []),
    ("date_time", "2025-02-30T00:00:00", ["check_timestamp"]),
    ("date_time", "12/04/2025", ["check_timestamp"]),
    ("payment.amount_paid", -5, []), ("payment.amount_paid", "12.345", []),
    ("payment.amount_paid", "1e2", []),
    ("payment.amount_paid", "NaN", ["check_decimal", "check_nested"]),
    ("payment.amount_paid", "abc", ["check_decimal", "check_nested"]),
    ("payment.amount_paid", True, ["check_decimal", "check_nested"]),
    ("payment.wallet", "x", []),
    ("payment.total_amount", 1, []),
    ("payment", "{}", ["check_decimal", "check_nested"]),
    ("payment.tip_amount", ABSENT, ["check_decimal", "check_nested"]),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [("case.json", i, None, None, None, variant(path, value))
            for i, (path, value, _) in enumerate(CASES)]
    rows.append(("case.json", len(CASES), None, None, None, '{"a": 1, "a": 2}'))
    rows.append(("case.json", len(CASES) + 1, None, None, None, '7'))
    df = spark.createDataFrame(rows, "object_key string, element_pos int, feed_date date, "
                                     "source_platform string, source_restaurant string, "
                                     "body string")
    got = validate.annotate(df).select("element_pos", "reasons", "reservation_id",
                                       "customer_email", "date_time", "amount_paid",
                                       "party_size").collect()
    return {r["element_pos"]: r for r in got}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_case(outcomes, index):
    path, value, expected = CASES[index]
    assert list(outcomes[index]["reasons"]) == expected, (path, value)


def test_normalised_values(outcomes):
    by_value = {(CASES[i][0], repr(CASES[i][1])): outcomes[i] for i in range(len(CASES))}
    assert by_value[("reservation_id", repr("3F2B8C1E-7A4D-4E9B-8C55-0A1B2C3D4E5F"))][
        "reservation_id"] == "3f2b8c1e-7a4d-4e9b-8c55-0a1b2c3d4e5f"
    assert by_value[("customer_email", repr("A.b+c@EXAMPLE.com"))][
        "customer_email"] == "A.b+c@example.com"
    assert by_value[("payment.amount_paid", repr("1e2"))]["amount_paid"] == "100"
    assert by_value[("party_size", repr(True))]["party_size"] == 1
    assert str(by_value[("date_time", repr(1744486200000))]["date_time"]) == "2025-04-12 19:30:00"
    assert str(by_value[("date_time", repr("2025-04-12T19:30:00+02:00"))][
        "date_time"]) == "2025-04-12 19:30:00"


def test_repeated_key_and_non_objects(outcomes):
    assert list(outcomes[len(CASES)]["reasons"]) == ["not_an_object"]
    assert list(outcomes[len(CASES) + 1]["reasons"]) == ["not_an_object"]
