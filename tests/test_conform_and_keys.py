"""Column limits, casts, rounding, and dense surrogate ids."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starfeed.operators import conform
from starfeed.operators.keys import assign_dense_ids


def _staged(spark, rows):
    schema = ("object_key string, element_pos int, feed_date date, source_platform string, "
              "source_restaurant string, reservation_id string, restaurant_id string, "
              "restaurant_name string, platform string, status string, date_time timestamp_ntz, "
              "party_size int, customer_name string, customer_phone string, "
              "customer_email string, special_requests string, created_at timestamp_ntz, "
              "updated_at timestamp_ntz, payment struct<payment_method:string, "
              "card_last_four:string, amount_paid:string, tip_amount:string, "
              "service_fee:string, total_amount:string>")
    return spark.createDataFrame(rows, schema)


def _row(i, status="confirmed", card="4242", paid="50.1", phone="555", request=" x "):
    # Invented staged booking for the conforming cases.
    return ("k", i, None, "p", "r", f"id-{i}", " 101 ", "resx", "fork", status, None, 2,
            "Guest", phone, "g@example.com", request, None, None,
            ("card", card, paid, "1", "0", "60.300000000000004"))


def test_limits_and_casts(spark):
    rows = [_row(0, status="abcdefghij"), _row(1, status="abcdefghijk"), _row(2, card="0042"),
            _row(3, paid="10.005"), _row(4, paid="99999999.995"), _row(5, phone=""),
            _row(6, card="abcd"), _row(7, request="NULL"), _row(8, paid="-5")]
    out = {r["element_pos"]: r for r in conform.conformed(_staged(spark, rows)).collect()}
    assert list(out[0]["violations"]) == []
    assert list(out[1]["violations"]) == ["status"]
    assert out[2]["card_last_four"] == 42
    assert out[3]["amount_paid"] == Decimal("10.01")
    assert list(out[4]["violations"]) == ["amount_paid"]
    assert list(out[5]["violations"]) == ["customer_phone"]
    assert list(out[6]["violations"]) == ["card_last_four"]
    assert out[7]["special_request"] is None
    assert out[0]["special_request"] == "x"
    assert out[0]["restaurant_id"] == 101
    assert out[0]["total_amount"] == Decimal("60.30")
    assert out[8]["amount_paid"] == Decimal("-5.00")


def test_dense_ids_equal_row_number_for_any_partitioning(spark):
    # Invented rows with repeated prefixes, an empty string and mixed case.
    names = ["b", "a", "", "B", "ab", "aa", "z", "Z", "é", "e"]
    df = spark.createDataFrame([(n, i % 3) for i, n in enumerate(names)], "name string, g int")
    expected = {r["name"]: r["rn"] + 41 for r in df.select(
        "name", F.row_number().over(Window.orderBy("name", "g")).alias("rn")).collect()}
    for parts in (1, 3, 7):
        got = assign_dense_ids(df.repartition(parts), ["name", "g"], "id", 41)
        assert {r["name"]: r["id"] for r in got.collect()} == expected


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "name string")
    assert assign_dense_ids(df, ["name"], "id", 5).count() == 0
