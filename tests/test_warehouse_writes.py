"""What the warehouse and the writing jobs leave on disk, on small invented tables."""

import datetime as dt
from decimal import Decimal

import pytest

from starfeed.jobs import common, records, star
from starfeed.operators import conform, validate
from starfeed.plans.warehouse import Warehouse

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
SEEN = dt.datetime(2026, 1, 1, 12)


def _fact(reservation, day, payment):
    return (reservation, 1, 1, "confirmed", SEEN, 2, 1, None, SEEN, SEEN, payment, day)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _new_keys(spark):
    return spark.createDataFrame([("a", 7), ("b", None), ("z", 9)],
                                 "reservation_id string, new_payment bigint")


@pytest.fixture()
def warehouse(spark, workdir):
    made = Warehouse(spark, workdir)
    made.create_missing()
    facts = [_fact("a", DAYS[0], None), _fact("b", DAYS[0], 5), _fact("c", DAYS[1], 6)]
    made.append("reservations", spark.createDataFrame(facts, made.read("reservations").schema))
    return made


WANTED = [_fact("a", DAYS[0], 7), _fact("b", DAYS[0], 5), _fact("c", DAYS[1], 6)]


def test_key_update_keeps_unmatched_keys_and_leaves_no_copy(spark, warehouse):
    warehouse.update_keys(_new_keys(spark), ("payment",))
    assert _rows(warehouse.read("reservations")) == sorted(WANTED, key=repr)
    fs, folder = warehouse._located("_rewrites")
    assert len(fs.listStatus(folder)) == 0


def test_interrupted_swap_is_finished(spark, warehouse, monkeypatch):
    def lose_partition(rewrite):
        # Stands in for a crash after the old partition is removed, before the new one is there.
        fs, old = warehouse._located(f"reservations/load_date={DAYS[0]}")
        fs.delete(old, True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_swap_in", lose_partition)
        with pytest.raises(KeyboardInterrupt):
            warehouse.update_keys(_new_keys(spark), ("payment",))
    assert warehouse.read("reservations").count() == 1
    again = Warehouse(spark, warehouse.root)
    again.finish_rewrites()
    assert _rows(again.read("reservations")) == sorted(WANTED, key=repr)
    # Once in place, it is not repeated over later changes.
    again.append("reservations", again.read("reservations").limit(1))
    again.finish_rewrites()
    assert again.read("reservations").count() == 4


def test_create_missing_leaves_existing_tables(spark, workdir):
    made = Warehouse(spark, workdir)
    made.append("platforms", spark.createDataFrame([(1, "tablely")],
                                                   "platform_id long, platform_name string"))
    assert made.create_missing() == ["restaurants", "customers", "payments", "reservations"]
    assert _rows(made.read("platforms")) == [(1, "tablely")]
    assert made.stored_types("platforms") == {"platform_id": "bigint", "platform_name": "string"}
    assert made.create_missing() == []


def test_stored_types_are_those_of_the_files(spark, workdir):
    made = Warehouse(spark, workdir)
    spark.createDataFrame([("1", "tablely")], "platform_id string, platform_name string").write.parquet(
        made.path("platforms"))
    assert made.stored_types("platforms")["platform_id"] == "string"


def test_quarantine_read_back_equals_the_rejected_elements(spark, sf0001):
    rejected = validate.quarantined(common.annotated(spark, sf0001))
    stored = records.validate_quarantine(spark, sf0001)
    assert stored.columns == rejected.columns
    assert _rows(stored) == _rows(rejected)


def test_one_key_needs_only_its_dimension(spark, sf0001, monkeypatch):
    def unwanted(*_):
        raise AssertionError("numbered a dimension that the key does not point to")

    for table in ("payments", "customers", "platforms"):
        monkeypatch.setitem(star.star_load.NEW_ROWS, table, unwanted)
    assert star.restaurant_key_map(spark, sf0001).count() > 0


def test_backfill_of_all_keys_equals_the_load(spark, sf0001):
    assert _rows(star.resolve_all_keys(spark, sf0001)) == _rows(
        star._loaded_once(spark, sf0001).star.reservations)


def _sent(reservation, element, paid):
    # An invented booking of the second day.
    return ("2026-01-02/open/resx_2026-01-02.json", element, DAYS[1], reservation, 1, "resx", "open", "confirmed",
            SEEN, 2, "Guest", "555", "guest@example.com", None, SEEN, SEEN, "card", 4242,
            Decimal(paid), Decimal(1), Decimal(0), Decimal(paid) + 1)


def test_backfill_rewrites_only_earlier_facts(spark, workdir, monkeypatch):
    loaded = Warehouse(spark, workdir)
    loaded.create_missing()
    # One id is loaded twice and sent again, one is not in the batch, and one fact has no id.
    facts = [_fact("a", DAYS[0], None), _fact("a", DAYS[1], 5), _fact("c", DAYS[0], 6), _fact(None, DAYS[1], None)]
    loaded.append("reservations", spark.createDataFrame(facts, loaded.read("reservations").schema))
    # One id is new and sent twice, with different payments.
    batch = spark.createDataFrame([_sent("a", 0, 30), _sent("n", 1, 20), _sent("n", 2, 10)], ", ".join(
        f"{name} {kind}" for name, kind in zip(conform.LOADABLE_COLUMNS, (
            "string int date string bigint string string string timestamp_ntz int string string string string "
            "timestamp_ntz timestamp_ntz string int" + " decimal(10,2)" * 4).split(), strict=True)))
    monkeypatch.setattr(common, "batch", lambda *_: batch)
    monkeypatch.setattr(common, "loaded", lambda *_: loaded.star())
    stored, update_keys = [], Warehouse.update_keys

    def noted(warehouse, *args):
        stored.extend(_rows(warehouse.read("reservations")))
        update_keys(warehouse, *args)

    monkeypatch.setattr(Warehouse, "update_keys", noted)
    # Payments are numbered by the amount paid, so the new id takes the lower one.
    assert _rows(star.backfill_payment_key(spark, workdir)) == sorted([
        _fact("a", DAYS[0], 3), _fact("a", DAYS[1], 3), _fact("c", DAYS[0], 6), _fact(None, DAYS[1], None),
        *[("n", None, None, "confirmed", SEEN, 2, None, None, SEEN, SEEN, 1, DAYS[1])] * 2], key=repr)
    assert stored == sorted(facts, key=repr)
