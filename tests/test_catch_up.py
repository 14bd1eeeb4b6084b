"""Days loaded together against a plain version that loads them one after another."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starfeed.functions.frames import materialize
from starfeed.jobs import common
from starfeed.plans.warehouse import Warehouse

PAYMENT = ("payment_method", "card_last_four", "amount_paid", "tip_amount", "service_fee", "total_amount")
CUSTOMER = ("customer_name", "customer_phone", "customer_email")
KEYS = {"payment": 10, "platform": 2, "restaurant_id": 1, "customer_id": 6}


def _pick(row, columns):
    return tuple(row[c] for c in columns)


def _equal(a, b):
    return all(x is not None and x == y for x, y in zip(a, b, strict=True))


def _order(values):
    return [(v is not None, v) for v in values]


def day_by_day(batch, star):
    """The five tables after each day's load in turn, and the keys changed on earlier facts."""
    tables = {name: [list(row) for row in rows] for name, rows in star.items()}
    changes = Counter()
    for day in sorted({r.feed_date for r in batch}):
        rows = [r for r in batch if r.feed_date == day]
        for name, columns, loaded_on in (("payments", PAYMENT, (1, 2, 6)), ("customers", CUSTOMER, (1, 2, 3)),
                                         ("platforms", ("platform",), (1,))):
            table = tables[name]
            known = {tuple(r[i] for i in loaded_on) for r in table}
            fresh = [v for v in {_pick(r, columns) for r in rows}
                     if None in (t := tuple(v[i - 1] for i in loaded_on)) or t not in known]
            first = max((r[0] for r in table), default=0) + 1
            table += [[first + i, *v] for i, v in enumerate(sorted(fresh, key=_order))]
        known = {r[0] for r in tables["restaurants"]}
        names = {}
        for r in rows:
            if r.restaurant_id not in known:
                names[r.restaurant_id] = min(r.restaurant_name, names.get(r.restaurant_id, r.restaurant_name))
        tables["restaurants"] += [[i, name] for i, name in names.items()]

        facts = tables["reservations"]
        earlier, known = len(facts), {f[0] for f in facts}
        facts += [[r.reservation_id, None, None, r.status, r.reservation_date, r.party_size, None,
                   r.special_request, r.created_at, r.updated_at, None, day]
                  for r in rows if r.reservation_id not in known]

        found = {key: {} for key in KEYS}
        dims = {"payment": ("payments", (2, 3, 6), ("card_last_four", "amount_paid", "total_amount")),
                "platform": ("platforms", (1,), ("platform",)),
                "restaurant_id": ("restaurants", (0, 1), ("restaurant_id", "restaurant_name")),
                "customer_id": ("customers", (1, 2, 3), CUSTOMER)}
        for key, (name, places, columns) in dims.items():
            lowest = {}
            for row in tables[name]:
                at = tuple(row[i] for i in places)
                if None not in at:
                    lowest[at] = min(row[0], lowest.get(at, row[0]))
            for r in rows:
                if (value := lowest.get(_pick(r, columns))) is not None:
                    found[key][r.reservation_id] = min(value, found[key].get(r.reservation_id, value))
        for i, fact in enumerate(facts):
            for key, at in KEYS.items():
                new = found[key].get(fact[0])
                if new is not None and new != fact[at]:
                    if i < earlier:
                        changes[day, fact[0], key, fact[at], new] += 1
                    fact[at] = new
    return tables, changes


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_order_key)


def _order_key(row):
    return [(v is not None, str(v)) for v in row]


def _tables(warehouse):
    return {name: _rows(df) for name, df in warehouse.star().items()}


def _changes(warehouse):
    return {tuple(r)[:5]: r.fact_rows for r in warehouse.key_changes().collect()}


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def loaded(request, spark, tmp_path_factory):
    """All days loaded together onto tables whose payments have some nulls and gaps."""
    root = request.getfixturevalue(request.param)
    batch = materialize(common.batch(spark, root).where("feed_date < '2026-03-12'").withColumn(
        "card_last_four", F.when(F.col("party_size") != 3, F.col("card_last_four"))))
    star = common.loaded(spark, root)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("all")))
    warehouse.seed_from(star)
    counts = warehouse.load_days(batch)
    return batch, star, warehouse, counts


def test_days_together_equal_day_by_day(loaded):
    batch, star, warehouse, counts = loaded
    before = {name: df.collect() for name, df in star.items()}
    tables, changes = day_by_day(batch.collect(), before)
    for name, rows in tables.items():
        assert _rows(warehouse.read(name)) == sorted(map(tuple, rows), key=_order_key), name
        assert sum(day[name] for day in counts.values()) == len(rows) - len(before[name])
    assert _changes(warehouse) == changes
    assert any(old is not None for _, _, _, old, _ in changes)


def test_last_day_again_changes_nothing(loaded):
    batch, _, warehouse, counts = loaded
    day = max(counts)
    rows = batch.where((F.col("feed_date") == day) & F.col("card_last_four").isNotNull())
    before, changes = _tables(warehouse), _changes(warehouse)
    assert set(warehouse.load(rows, day).values()) == {0}
    assert _tables(warehouse) == before
    assert _changes(warehouse) == changes


@pytest.mark.parametrize("stop_at", ["append", "_swap_in"])
def test_a_stopped_load_ends_like_a_clean_one(spark, sf0001, workdir, monkeypatch, stop_at):
    batch = materialize(common.batch(spark, sf0001).where("feed_date < '2026-03-04'"))
    clean, stopped = Warehouse(spark, f"{workdir}/clean"), Warehouse(spark, f"{workdir}/stopped")
    for warehouse in (clean, stopped):
        warehouse.seed_from(common.loaded(spark, sf0001))
    clean.load_days(batch)
    usual, calls = getattr(Warehouse, stop_at), []

    def stops(self, *args):
        calls.append(args)
        if len(calls) == 2 or stop_at == "_swap_in":
            raise KeyboardInterrupt
        return usual(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, stop_at, stops)
        with pytest.raises(KeyboardInterrupt):
            stopped.load_days(batch)
    again = Warehouse(spark, stopped.root)
    again.load_days(batch)
    assert _tables(again) == _tables(clean)
    assert _changes(again) == _changes(clean)
