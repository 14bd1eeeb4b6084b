"""Laws of the load: replays change nothing, ids never move, reruns after a stop end
like one clean run."""

import datetime as dt

import pytest

from starfeed.jobs import common
from starfeed.plans import star_load
from starfeed.plans.warehouse import Warehouse


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pure_load_twice_adds_nothing(spark, sf0001):
    batch = common.batch(spark, sf0001).cache()
    first = star_load.load(batch, common.loaded(spark, sf0001))
    star1 = first.star
    for name, df in star1.items():
        star1 = star1.with_table(name, df.cache())
    second = star_load.load(batch, star1)
    counts = {r["table_name"]: r["inserted"] for r in second.counts().collect()}
    assert counts == {t: 0 for t in star_load.LOAD_ORDER}
    assert _sorted_rows(second.star.reservations) == _sorted_rows(star1.reservations)


def test_empty_batch_changes_nothing(spark, sf0001):
    batch = common.batch(spark, sf0001).limit(0)
    before = common.loaded(spark, sf0001)
    outcome = star_load.load(batch, before)
    assert {r["inserted"] for r in outcome.counts().collect()} == {0}
    assert _sorted_rows(outcome.star.reservations) == _sorted_rows(before.reservations)


class _Stop(RuntimeError):
    pass


class _StoppingWarehouse(Warehouse):
    def __init__(self, spark, root, after):
        super().__init__(spark, root)
        self.after = after

    def append(self, table, rows):
        super().append(table, rows)
        self.after -= 1
        if self.after == 0:
            raise _Stop(table)


def _tables(wh):
    return {name: _sorted_rows(wh.read(name)) for name in
            ("restaurants", "platforms", "customers", "payments", "reservations")}
