"""The audit that loads keep, against a full count over the tables of each day."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starfeed.functions.frames import materialize
from starfeed.jobs import common
from starfeed.operators.audit import FOREIGN_KEYS, PRIMARY_KEYS
from starfeed.plans.warehouse import Warehouse
from starfeed.schema import STAR_BY_NAME
from test_catch_up import day_by_day

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]


def full_audit(day, tables):
    def values(table, column):
        at = STAR_BY_NAME[table].column_names.index(column)
        return Counter(row[at] for row in tables[table])

    for table, key in PRIMARY_KEYS:
        copies = [n for value, n in values(table, key).items() if value is not None and n > 1]
        yield day, table, key, "repeated", len(copies), sum(copies)
    for column, table, key in FOREIGN_KEYS:
        held, there = values("reservations", column), values(table, key)
        yield day, "reservations", column, "null", 0, held.pop(None, 0)
        orphans = [n for value, n in held.items() if value not in there]
        yield day, "reservations", column, "orphan", len(orphans), sum(orphans)


def test_each_day_equals_a_full_audit(spark, odd_dir, workdir, monkeypatch):
    batch = materialize(common.batch(spark, odd_dir).where(F.col("feed_date") <= DAYS[-1]))
    star = common.loaded(spark, odd_dir)
    # Some facts point to a customer id that a load gives out later, some to a payment that never comes.
    next_id = star.customers.agg(F.max("customer_id")).first()[0] + 1
    facts = star.reservations.withColumn("customer_id", F.when(
        F.col("party_size") == 2, next_id).otherwise(F.col("customer_id"))).withColumn("payment", F.when(
            F.col("party_size") == 3, 10 ** 12).otherwise(F.col("payment")))
    star = replace(star, reservations=facts)
    before = {name: df.collect() for name, df in star.items()}
    rows = batch.collect()
    want = set()
    for day in DAYS:
        tables, _ = day_by_day([r for r in rows if r.feed_date <= day], before)
        want |= {row for row in full_audit(day, tables) if row[-1]}
    assert {row[3] for row in want} == {"repeated", "null", "orphan"}

    warehouse = Warehouse(spark, workdir, audited=True)
    warehouse.seed_from(star)
    warehouse.load_days(batch.where(F.col("feed_date") <= DAYS[1]))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_swap_in", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            warehouse.load_days(batch.where(F.col("feed_date") > DAYS[1]))
    for _ in range(2):      # finishes the stopped load; then the last days again
        warehouse.load_days(batch.where(F.col("feed_date") > DAYS[1]))
        assert {tuple(r) for r in warehouse.key_audit(DAYS).collect()} == want
