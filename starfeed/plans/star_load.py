"""Loading a batch of conformed records into the star schema, as DataFrames.

:func:`load` is a pure function from (batch, five tables) to the five tables
after the load, together with the rows it added. It is what the on-disk
warehouse (:mod:`starfeed.plans.warehouse`) runs, and what the single-step
views (insert, seed, key maps, backfills) are cut from:

1. new dimension rows: payments and customers not yet stored (with ids that
   continue from each table's largest id), unseen restaurant ids and platform
   names;
2. new facts: batch records whose reservation id is not yet a fact, one per
   record, keys empty, ``load_date`` the load's date;
3. every fact whose reservation id is in the batch takes the lowest id each key
   map gives for that id, computed against the enlarged dimensions; a fact with
   no match keeps its key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.operators import conform, dimensions as D, keymaps as K
from starfeed.sources.tables import Star

LOAD_ORDER = ("payments", "customers", "reservations", "restaurants", "platforms")
NEW_ROWS = {
    "payments": D.new_payments,
    "customers": D.new_customers,
    "restaurants": D.new_restaurants,
    "platforms": D.new_platforms,
}


@dataclass(frozen=True)
class LoadOutcome:
    star: Star
    added: dict[str, DataFrame]

    def counts(self) -> DataFrame:
        """Rows added per table, in load order."""
        parts = [self.added[name].agg(F.count(F.lit(1)).cast("bigint").alias("inserted"))
                 .select(F.lit(name).alias("table_name"), "inserted")
                 for name in LOAD_ORDER]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def new_facts(batch: DataFrame, reservations: DataFrame,
              load_date: dt.date | str | None = None) -> DataFrame:
    """Batch records whose reservation id is not yet a fact, as fact rows with empty keys.

    ``load_date`` is the load's date, or each record's feed date when None.
    """
    day = (F.lit(str(load_date)).cast("date") if load_date is not None
           else F.col("feed_date"))
    known = reservations.select("reservation_id")
    fresh = (batch.withColumn("_load_date", day)
             .select(*conform.FACT_ATTRIBUTES, "_load_date")
             .join(known, "reservation_id", "left_anti"))
    out = []
    for name in S.FACT_COLUMNS:
        if name in S.FACT_KEY_COLUMNS:
            out.append(F.lit(None).cast("bigint").alias(name))
        elif name == "load_date":
            out.append(F.col("_load_date").alias("load_date"))
        else:
            out.append(F.col(name))
    return fresh.select(*out)


def enlarge(star: Star, added: dict[str, DataFrame]) -> Star:
    """The dimensions with their new rows appended (facts unchanged)."""
    out = star
    for name in NEW_ROWS.keys() & added.keys():
        out = out.with_table(name, star.table(name).unionByName(added[name]))
    return out


def new_dimension_rows(batch: DataFrame, star: Star,
                       tables: Iterable[str] = tuple(NEW_ROWS)) -> dict[str, DataFrame]:
    """The rows that the batch adds to each of the named dimensions."""
    return {name: NEW_ROWS[name](batch, star.table(name)) for name in tables}


def load(batch: DataFrame, star: Star, load_date: dt.date | str | None = None) -> LoadOutcome:
    """The star after loading ``batch``, and the rows added to each table."""
    added = new_dimension_rows(batch, star)
    enlarged = enlarge(star, added)
    fresh = new_facts(batch, star.reservations, load_date)
    facts = star.reservations.unionByName(fresh)
    resolved = K.apply_keys(facts, K.lowest_keys(batch, enlarged))
    added["reservations"] = fresh
    return LoadOutcome(enlarged.with_table("reservations", resolved), added)
