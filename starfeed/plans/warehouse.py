"""The star schema as Parquet tables in one folder, loaded incrementally.

Parquet tables cannot be updated in place, so a load is written whole beside the tables first, under
``_loads``: the new rows of each dimension, the full new contents of the fact partitions that it
touches, and the keys that it changes on earlier facts. Once all of that is there, it is put
in place: dimension rows that are not in their table yet are appended, and the partitions are swapped
in with a dynamic partition overwrite. Each of these steps can be repeated. A load that stops before
its files are complete has changed nothing; one that stops later is finished by the next load before
it reads the tables. Either way, the tables end as after one clean run, whichever days were loaded
together. While an interrupted swap waits for the next load, partitions may be missing.

Only ``load_date`` partitions that gain facts or whose keys change are written again, so a rerun that
changes nothing writes nothing. The layout assumes a single writer.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfeed import schema as S
from starfeed.functions.frames import at_once, materialize
from starfeed.operators import keymaps as K
from starfeed.plans import day_loads, load_audit, star_load
from starfeed.session import ensure_checkpointing
from starfeed.sources.tables import Star, conform_table

log = logging.getLogger(__name__)

REWRITES = "_rewrites"
SWAPPED = "_SWAPPED"  # marks a rewrite whose partitions are all in place
LOADS = "_loads"
ADDED = "added"
KEY_CHANGES = "key_changes"
AUDIT = "key_audit"
READY = "_READY"  # marks a load that is completely written beside the tables
IN_PLACE = "_IN_PLACE"  # marks a load that the tables hold

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def table_schema(spec: S.TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c.name, _spark_type(c.data_type), not c.not_null)
                         for c in spec.columns])


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    audited: bool = False  # whether loads keep an audit of the keys

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _located(self, name: str):
        """A path below the warehouse with its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, table: str) -> bool:
        fs, path = self._located(table)
        return bool(fs.exists(path))

    def stored_types(self, table: str) -> dict[str, str]:
        """Column types as the table's files hold them; as declared while it has no file."""
        declared = {c.name: c.data_type for c in S.STAR_BY_NAME[table].columns}
        try:
            stored = self.spark.read.parquet(self.path(table)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return declared
        return {field.name: field.dataType.simpleString() for field in stored}

    def create_missing(self) -> list[str]:
        """Create each missing table empty, with its declared columns; keep the rest."""
        created = []
        for spec in S.STAR_TABLES:
            if self.exists(spec.name):
                continue
            empty = self.spark.createDataFrame([], table_schema(spec))
            writer = empty.write.mode("errorifexists")
            if spec.partition_by:
                writer = writer.partitionBy(*spec.partition_by)
            writer.parquet(self.path(spec.name))
            created.append(spec.name)
        return created

    def read(self, table: str) -> DataFrame:
        spec = S.STAR_BY_NAME[table]
        df = self.spark.read.schema(table_schema(spec)).parquet(self.path(table))
        return conform_table(df, spec)

    def star(self) -> Star:
        return Star(**{spec.name: self.read(spec.name) for spec in S.STAR_TABLES})

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows in files of the size that adaptive execution aims for."""
        spec = S.STAR_BY_NAME[table]
        out = conform_table(rows, spec).hint("rebalance", *(spec.partition_by or ()))
        writer = out.write.mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(table))

    def seed_from(self, star: Star) -> None:
        """Write ``star`` as the warehouse's initial tables (for a new warehouse)."""
        for name, df in star.items():
            self.append(name, df)

    def load(self, batch: DataFrame, load_date: dt.date | str | None) -> dict[str, int]:
        """Load a conformed batch as one; returns rows added per table.

        ``load_date`` stamps the new facts; None stamps each with its feed date.
        """
        day = F.lit(load_date).cast("date")
        if load_date is None:
            day = F.lit(batch.agg(F.max("feed_date")).first()[0]).cast("date")
            batch = batch.withColumn("load_date", F.col("feed_date"))
        counts = self.load_days(batch.withColumn("feed_date", day))
        return {name: sum(day[name] for day in counts.values()) for name in star_load.LOAD_ORDER}

    def load_days(self, batch: DataFrame) -> dict[dt.date, dict[str, int]]:
        """Load each feed date of a conformed batch onto the tables that the day before left.

        All days are computed together (see :mod:`starfeed.plans.day_loads`) and committed as one.
        Returns the rows that each day added to each table.
        """
        ensure_checkpointing(self.spark)
        self.finish_loads()
        batch = batch.persist()
        try:
            before = self.star()
            loads = day_loads.load_days(batch, before)
            folder = f"{LOADS}/{uuid.uuid4().hex}"
            at_once(self.spark, *[
                partial(rows.hint("rebalance").write.parquet, self.path(f"{folder}/{ADDED}/{name}"))
                for name, rows in loads.added.items()])
            for name, rows in loads.added.items():
                loads.added[name] = self.spark.read.schema(rows.schema).parquet(
                    self.path(f"{folder}/{ADDED}/{name}"))
            at_once(self.spark, partial(self._write_changes, loads, before, folder),
                    partial(self._write_facts, loads, before.reservations, f"{folder}/reservations"))
            self._mark(f"{folder}/{READY}")
            self._put_in_place(folder)
            counts = {row["feed_date"]: dict.fromkeys(star_load.LOAD_ORDER, 0)
                      for row in batch.select("feed_date").distinct().collect()}
            added = reduce(DataFrame.union, [rows.select(F.lit(name).alias("name"), "loaded_on")
                                             for name, rows in loads.added.items()])
            for name, day, n in added.groupBy("name", "loaded_on").count().collect():
                counts[day][name] = n
            log.info("rows added: %s", counts)
            return counts
        finally:
            batch.unpersist()

    def _write_changes(self, loads: day_loads.DayLoads, before: Star, folder: str) -> None:
        day_loads.key_changes(loads, before.reservations).hint("rebalance").write.parquet(
            self.path(f"{folder}/{KEY_CHANGES}"))
        if self.audited:
            self._write_audit(loads, before, folder)

    def _write_audit(self, loads: day_loads.DayLoads, before: Star, folder: str) -> None:
        changes = load_audit.audit_changes(loads, before, self.spark.read.schema(
            day_loads.KEY_CHANGES).parquet(self.path(f"{folder}/{KEY_CHANGES}")))
        if self.exists(AUDIT):
            changes = changes.where(F.col("changed_on") > F.lit(day_loads.BEFORE).cast("date"))
        changes.coalesce(1).write.parquet(self.path(f"{folder}/{AUDIT}"))    # a few rows per day

    def _write_facts(self, loads: day_loads.DayLoads, facts: DataFrame, target: str) -> None:
        """Write the new contents of every fact partition that the loads touch."""
        last = day_loads.last_keys(loads).checkpoint(eager=True)
        added = loads.added["reservations"].drop("loaded_on")
        changed = facts.join(last, "reservation_id").filter(_any_key_changes(S.FACT_KEY_COLUMNS))
        # One value for each date that the table and the batch span.
        dates = [row["load_date"] for row in changed.select("load_date").union(
            added.select("load_date")).distinct().collect()]
        if dates:
            part = facts.filter(F.col("load_date").isin(dates)).unionByName(added)
            (K.apply_keys(part, last).hint("rebalance", "load_date")
             .write.partitionBy("load_date").parquet(self.path(target)))

    def _put_in_place(self, folder: str) -> None:
        """Bring a completely written load into the tables; repeating it changes nothing."""
        def missing(name: str) -> DataFrame | None:
            key = day_loads.DIMENSIONS[name].id_column or day_loads.DIMENSIONS[name].loaded_on[0]
            rows = self.spark.read.parquet(self.path(f"{folder}/{ADDED}/{name}"))
            fresh = materialize(rows.join(self.read(name).select(key), key, "left_anti"))
            return None if fresh.isEmpty() else fresh

        names = list(day_loads.DIMENSIONS)
        found = at_once(self.spark, *[partial(missing, name) for name in names])
        for name, fresh in zip(names, found, strict=True):
            if fresh is not None:
                self.append(name, fresh)
        if self.exists(f"{folder}/reservations"):
            self._swap_in(f"{folder}/reservations")
        for name, schema in ((KEY_CHANGES, day_loads.KEY_CHANGES), (AUDIT, load_audit.AUDIT_CHANGES)):
            if self.exists(f"{folder}/{name}"):
                changes = self.spark.read.schema(schema).parquet(self.path(f"{folder}/{name}"))
                (changes.withColumn("load_id", F.lit(folder.rsplit("/", 1)[1])).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("load_id")
                 .parquet(self.path(name)))
        self._mark(f"{folder}/{IN_PLACE}")

    def finish_loads(self) -> None:
        """Put in place what earlier loads and key updates had written when they stopped."""
        self.finish_rewrites()
        fs, folder = self._located(LOADS)
        for status in fs.listStatus(folder) if fs.exists(folder) else ():
            load = f"{LOADS}/{status.getPath().getName()}"
            if self.exists(f"{load}/{READY}") and not self.exists(f"{load}/{IN_PLACE}"):
                log.warning("finishing the interrupted load %s", self.path(load))
                self._put_in_place(load)

    def key_changes(self) -> DataFrame:
        """The keys that loads changed on earlier facts (see ``day_loads.key_changes``)."""
        if not self.exists(KEY_CHANGES):
            return self.spark.createDataFrame([], day_loads.KEY_CHANGES)
        return self.spark.read.schema(day_loads.KEY_CHANGES).parquet(self.path(KEY_CHANGES))

    def key_audit(self, days: list[dt.date]) -> DataFrame:
        """Repeated, missing and dangling keys as the load of each of ``days`` left them.

        Covers loads by an ``audited`` warehouse, from the first one on without a gap.
        """
        return load_audit.audit_as_of(
            self.spark.read.schema(load_audit.AUDIT_CHANGES).parquet(self.path(AUDIT)), days)

    def _mark(self, name: str) -> None:
        fs, mark = self._located(name)
        fs.create(mark).close()

    def update_keys(self, lowest: DataFrame,
                    columns: tuple[str, ...] = S.FACT_KEY_COLUMNS) -> None:
        """Set the ``columns`` of stored facts to the keys in ``lowest`` (see ``keymaps.lowest_keys``).

        Only partitions holding a fact whose keys change are written again.
        """
        facts = self.read("reservations")
        changes = facts.join(lowest, "reservation_id", "inner").filter(_any_key_changes(columns))
        # One value per affected load date: bounded by the days the table spans.
        dates = [row["load_date"] for row in changes.select("load_date").distinct().collect()]
        if not dates:
            return
        part = facts.filter(F.col("load_date").isin(dates))
        rewrite = f"{REWRITES}/{uuid.uuid4().hex}"
        (K.apply_keys(part, lowest, columns).hint("rebalance", "load_date")
         .write.partitionBy("load_date").parquet(self.path(rewrite)))
        self._swap_in(rewrite)
        fs, path = self._located(rewrite)
        fs.delete(path, True)

    def finish_rewrites(self) -> None:
        """Repeat the swap of a rewrite that was complete when an earlier load stopped."""
        fs, folder = self._located(REWRITES)
        if not fs.exists(folder):
            return
        for status in fs.listStatus(folder):
            rewrite = f"{REWRITES}/{status.getPath().getName()}"
            if self.exists(f"{rewrite}/_SUCCESS") and not self.exists(f"{rewrite}/{SWAPPED}"):
                log.warning("finishing the interrupted rewrite %s", self.path(rewrite))
                self._swap_in(rewrite)

    def _swap_in(self, rewrite: str) -> None:
        replacement = self.spark.read.schema(table_schema(S.RESERVATIONS)).parquet(self.path(rewrite))
        (replacement.hint("rebalance", "load_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(self.path("reservations")))
        self._mark(f"{rewrite}/{SWAPPED}")


def _any_key_changes(columns: tuple[str, ...]):
    cond = None
    for key in columns:
        new = F.col(f"new_{key}")
        one = new.isNotNull() & ~F.col(key).eqNullSafe(new)
        cond = one if cond is None else (cond | one)
    return cond
