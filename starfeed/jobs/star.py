"""Jobs over the star schema: dimension maintenance, key resolution, audits and
monitoring reports. Unless a job says otherwise, the batch is every loadable
record of every feed date, loaded as one batch onto the warehouse as loaded so
far, with each new fact stamped with its feed date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.jobs import common
from starfeed.operators import audit, conform, dimensions as D, history, keymaps as K, reports, validate
from starfeed.functions.frames import materialize
from starfeed.plans import star_load
from starfeed.plans.warehouse import Warehouse
from starfeed.session import scratch_path


def distinct_payments(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_payments(common.batch(spark, root))


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_customers(common.batch(spark, root))


def _insert(spark: SparkSession, root: str, table: str,
            new_rows: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Append a dimension's new rows to a working copy of its loaded table, and return them.

    The data folder itself is only read.
    """
    loaded = getattr(common.loaded(spark, root), table)
    rows = materialize(new_rows(common.batch(spark, root), loaded))
    copy = Warehouse(spark, scratch_path(spark, "insert"))
    copy.append(table, loaded)
    copy.append(table, rows)
    return rows


def seed_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return _insert(spark, root, "restaurants", D.new_restaurants)


def seed_platforms(spark: SparkSession, root: str) -> DataFrame:
    return _insert(spark, root, "platforms", D.new_platforms)


def insert_new_payments(spark: SparkSession, root: str) -> DataFrame:
    return _insert(spark, root, "payments", D.new_payments)


def insert_new_customers(spark: SparkSession, root: str) -> DataFrame:
    return _insert(spark, root, "customers", D.new_customers)


def insert_new_reservations(spark: SparkSession, root: str) -> DataFrame:
    return _insert(spark, root, "reservations", star_load.new_facts)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids given to the new platform, customer and payment rows of the batch."""
    batch = materialize(common.batch(spark, root))
    star = common.loaded(spark, root)
    parts = [
        ("platforms", D.new_platforms(batch, star.platforms), "platform_id"),
        ("customers", D.new_customers(batch, star.customers), "customer_id"),
        ("payments", D.new_payments(batch, star.payments), "payment_id"),
    ]
    out = None
    for name, rows, id_column in parts:
        summary = rows.agg(F.count(F.lit(1)).cast("bigint").alias("inserted"),
                           F.min(id_column).cast("bigint").alias("first_id"),
                           F.max(id_column).cast("bigint").alias("last_id"))
        summary = summary.select(F.lit(name).alias("dimension"), "*")
        out = summary if out is None else out.unionByName(summary)
    return out


def _loaded_once(spark: SparkSession, root: str) -> star_load.LoadOutcome:
    return star_load.load(materialize(common.batch(spark, root)), common.loaded(spark, root))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    return _loaded_once(spark, root).counts()


def _enlarged(spark: SparkSession, root: str, *dimensions: str):
    """The batch, the star as loaded, and the star with the batch's rows in the named dimensions."""
    batch = materialize(common.batch(spark, root))
    star = common.loaded(spark, root)
    added = star_load.new_dimension_rows(batch, star, dimensions)
    return batch, star, star_load.enlarge(star, added)


def payment_key_map(spark: SparkSession, root: str) -> DataFrame:
    batch, _, enlarged = _enlarged(spark, root, "payments")
    return K.payment_key_map(batch, enlarged.payments)


def customer_key_map(spark: SparkSession, root: str) -> DataFrame:
    batch, _, enlarged = _enlarged(spark, root, "customers")
    return K.customer_key_map(batch, enlarged.customers)


def restaurant_key_map(spark: SparkSession, root: str) -> DataFrame:
    batch, _, enlarged = _enlarged(spark, root, "restaurants")
    return K.restaurant_key_map(batch, enlarged.restaurants)


def platform_key_map(spark: SparkSession, root: str) -> DataFrame:
    batch, _, enlarged = _enlarged(spark, root, "platforms")
    return K.platform_key_map(batch, enlarged.platforms)


#: The dimension that each key of a fact points to.
KEY_TABLES = {column: table for column, table, _ in audit.FOREIGN_KEYS}


def _backfilled(spark: SparkSession, root: str, columns: tuple[str, ...]) -> DataFrame:
    """Set ``columns`` on the facts of a working copy and on the batch's new facts; all facts after.

    New facts are stored with their keys, so only facts loaded earlier are written again.
    """
    batch, star, enlarged = _enlarged(spark, root, *(KEY_TABLES[column] for column in columns))
    lowest = materialize(K.lowest_keys(batch, enlarged, columns))
    copy = Warehouse(spark, scratch_path(spark, "backfill"))
    copy.append("reservations", star.reservations)
    copy.update_keys(lowest, columns)
    copy.append("reservations", K.apply_keys(
        star_load.new_facts(batch, star.reservations), lowest, columns))
    return copy.read("reservations")


def backfill_payment_key(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, ("payment",))


def backfill_platform_key(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, ("platform",))


def backfill_restaurant_key(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, ("restaurant_id",))


def backfill_customer_key(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, ("customer_id",))


def resolve_all_keys(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, S.FACT_KEY_COLUMNS)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_keys(common.loaded(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return audit.broken_foreign_keys(common.loaded(spark, root))


def payment_match_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    batch, _, enlarged = _enlarged(spark, root, "payments")
    return reports.payment_match_ambiguity(batch, K.payment_key_map(batch, enlarged.payments))


def star_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.star_view(_loaded_once(spark, root).star)


def rejection_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    annotated = materialize(common.annotated(spark, root))
    return reports.rejection_reasons(annotated, conform.conformed(validate.accepted(annotated)))


def resent_reservation_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.resent_reservations(common.batch(spark, root),
                                       common.loaded(spark, root).reservations)


def customers_sharing_email(spark: SparkSession, root: str) -> DataFrame:
    batch = materialize(common.batch(spark, root))
    customers = common.loaded(spark, root).customers
    everyone = customers.unionByName(D.new_customers(batch, customers))
    return reports.shared_emails(everyone)


def approx_distinct_guests(spark: SparkSession, root: str) -> DataFrame:
    return reports.guests_per_restaurant(common.batch(spark, root))


def amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_quantiles(common.batch(spark, root))


def daily_rejection_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.rejection_trend(common.annotated(spark, root))


def restaurant_day_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.restaurant_days(common.loaded(spark, root))


def reservation_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all reservations as a table, and read it back."""
    periods = history.state_periods(history.sent_states(
        common.loaded(spark, root).reservations, common.batch(spark, root)))
    path = scratch_path(spark, "reservation-history")
    periods.write.parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


# Reference SQL (DuckDB dialect) for the day report and the audits, over the loaded_ tables as views.
RESTAURANT_DAY_REPORT_SQL = """
WITH latest AS (
  SELECT * FROM loaded_reservations
  QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY
    load_date DESC NULLS LAST, updated_at DESC NULLS LAST, restaurant_id DESC NULLS LAST,
    status DESC NULLS LAST, reservation_date DESC NULLS LAST, party_size DESC NULLS LAST,
    payment DESC NULLS LAST) = 1),
names AS (SELECT restaurant_id, min(restaurant_name) AS restaurant_name
          FROM loaded_restaurants GROUP BY restaurant_id)
SELECT l.restaurant_id, CAST(l.reservation_date AS DATE) AS visit_date,
       any_value(n.restaurant_name) AS restaurant_name, count(*) AS bookings,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       coalesce(sum(party_size) FILTER (status <> 'cancelled'), 0) AS guests,
       CAST(coalesce(sum(total_amount) FILTER (status <> 'cancelled'), 0) AS DECIMAL(20, 2))
         AS total_amount,
       count(*) FILTER (status <> 'cancelled' AND total_amount IS NULL) AS unpriced
FROM latest l LEFT JOIN loaded_payments p ON l.payment = p.payment_id
LEFT JOIN names n ON l.restaurant_id = n.restaurant_id
GROUP BY ALL
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'restaurants' AS table_name, CAST(restaurant_id AS VARCHAR) AS key_value,
       count(*) AS copies
FROM loaded_restaurants WHERE restaurant_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'platforms', CAST(platform_id AS VARCHAR), count(*)
FROM loaded_platforms WHERE platform_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'customers', CAST(customer_id AS VARCHAR), count(*)
FROM loaded_customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'payments', CAST(payment_id AS VARCHAR), count(*)
FROM loaded_payments WHERE payment_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'reservations', reservation_id, count(*)
FROM loaded_reservations WHERE reservation_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""


def _foreign_key_sql(column: str, table: str, key: str) -> str:
    return f"""
SELECT '{column}' AS fk_column, 'orphan' AS kind, CAST(f.{column} AS BIGINT) AS key_value,
       count(*) AS "rows"
FROM loaded_reservations f
WHERE f.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loaded_{table} d WHERE d.{key} = f.{column})
GROUP BY f.{column}
UNION ALL
SELECT '{column}', 'null', CAST(NULL AS BIGINT), count(*)
FROM loaded_reservations WHERE {column} IS NULL HAVING count(*) > 0"""


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL".join(
    _foreign_key_sql(column, table, key) for column, table, key in audit.FOREIGN_KEYS)
