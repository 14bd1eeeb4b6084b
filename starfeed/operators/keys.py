"""Dense surrogate keys that continue from a table's largest id.

New dimension rows take ids ``m+1 .. m+n`` in ascending order of their columns.
A global ``row_number()`` would put every row in one partition, and
``monotonically_increasing_id`` is neither dense nor stable, so the numbering is
built from three distributed steps:

1. range-partition the rows on the ordering columns and sort each partition
   (so partition ``i`` holds only rows that sort before those of ``i+1``);
2. checkpoint that layout to the shared checkpoint folder, because range
   boundaries come from sampling and must not change between the steps below;
3. count rows per partition (one small row per partition), turn the counts into
   running offsets, and give each row ``m + offset + its position``.

The position inside a partition is read from ``monotonically_increasing_id``,
which is the partition index in the upper bits and the row's place in the
partition in the lower bits; on the checkpointed, sorted layout it is fixed.
The result equals ``m + ROW_NUMBER() OVER (ORDER BY columns)`` and does not
depend on how many partitions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.session import ensure_checkpointing

_ROW_BITS = 33


def assign_dense_ids(rows: DataFrame, order_by: list[str], id_column: str,
                     start_after: int) -> DataFrame:
    """``rows`` with ``id_column`` = ``start_after`` + rank in ``order_by`` order.

    ``rows`` must be distinct on ``order_by`` for the numbering to be unique.
    """
    spark = rows.sparkSession
    ensure_checkpointing(spark)
    laid_out = (rows.repartitionByRange(*order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny and safe on one task.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    numbered = laid_out.join(F.broadcast(offsets), "_part", "left").select(
        *[F.col(c) for c in rows.columns],
        (F.lit(start_after).cast("bigint") + F.coalesce(F.col("_before"), F.lit(0))
         + position + F.lit(1)).alias(id_column))
    return numbered


def next_id_after(table: DataFrame, id_column: str) -> int:
    """The largest id in a table, 0 when it is empty (one aggregate value)."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0
