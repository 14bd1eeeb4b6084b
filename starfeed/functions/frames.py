"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true.

    A plain ``filter`` on a derived column is pushed by the optimizer below the
    projections that derive it, with the derivation inlined into the predicate.
    For the record checks that means parsing and checking every element again
    inside the filter. Selecting the rows through ``inline`` keeps the decision
    where it was computed; the rows and their order are the same as a filter's.
    """
    packed = F.when(F.col(flag), F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.inline(packed))


def keep_where_not(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is false (see :func:`keep_where`)."""
    packed = F.when(~F.col(flag), F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.inline(packed))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy row work.

    A large input already arrives in many file splits and is returned as it is;
    only an input with fewer partitions than the cluster's default parallelism is
    repartitioned round-robin. Streams are left as they are.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one derived input feeds many branches of a job (the loadable batch
    of a load feeds eight joins and aggregations): the validation behind it then
    runs once instead of once per branch, and the lineage is cut, so a lost
    executor recomputes from the checkpoint rather than from the raw feed.
    """
    from starfeed.session import ensure_checkpointing

    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder beside the checkpoints, as Parquet, and read it back.

    For wide rows with their texts: the files are compressed, and each reader takes only its columns.
    """
    from starfeed.session import scratch_path

    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs side by side, so that small ones don't leave the cluster idle.

    Returns their results in order. All jobs end before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]
