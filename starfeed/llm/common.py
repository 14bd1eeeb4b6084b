"""What the operators share: reading a table of a data folder, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfeed.session import scratch_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """The frame written to the shared checkpoint folder and read back.

    Cuts the lineage in a way that survives lost executors, and keeps work that several
    later steps read from being done twice. The shuffle files behind the frame are freed once
    it is written, so a job of several steps holds those of one step at a time.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # A new frame, as each keeps the setting it was made under.
        df.select("*").write.parquet(path, compression=compression)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
