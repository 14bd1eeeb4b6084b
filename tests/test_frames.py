"""Running jobs side by side, and storing rows that several jobs read."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from starfeed.functions.frames import at_once, store


def test_jobs_run_side_by_side(spark):
    both = Barrier(2, timeout=60)

    def job(n):
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, lambda: job(3), lambda: job(5)) == [3, 5]


def test_other_jobs_end_before_an_error_is_raised(spark):
    ended = []

    def fail():
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        at_once(spark, fail, lambda: ended.append(spark.range(4).count()))
    assert ended == [4]


def test_stored_rows_are_the_same_and_stay(spark):
    rows = spark.range(20).select("id", F.array(F.lit(None).cast("string"), F.lit("a")).alias("names"),
                                  F.rand().alias("chance"))
    stored = store(rows, "test")
    assert stored.schema.simpleString() == rows.schema.simpleString()
    assert stored.count() == 20 and sorted(stored.collect()) == sorted(stored.collect())
    assert all(".parquet" in name for name in stored.inputFiles())
