"""Results do not depend on how many partitions the work is split into."""

from starfeed.jobs import star


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_results_independent_of_shuffle_partitions(spark, sf0001):
    jobs = (star.insert_new_customers, star.insert_new_payments, star.resolve_all_keys,
            star.rejection_reason_summary)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([_rows(job(spark, sf0001)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
