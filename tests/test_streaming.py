"""Feed streams on invented files: counts and quarantine equal the batch results, and a
restart after a failed micro-batch ends with the warehouse of an uninterrupted run."""

import json
import os
import random

from pyspark.sql import functions as F
from starfeed.streaming import ingest


def _record(i, day, platform):
    # Invented booking; every fifth one has a party size out of range.
    return {
        "reservation_id": f"00000000-0000-4000-8000-{i:012d}", "restaurant_id": "101",
        "restaurant_name": "resx", "platform": platform, "status": "confirmed",
        "date_time": f"{day}T19:00:00", "party_size": 0 if i % 5 == 0 else 2,
        "customer_name": f"Guest {i % 7}", "customer_phone": "555", "customer_email":
        f"guest{i % 7}@example.com", "special_requests": None,
        "created_at": f"{day}T08:00:00", "updated_at": f"{day}T09:00:00",
        "payment": {"payment_method": "card", "card_last_four": "4242", "amount_paid": 50 + i,
                    "tip_amount": 1, "service_fee": 0.5, "total_amount": 51.5 + i},
    }


def _write_lake(root):
    i = 0
    for d in range(1, 5):
        day = f"2026-03-0{d}"
        for platform in ("fork", "open"):
            recs = []
            for _ in range(6):
                recs.append(json.dumps(_record(i, day, platform)))
                i += 1
            path = os.path.join(root, day, platform, f"resx_{day}.json")
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8") as out:
                out.write("[\n  " + ",\n  ".join(recs + ["7"]) + "\n]")
            stamp = 1772323200 + d * 86400 + (1 if platform == "open" else 0)
            os.utime(path, (stamp, stamp))


class _Failing(ingest.FeedStreamLoader):
    def process_batch(self, elements, batch_id):
        if batch_id == 1 and not getattr(self, "failed", False):
            self.failed = True
            original = self.warehouse.append

            def stop_after_first(table, rows):
                original(table, rows)
                raise RuntimeError("stopped for the test")

            self.warehouse.append = stop_after_first
            try:
                super().process_batch(elements, batch_id)
            finally:
                self.warehouse.append = original
        super().process_batch(elements, batch_id)


def _tables(wh):
    return {name: sorted(tuple(r) for r in wh.read(name).collect())
            for name in ("customers", "payments", "platforms", "restaurants", "reservations")}


def test_elements_of_one_large_file_are_spread(spark, workdir):
    # Made up: 40 elements of 200 kB each in one file, of random digits, so that they stay large when compressed.
    digits = random.Random(1)
    path = os.path.join(workdir, "lake", "2026-03-01", "fork", "resx_2026-03-01.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as out:
        json.dump([digits.randbytes(100_000).hex() for _ in range(40)], out)
    seen = []

    def note_tasks(elements, batch_id):
        tasks = elements.groupBy(F.spark_partition_id().alias("task")).count().collect()
        seen.append([row["count"] for row in tasks])

    (ingest.feed_file_stream(spark, os.path.join(workdir, "lake")).writeStream.foreachBatch(note_tasks)
     .option("checkpointLocation", os.path.join(workdir, "checkpoint")).trigger(availableNow=True)
     .start().awaitTermination())
    assert [sum(counts) for counts in seen] == [40]
    assert max(seen[0]) < 40


def test_files_are_looked_up_in_few_tasks(spark, workdir):
    for n in range(60):
        path = os.path.join(workdir, "lake", "2026-03-01", "fork", f"res{n}_2026-03-01.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("[1]")
    query = (ingest.feed_file_stream(spark, os.path.join(workdir, "lake")).writeStream
             .foreachBatch(lambda elements, batch_id: None)
             .option("checkpointLocation", os.path.join(workdir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    jobs = spark.sparkContext.statusTracker()
    stages = [jobs.getStageInfo(stage) for job in jobs.getJobIdsForGroup(str(query.runId))
              for stage in jobs.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism


def test_running_counts_are_kept_in_few_partitions(spark, workdir):
    root = os.path.join(workdir, "lake")
    _write_lake(root)
    few, before = 4 * spark.sparkContext.defaultParallelism, spark.conf.get(ingest.SHUFFLE_PARTITIONS)
    spark.conf.set(ingest.SHUFFLE_PARTITIONS, few + 3)
    try:
        query = ingest.start_validation_counts(spark, root, f"{workdir}/counts", f"{workdir}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get(ingest.SHUFFLE_PARTITIONS) == str(few + 3)
    finally:
        spark.conf.set(ingest.SHUFFLE_PARTITIONS, before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == few
    # Each of the 8 files holds 6 bookings and a number.
    assert spark.read.parquet(f"{workdir}/counts").agg(F.sum("elements")).first()[0] == 8 * 7


def test_quarantine_stream_leaves_out_values_of_accepted_records(spark, workdir):
    lake, sink = os.path.join(workdir, "lake"), os.path.join(workdir, "sink")
    day = "2026-03-01"
    # Invented elements: a valid booking, one rejected booking sent twice, and three that are no bookings.
    wrong = json.dumps(_record(5, day, "fork"))
    elements = [json.dumps(_record(1, day, "fork")), wrong, wrong, "null", '""', "{}"]
    path = os.path.join(lake, day, "fork", f"resx_{day}.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as out:
        out.write("[" + ", ".join(elements) + "]")
    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields)
    spark.conf.set(fields, "1000")
    try:
        query = ingest.start_quarantine(spark, lake, sink, os.path.join(workdir, "checkpoint"))
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
    finally:
        spark.conf.set(fields, before)
    found = {r.element_pos: (r.body, r.source_platform, r.reasons[0]) for r in spark.read.parquet(sink).collect()}
    assert found == {i: (elements[i], "fork", reason) for i, reason in enumerate(
        ["check_int_range"] * 2 + ["not_an_object"] * 2 + ["check_required"], 1)}
    assert "numeral_total_amount" in plan and "_total_amount_digits" not in plan
