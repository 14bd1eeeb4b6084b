"""Loading feed files as they arrive, with Structured Streaming.

Feed files are read as a file stream (whole files, oldest modification time
first), cut into elements, validated and loaded micro-batch by micro-batch. The
stream's checkpoint records which files each micro-batch consumed, so a restart
continues where it stopped, and a micro-batch that was cut short is replayed
with the same files.

* :class:`FeedStreamLoader` loads each micro-batch into the warehouse through
  ``foreachBatch``. The load recognises rows already written, so a replayed
  micro-batch adds nothing; its quarantine is written to a folder named after
  the micro-batch and replaced on a replay. No watermark is used: a
  reservation id may come back after any delay. No dated stage is written,
  because a micro-batch may hold part of a day.
* :func:`start_validation_counts` keeps running counts per feed date as
  streaming aggregation state and publishes the full table after each
  micro-batch.
* :func:`start_quarantine` appends rejected elements to a Parquet file sink,
  whose commit log makes each micro-batch's output appear exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfeed.operators import conform, validate
from starfeed.plans.daily import limit_rejects_for_quarantine
from starfeed.plans.warehouse import Warehouse
from starfeed.sources import feeds
from starfeed.sources.files import split_files
from starfeed.sources.stage import JSON_WRITE_OPTIONS, QUARANTINE_SCHEMA

FEED_FILE_GLOB = "*/*/*.json"
# A late upload may carry any modification time; no file is ever too old to be read.
ANY_FILE_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def feed_file_stream(spark: SparkSession, lake_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed elements of files under ``lake_root`` as they arrive, keyed relative to it.

    A few files hold most elements, so those of a micro-batch are spread over the cluster.

    The stream and each micro-batch look up their files, by default in a task for each file. The session
    is set to do so in a few tasks for each core, for as long as it lives, as streams read the setting when they run.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, str(min(few, int(spark.conf.get(LISTING_TASKS)))))
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("latestFirst", False).option("maxFileAge", ANY_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (reader.load(f"{lake_root.rstrip('/')}/{FEED_FILE_GLOB}")
             .select(F.url_decode(F.col("_metadata.file_path")).alias("path"), "value"))
    return split_files(files, lake_root.rstrip("/") + "/")


@dataclass
class FeedStreamLoader:
    """Validates and loads each micro-batch of feed elements into a warehouse."""

    spark: SparkSession
    warehouse: Warehouse
    quarantine_root: str

    def process_batch(self, elements: DataFrame, batch_id: int) -> None:
        annotated = validate.annotate(feeds.extract(elements)).persist()
        try:
            accepted = validate.accepted(annotated, keep=("body",))
            conformed = conform.conformed(accepted, keep=("body",))
            rejected = validate.quarantined(annotated).unionByName(
                limit_rejects_for_quarantine(conformed))
            (rejected.select(*[f.name for f in QUARANTINE_SCHEMA.fields], "feed_date")
             .write.mode("overwrite").options(**JSON_WRITE_OPTIONS)
             .json(f"{self.quarantine_root.rstrip('/')}/batch_id={batch_id}"))
            self.warehouse.create_missing()
            self.warehouse.load(conform.loadable(conformed), None)
        finally:
            annotated.unpersist()

    def start(self, lake_root: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Consume every file available now, then stop (rerun to pick up new files)."""
        return (feed_file_stream(self.spark, lake_root, max_files_per_trigger)
                .writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start())


def start_validation_counts(spark: SparkSession, lake_root: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running elements, valid and rejected per feed date, rewritten after each batch.

    The counts are few rows, but every micro-batch opens and saves each partition of them, so a new
    stream keeps them in a few partitions for each core.
    """
    annotated = validate.annotate(feeds.extract(
        feed_file_stream(spark, lake_root, max_files_per_trigger)))
    running = validate.counts(annotated)

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(sink)

    writer = (running.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    # A stream keeps the settings under which it was started.
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def start_quarantine(spark: SparkSession, lake_root: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rejected elements with their reasons, appended exactly once per micro-batch."""
    annotated = validate.annotate(feeds.extract(
        feed_file_stream(spark, lake_root, max_files_per_trigger)))
    # Amounts in plain notation are for accepted records; left out here, they aren't worked out.
    decided = annotated.select(*validate.ORIGIN_COLUMNS, "body", "reasons", "valid")
    return (validate.quarantined(decided).writeStream.format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Everything the loader quarantined, over all micro-batches."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in QUARANTINE_SCHEMA.fields]
                       + ["feed_date date", "batch_id bigint"])
    return spark.read.schema(schema).option("basePath", root).json(root)
