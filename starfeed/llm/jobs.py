"""One job for each operator, over the whole tables of a data folder.

Every job takes ``(spark, folder)`` and returns a DataFrame. The tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm import (
    alignment,
    decontamination,
    language,
    neighbours,
    packing,
    personal_data,
    repeated_bytes,
    repeated_lines,
    simhash,
    token_files,
    toxicity,
    vector_codes,
)
from starfeed.llm.common import read_table
from starfeed.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as flat token files, read them back and sum up each document."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), target,
                                  tokenizer_path(), END_ID)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_path(), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify(docs, ~held_out & F.col("doc_id").isNotNull(), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.score(F.col("text"), model, spark).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known", "found"))).alias("spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occurred earlier."""
    found = repeated_bytes.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    def digest(groups: bytes) -> str:
        return sha256(groups).hexdigest() if groups else ""

    aligned = alignment.align(read_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER),
                              tokenizer_path(PIECE_MODEL), digest)
    return alignment.score_links(aligned).withColumnRenamed("groups", "groups_sha256")


def lines_of_few_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that ten or more documents have."""
    docs = read_table(spark, folder, "documents")
    index = repeated_lines.updated(None, added=docs, least_documents=10)
    return repeated_lines.drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, with the error that this makes, also by label."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"),
                                             F.col("vec_id"), F.col("embedding"), F.col("label"))
    numbers = ",".join(str(x) for part in codebooks for x in part.ravel().tolist())
    coded = coded.select(
        F.col("id").alias("vec_id"), "label",
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
