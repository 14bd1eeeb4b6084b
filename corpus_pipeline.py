"""From raw documents to packed training sequences.

``STAGES`` names the steps in order; each takes ``(spark, docs, folder)``, where ``folder`` has the
``benchmark`` table, and returns the documents it keeps (the last one, the pieces of sequences).
``run`` applies them to the ``documents`` table and stores each step's result before the next.
The tokenizer comes from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm import decontamination, language, packing, personal_data, simhash
from starfeed.llm.common import read_table, stored
from starfeed.llm.jobs import END_ID, tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.deduplicate(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, tokenizer_path(), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
