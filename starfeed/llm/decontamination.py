"""Finding and removing benchmark passages in training documents.

Words are the stretches of letters and digits of a text, with A-Z in lower case; every character
beyond ASCII belongs to a word. Each benchmark item gives its windows of ``ngram`` consecutive
words (a shorter item is one window). Documents are scanned window by window against a
broadcast hash table of the benchmark's windows, and every hit is verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Above so many distinct benchmark windows (about 100 MB) the join shuffles instead.
BROADCAST_WINDOWS = 400_000


def words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, f"[{BREAK}]+"), ""),
                      F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, ngram: int) -> DataFrame:
    """Distinct windows: hash, size, window, and the ids of the items that hold each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(ngram))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    windows = items.select("item_id", F.explode(
        F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items")).select(
        hash_of([F.xxhash64(F.get("window", F.lit(i))) for i in range(ngram)],
                F.size("window")).alias("hash"),
        F.size("window").alias("size"), "window", "items")


def hash_of(word_hashes: list[Column], size: Column) -> Column:
    # Absent words hash to the seed; the size keeps short windows apart from long ones.
    return F.xxhash64(size, *word_hashes)


def find_passages(docs: DataFrame, benchmark: DataFrame, ngram: int = 10,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each document row: the ``keep`` columns, ``n_words``, ``hit_words`` (sorted
    places of the words inside benchmark windows) and ``items`` (sorted ids of those items).

    A null text has no words. Items without words or with a null text match nothing; a null item id
    counts as a hit but is not listed. Repeated rows are each reported.
    """
    windows = benchmark_windows(benchmark, ngram)
    sizes = [r[0] for r in windows.groupBy("size").count().orderBy("size").collect()] or [ngram]
    small = windows.count() <= BROADCAST_WINDOWS

    hashed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"),
        words(F.col("text")).alias("words")).withColumn(
        "word_hashes", F.transform("words", lambda w: F.xxhash64(w)))

    def hashes(size: int) -> Column:
        missing = [F.xxhash64(F.lit(None).cast("string"))] * (ngram - size)
        return F.transform("word_hashes", lambda first, i: hash_of(
            [first, *(F.get("word_hashes", i + k) for k in range(1, size)), *missing],
            F.lit(size)))

    n_words = F.size("words")
    scanned = hashed.select(
        "row", "doc", "words",
        F.posexplode_outer(F.concat(*map(hashes, sizes))).alias("at", "hash"))
    first = F.coalesce(F.col("at") == 0, F.lit(True))
    scanned = scanned.select(
        "row", F.when(first, F.col("doc")).alias("doc"), n_words.alias("n_words"), "words", "hash",
        first.alias("first"), F.expr("at % size(words)").alias("start"),
        F.get(F.lit(sizes), F.expr("int(at / size(words))")).alias("length"))
    found = F.slice("words", F.col("start") + 1, F.col("length"))
    if small:
        windows = F.broadcast(windows)
        same = found == F.col("window")
    else:
        scanned = scanned.withColumn("found", found).drop("words")
        same = F.col("found") == F.col("window")
    hits = scanned.join(windows.withColumnRenamed("hash", "window_hash"),
                        (F.col("hash") == F.col("window_hash")) & same, "left")
    hits = hits.where(F.col("first") | F.col("window").isNotNull())

    places = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    return hits.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"), F.first("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("window").isNotNull(), F.struct("start", "length"))
                      ).alias("hits"),
        F.collect_set("items").alias("items"),
    ).select("doc.*", F.col("n_words").cast("long").alias("n_words"),
             F.array_sort(F.array_distinct(F.flatten(places))).alias("hit_words"),
             F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, ngram: int = 10,
                  remove: str = "documents") -> DataFrame:
    """The documents without benchmark passages, with the columns they came with.

    ``remove="documents"`` drops every document that holds a passage; ``"spans"`` cuts the words
    of the passages, each with the break before it, out of the text.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # free of clashes with working columns
    plain = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    found = find_passages(plain, benchmark, ngram, tuple(names))
    if remove == "documents":
        return found.where(F.size("hit_words") == 0).select(*names).toDF(*docs.columns)
    text = F.col(names[docs.columns.index("text")])
    # A piece is a word with the break before it; the break that ends the text comes last.
    pieces = F.split(text, f"(?<=[^{BREAK}])(?=[{BREAK}])")
    kept = F.zip_with(
        F.concat(F.array(F.lit(-1)), "hit_words"),
        F.concat("hit_words", F.array(F.size("pieces"))),
        lambda before, after: F.slice("pieces", before + 2, after - before - 1))
    cut = found.withColumn("pieces", pieces).withColumn(
        names[docs.columns.index("text")],
        F.when(F.size("hit_words") == 0, text)
        .otherwise(F.array_join(F.flatten(kept), "")))
    return cut.select(*names).toDF(*docs.columns)
