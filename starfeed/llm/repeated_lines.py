"""Dropping lines that many documents share, with an index that can take documents back.

The index has two parts. A table counts, for every line that any of its documents holds, in how many
documents it is; a line is known there by 128 bits of its SHA-256. In front of it, cuckoo filters,
one for each shard of the lines, hold those that reach the limit. When documents are added
or removed, only lines that cross the limit change their filter, so removing documents leaves the
index as if they had never been there. A filter without room is built anew from the counts.

A filter may also say yes to a few other lines. Every counted line is therefore put to the filters
after an update, and those wrongly found are kept as exceptions: the answer for a line of any
document in the index is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

SHARD_BITS = 8
SLOTS = 4
#: Moves before a filter counts as full.
MOST_MOVES = 500
#: Lines a task counts before it hands them on.
LINES_HELD = 1_000_000
#: Filters up to so many bytes are sent to every executor; lines are joined with larger indexes.
BROADCAST_BYTES = 64_000_000
COUNTED = "high long, low long, documents long"
KEY = np.dtype([("high", ">i8"), ("low", ">i8")])
SHARD = f"cast(shiftrightunsigned(high, {64 - SHARD_BITS}) as int)"


@dataclass(frozen=True)
class LineIndex:
    """``counts``: documents by line (``high`` and ``low`` bits); ``filters``: ``buckets`` by shard;
    ``exceptions``: lines below the limit that a filter finds."""

    counts: DataFrame
    filters: DataFrame
    exceptions: DataFrame
    least_documents: int


def digests(text: bytes) -> list[bytes]:
    """The key of each line: white space around it and the case of A-Z don't matter; b"" if blank."""
    keys = [line.strip() for line in text.lower().split(b"\n")]
    return [sha256(key).digest()[:16] if key else b"" for key in keys]


def _places(high: np.ndarray, low: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """A line's fingerprint (never zero) and its two buckets, each found from the other."""
    fingerprint = np.maximum(high.astype(np.uint64) & np.uint64(2**32 - 1), np.uint64(1))
    first = low.astype(np.uint64) & mask
    return fingerprint, first, first ^ (fingerprint * np.uint64(0x9E3779B1) >> np.uint64(7) & mask)


def _insert(slots: list[int], fingerprint: int, first: int, second: int) -> bool:
    bucket, step = first, first ^ second
    for move in range(MOST_MOVES):
        for at in (bucket * SLOTS, (bucket ^ step) * SLOTS):
            if 0 in slots[at:at + SLOTS]:
                slots[slots.index(0, at)] = fingerprint
                return True
        # Take the place of another one, which goes to its own other bucket.
        at = (bucket ^ step) * SLOTS + move % SLOTS
        slots[at], fingerprint = fingerprint, slots[at]
        bucket ^= step
        step = (fingerprint * 0x9E3779B1 >> 7) & (len(slots) // SLOTS - 1)
    return False


def built(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A filter for these lines with room for about as many more."""
    buckets = 1 << max(1, (2 * len(high) // SLOTS).bit_length())
    while True:
        slots = [0] * (buckets * SLOTS)
        places = _places(high, low, np.uint64(buckets - 1))
        if all(map(_insert, [slots] * len(high), *(place.tolist() for place in places))):
            return np.array(slots, "<u4")
        buckets *= 2


def changed(slots: np.ndarray, high: np.ndarray, low: np.ndarray, gained: np.ndarray
            ) -> np.ndarray | None:
    """The filter with each line added (``gained``) or taken out; None if it is full."""
    places = [p.tolist() for p in _places(high, low, np.uint64(len(slots) // SLOTS - 1))]
    slots = slots.tolist()
    for new, fingerprint, *buckets in sorted(zip(gained.tolist(), *places, strict=True)):
        if new:
            if not _insert(slots, fingerprint, *buckets):
                return None
            continue
        for at in (bucket * SLOTS for bucket in buckets):
            if fingerprint in slots[at:at + SLOTS]:
                slots[slots.index(fingerprint, at)] = 0
                break
    return np.array(slots, "<u4")


class Filters:
    """The filters of all shards, one after another, to look up many lines at once."""

    def __init__(self, shards: dict[int, bytes]):
        sizes = np.array([len(shards.get(i, b"")) // (4 * SLOTS) for i in range(2**SHARD_BITS)])
        self._starts, self._masks = np.cumsum(sizes) - sizes, (sizes - 1).astype(np.uint64)
        self._empty = sizes == 0
        self._slots = np.frombuffer(b"".join(shards[i] for i in sorted(shards)), "<u4"
                                    ).reshape(-1, SLOTS)

    def hold(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found = np.zeros(len(high), bool)
        shard = (high.astype(np.uint64) >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
        some = np.flatnonzero(~self._empty[shard])
        shard = shard[some]
        fingerprint, *buckets = _places(high[some], low[some], self._masks[shard])
        for bucket in buckets:
            slots = self._slots[self._starts[shard] + bucket.astype(np.int64)]
            found[some] |= (slots == fingerprint[:, None]).any(axis=1)
        return found


def count_lines(docs: DataFrame) -> DataFrame:
    """In how many of the documents (rows) each line is that isn't blank."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            keys = np.frombuffer(b"".join(counts), KEY)
            return pa.RecordBatch.from_pydict({
                "high": keys["high"].astype(np.int64), "low": keys["low"].astype(np.int64),
                "documents": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                counts.update(set(digests(text.as_py() or b"")) - {b""})
                if len(counts) >= LINES_HELD:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    return docs.select(F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        work, COUNTED).groupBy("high", "low").agg(F.sum("documents").alias("documents"))


def updated(index: LineIndex | None, added: DataFrame | None = None,
            removed: DataFrame | None = None, least_documents: int = 10) -> LineIndex:
    """The index with documents added, and others removed that were added before.

    Without an index a new one starts, for lines of at least ``least_documents`` documents.
    Repeated rows count as documents of their own; a null text is an empty one.
    """
    if index:
        least_documents = index.least_documents
    parts = [index.counts.select("high", "low", "documents", F.lit(0).cast("long").alias("change"))
             ] if index else []
    parts += [count_lines(docs).select("high", "low", F.lit(0).cast("long").alias("documents"),
                                       (F.col("documents") * sign).alias("change"))
              for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
    if not parts:
        raise ValueError("neither an index nor documents were given")
    both = stored(reduce(DataFrame.union, parts).groupBy("high", "low").agg(
        F.sum("documents").alias("before"), F.sum(F.col("documents") + F.col("change")).alias("documents")
    ).where("documents > 0 or before > 0"), "line-counts")
    counts = both.select("high", "low", "documents").where("documents > 0")
    frequent = counts.where(F.col("documents") >= least_documents)

    if index:
        gained = F.col("documents") >= least_documents
        crossed = both.where(gained != (F.col("before") >= least_documents))
        filters = stored(index.filters.groupBy("shard").cogroup(
            crossed.select(F.expr(SHARD).alias("shard"), "high", "low", gained.alias("gained")).groupBy("shard")
        ).applyInArrow(_change_shard, "shard int, buckets binary"), "line-filters")
        full = [r["shard"] for r in filters.where("buckets is null").select("shard").collect()]
        if full:
            filters = filters.where("buckets is not null").union(
                _build_shards(frequent.where(F.expr(SHARD).isin(full))))
    else:
        filters = _build_shards(frequent)
    filters = stored(filters, "line-filters")
    return LineIndex(counts, filters, stored(
        _wrongly_found(counts.where(F.col("documents") < least_documents), filters),
        "line-exceptions"), least_documents)


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _shard_row(shard: int, slots: np.ndarray | None) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()),
                     "buckets": pa.array([None if slots is None else slots.tobytes()], pa.binary())})


def _build_shards(frequent: DataFrame) -> DataFrame:
    def build(lines: pa.Table) -> pa.Table:
        return _shard_row(lines.column("shard")[0].as_py(), built(*_columns(lines, "high", "low")))

    return frequent.select(F.expr(SHARD).alias("shard"), "high", "low").groupBy("shard").applyInArrow(
        build, "shard int, buckets binary")


def _change_shard(filters: pa.Table, lines: pa.Table) -> pa.Table:
    if not lines.num_rows:
        return filters
    shard = lines.column("shard")[0].as_py()
    if not filters.num_rows:
        return _shard_row(shard, None)
    slots = np.frombuffer(filters.column("buckets")[0].as_py(), "<u4")
    return _shard_row(shard, changed(slots, *_columns(lines, "high", "low", "gained")))


def _small(filters: DataFrame) -> bool:
    return (filters.agg(F.sum(F.length("buckets"))).first()[0] or 0) <= BROADCAST_BYTES


def _wrongly_found(rare: DataFrame, filters: DataFrame) -> DataFrame:
    """The lines that the filters find, though they aren't in them."""
    if not _small(filters):
        return rare.select("high", "low").where("false")  # such an index is joined, not looked up
    shards = rare.sparkSession.sparkContext.broadcast(
        {r["shard"]: bytes(r["buckets"]) for r in filters.collect()})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Filters(shards.value)
        for batch in batches:
            found = held.hold(*_columns(batch, "high", "low"))
            if found.any():
                yield batch.filter(pa.array(found))

    return rare.select("high", "low").mapInArrow(work, "high long, low long")


def without_lines(text: bytes, keys: list[bytes], frequent: set[bytes]) -> tuple[int, bytes]:
    """How many lines were dropped, and the text of the others."""
    if frequent.isdisjoint(keys):
        return 0, text
    kept = [line for line, key in zip(text.split(b"\n"), keys, strict=True) if key not in frequent]
    return len(keys) - len(kept), b"\n".join(kept)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Every document without the lines that at least ``least_documents`` of the index's have.

    All ``docs`` must be in the index. One row for each, with ``doc_id``, ``n_lines`` before,
    ``n_dropped`` and ``kept``, the other lines as they were, joined by line feeds. A null or
    empty text is one empty line; blank lines always stay; null and repeated ids are kept.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    if _small(index.filters):
        spark = docs.sparkSession
        shared = spark.sparkContext.broadcast(
            ({r["shard"]: bytes(r["buckets"]) for r in index.filters.collect()},
             {(r["high"], r["low"]) for r in index.exceptions.collect()}))

        def lookup() -> Callable[[pa.RecordBatch, list[bytes]], set[bytes]]:
            shards, exceptions = shared.value
            held = Filters(shards)

            def frequent(batch: pa.RecordBatch, keys: list[bytes]) -> set[bytes]:
                lines = np.frombuffer(b"".join(keys), KEY)
                high, low = lines["high"].astype(np.int64), lines["low"].astype(np.int64)
                return {lines[i].tobytes() for i in np.flatnonzero(held.hold(high, low))
                        if (high[i], low[i]) not in exceptions}

            return frequent
    else:
        docs = _with_frequent_lines(docs, index)

        def lookup() -> Callable[[pa.RecordBatch, list[bytes]], set[bytes]]:
            return lambda batch, keys: {key for row in batch.column("frequent").to_pylist()
                                        for key in row or ()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_of = lookup()
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column("text")]
            keys = [digests(text) for text in texts]
            frequent = frequent_of(batch, list({key for row in keys for key in row} - {b""}))
            dropped, kept = zip(*(without_lines(text, row, frequent)
                                  for text, row in zip(texts, keys, strict=True)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, keys), pa.int64()),
                 pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_lines", "n_dropped", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        work, f"doc_id {kind}, n_lines long, n_dropped long, kept binary").withColumn(
        "kept", F.col("kept").cast("string"))


def _with_frequent_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Documents with the keys of those of their lines that are ``frequent``, found by a join."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                keys = np.frombuffer(b"".join(set(digests(text or b"")) - {b""}), KEY)
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array([sha256(text or b"").hexdigest()] * len(keys), pa.string()),
                    "high": keys["high"].astype(np.int64), "low": keys["low"].astype(np.int64)})

    frequent = index.counts.where(F.col("documents") >= index.least_documents)
    key = F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in ("high", "low"))))
    found = docs.select("text").mapInArrow(lines, "digest string, high long, low long").distinct().join(
        frequent, ["high", "low"]).groupBy("digest").agg(F.collect_list(key).alias("frequent"))
    digest = F.sha2(F.coalesce("text", F.lit("").cast("binary")), 256)
    return docs.join(found, digest == F.col("digest"), "left").select("doc_id", "text", "frequent")
