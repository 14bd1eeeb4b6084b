"""Near-duplicate documents by SimHash fingerprints, matched over the anchors of a covering code.

Two 64-bit fingerprints at most 4 bits apart are at most 2 bits apart in one of their halves. The
anchors of a half are the codewords of the Hamming code on 31 of its bits: every word lies
within one bit of an anchor (the covering radius), so the word midway between two halves does,
and both halves lie within that radius plus half their distance: two bits. Each
fingerprint is copied to the 16 anchors (at most) that close to each half, and only
fingerprints at a common anchor are compared, over all 64 bits. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored
from starfeed.llm.components import components

SEED = 42
MAX_BITS = 4
#: Fingerprints compared in one task for an anchor; larger groups are compared block by block.
BLOCK = 8192
#: Groups up to this size are compared all at once, larger ones one by one.
SMALL_GROUP = 24


def fingerprint_of(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], SEED) for a, b in
                       zip(starts.tolist(), ends[last:].tolist(), strict=False)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text's word shingles as a signed long; zero for a text without words."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle) for text in texts], dtype="int64")

    return of(text)


def anchors(half: Column) -> Column:
    """The codewords within two bits of the lower 31 bits of a half.

    The syndrome, the XOR of the numbers of the set bits, tells which one or two bits to flip.
    """
    word = half.bitwiseAND(F.lit(2**31 - 1))
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (bit - 1) for bit in range(1, 32) if bit >> k & 1)
        syndrome = syndrome + (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    bits = F.array(F.lit(0).cast("long"), *(F.lit(1 << k).cast("long") for k in range(31)))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.lit(31)),
        lambda i: word.bitwiseXOR(F.get(bits, i)).bitwiseXOR(
            F.get(bits, i.bitwiseXOR(syndrome.cast("int"))))))


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values up to ``MAX_BITS`` apart.

    Every such pair is compared; within a large group only links that still connect something are
    returned.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(2**32 - 1))
    high = F.shiftrightunsigned("fingerprint", 32)
    side = F.lit(1 << 31).cast("long")
    at = fingerprints.select("fingerprint", F.explode(F.concat(
        anchors(low), F.transform(anchors(high), lambda a: a + side))).alias("anchor"))
    sizes = at.groupBy("anchor").count().where(F.col("count") > BLOCK).select(
        F.col("anchor").alias("large"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = at.join(sizes, F.col("anchor") == F.col("large"), "left").select(
        "anchor", F.explode(F.coalesce(meets, F.array(F.lit(0)))).alias("block"), "fingerprint")
    grouped = dealt.repartition("anchor", "block").sortWithinPartitions("anchor", "block")
    return grouped.mapInArrow(_links, "a long, b long").distinct()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    left = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([left, np.stack([column.to_numpy().astype(np.int64)
                                               for column in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        same = (rows[:2] == rows[:2, -1:]).all(axis=0)
        whole = rows.shape[1] - int(same.sum())  # the last group may go on in the next batch
        yield from _compare(rows[:, :whole])
        left = rows[:, whole:]
    yield from _compare(left)


def _compare(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    if rows.shape[1] < 2:
        return
    prints = rows[2].view(np.uint64)
    edges = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
    starts = np.concatenate(([0], edges))
    sizes = np.diff(np.concatenate((starts, [rows.shape[1]])))
    found = []
    group = np.repeat(np.where(sizes <= SMALL_GROUP, np.arange(len(sizes)), -1), sizes)
    for apart in range(1, SMALL_GROUP):
        a = np.flatnonzero((group[apart:] == group[:-apart]) & (group[apart:] >= 0))
        if not len(a):
            break
        a = a[np.bitwise_count(prints[a] ^ prints[a + apart]) <= MAX_BITS]
        found.append((prints[a], prints[a + apart]))
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        found += _spanning(prints[starts[k]:starts[k] + sizes[k]])
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True)) if found else (
        np.empty(0, np.int64),) * 2
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _spanning(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each component of one group: a walk that visits every member once."""
    rest = prints
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front[-1]) <= MAX_BITS
            at, new, rest = front.pop(), rest[near], rest[~near]
            yield np.full(len(new), at), new
            front += list(new)


def groups(fingerprints: DataFrame) -> DataFrame:
    """Each distinct ``fingerprint`` with ``root``, the least fingerprint its links reach."""
    distinct = stored(fingerprints.select("fingerprint").distinct(), "fingerprints")
    linked = components(close_links(distinct))
    return distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the least document id that links reach. A null text has no words; a document with
    a null id belongs to its group, and a group of such documents alone has a null component.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")),
                    "simhash")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    grouped = stored(groups(prints).join(least, "fingerprint"), "simhash-groups")
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicate(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """One row of each near-duplicate group, the one with the least document id, as it came.

    Ties between rows that repeat an id, and groups of null ids, keep one row as well.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, doc_id = (F.col(names[docs.columns.index(name)]) for name in ("text", "doc_id"))
    rows = stored(docs.toDF(*names).select("*", F.monotonically_increasing_id().alias("row"),
                                           fingerprint(text, shingle).alias("fingerprint")),
                  "simhash-rows")
    order = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), F.col("row"))
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = groups(rows).join(first, "fingerprint").groupBy("root").agg(
        F.min("first")["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select(*names).toDF(*docs.columns)
