"""Compressing vectors to a few bytes: one codebook for each part, fitted by Lloyd's rounds.

Vectors become integers, so sums and distances are exact and the same on any cluster. Between rounds,
every part of a vector keeps the entry it was assigned to and its distance. Where that entry
stayed as it was, no other entry that also stayed can have become better, so the part is
compared with the moved entries only. Parts whose own entry moved are compared with all.

A round is one pass: each task writes its vectors' new codes and, in its last row, the sums
from which the codebooks' entries are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

#: Integer components beyond this, which real embeddings don't come near, have no exact distance.
LARGEST = 2**26
#: Rows compared with a codebook at once.
ROWS_AT_ONCE = 4096
CODED = "id long, label string, vector array<int>, codes array<int>, distances array<long>, sums array<long>"


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of the nearest entries and the squared distance to it, exactly."""
    largest = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold these sums exactly, and their products are much faster, up to 2**53.
    kind = np.float64 if 4 * int(largest) ** 2 * max(1, rows.shape[1]) < 2**53 else np.int64
    rows, entries = rows.astype(kind), entries.astype(kind)
    distances = (entries ** 2).sum(axis=1) - 2 * (rows @ entries.T)
    best = distances.argmin(axis=1)
    return best, (distances[np.arange(len(rows)), best] + (rows ** 2).sum(axis=1)).astype(np.int64)


def assign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
           distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New codes and distances of ``rows``, given those to the codebook before ``moved`` entries did."""
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    codes[lost], distances[lost] = nearest_entries(rows[lost], entries)
    active, held = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(held):
        best, distance = nearest_entries(rows[held], entries[active])
        best = active[best]
        closer = (distance < distances[held]) | ((distance == distances[held]) & (best < codes[held]))
        codes[held[closer]], distances[held[closer]] = best[closer], distance[closer]
    return codes, distances


def _lists(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _as_lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1],
                                    pa.array(rows.ravel(), kind))


def _one_round(coded: DataFrame, codebooks: list[np.ndarray], moved: list[np.ndarray],
               purpose: str) -> DataFrame:
    widths = [entries.shape[1] for entries in codebooks]
    cuts, parts = np.cumsum([0, *widths]), len(codebooks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each part and entry: the number of rows, then the sum of each component.
        sums = [np.zeros((len(entries), 1 + width), np.int64)
                for entries, width in zip(codebooks, widths, strict=True)]
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches
                      for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            vectors = _lists(batch.column("vector"), cuts[-1]).astype(np.int64)
            codes, distances = (_lists(batch.column(name), parts).astype(np.int64)
                                for name in ("codes", "distances"))
            for i in range(parts):
                rows = vectors[:, cuts[i]:cuts[i + 1]]
                codes[:, i], distances[:, i] = assign(rows, codebooks[i], moved[i], codes[:, i],
                                                      distances[:, i])
                np.add.at(sums[i], codes[:, i], np.insert(rows, 0, 1, axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("vector"),
                 _as_lists(codes, pa.int32()), _as_lists(distances, pa.int64()),
                 pa.nulls(batch.num_rows, pa.list_(pa.int64()))], schema=schema)
        flat = np.concatenate([part.ravel() for part in sums])
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(1, field.type) for field in list(schema)[:-1]), _as_lists(flat[None], pa.int64())],
            schema=schema)

    schema = pa.schema([("id", pa.int64()), ("label", pa.string()), ("vector", pa.list_(pa.int32())),
                        ("codes", pa.list_(pa.int32())), ("distances", pa.list_(pa.int64())),
                        ("sums", pa.list_(pa.int64()))])
    return stored(coded.where("sums is null").mapInArrow(work, CODED), purpose)


def _replaced(coded: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry replaced by its rows' mean, rounded down; unused ones stay."""
    flat = np.zeros(sum(len(entries) * (1 + entries.shape[1]) for entries in codebooks), np.int64)
    sums = coded.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part"))
    for at, total in sums.collect():  # one row for each number in the codebooks
        flat[at] = total
    result = []
    for entries in codebooks:
        size = len(entries) * (1 + entries.shape[1])
        sums, flat = flat[:size].reshape(len(entries), 1 + entries.shape[1]), flat[size:]
        count = sums[:, :1]
        result.append(np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), entries))
    return result


def compress(vectors: DataFrame, id_column: Column, vector: Column, label: Column, scale: int = 1024,
             parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Each vector as one codebook entry for each of its ``parts``; and the codebooks.

    The frame has ``id``, ``label``, ``codes`` and ``distances`` (squared, by part, between the
    vector times ``scale``, rounded down, and its entries). Codebooks start as the vectors of the
    smallest ids. Vectors are left out if they are null or empty, hold a null, a component that
    isn't finite or one beyond ``LARGEST / scale``, or have another length than most. Repeated rows
    are kept, and null ids come last. An empty table gives no rows.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) * scale < LARGEST)) & (F.size(vector) > 0)
    rows = vectors.select(
        id_column.cast("long").alias("id"), label.cast("string").alias("label"),
        F.when(usable, whole).cast("array<int>").alias("vector")).where("vector is not null")
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(
        F.desc("count"), "width").first()
    width = usual["width"] if usual else 0
    rows = rows.where(F.size("vector") == width)
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    first = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width)
    cuts = [width * i // parts for i in range(parts + 1)]
    codebooks = [first[:, start:end] for start, end in zip(cuts, cuts[1:], strict=False)]

    coded = rows.select(
        "*", F.array_repeat(F.lit(0), parts).alias("codes"),
        F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"),
        F.lit(None).cast("array<long>").alias("sums"))
    moved = [np.ones(len(first), bool)] * parts
    for _ in range(rounds):
        coded = _one_round(coded, codebooks, moved, "vector-codes")
        replaced = _replaced(coded, codebooks)
        moved = [(new != old).any(axis=1) for new, old in zip(replaced, codebooks, strict=True)]
        codebooks = replaced
    coded = _one_round(coded, codebooks, moved, "vector-codes")
    return coded.where("sums is null").select("id", "label", "codes", "distances"), codebooks
