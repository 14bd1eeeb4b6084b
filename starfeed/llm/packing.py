"""Packing documents into training sequences by minimum bin slack.

Each task packs the documents of its own partition, so nothing is shuffled. A document longer than
a sequence first fills whole sequences; what remains of every document is packed so that each
sequence takes, besides the longest remainder left, those remainders that come closest to
its capacity. They are found by a subset-sum over remaining lengths whose states are the bits of
one integer, and the counts used of each length are read back from the states. Slack that no
remainder fits is filled by cutting one; the last sequence of a partition is cut at powers of two,
which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.llm.encoding import encoder

#: Ids a task holds at most before it packs them, and ids handed to Spark at once.
IDS_HELD = 32_000_000
IDS_PER_BATCH = 2_000_000
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

#: document in the buffer, first id, number of ids
Piece = tuple[int, int, int]


def closest_fill(counts: dict[int, int], target: int) -> dict[int, int]:
    """How many of each length to take so that the sum comes closest to, but not above, target."""
    mask, reach, steps = (2 << target) - 1, 1, []
    for length in sorted((x for x in counts if x <= target), reverse=True):
        left, copies = min(counts[length], target // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & mask
            left -= copies
            copies *= 2
        if reach >> target & 1:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return taken


def plan(lengths: list[int], capacity: int) -> Iterator[list[Piece]]:
    """Sequences that together hold every id of documents with these lengths exactly once."""
    rest: dict[int, list[Piece]] = defaultdict(list)
    counts: dict[int, int] = {}

    def put(piece: Piece) -> None:
        rest[piece[2]].append(piece)
        counts[piece[2]] = len(rest[piece[2]])

    def take(length: int) -> Piece:
        piece = rest[length].pop()
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return piece

    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(doc, start, capacity)]
        if length > whole:
            put((doc, whole, length - whole))
    while counts:
        sequence = [take(max(counts))]
        slack = capacity - sequence[0][2]
        for length, copies in closest_fill(counts, slack).items():
            sequence += [take(length) for _ in range(copies)]
            slack -= length * copies
        if slack and counts:
            doc, start, length = take(max(counts))
            sequence.append((doc, start, slack))
            put((doc, start + slack, length - slack))
            slack = 0
        if slack:
            yield from at_powers_of_two(sequence)
        else:
            yield sequence


def at_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces in sequences whose lengths are falling powers of two."""
    left, pieces = sum(length for _, _, length in pieces), pieces[::-1]
    while left:
        space = 1 << (left.bit_length() - 1)
        left -= space
        sequence = []
        while space:
            doc, start, length = pieces.pop()
            used = min(length, space)
            sequence.append((doc, start, used))
            space -= used
            if length > used:
                pieces.append((doc, start + used, length - used))
        yield sequence


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack whole documents, each ended by ``end_id``; one row for each piece of a document.

    A piece is ``length`` ids from ``start`` of its document, at ``offset`` of its sequence;
    ``ids`` are unsigned 32-bit, little-endian. A null or empty text is just ``end_id``; rows that
    repeat a document are packed as often as they come; null ids are kept. ``sequence_id``
    is unique but not gapless.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end, width = np.array([end_id], encode.dtype).tobytes(), encode.dtype.itemsize
        first_id = TaskContext.get().partitionId() << 33
        ids, texts, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_id
            rows, size = [], 0
            for sequence in plan([len(text) // width for text in texts], capacity):
                offset = 0
                for doc, start, length in sequence:
                    part = texts[doc][start * width:(start + length) * width]
                    part = np.frombuffer(part, encode.dtype).astype("<u4").tobytes()
                    rows.append((ids[doc], start, length, part, len(texts[doc]) // width,
                                 first_id, offset))
                    offset += length
                first_id += 1
                size += offset
                if size >= IDS_PER_BATCH:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                    strict=True):
                ids.append(doc_id)
                texts.append(encode.encode(text.as_py()) + end)
                held += len(texts[-1]) // width
                if held >= IDS_HELD:
                    yield from packed()
                    ids, texts, held = [], [], 0
        yield from packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds,
                                                        strict=True)], names)
