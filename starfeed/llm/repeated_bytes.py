"""Removing long strings that already occurred earlier in the corpus.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a document with a smaller
id, or further ahead in the same document. Prefix sums of a polynomial hash give the
hash of any stretch of a text in constant time. Suffixes are compared only where it matters: of the
short grams inside each string the one with the least hash is its anchor, and equal strings have equal
anchors. Strings that follow one another with the same anchor form a block, and

1. blocks are sorted by anchor and content; whatever repeats as a whole is settled there,
2. of blocks that share an anchor and what stands on one side of it, but differ as a whole, every
   single string is sorted by its own hash,
3. the repeats found are cut out of the texts.

Hashes have 64 bits, too few on their own for all strings of a very large corpus. A match therefore needs
a second agreement: blocks must have the same anchor, strings the same hash to another base.

A task sends only the first of equal blocks or strings, so a passage that very many documents share
reaches the next step once from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

LENGTH = 100
GRAM = 24
SPAN = LENGTH - GRAM + 1
#: Equal strings agree on so many bytes before their anchor, or on so many after it.
BESIDE = (LENGTH - GRAM) // 2
#: Bytes of text hashed at once; positions must fit the low bits of an anchor's rank.
CHUNK = 4_000_000
PLACE_BITS = 25
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x5851F42D4C957F2D)
SECOND_BASE = np.uint64(0x2545F4914F6CDD1D)
FIELDS = "anchor long, content long, doc long, text_key int, place long, beside long"
DONE = -1  # in place of an anchor: the stretch is known to repeat


class Hashes:
    """Hashes of stretches of one array of bytes."""

    def __init__(self, data: np.ndarray, base: np.uint64 = BASE):
        powers = np.full(len(data) + 1, base)
        powers[0] = 1
        self._back = np.full(len(data) + 1, np.uint64(pow(int(base), -1, 2**64)))
        self._back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self._back, out=self._back)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._back[start]
        value ^= value >> np.uint64(32)
        value *= MIX
        value ^= value >> np.uint64(29)
        return value


def least_in_span(values: np.ndarray, span: int) -> np.ndarray:
    """For each start, the least of the next ``span`` values."""
    n = len(values) - span + 1
    padded = np.full(-(-len(values) // span) * span, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[span - 1:span - 1 + n])


def first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the keys, and where in it a new value of all but the last key begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys[:-1]], axis=0)
    return order, new


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[dict]]:
    held, total = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if held and total + len(row["text"]) > size:
                yield held
                held, total = [], 0
            held.append(row)
            total += len(row["text"])
    if held:
        yield held


def rows_of(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    kinds = [pa.int32() if field.endswith("int") else pa.int64() for field in names.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(c).astype(kind.to_pandas_dtype())) for c, kind in
         zip(columns, kinds, strict=True)], [field.split()[0] for field in names.split(", ")])


def pack_place(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return start.astype(np.int64) << 31 | size.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All blocks of the texts, but of equal ones only that of the smallest document."""
    for docs in chunks(batches, CHUNK):
        if docs := [d for d in docs if len(d["text"]) >= LENGTH]:
            yield from _blocks_of(docs)


def _blocks_of(docs: list[dict]) -> Iterator[pa.RecordBatch]:
    data = np.frombuffer(b"".join(d["text"] for d in docs), np.uint8)
    edges = np.cumsum([0, *(len(d["text"]) for d in docs)])
    ids, keys = (np.array([d[name] for d in docs], np.int64) for name in ("doc", "text_key"))
    hashes = Hashes(data)
    grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    bits = np.uint64(PLACE_BITS if len(data) < 1 << PLACE_BITS else len(data).bit_length())
    places = np.arange(len(grams), dtype=np.uint64)
    least = least_in_span(grams >> bits << bits | places, SPAN)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Strings that would cross the end of a document don't exist.
    real = np.ones(len(anchor) + 1, bool)
    for end in edges[1:-1]:
        real[max(0, end - LENGTH + 1):end] = False
    real[-1] = False
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~real[:-2]
    starts = np.flatnonzero(new & real[:-1])
    stops = np.flatnonzero(np.concatenate((new[1:], [True])) & real[:-1] | (real[:-1] & ~real[1:]))
    doc = np.searchsorted(edges, starts, side="right") - 1
    key = grams[anchor[starts]].view(np.int64)
    content = (hashes.of(starts, stops + LENGTH) * BASE + (anchor[starts] - starts).astype(np.uint64)
               * MIX + (stops - starts).astype(np.uint64)).view(np.int64)
    key[key == DONE] = 0
    at, low, high = anchor[starts], edges[doc], edges[doc + 1]
    left = hashes.of(np.maximum(at - BESIDE, 0), at) | np.uint64(1)
    right = hashes.of(at + GRAM, np.minimum(at + GRAM + BESIDE, len(data))) | np.uint64(1)
    left[at - BESIDE < low] = 0
    right[at + GRAM + BESIDE > high] = 0
    beside = (left << np.uint64(32) | right & np.uint64(2**32 - 1)).view(np.int64)

    done = []
    order, first = first_of_each(doc, key, starts)
    for number in np.unique(doc[order[~first]]):  # an anchor comes back within the document
        low, high = edges[number], edges[number + 1] - LENGTH + 1
        whole = hashes.of(slice(low, high), slice(low + LENGTH, high + LENGTH))
        again = np.ones(len(whole), bool)
        again[np.unique(whole, return_index=True)[1]] = False
        begin = np.flatnonzero(again & ~np.concatenate(([False], again[:-1])))
        end = np.flatnonzero(again & ~np.concatenate((again[1:], [False])))
        done.append((np.full(len(begin), number), begin, end - begin + 1))
    order, first = first_of_each(content, doc, starts)  # what comes back within a document is done
    key, content, doc, starts, stops, beside = (
        column[order[first]] for column in (key, content, doc, starts, stops, beside))
    order, first = first_of_each(content, ids[doc])
    smallest = ids[doc[order[first]]][np.cumsum(first) - 1]
    is_later = ids[doc[order]] > smallest
    sent, later = order[~is_later], order[is_later]
    done.append((doc[later], starts[later] - edges[doc[later]], stops[later] - starts[later] + 1))
    number, begin, size = map(np.concatenate, zip(*done, strict=True))
    yield rows_of([key[sent], content[sent], ids[doc[sent]], keys[doc[sent]],
                   pack_place(starts[sent] - edges[doc[sent]], stops[sent] - starts[sent] + 1),
                   beside[sent]], FIELDS)
    # Settled stretches travel along under spread keys.
    yield rows_of([np.full(len(number), DONE), np.arange(len(number)), ids[number], keys[number],
                   pack_place(begin, size), np.zeros(len(number))], FIELDS)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows as the columns of integer arrays, cut only between values of the first column."""
    left = None
    for batch in batches:
        rows = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
        rows = rows if left is None else np.concatenate([left, rows], axis=1)
        if rows.shape[1]:
            whole = int(np.searchsorted(rows[0], rows[0, -1]))
            if whole:
                yield rows[:, :whole]
            left = rows[:, whole:]
    if left is not None and left.shape[1]:
        yield left


def _settle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks sorted by anchor, content and document: repeats are ``DONE``. Of the others, those stay
    that may share strings with a different block; they are looked at string by string."""
    for anchor, content, doc, text_key, place, beside in grouped(batches):
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        smallest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        done = (anchor == DONE) | (doc > smallest)
        keep = done.copy()
        for side in (beside >> 32, beside & (2**32 - 1)):
            open_ = np.flatnonzero(~done & (side != 0))
            order, first = first_of_each(side[open_], anchor[open_], content[open_])
            if len(order):
                order, begin = open_[order], np.flatnonzero(first)
                least, most = (f.reduceat(content[order], begin) for f in (np.minimum, np.maximum))
                keep[order[(least != most)[np.cumsum(first) - 1]]] = True
        yield rows_of([np.where(done, DONE, anchor)[keep], content[keep], doc[keep], text_key[keep],
                       place[keep], beside[keep]], FIELDS)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the stretches asked for; of equal ones only that of the smallest document."""
    for docs in chunks(batches, CHUNK):
        found = []
        for d in docs:
            data = np.frombuffer(d["text"], np.uint8)
            places = np.array(d["places"], np.int64)
            begin, size = places >> 31, places & (2**31 - 1)
            starts = np.unique(np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum()))
            content, second = (Hashes(data, base).of(starts, starts + LENGTH).view(np.int64)
                               for base in (BASE, SECOND_BASE))
            second &= 2**32 - 1  # half of it is enough for a second agreement and shuffles less
            order, first = first_of_each(content, second, starts)
            kept = order[first]
            found.append((content[kept], second[kept], np.full(len(kept), d["doc"]),
                          np.full(len(kept), d["text_key"]), starts[kept]))
        content, second, doc, key, starts = map(np.concatenate, zip(*found, strict=True))
        order, first = first_of_each(content, second, doc)
        smallest = doc[order[first]][np.cumsum(first) - 1]
        done = doc[order] > smallest
        yield rows_of([np.where(done, DONE, 0), np.where(done, starts[order], content[order]),
                       doc[order], key[order], pack_place(starts[order], np.ones(len(order))),
                       np.where(done, 0, second[order])], FIELDS)


def _settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content, anchor, doc, text_key, place, beside in grouped(batches):
        open_ = anchor != DONE
        new = np.concatenate(([True], (content[1:] != content[:-1]) | (beside[1:] != beside[:-1])))
        least = np.minimum.reduceat(np.where(open_, doc, 2**63 - 1), np.flatnonzero(new))
        done = ~open_ | (doc > least[np.cumsum(new) - 1])
        yield rows_of([np.full(done.sum(), DONE), content[done], doc[done], text_key[done],
                       place[done], beside[done]], FIELDS)


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc``, ``text_key`` and ``places`` (packed stretches of repeated strings) of documents."""
    places = F.collect_list("place").alias("places")
    blocks = docs.mapInArrow(_blocks, FIELDS).repartition("anchor", F.when(
        F.col("anchor") == DONE, F.col("content"))).sortWithinPartitions("anchor", "content", "doc")
    blocks = stored(blocks.mapInArrow(_settle_blocks, FIELDS), "repeated-blocks")
    asked = blocks.where(F.col("anchor") != DONE).groupBy("doc", "text_key").agg(places)
    strings = docs.join(asked, ["doc", "text_key"]).mapInArrow(_strings, FIELDS)
    strings = strings.select("content", "anchor", "doc", "text_key", "place", "beside").repartition(
        "content").sortWithinPartitions("content", "beside", "doc").mapInArrow(_settle_strings, FIELDS)
    done = blocks.where(F.col("anchor") == DONE).union(strings)
    return done.groupBy("doc", "text_key").agg(places)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (start and end of each stretch removed) and ``kept`` (the
    bytes that remain) of every row.

    Texts count as UTF-8; a null text is empty. A null id counts as smaller than all others. Rows that
    share an id are compared with smaller ids and each with itself, not with one another.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("doc"),
                       F.hash("text").alias("text_key"), text.alias("text"))
    repeats = find_repeats(rows)  # with all columns, so that texts are shuffled once for both joins
    return rows.join(repeats, ["doc", "text_key"], "left").select(
        "doc_id", "text", "places").mapInArrow(
        _cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans, kept = batch.column("text").to_pylist(), [], []
        for text, places in zip(texts, batch.column("places").to_pylist(), strict=True):
            edges = np.zeros(len(text) + 2, np.int32)
            if places:
                places = np.array(places, np.int64)
                begin, size = places >> 31, places & (2**31 - 1)
                np.add.at(edges, begin + 1, 1)
                np.add.at(edges, begin + size + LENGTH, -1)
            gone = np.cumsum(edges) > 0
            turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
            pairs = list(zip(turns[::2], turns[1::2], strict=True))
            spans.append([{"start": a, "end": b} for a, b in pairs])
            kept.append(b"".join(text[a:b] for a, b in zip(
                [0, *turns[1::2]], [*turns[::2], len(text)], strict=True)))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
