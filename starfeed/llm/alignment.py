"""Aligning the tokens that two tokenizers cut the same texts into.

Both tokenizers cut the bytes of a text, so their tokens are aligned wherever two tokens end
together. Most stretches go one to one: there, the arrays of token ends are equal at a constant
shift, and an exponential probe finds how long that lasts by comparing ever longer slices.
Where it breaks off, the tokenizer that is behind moves on until both end together again, which
gives the next shift.

Each place where two tokens end together links their ids. How often two ids are linked in the whole
corpus tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored
from starfeed.llm.encoding import ByteEncoder, KnownParts, encoder

#: Distinct links sent to every executor at most (16 bytes each); more are joined by a shuffle.
BROADCAST_LINKS = 4_000_000
#: How sentencepiece writes a space, and a text that a model which normalises would change.
SPACE = "▁"
UNLIKELY = "  ﬁ\t A\u0301  "
#: Tokens handed to Spark at once.
TOKENS_PER_BATCH = 2_000_000
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
           "links array<long>")


class PieceEncoder:
    """A sentencepiece model with the bytes of each of its ids.

    Where no piece has a space after another character and the model takes texts as they are, no token
    crosses from one word into the space before the next: each word is encoded once.
    """

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = {i: bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i)
                            else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)}
        self._by_word = (not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
                         and self._model.normalize(UNLIKELY).replace(SPACE, " ") == " " + UNLIKELY)
        self._known = KnownParts()

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of the text after a space; None where their bytes aren't those of the text."""
        if not self._by_word or SPACE in text or "  " in text or " " in (text[0], text[-1]):
            found, = self._encoded([text])
        else:
            words = text.split(" ")
            if new := self._known.missing(words):
                self._known.ids.update(zip(new, self._encoded(new), strict=True))
            parts = list(map(self._known.ids.__getitem__, words))
            found = None if None in parts else b"".join(parts)
        return None if found is None else np.frombuffer(found, np.int32)

    def _encoded(self, texts: list[str]) -> list[bytes | None]:
        bytes_of = self.token_bytes.__getitem__
        return [array("i", ids).tobytes() if b"".join(map(bytes_of, ids)) == b" " + text.encode() else None
                for text, ids in zip(texts, self._model.encode(texts, num_threads=1), strict=True)]


def meeting_places(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each place where two tokens end together.

    Both arrays hold rising 32-bit positions and finish at the same one.
    """
    bytes_a, bytes_b = ends_a.tobytes(), ends_b.tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    size, a, b = len(bytes_a), 0, 0
    starts_a, starts_b, lengths = [], [], []
    while a < len(list_a):
        # The ends differ here, or just before a stretch: the side behind moves on until they meet.
        end_a, end_b = list_a[a], list_b[b]
        while end_a != end_b:
            if end_a < end_b:
                a += 1
                end_a = list_a[a]
            else:
                b += 1
                end_b = list_b[b]
        a += 1
        b += 1
        starts_a.append(a)
        starts_b.append(b)
        # At this shift the ends may now stay equal: compare ever longer slices until they differ.
        at_a, at_b, step = 4 * a, 4 * b, 32
        while (some_a := bytes_a[at_a:at_a + step]) == (some_b := bytes_b[at_b:at_b + step]):
            at_a += step
            at_b += step
            step *= 2
            if at_a >= size:
                break
        else:
            # The lowest bit in which the slices differ tells where.
            differ = int.from_bytes(some_a, "little") ^ int.from_bytes(some_b, "little")
            at_a += ((differ & -differ).bit_length() - 1) // 32 * 4
        run = min(at_a, size) // 4 - a
        lengths.append(run + 1)
        a += run
        b += run
    lengths = np.array(lengths, np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return (np.repeat(np.array(starts_a, np.int64), lengths) + within,
            np.repeat(np.array(starts_b, np.int64), lengths) + within)


def grouped(ids: list[np.ndarray], places: list[np.ndarray], names: list[np.ndarray]) -> bytes:
    """The ids of both sides as text, ``a1,a2|b1;a3|b2,b3``: groups end where two tokens do.

    ``names`` has two rows for each side: every id followed by a comma, and by what ends a group.
    """
    sizes = [np.diff(place, prepend=0) for place in places]
    order = [np.repeat(places[1] - sizes[1], sizes[0]), np.repeat(places[0], sizes[1])]
    parts = np.empty(len(ids[0]) + len(ids[1]), max(side.dtype for side in names))
    for side in (0, 1):
        last = np.zeros(len(ids[side]), np.int64)
        last[places[side] - 1] = 1
        parts[order[side] + np.arange(len(last))] = names[side][last, ids[side]]
    # Names are filled up with zero bytes to one length.
    return parts.tobytes().translate(None, b"\0")[:-1]


class Aligner:
    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.encoders = [encoder(byte_tokenizer, ByteEncoder), encoder(piece_model, PieceEncoder)]
        self.sizes, self.names = [], []
        for side, end in zip(self.encoders, "|;", strict=True):
            n = max(side.token_bytes) + 1
            self.sizes.append(np.array([len(side.token_bytes.get(i, b"")) for i in range(n)], np.int32))
            self.names.append(np.array([[f"{i}{mark}".encode() for i in range(n)]
                                        for mark in ("," + end)]))

    def align(self, text: str | None) -> tuple[int, int, int, bytes, np.ndarray]:
        """Numbers of tokens and groups, the groups as text, and the links (first id in the upper
        32 bits) of a text; all empty if the piece model doesn't keep the text's bytes."""
        if text:
            pieces = self.encoders[1].encode(text)
            if pieces is not None:
                ids = [self.encoders[0].encode(" " + text).astype(np.int64), pieces.astype(np.int64)]
                ends = [np.cumsum(size[side], dtype=np.int32)
                        for size, side in zip(self.sizes, ids, strict=True)]
                places = meeting_places(*ends)
                links = ids[0][places[0] - 1] << 32 | ids[1][places[1] - 1]
                return (len(ids[0]), len(ids[1]), len(links), grouped(ids, places, self.names), links)
        return 0, 0, 0, b"", np.empty(0, np.int64)


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str,
          show: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """The tokens of each whole text by two tokenizers, in groups that cover the same bytes.

    ``byte_tokenizer`` is a byte-level tokenizer file, which gets the text after a space, and
    ``piece_model`` a sentencepiece model, which adds that space itself. ``groups`` lists the ids of
    both, and ``links`` has one number for each pair of tokens that end together. A null or empty
    text, or one that a tokenizer changes (white space or characters that it normalises), has no tokens.
    Rows that repeat a document and null ids are kept; ``row`` tells rows apart. ``groups`` is several
    times as long as the text: where only something made from it is wanted, ``show`` makes that.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 33
        names = [column.split()[0] for column in ALIGNED.split(", ")]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            *columns, links = zip(*rows, strict=True)
            edges = np.cumsum([0, *map(len, links)], dtype=np.int32)
            kinds = [*[pa.int64()] * 5, pa.string()]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)),
                 pa.ListArray.from_arrays(edges, np.concatenate(links))], names)

        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                    strict=True):
                *counts, groups, links = aligner.align(text.as_py())
                rows.append((row, doc_id, *counts, show(groups), links))
                row += 1
                held += rows[-1][2]
                if held >= TOKENS_PER_BATCH:
                    yield as_batch(rows)
                    rows, held = [], 0
        if rows:
            yield as_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids: ``link``, ``n``, and ``best``, whether no other
    id of the first tokenizer is linked more often with this id of the second."""
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(
        F.count("*").alias("n")), "link-counts")
    second = F.col("link").bitwiseAND(2**32 - 1)
    # One row for each id of a vocabulary.
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), second == F.col("second")).select(
        "link", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with how many there are (``n_links``), how many of
    them are the best of their second id (``n_best``), and the sum of their counts (``count_sum``)."""
    aligned = stored(aligned, "aligned", compression="zstd")
    counts = stored(count_links(aligned), "scored-links")
    if counts.count() <= BROADCAST_LINKS:
        counts = F.broadcast(counts)
    scored = aligned.select("row", F.explode("links").alias("link")).join(counts, "link").groupBy(
        "row").agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"),
                   F.sum("n").alias("count_sum"))
    return aligned.drop("links").join(scored, "row", "left").drop("row").fillna(
        0, ["n_links", "n_best", "count_sum"])
