"""Reading JSON-array files that are too large for one task.

A JSON array can only be cut at the commas between its elements, and whether a comma is one of
those depends on every quote and bracket before it. So the file is read at all its commas by many
tasks and handled in blocks:

1. each block is scanned apart, once as if it began outside a string and once as if inside one,
   for its quotes, its change of depth and its commas at each depth;
2. prefix sums over these few numbers tell how each block really begins and how many elements
   stand before it;
3. each block is cut at the commas between elements; an element that spans blocks is joined again.

Every element is then decoded. As the elements, brackets and commas make up the whole text, a file
of which each element is one JSON value is one JSON array. Any other file gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.functions.frames import materialize

#: A block holds about this many characters, more if a text without commas is longer.
BLOCK_CHARS = 2_000_000

_BLOCK = ["path", "split_start", "part"]
_BLOCK_SCHEMA = ("path string, split_start long, part int, file_size long, bytes long, text string, "
                 "quotes long, rise_outside long, rise_inside long, "
                 "commas_outside map<long,long>, commas_inside map<long,long>")
_PIECE_SCHEMA = "path string, element_pos int, last int, split_start long, part int, piece string"
_ESCAPE = re.compile(r"\\.", re.DOTALL)
_SPACE = " \t\r\n"


def _depths(text: str, inside: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """Where commas outside strings stand, their depth against the start, and the number of quotes."""
    codes = np.frombuffer(_ESCAPE.sub("__", text).encode("ascii", "replace"), dtype=np.uint8)
    quotes = np.cumsum(codes == ord('"'), dtype=np.int32)
    outside = (quotes & 1) == int(inside)
    steps = (np.isin(codes, [ord("["), ord("{")]).astype(np.int8)
             - np.isin(codes, [ord("]"), ord("}")]).astype(np.int8))
    depth = np.cumsum(steps * outside, dtype=np.int32)
    commas = np.flatnonzero((codes == ord(",")) & outside)
    return commas, depth, int(quotes[-1])


def _block(key: tuple, part: int, size: int, texts: list[str], n_bytes: int) -> tuple:
    text = ",".join(texts) + ","
    rises, counts = [], []
    for inside in (False, True):
        commas, depth, quotes = _depths(text, inside)
        rises.append(int(depth[-1]))
        counts.append(dict(zip(*(a.tolist() for a in np.unique(depth[commas], return_counts=True)))))
    return (*key, part, size, n_bytes, text, quotes, *rises, *counts)


def _blocks(batches: Iterator[pd.DataFrame], block_chars: int) -> Iterator[pd.DataFrame]:
    """Join the texts between commas, which arrive in file order, to blocks of one file split each."""
    columns = [field.split()[0] for field in _BLOCK_SCHEMA.split(", ")]
    key, part, size, texts, chars, n_bytes = None, 0, 0, [], 0, 0
    for batch in batches:
        split = (batch["path"].ne(batch["path"].shift())
                 | batch["split_start"].ne(batch["split_start"].shift())).cumsum()
        for _, rows in batch.groupby(split, sort=False):
            new_key = (rows["path"].iat[0], int(rows["split_start"].iat[0]))
            if texts and (new_key != key or chars >= block_chars):
                yield pd.DataFrame([_block(key, part, size, texts, n_bytes)], columns=columns)
                part, texts, chars, n_bytes = part + 1, [], 0, 0
            if new_key != key:
                key, part, size = new_key, 0, int(rows["file_size"].iat[0])
            texts.append(",".join(rows["value"]))
            chars += len(texts[-1]) + 1
            n_bytes += int(rows["bytes"].sum()) + len(rows)
    if texts:
        yield pd.DataFrame([_block(key, part, size, texts, n_bytes)], columns=columns)


def _starts(blocks: DataFrame) -> DataFrame:
    """How each block begins: inside a string or not, at which depth, in which element."""
    file = Window.partitionBy("path")
    before = file.orderBy("split_start", "part").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(name: str):
        return F.coalesce(F.sum(name).over(before), F.lit(0))

    def as_begun(name: str):
        return F.when(F.col("inside"), F.col(f"{name}_inside")).otherwise(F.col(f"{name}_outside"))

    return (blocks.drop("text")
            .withColumn("inside", so_far("quotes") % 2 == 1)
            .withColumn("rise", as_begun("rise"))
            .withColumn("depth", so_far("rise"))
            .withColumn("cuts", F.coalesce(F.try_element_at(as_begun("commas"), 1 - F.col("depth")), F.lit(0)))
            .withColumn("first", so_far("cuts"))
            .withColumn("last", F.sum("cuts").over(file))
            # Brackets left open; a comma or a byte-order mark at an end, which the line reader takes away.
            .withColumn("whole", (F.sum("rise").over(file) == 0)
                        & (F.sum("bytes").over(file) == F.col("file_size") + 1))
            .filter("whole").select(*_BLOCK, "inside", "depth", "first", "last"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            commas, depth, _ = _depths(row.text, row.inside)
            cuts = commas[depth[commas] + row.depth == 1].tolist()
            pieces = [row.text[a:b] for a, b in zip([0] + [c + 1 for c in cuts], cuts + [len(row.text)])]
            if not pieces[-1]:
                pieces.pop()
            yield pd.DataFrame({
                "path": row.path, "element_pos": range(row.first, row.first + len(pieces)),
                "last": row.last, "split_start": row.split_start, "part": row.part, "piece": pieces})


def _element(text: str, first: bool, last: bool, element_end) -> str | None:
    """The element's own text, empty for the content of an empty array; None if it isn't one JSON value."""
    if last:
        text = text[:-1].rstrip(_SPACE)     # the comma that was added behind the file
    text = text.strip(_SPACE)
    if (first and not text.startswith("[")) or (last and not text.endswith("]")):
        return None
    text = text[int(first):len(text) - int(last)].strip(_SPACE)
    if first and last and not text:
        return ""
    try:
        return text if element_end(text, 0) == len(text) else None
    except ValueError:
        return None


def split_large_files(texts: DataFrame, element_end) -> DataFrame:
    """One row (``path``, ``element_pos``, ``body``) per element of each JSON-array file.

    ``texts`` has the text between the commas of each file, in file order within a split, as
    ``path``, ``split_start``, ``file_size``, ``bytes`` (of that text) and ``value``.
    ``element_end(text, start)`` finds the end of a JSON value or raises ValueError.
    """
    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["body"] = [_element(text, pos == 0, pos == last, element_end) for text, pos, last
                             in zip(batch["text"], batch["element_pos"], batch["last"])]
            yield batch[["path", "element_pos", "body"]]

    blocks = materialize(texts.mapInPandas(partial(_blocks, block_chars=BLOCK_CHARS), _BLOCK_SCHEMA))
    # A start is some hundred bytes for 2 MB of text, and a file's name one row for a large file.
    pieces = (blocks.select(*_BLOCK, "text").join(F.broadcast(_starts(blocks)), _BLOCK)
              .mapInPandas(_cut, _PIECE_SCHEMA))
    in_order = F.array_sort(F.collect_list(F.struct("split_start", "part", "piece")))
    elements = materialize(pieces.groupBy("path", "element_pos", "last")
                           .agg(F.array_join(in_order["piece"], "").alias("text"))
                           .mapInPandas(checked, "path string, element_pos int, body string"))
    broken = elements.filter(F.col("body").isNull()).select("path").distinct()
    return elements.join(F.broadcast(broken), "path", "left_anti").filter("body <> ''")
