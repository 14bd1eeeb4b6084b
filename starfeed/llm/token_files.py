"""Token ids of a corpus as flat binary files that a training job can map into memory.

One shard has three files of plain little-endian numbers:

* ``shard-N.ids``: the ids of its documents, one after another, each ended by ``end_id``
  (16 bits an id where the vocabulary allows it, else 32);
* ``shard-N.offsets``: 64-bit positions in ``.ids``, one more than documents;
* ``shard-N.docs``: 64-bit document ids (``NO_ID`` for null).

Shards hold ascending ranges of document ids. A shard's base, the number of ids in
all shards before it, is a prefix sum over one manifest row for each shard.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfeed.llm.encoding import encoder

NO_ID = -(2**63)
MANIFEST = "shard int, width int, n_documents long, n_tokens long"
#: Ids handed to Spark at once when shards are read back.
IDS_PER_BATCH = 4_000_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document's whole text and write the shards; returns the manifest.

    ``folder`` lies on storage that all executors reach and pyarrow can open. A null or empty text
    becomes just ``end_id``; rows that repeat an id are all kept, ordered by text; null ids
    come first. An empty table gives no shards. A task writes under names of its own and
    renames at the end, so a task that runs twice leaves whole files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        files, root = arrow_fs.FileSystem.from_uri(folder)
        part = posixpath.join(root, f"writing-{uuid.uuid4().hex}")
        ids, lengths = [], [np.zeros(1, "<i8")]
        with files.open_output_stream(f"{part}.ids") as out:
            for batch in batches:
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8"))
                sizes = []
                for text in batch.column("text"):
                    sizes.append(out.write(encode.encode(text.as_py()) + end))
                lengths.append(np.array(sizes, "<i8") // encode.dtype.itemsize)
        offsets = np.cumsum(np.concatenate(lengths))
        if not ids:
            files.delete_file(f"{part}.ids")
            return
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(ids))):
            with files.open_output_stream(f"{part}.{kind}") as out:
                out.write(values.tobytes())
        for kind in ("ids", "offsets", "docs"):
            files.move(f"{part}.{kind}", posixpath.join(root, f"shard-{shard:06d}.{kind}"))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()),
            "width": pa.array([encode.dtype.itemsize], pa.int32()),
            "n_documents": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]})

    files, root = arrow_fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    spark, manifest = docs.sparkSession, f"{folder}/manifest"
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the shards: doc_id, start (ids before it in the corpus), n_tokens, and
    ids (unsigned 32-bit, little-endian)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, width, base in (r.values() for b in batches for r in b.to_pylist()):
            ids, offsets, docs = (mapped(f"{folder}/shard-{shard:06d}.{kind}", kind_type) for
                                  kind, kind_type in (("ids", f"<u{width}"), ("offsets", "<i8"),
                                                      ("docs", "<i8")))
            first = 0
            while first < len(docs):
                last = max(first + 1, np.searchsorted(offsets, offsets[first] + IDS_PER_BATCH,
                                                      side="right") - 1)
                edges = offsets[first:last + 1]
                some = ids[edges[0]:edges[-1]].astype("<u4").tobytes()
                cuts = ((edges - edges[0]) * 4).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs[first:last], mask=docs[first:last] == NO_ID),
                    "start": edges[:-1] + base, "n_tokens": np.diff(edges),
                    "ids": pa.array([some[a:b] for a, b in zip(cuts, cuts[1:], strict=False)],
                                    pa.binary())})
                first = last

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.select("shard", "width",
                            F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    shards = max(1, manifest.count())
    return bases.repartition(shards, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def mapped(uri: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where it is mounted, else read once."""
    files, path = arrow_fs.FileSystem.from_uri(uri)
    if isinstance(files, arrow_fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)
