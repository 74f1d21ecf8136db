"""Tokenised documents in ORC files, in ascending order of document id.

ORC stores the id lists with its integer run-length encoding, keeps statistics
for every stripe and row group, and a Bloom filter on ``doc_id``. Readers split
files by stripe and skip the stripes and row groups a filter on ``doc_id``
rules out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.text import text_chunks
from stayflow.llm.tokens import encoder

#: Bytes of an ORC stripe.
STRIPE_BYTES = 64 << 20


def _encode(tokenizer: str, end_id: int, special_as_text: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for texts in text_chunks(batches, limit=2 << 20):
            ids, bounds = encoder(tokenizer, special_as_text).encode(texts, "text", end_id)
            tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.record_batch([texts.rows.column(0), pa.array(np.full(len(texts), part, np.int32)), pa.array(
                before + bounds[:-1]), tokens], ["doc_id", "part", "part_start", "tokens"])
            before += len(ids)
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, parts: int,
                      special_as_text: bool = False) -> None:
    """Write each document's token ids, closed by ``end_id``, to ORC files under
    ``path``: ``doc_id, part, part_start, tokens``.

    File ``part`` holds a range of document ids, later parts larger ones, and
    its rows ascend; ``part_start`` counts the part's ids before the document.
    Null texts are empty and have the end id alone; repeated rows are repeated
    documents. ``path`` must be new. Texts that come from strangers can hold strings of
    special tokens; with ``special_as_text`` those are ordinary text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _encode(tokenizer, end_id, special_as_text), "doc_id long, part int, part_start long, tokens array<int>")
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES).option(
        "orc.compress", "LZ4").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, tokens``; ``start`` counts the ids
    of all documents before. Filters on ``doc_id`` reach the files."""
    rows = spark.read.orc(path)
    # one row for each file: a running sum over few rows, small enough to send to every task
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("tokens")).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias(
        "start"), "tokens")


def token_digests(files: DataFrame) -> DataFrame:
    """Length and unsigned CRC-32 of each row's ids as little-endian unsigned
    32-bit integers: ``doc_id, start, n_tokens, ids_crc32``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            bounds = tokens.offsets.to_numpy().astype(np.int64)
            ids = memoryview(tokens.values.to_numpy().astype("<u4")).cast("B")
            crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds)),
                                   pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return files.select("doc_id", "start", "tokens").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
