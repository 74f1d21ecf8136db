"""Packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut; what counts then is how many pieces
there are of each length. Short combinations of lengths that fill a sequence
exactly get repeat counts by non-negative least squares against that histogram.
The counts are rounded down, and a greedy pass over the histogram packs the
rest. The plan is as small as the histogram, whatever the number of documents;
each piece then finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.text import text_chunks
from stayflow.llm.tokens import encoder
from stayflow.sources.storage import materialise

#: Combinations of three considered for each length, and steps of the solver.
TRIPLES, STEPS = 32, 300


def _pieces(tokenizer: str, end_id: int, size: int, special_as_text: bool):
    """Cut each document's ids; ``number`` counts a task's pieces by length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for texts in text_chunks(batches, limit=2 << 20):
            rows = []
            ids, bounds = encoder(tokenizer, special_as_text).encode(texts, "text", end_id)
            ids, bounds = memoryview(ids).cast("B"), bounds.tolist()
            for doc, head, end in zip(texts.column("doc_id").tolist(), bounds[:-1], bounds[1:], strict=True):
                n = end - head
                for start in range(0, n, size):
                    stop = min(start + size, n)
                    rows.append((doc, start, stop - start, zlib.crc32(ids[4 * (head + start):4 * (head + stop)]),
                                 n, int(seen[stop - start])))
                    seen[stop - start] += 1
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            yield pa.record_batch([*columns, pa.array(np.full(len(rows), part))], _COLUMNS)
    return run


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "number", "part"]


def combinations(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to three of the given lengths that add up to ``size``, padded
    with 0: all pairs, and for each length triples that split the rest in evenly
    spread ways."""
    have = np.zeros(size + 1, bool)
    have[lengths] = True
    small = lengths[2 * lengths <= size]
    pair = small[have[size - small]]
    first, way = np.repeat(lengths, TRIPLES), np.tile(np.arange(TRIPLES), len(lengths))
    rest = size - first
    third = 1 + way * (rest // 2) // TRIPLES
    good = (rest > 1) & have[np.maximum(rest - third, 0)] & have[third]
    triple = np.unique(np.sort(np.stack([first, rest - third, third], axis=1)[good], axis=1)[:, ::-1], axis=0)
    whole = np.array([[size, 0, 0]])[:int(have[size])]
    return np.concatenate([whole, np.stack([size - pair, pair, 0 * pair], axis=1), triple])


def repeat_counts(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the
    lengths used come close to the histogram. Multiplicative steps keep the
    counts non-negative and never increase the error."""
    target = histogram.astype(float)
    used = rows > 0

    def per_row(by_length: np.ndarray) -> np.ndarray:
        return (by_length[rows] * used).sum(axis=1)

    def per_length(counts: np.ndarray) -> np.ndarray:
        return np.bincount(rows[used], np.broadcast_to(counts[:, None], rows.shape)[used], len(histogram))

    wanted = per_row(target)
    counts = np.full(len(rows), target.sum() / max(1, used.sum()))
    for _ in range(STEPS):
        counts *= wanted / np.maximum(per_row(per_length(counts)), 1e-12)
    return counts


def plan(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences as lengths, with the number of such sequences. They
    use each length exactly as often as the histogram (by length, from 0) says."""
    left = histogram.astype(np.int64).copy()
    out = []
    rows = combinations(np.flatnonzero(left), size)
    for row, n in zip(rows.tolist(), np.floor(repeat_counts(rows, left)).astype(int).tolist(), strict=True):
        lengths = tuple(x for x in row if x)
        n = min([n, *(int(left[x]) // lengths.count(x) for x in lengths)])
        if n:
            out.append((lengths, n))
            for x in lengths:
                left[x] -= n
    # the longest first, then whatever is the longest that still fits
    while (rest := np.flatnonzero(left)).size:
        lengths, free = [], size
        have = left.copy()
        while (fit := rest[(rest <= free) & (have[rest] > 0)]).size:
            lengths.append(int(fit[-1]))
            have[fit[-1]] -= 1
            free -= int(fit[-1])
        n = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        out.append((tuple(lengths), n))
        for x in lengths:
            left[x] -= n
    return out


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
                   special_as_text: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, a row for
    each piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.

    A document is its text's ids by the tokenizer file, then ``end_id``; null
    and empty texts are the end id alone. Documents are cut every ``size``
    tokens, so each id lies in exactly one piece; ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's. Sequences hold
    whole pieces without gaps, and ``ids_crc32`` covers the piece's ids as
    little-endian unsigned 32-bit integers. With ``special_as_text``, strings of
    special tokens are ordinary text. Repeated rows are repeated documents, an empty
    table gives no pieces, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialise(texts.mapInArrow(_pieces(tokenizer, end_id, size, special_as_text), ", ".join(f"{c} long" for c in _COLUMNS)))
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        histogram[length] = n

    slots, first = [], 0
    taken = np.zeros(size + 1, np.int64)
    for lengths, n in plan(histogram, size):
        offset = 0
        for length in lengths:
            # the next n pieces of this length go to n sequences in a row
            slots.append((length, int(taken[length]), first, offset))
            taken[length] += n
            offset += length
        first += n
    spark = documents.sparkSession
    places = spark.createDataFrame(slots, "length long, slot_start long, first_sequence long, offset long").groupBy(
        "length").agg(F.sort_array(F.collect_list(F.struct("slot_start", "first_sequence", "offset"))).alias("slots"))
    before = counts.select("part", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("number"))
    return _placed(ranked, places)


def _placed(ranked: DataFrame, places: DataFrame) -> DataFrame:
    """Give each piece the last slot of its length that starts at its rank or before.
    ``places`` is sent to every task: most pieces can have one length, and the plan is no
    larger for more documents (a row for each length, some dozens of slots in each)."""
    slot = F.element_at(F.filter("slots", lambda s: s["slot_start"] <= F.col("rank")), -1)
    return ranked.join(F.broadcast(places), "length").withColumn("slot", slot).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot.first_sequence") + F.col("rank") - F.col("slot.slot_start")).alias("sequence_id"),
        F.col("slot.offset").alias("offset"))
