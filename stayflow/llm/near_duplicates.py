"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each register of its sketch holds
the smallest of many exponentially distributed values, one per shingle,
truncated to an exponentially spaced grid. Sketches of similar sets agree in
many registers, so documents that agree in a whole band of registers form
families; within a family the registers' joint likelihood picks the pairs that
can be similar enough, and full shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import NOT_SPACE, distinct_shingles, mix, text_chunks
from stayflow.operators.components import connected_components
from stayflow.sources.storage import materialise

REGISTERS = 256
#: Largest chance that a pair just at the threshold shares no band of registers,
#: and so is never compared.
MISSED = 5e-5
#: Pairs are compared in full unless their estimated similarity is so many standard errors
#: below the threshold, which drops fewer than one in a million pairs at the threshold.
STANDARD_ERRORS = 5
#: Grid of the truncated minima: ratio of neighbouring steps, rate of the
#: exponential values, and largest register value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Documents compared in one task; a larger family is cut into such blocks.
BLOCK = 1024

_numbers = np.random.default_rng(2019)
_FACTORS = _numbers.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _numbers.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def registers(items: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes. The sketch of a union is
    the element-wise maximum of the sketches."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    narrow = (items >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(narrow), 2048):
        np.minimum(low, (narrow[i:i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    least = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_rows(percent: int) -> int:
    """Registers in each band: as many as keep to MISSED for pairs that are
    similar by ``percent``, since wider bands propose fewer pairs in vain."""
    fitting = [rows for rows in range(1, 33) if (1 - (percent / 100) ** rows) ** (REGISTERS // rows) <= MISSED]
    if not fitting:
        raise ValueError(f"{REGISTERS} registers are too few to find pairs that are similar by {percent} percent")
    return max(fitting)


def may_reach(equal: np.ndarray, above: np.ndarray, below: np.ndarray, n: int, m: np.ndarray,
              similarity: float) -> np.ndarray:
    """Whether the most likely similarity of two sets, given how many registers
    are equal, above and below, and the set sizes, is at least ``similarity``.
    The likelihood has one peak, so its slope there decides."""
    u, v = n / (n + m), m / (n + m)
    gap = (BASE - 1) / BASE
    p_up, p_down = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    up, down = -np.log1p(-p_up * gap) / np.log(BASE), -np.log1p(-p_down * gap) / np.log(BASE)
    d_up = -v * gap / (1 - p_up * gap) / np.log(BASE)
    d_down = -u * gap / (1 - p_down * gap) / np.log(BASE)
    slope = above * d_up / up + below * d_down / down - equal * (d_up + d_down) / np.maximum(1 - up - down, 1e-9)
    return slope >= 0


def _sketch(size: int, rows: int):
    count = REGISTERS // rows

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, count + 1, dtype=np.uint64))
        for texts in text_chunks(batches):
            counts, digests, bands = [], [], []
            for own in distinct_shingles(texts, NOT_SPACE, size):
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                if not len(own):
                    bands.append([])
                    continue
                keys = salt.copy()
                for column in registers(own)[:count * rows].reshape(count, rows).T:
                    keys = mix(keys ^ column)
                bands.append(keys.view(np.int64))
            yield pa.record_batch([texts.rows.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])
    return run


class _Forest:
    def __init__(self, n: int):
        self.up = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            above = self.up[self.up]
            if (above == self.up).all():
                return self.up
            self.up = above


def similar_links(sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets with ``100 * intersection >= percent *
    union``, directly or through each other: at most one less than the sets.
    With ``split``, only pairs across that index are compared."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    sketch = np.stack([registers(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    forest, links = _Forest(n), []
    marked = np.zeros(len(values), bool)
    least = percent / 100 - STANDARD_ERRORS * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    for i in range(1, n) if split is None else range(split, n):
        others = slice(0, i if split is None else split)
        roots = forest.roots()
        j = np.flatnonzero((roots[others] != roots[i]) & (100 * np.minimum(sizes[others], sizes[i])
                                                          >= percent * np.maximum(sizes[others], sizes[i])))
        if not len(j):
            continue
        equal = (sketch[j] == sketch[i]).sum(axis=1)
        above = (sketch[i] > sketch[j]).sum(axis=1)
        j = j[may_reach(equal, above, REGISTERS - equal - above, int(sizes[i]), sizes[j], least)]
        if not len(j):
            continue
        marked[items[bounds[i]:bounds[i + 1]]] = True
        lengths = sizes[j]
        heads = np.cumsum(lengths) - lengths
        places = np.arange(int(lengths.sum())) + np.repeat(bounds[j] - heads, lengths)
        common = np.add.reduceat(marked[items[places]].astype(np.int64), heads)
        marked[items[bounds[i]:bounds[i + 1]]] = False
        for k in j[100 * common >= percent * (sizes[i] + lengths - common)].tolist():
            if roots[k] != roots[i]:
                links.append((k, i))
                roots[roots == roots[k]] = roots[i]
        forest.up = roots
    return links


def _compare(size: int, percent: int):
    """Reads rows sorted by task key, one key's rows at a time."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(key: tuple, ids: list[int], sides: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(sides, kind="stable")
        split = None if key[1] == key[2] else int(np.sum(np.array(sides) == key[1]))
        found = similar_links([sets[k] for k in order], percent, split) if split != len(ids) else []
        return pa.record_batch([pa.array([ids[order[x]] for x, _ in found], pa.int64()),
                                pa.array([ids[order[y]] for _, y in found], pa.int64())], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sides, sets = None, [], [], []
        for texts in text_chunks(batches):
            keys = zip(*(texts.column(c).tolist() for c in ("family", "left", "right")), strict=True)
            own = distinct_shingles(texts, NOT_SPACE, size)
            for k, doc, side, items in zip(keys, texts.column("doc_id").tolist(), texts.column("side").tolist(), own,
                                           strict=True):
                if k != key:
                    if len(ids) > 1:
                        yield links(key, ids, sides, sets)
                    key, ids, sides, sets = k, [], [], []
                ids.append(doc)
                sides.append(side)
                sets.append(items)
        if len(ids) > 1:
            yield links(key, ids, sides, sets)
    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar: ``doc_id,
    n_shingles, component_id, kept``.

    Words end at ASCII white space, with A-Z lower-cased. Two documents are
    linked if ``100 * intersection >= percent * union`` of their distinct
    shingles; groups follow chains of links. ``component_id`` is the smallest
    ``doc_id`` of the group, and the document with that id is ``kept``. A text
    with fewer words than a shingle is one shingle; null, empty and blank texts
    have none and stand alone. Repeated rows of one ``doc_id`` are one document, rows
    without one stand alone, and other columns are ignored. A pair just at the threshold
    is missed with a chance of at most MISSED by the bands, and of less than a millionth
    by the estimate.

    Documents with equal sets are reduced to one before anything is compared,
    so large groups of copies cost one row each. A family larger than a block
    is compared block by block, skipping blocks whose sizes rule out a link;
    its tasks return connecting links only, never all pairs.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialise(texts.mapInArrow(
        _sketch(shingle_words, band_rows(percent)), "doc_id long, n_shingles long, digest binary, bands array<long>"))
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    same = materialise(filled.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first_id"))

    bands = filled.join(same.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = connected_components(bands.join(shared, "band").where("doc_id > hub").select("doc_id", "hub").distinct())
    links = materialise(_links(texts, families, sketches, shingle_words, percent))
    groups = connected_components(links).withColumnRenamed("id", "first_id")

    found = same.join(groups, "first_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first_id")).alias("c"))
    result = sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("c", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _links(texts: DataFrame, families: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Verified links within families, compared in tasks of one or two blocks.
    Blocks are runs of set sizes, so that distant blocks can be skipped."""
    sized = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family")).join(
        sketches.select("doc_id", "n_shingles"), "doc_id")
    members = sized.groupBy("family", "n_shingles").agg(F.count(F.lit(1)).alias("n"))
    placed = members.withColumn("before", F.expr(
        "sum(n) over (partition by family order by n_shingles rows unbounded preceding) - n"))
    # documents of one size spread over the blocks that this size fills
    block = (F.col("before") + F.pmod(F.xxhash64("doc_id"), F.col("n"))) / BLOCK
    blocks = materialise(sized.join(placed, ["family", "n_shingles"]).select(
        "family", "doc_id", "n_shingles", block.cast("long").alias("side")))
    ranges = blocks.groupBy("family", "side").agg(F.min("n_shingles").alias("lo"), F.max("n_shingles").alias("hi"))
    left = ranges.select("family", F.col("side").alias("left"), F.col("hi").alias("left_hi"))
    right = ranges.select("family", F.col("side").alias("right"), F.col("lo").alias("right_lo"))
    tasks = left.join(right, "family").where(
        (F.col("left") <= F.col("right")) & (100 * F.col("left_hi") >= percent * F.col("right_lo")))
    sides = tasks.select("family", "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("side"))
    rows = blocks.join(sides, ["family", "side"]).join(texts, "doc_id")
    ordered = rows.select("family", "left", "right", "side", "doc_id", "text").repartition(
        "family", "left", "right").sortWithinPartitions("family", "left", "right")
    return ordered.mapInArrow(_compare(size, percent), "a long, b long")
