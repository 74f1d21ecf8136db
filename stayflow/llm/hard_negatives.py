"""Hard negatives for embedding training: rows of another label that score almost
as high against an anchor as rows of its own label do.

Scores are exact integer inner products. Anchors and rows meet in tiles, which are
multiplied by Strassen's recursion. Each tile keeps short lists of its best rows,
and those of all tiles are merged: first for the positives of each anchor, then for
the window of scores below each positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of 64-bit components on either side of a tile.
TILE_BYTES = 32 << 20
#: Rows and anchors of a tile whose scores are held at once.
SCORED_ROWS, SCORED_ANCHORS = 4096, 512
#: Matrices with a side of this length or less are multiplied directly.
SMALLEST_SIDE = 32
#: Squared length up to which 100 times any score fits into 64 bits.
LONGEST_SQUARED = 2.0**63 / 101


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Strassen's product of two int64 matrices: seven half-sized products instead
    of eight. Odd sides are padded with zeros. Additions wrap at 64 bits, so the
    result is exact wherever it fits, whatever happens in between."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= SMALLEST_SIDE:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    diagonal = multiply(a11 + a22, b11 + b22)
    left = multiply(a21 + a22, b11)
    up = multiply(a11, b12 - b22)
    down = multiply(a22, b21 - b11)
    right = multiply(a11 + a12, b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = diagonal + down - right + multiply(a12 - a22, b21 + b22)
    out[:i, l:] = up + right
    out[i:, :l] = left + down
    out[i:, l:] = diagonal - left + up + multiply(a21 - a11, b11 + b12)
    return out[:m, :n]


def best(group: np.ndarray, score: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores of each group, ties by smaller place. The
    best of several lists are those of their bests, so lists can be merged."""
    order = np.lexsort((place, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < k]


def _best_allowed(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each matrix row."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    kept = best(row, scores[row, column], column, k)
    return row[kept], column[kept]


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Vectors as matrix rows, shorter ones padded with zeros."""
    column = lists.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _one_row_an_id(rows: pa.Table) -> pa.Table:
    """In order of id; of rows that share one, the first by label and vector."""
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        labels, vectors = rows["label"].to_pylist(), rows["vector"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], vectors[i])))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return rows.take(order)


def _tile_scores(anchors: np.ndarray, rows: np.ndarray):
    """Scores of one tile, piece by piece: slices of anchors and rows, and a matrix."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors = np.pad(anchors, ((0, 0), (0, width - anchors.shape[1])))
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    for a in range(0, len(anchors), SCORED_ANCHORS):
        for r in range(0, len(rows), SCORED_ROWS):
            some, others = slice(a, a + SCORED_ANCHORS), slice(r, r + SCORED_ROWS)
            yield some, others, multiply(anchors[some], rows[others].T)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """The best negatives below each positive of each anchor: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` is a condition on
    ``vec_id``. Components are multiplied by ``scale`` and rounded down, and a score
    is the inner product of two vectors so made whole. An anchor's positives are the
    ``positives`` other rows of its label that score highest. A negative has another
    label and a score between the two ``percent`` of the positive's; the best
    ``negatives`` of them are ranked from 1. Ties go to the smaller id.

    Rows take no part if their id, label or vector is null or a component is null,
    infinite or not a number. Of rows that share an id one takes part, the first by
    label and vector. Shorter vectors count as if zeros followed. Vectors so long that
    a score might not fit into 64 bits are refused with an error. Without anchors,
    or with rows of one label only, the result is empty. Other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, 2))
    width, count, some, longest = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).agg(
        F.max(F.size("embedding")), F.count(F.lit(1)), F.count_if(anchors), F.max(squared)).first()
    if count and longest > LONGEST_SQUARED:
        raise ValueError(f"a vector is too long for 64-bit scores: its squared length is {longest:.3g} after scaling")
    most = max(1, TILE_BYTES // (8 * max(1, width or 0)))
    blocks = max(-(-count // most), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bands = max(1, -(-some // most))

    # equal ids meet in the same place, as an anchor and as a row
    place = F.xxhash64("vec_id")
    right = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"),
                        F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    left = rows.where(anchors).select(
        *(F.col(c).alias(c) for c in rows.columns), F.pmod(place, F.lit(bands)).cast("int").alias("band"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def find_positives(anchor_rows: pa.Table, others: pa.Table) -> pa.Table:
        chosen, others = _one_row_an_id(anchor_rows), _one_row_an_id(others)
        ids, labels = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
        other_ids, other_labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for a, r, scores in _tile_scores(_matrix(chosen["vector"]), _matrix(others["vector"])):
            allowed = (labels[a, None] == other_labels[r]) & (ids[a, None] != other_ids[r])
            row, column = _best_allowed(scores, allowed, positives)
            found.append(np.stack([ids[a][row], other_ids[r][column], scores[row, column]]))
        anchor_id, other, score = np.concatenate(found, axis=1)
        kept = best(anchor_id, score, other, positives)
        return pa.table([anchor_id[kept], other[kept], score[kept]], ["anchor_id", "positive_id", "positive_score"])

    def ranked(found: DataFrame, keys: list[str], kind: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order))

    def by_tile(anchor_rows: DataFrame):
        return anchor_rows.groupBy("band", "block").cogroup(right.groupBy("band", "block"))

    pairs = ranked(by_tile(left).applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive").where(F.col("rank") <= positives)
    windows = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("windows"))

    def find_negatives(anchor_rows: pa.Table, others: pa.Table) -> pa.Table:
        chosen, others = _one_row_an_id(anchor_rows), _one_row_an_id(others)
        ids, labels = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
        other_ids, other_labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        listed = chosen["windows"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(listed.offsets.to_numpy()))
        positive_ids, tops = (x.to_numpy() for x in listed.flatten().flatten())
        found = [np.zeros((3, 0), np.int64)]
        for a, r, scores in _tile_scores(_matrix(chosen["vector"]), _matrix(others["vector"])):
            first, last = np.searchsorted(owner, [a.start, a.stop])
            for start in range(first, last, SCORED_ANCHORS):
                pair = np.arange(start, min(start + SCORED_ANCHORS, last))
                own = scores[owner[pair] - a.start]
                top = tops[pair, None]
                allowed = ((labels[owner[pair], None] != other_labels[r]) & (own * 100 >= top * percent[0])
                           & (own * 100 <= top * percent[1]))
                row, column = _best_allowed(own, allowed, negatives)
                found.append(np.stack([pair[row], other_ids[r][column], own[row, column]]))
        pair, other, score = np.concatenate(found, axis=1)
        kept = best(pair, score, other, negatives)
        pair = pair[kept]
        return pa.table([ids[owner[pair]], positive_ids[pair], tops[pair], other[kept], score[kept]],
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    with_windows = left.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = by_tile(with_windows).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative").where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
