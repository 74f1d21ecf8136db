"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayflow.llm.hard_negatives import best, mine_hard_negatives, multiply

SCHEMA = "vec_id long, embedding array<float>, label int, band string"


def plain_search(rows, is_anchor, positives=5, negatives=5):
    known = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(float(np.float32(x)) * 256) for x in vector]
        known[i] = min(known.get(i, (label, whole)), (label, whole))
    out = set()
    for a, (label, vector) in known.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in known.items() if i != a)
        for p, pid, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [(n, i) for n, i, own in scores if own != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, pid, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 37, 129), (128, 128, 128), (3, 0, 4)])
def test_products_are_exact(shape):
    m, k, n = shape
    random_numbers = np.random.default_rng(m)
    a, b = random_numbers.integers(-2**20, 2**20, (m, k)), random_numbers.integers(-2**20, 2**20, (k, n))
    assert (multiply(a, b) == a @ b).all()


def test_products_wrap_back_to_the_exact_result():
    a = np.full((64, 64), 2**62, np.int64)
    a[:, 1:] = 0
    assert (multiply(a, np.eye(64, dtype=np.int64)) == a).all()


def test_lists_merge():
    score, place = np.array([3, 5, 5, 1]), np.array([1, 9, 2, 0])
    assert best(np.zeros(4, int), score, place, 2).tolist() == [2, 1]


def test_same_negatives_as_a_plain_search(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0.2, 0.3) for _ in range(9)], draw.randrange(3), "x") for i in range(400)]
    rows += [(i, rows[0][1], draw.randrange(3), "x") for i in range(400, 520)]  # one very common vector
    rows += [(520, None, 1, "x"), (521, [0.1, None], 1, "x"), (522, [float("nan")], 1, None), (523, [float("inf")], 1, "x"),
             (524, [0.5], None, "x"), (None, [0.5], 1, "x"), (525, [], 1, "x"), (526, [0.9, 0.8], 2, "x"), rows[7], rows[20],
             (40, [0.3] * 9, 2, "y")]  # shorter vectors, a repeated row, and one id with two vectors
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == plain_search(rows, lambda i: i % 20 == 0)
    assert found.count() > 100


def test_no_anchors_no_labels_no_rows(spark):
    one_label = spark.createDataFrame([(i, [1.0], 1, "x") for i in range(30)], SCHEMA)
    assert mine_hard_negatives(one_label, F.col("vec_id") % 20 == 0).count() == 0
    assert mine_hard_negatives(one_label, F.lit(False)).count() == 0
    assert mine_hard_negatives(one_label.limit(0), F.lit(True)).count() == 0


def test_vectors_beyond_64_bits_are_refused(spark):
    with pytest.raises(ValueError, match="too long"):
        mine_hard_negatives(spark.createDataFrame([(0, [1e20], 1, "x")], SCHEMA), F.lit(True))
