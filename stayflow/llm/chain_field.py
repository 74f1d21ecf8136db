"""A linear-chain conditional random field that tells content from boilerplate.

Each item of a text, such as a line, speaks for a label by its own statistics and by
its neighbour's label. Viterbi decoding finds the likeliest labels of all together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Steps of the training and their size.
STEPS, RATE = 150, 0.5


@dataclass
class ChainField:
    """Weights of content against boilerplate: of an item's statistics (and a
    constant), and of the four pairs of neighbouring labels."""

    items: np.ndarray
    pairs: np.ndarray

    def evidence(self, statistics: np.ndarray) -> np.ndarray:
        return statistics @ self.items[:-1] + self.items[-1]


def decode(evidence: list[float], pairs: np.ndarray) -> list[bool]:
    """Viterbi: the likeliest labels of a text's items, True for content."""
    (bb, bc), (cb, cc) = pairs.tolist()
    boilerplate, content, back = 0.0, 0.0, []
    for k, line in enumerate(evidence):
        if k:
            from_b, from_c = boilerplate + bb >= content + cb, boilerplate + bc > content + cc
            back.append((not from_b, not from_c))
            boilerplate, content = (boilerplate + bb if from_b else content + cb,
                                    boilerplate + bc if from_c else content + cc)
        content += line
    label = content >= boilerplate
    out = [label]
    for step in reversed(back):
        label = step[label]
        out.append(label)
    return out[::-1] if evidence else []


def fit(statistics: np.ndarray, labels: np.ndarray, filled: np.ndarray, steps: int = STEPS) -> ChainField:
    """Maximum likelihood by gradient steps. ``statistics`` are texts by items by
    measures, ``labels`` (1 for content) and ``filled`` texts by items."""
    n, length, width = statistics.shape
    x = np.concatenate([statistics, np.ones((n, length, 1))], axis=2) * filled[:, :, None]
    field = ChainField(np.zeros(width + 1), np.zeros((2, 2)))
    both = (filled[:, 1:] * filled[:, :-1]).astype(float)
    seen_pairs = np.array([[np.sum(both * (labels[:, :-1] == a) * (labels[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    speed_lines, speed_pairs = np.full(width + 1, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        score = np.stack([np.zeros((n, length)), x @ field.items], axis=2)
        ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.pairs, axis=1) + score[:, t]
            ahead[:, t] = np.where(filled[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(field.pairs + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(filled[:, t + 1, None], step, 0)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None]) * filled
        pairs = np.exp(ahead[:, :-1, :, None] + field.pairs + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - whole[:, None, None, None]) * both[:, :, None, None]
        up_lines = np.einsum("nt,ntk->k", labels * filled - content, x) / n - 1e-3 * field.items
        up_pairs = (seen_pairs - pairs.sum(axis=(0, 1))) / n - 1e-3 * field.pairs
        speed_lines += up_lines**2
        speed_pairs += up_pairs**2
        field.items += RATE * up_lines / np.sqrt(speed_lines)
        field.pairs += RATE * up_pairs / np.sqrt(speed_pairs)
    return field
