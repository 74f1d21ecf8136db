"""Vectorised views of text columns inside Arrow batches: words, lines and
their hashes, computed over the UTF-8 bytes of many rows at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
NOT_NEWLINE = _BYTES != 0x0A
#: A-Z to a-z, all other bytes as they are.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)

_PRIME = np.uint64(0x100000001B3)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers = np.ones(1, np.uint64)


@dataclass
class Texts:
    """Consecutive rows of a batch with their texts as one byte array; row
    ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Null texts are empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(self.rows.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def text_chunks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of rows with about ``limit`` bytes of text each."""
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()), "")
        if not len(column):
            continue
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield Texts(batch.slice(start, end - start), data[bounds[start]:bounds[end]],
                        bounds[start:end + 1] - bounds[start])
            start = end


@dataclass
class Spans:
    """Maximal runs of chosen bytes that don't cross rows: places, and rows."""

    mask: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def spans(texts: Texts, inside: np.ndarray) -> Spans:
    """Runs of bytes for which ``inside`` (a table of 256 booleans) is true."""
    mask = inside[texts.data]
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    filled = np.diff(texts.bounds) > 0
    heads, tails = texts.bounds[:-1][filled], texts.bounds[1:][filled] - 1
    first[heads] = mask[heads]
    last[tails] = mask[tails]
    starts = np.flatnonzero(first)
    return Spans(mask, starts, np.flatnonzero(last) + 1, np.searchsorted(texts.bounds, starts, "right") - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def hashes(data: np.ndarray, found: Spans) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    global _powers
    if not len(found):
        return np.zeros(0, np.uint64)
    lengths = found.ends - found.starts
    if lengths.max() > len(_powers):
        grown = np.full(int(lengths.max()) * 2, _PRIME)
        grown[0] = 1
        _powers = np.cumprod(grown)
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    return mix(np.add.reduceat((data[found.mask].astype(np.uint64) + np.uint64(1)) * _powers[place], heads))


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of one row, with the
    index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * _MIX_2 + words[first + k]
    return mix(total), first


def distinct_shingles(texts: Texts, inside: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row's lower-cased words. A
    row with fewer words than ``size`` has its whole sequence as one shingle,
    a row without words none."""
    data = LOWER[texts.data]
    found = spans(texts, inside)
    words = hashes(data, found)
    runs, first = shingles(words, found.owner, size)
    rows = np.arange(len(texts) + 1)
    cuts = np.searchsorted(found.owner[first], rows)
    edges = np.searchsorted(found.owner, rows)
    out = []
    for i in range(len(texts)):
        own = runs[cuts[i]:cuts[i + 1]]
        if not len(own) and edges[i + 1] > edges[i]:
            total = np.uint64(edges[i + 1] - edges[i])
            for w in words[edges[i]:edges[i + 1]]:
                total = mix(np.array([total], np.uint64))[0] ^ w
            own = np.array([total], np.uint64)
        out.append(np.unique(own))
    return out
