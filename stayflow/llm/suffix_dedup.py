"""Removal of repeated passages by merged Burrows-Wheeler transforms.

Every window of ``length`` bytes belongs to the smallest hash of its shorter
byte grams, its anchor. Equal windows have equal anchors, so the stretches of
text around equal anchors can be compared apart from all others. Stretches that
are equal as a whole need one representative. The representatives of an anchor
are indexed: shards of them get a Burrows-Wheeler transform each, and the
transforms are merged by refining their interleave letter by letter. Places
that still share a block once ``length`` bytes are compared hold equal windows.

A common header or footer has other text beside it in each document, so that its
anchors have more different stretches than an index holds. Those are split into
their windows, which are dealt and compared by a cryptographic digest of 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.text import Texts, mix, text_chunks

#: Bytes of a gram whose hash can be an anchor.
GRAM = 32
#: Bytes of stretches that one index holds, and the shards it is merged from.
#: Anchors with more are split into windows.
INDEX_BYTES = 1 << 18
SHARDS = 2
#: Bytes that one letter of an index stands for; the first width is taken whose
#: letters get by with 16-bit codes.
LETTERS = (4, 2)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    h, have = (data.astype(np.uint64) + np.uint64(1)) * _FACTOR, 1
    while have < GRAM:
        step = min(have, GRAM - have)
        h = h[:-step] * _FACTOR + h[step:]
        h ^= h >> np.uint64(29)
        have += step
    return h * _FACTOR


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """All windows of the rows, as stretches whose windows share the place of
    their anchor: ``row, start, end, anchor, digest``. ``start`` and ``end`` are
    places in ``texts.data``; ``digest`` identifies the stretch's bytes."""
    if len(texts.data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    grams = _gram_hashes(texts.data)
    # hash above, place below: of equal hashes, the first place wins
    low = np.uint64(31)
    least = _slide(grams >> low << low | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    place = (least & np.uint64(2**31 - 1)).astype(np.int64)
    change = np.ones(len(place), bool)
    change[1:] = place[1:] != place[:-1]
    # windows that reach into the next row are apart from those before them
    cuts = np.concatenate([texts.bounds[1:-1], texts.bounds[1:] - length + 1])
    change[cuts[(cuts >= 0) & (cuts < len(change))]] = True
    start = np.flatnonzero(change)
    end = np.append(start[1:], len(place)) - 1 + length
    row = np.searchsorted(texts.bounds, start, "right") - 1
    whole = end <= texts.bounds[row + 1]
    row, start, end = row[whole], start[whole], end[whole]
    return row, start, end, grams[place[start]], _digests(grams, start, end, 2 * length - GRAM)


def _digests(grams: np.ndarray, start: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """Hashes of the bytes from ``start`` to ``end``, at most ``longest``."""
    digest = (end - start).astype(np.uint64)
    for k in range(0, longest, GRAM):
        digest = mix(digest ^ grams[np.minimum(start + k, end - GRAM)])
    return digest


def _runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Union of intervals per document."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    number = np.cumsum(np.append(0, doc[1:] != doc[:-1])).astype(np.int64)
    wide = int(end.max()) + 1
    reach = np.maximum.accumulate(end + number * wide)
    head = np.append(True, start[1:] + number[1:] * wide > reach[:-1])
    last = np.append(np.flatnonzero(head)[1:], len(doc)) - 1
    return doc[head], start[head], reach[last] - number[last] * wide


def _later(order: np.ndarray, group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What isn't at its group's first place; ``order`` sorts by group and place."""
    head = np.append(True, group[order][1:] != group[order][:-1])[:len(order)]
    first = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
    return (doc[order] != doc[first]) | (start[order] != start[first])


def _places(length: int):
    """Each chunk's stretches. Later copies within the chunk become repeats
    (with a null digest) at once, so that common passages aren't all sent on."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            row, start, end, anchor, digest = stretches(texts, length)
            doc = texts.column("doc_id")[row].astype(np.int64)
            start, end = start - texts.bounds[row], end - texts.bounds[row]
            kind = mix(anchor ^ mix(digest))
            order = np.lexsort((start, doc, kind))
            later = _later(order, kind, doc, start)
            first, again = order[~later], order[later]
            d, s, e = _runs(doc[again], start[again], end[again])
            yield pa.record_batch([
                pa.array(np.concatenate([anchor[first].view(np.int64), d])),
                pa.concat_arrays([pa.array(digest[first].view(np.int64)), pa.nulls(len(d), pa.int64())]),
                pa.array(np.concatenate([doc[first], d])),
                pa.array(np.concatenate([start[first], s]).astype(np.int32)),
                pa.array(np.concatenate([end[first], e]).astype(np.int32)),
            ], ["anchor", "digest", "doc_id", "start", "stop"])
    return run


class Transform:
    """The Burrows-Wheeler transform of strings of letters, each ended by a 0.

    Rows are the sorted suffixes; equal ones keep the order of their strings.
    ``before`` is the letter before each suffix (0 before a whole string),
    ``inside`` the number of its string's letters before it, and ``place`` tells
    where it starts.
    """

    def __init__(self, letters: np.ndarray, places: np.ndarray):
        n, ends = len(letters), np.flatnonzero(letters == 0)
        sizes = np.diff(ends, prepend=-1)
        left = np.repeat(ends, sizes) - np.arange(n)
        # the first four letters are sorted at once, then only what they leave tied
        key, ahead = np.zeros(n, np.uint64), np.append(letters, np.zeros(4, letters.dtype)).astype(np.uint64)
        for k in range(4):
            key = key << np.uint64(16) | np.where(left >= k, ahead[k:n + k], np.uint64(0))
        rank, tied, have = np.zeros(n, np.int64), np.arange(n), 4
        while True:
            order = np.argsort(key)
            tied, key = tied[order], key[order]
            rank[tied], alone = _refined(rank[tied], key)
            tied = tied[~alone]
            tied = tied[left[tied] >= have]
            if not len(tied):
                break
            key = rank[tied] * n + rank[tied + have]
            have *= 2
        order = np.argsort(rank, kind="stable")
        self.before, self.place = letters[order - 1], places[order]
        self.inside = (np.repeat(sizes - 1, sizes) - left)[order]


def _refined(rank: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of sorted suffixes, the first row that a suffix can have, once ``key``
    tells them apart as well; and which have no equal left."""
    at = np.arange(len(key))
    new = np.append(True, key[1:] != key[:-1])
    group = np.append(True, rank[1:] != rank[:-1])
    first = np.maximum.accumulate(np.where(group, at, 0))
    return rank + np.maximum.accumulate(np.where(new, at, 0)) - first, new & np.append(new[1:], True)


def merged_blocks(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms; returns the place of each suffix that shares its first
    ``depth`` letters with another, and the number of its block. Suffixes of one
    block agree in these letters.

    A refinement sorts the interleave of the shards' rows by the letters before them,
    which makes it right for one letter more. Neighbours stay in one block only if
    their letters agree and what follows was in one block, so the round in which they
    part is the length of their common prefix. A row without a neighbour in its block
    gets none by more letters, so it is left out of the later rounds. So are, from the
    start, rows with fewer letters before them than there are rounds.
    """
    before = np.concatenate([s.before for s in shards])
    place = np.concatenate([s.place for s in shards])
    longer = np.empty(len(before), np.int64)  # the row of the suffix that has the letter before as well
    start = 0
    for shard in shards:
        n = len(shard.before)
        longer[start + np.argsort(shard.before, kind="stable")] = np.arange(start, start + n)
        start += n
    row = np.flatnonzero(np.concatenate([s.inside for s in shards]) >= depth)
    block = np.zeros(len(row), np.int32)
    for _ in range(depth):
        letter = before[row]
        order = np.argsort(letter, kind="stable")
        letter, inner = letter[order], block[order]
        parted = np.append(True, (letter[1:] != letter[:-1]) | (inner[1:] != inner[:-1]))[:len(order)]
        shared = np.flatnonzero(~(parted & np.append(parted[1:], True)[:len(order)]))
        row, block = longer[row[order[shared]]], np.cumsum(parted, dtype=np.int32)[shared]
    return place[row], block


def repeated_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``length`` bytes found more than once in ``pieces``: their
    places in the joined pieces, and a number that equal windows share."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces) + bytes(max(LETTERS)), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    for width in LETTERS:
        wide = np.zeros(len(owner), np.uint32)
        for k in range(width):
            wide = wide << np.uint32(8) | data[k:len(wide) + k]
        places = np.flatnonzero(inside + width <= sizes[owner])
        values, codes = np.unique(wide[places], return_inverse=True)
        if len(values) < 2**16:
            break
    # a piece gives one string of letters for each offset
    string = owner[places] * width + inside[places] % width
    order = np.argsort(string, kind="stable")
    places, codes, string = places[order], codes[order] + 1, string[order]
    cuts = np.append(np.flatnonzero(string[1:] != string[:-1]) + 1, len(string))
    codes, places = np.insert(codes, cuts, 0).astype(np.uint16), np.insert(places, cuts, -1)
    bounds = np.append(0, cuts + np.arange(1, len(cuts) + 1))
    parts = np.unique(bounds[np.linspace(0, len(cuts), SHARDS + 1).astype(int)])
    return merged_blocks([Transform(codes[a:b], places[a:b]) for a, b in zip(parts, parts[1:])], length // width)


def window_digest(window: bytes) -> bytes:
    """16 bytes that stand for a window: no two different strings are known to share them."""
    return hashlib.blake2b(window, digest_size=16).digest()


def _windows(texts: Texts, length: int, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """The windows of stretches of common anchors, with half of their digest as anchor
    and half as piece. Later copies within the chunk become repeats at once."""
    many = end - start - length + 1
    heads = np.cumsum(many) - many
    inside = np.arange(int(many.sum())) - np.repeat(heads, many)
    place, head = np.repeat(start, many) + inside, np.repeat(texts.bounds[row], many)
    doc = np.repeat(texts.column("doc_id")[row].astype(np.int64), many)
    data = texts.data.tobytes()
    digests = np.frombuffer(b"".join([window_digest(data[p:p + length]) for p in place.tolist()]), np.int64).reshape(-1, 2)
    order = np.lexsort((place - head, doc, digests[:, 1], digests[:, 0]))
    later = _later(order, _numbers(digests, order), doc, place - head)
    first, again = order[~later], order[later]
    d, s, e = _runs(doc[again], (place - head)[again], (place - head)[again] + length)
    own = (place - head)[first]
    halves = [x.tobytes() for x in digests[first, 1]]
    return _pieces_batch(np.concatenate([digests[first, 0], d]), np.concatenate([doc[first], d]),
                         np.concatenate([own, s]), np.concatenate([own + length, e]), halves + [None] * len(d))


def _numbers(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each row of ``keys`` that equal rows share; ``order`` sorts them."""
    parted = np.append(False, (keys[order][1:] != keys[order][:-1]).any(axis=1))[:len(order)]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(parted)
    return out


def _pieces_batch(anchors, docs, starts, stops, pieces: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(anchors, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts).cast(pa.int32()),
                            pa.array(stops).cast(pa.int32()), pa.array(pieces, pa.binary())],
                           ["anchor", "doc_id", "start", "stop", "piece"])


def _cut(length: int):
    """The bytes of the stretches to compare; repeats pass without bytes, and
    stretches of common anchors as windows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            anchors, docs, starts, stops, pieces, common = [], [], [], [], [], []
            data = texts.data.tobytes()
            for row, (doc, head, found) in enumerate(zip(
                    texts.column("doc_id").tolist(), texts.bounds.tolist(),
                    texts.rows.column(texts.rows.schema.get_field_index("found")).to_pylist())):
                for x in found:
                    if x["common"] and not x["again"]:
                        common.append((row, head + x["start"], head + x["stop"]))
                        continue
                    anchors.append(x["anchor"])
                    docs.append(doc)
                    starts.append(x["start"])
                    stops.append(x["stop"])
                    pieces.append(None if x["again"] else data[head + x["start"]:head + x["stop"]])
            if anchors:
                yield _pieces_batch(anchors, docs, starts, stops, pieces)
            if common:
                yield _windows(texts, length, *np.array(common, np.int64).T)
    return run


def _compare(length: int):
    """Index pieces, sorted by anchor and place, some anchors at a time; returns
    repeats. Of the windows with one digest, all but the first place are."""
    names = ["doc_id", "start", "stop"]

    def index(pieces: pa.Table) -> pa.RecordBatch:
        doc, head = (pieces.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start"))
        texts = pieces.column("piece").to_pylist()
        place, block = repeated_windows(texts, length)
        sizes = np.array([len(t) for t in texts])
        bounds = np.cumsum(sizes) - sizes
        own = np.searchsorted(bounds, place, "right") - 1
        start = head[own] + place - bounds[own]
        order = np.lexsort((start, doc[own], block))
        later = order[_later(order, block, doc[own], start)]
        d, s, e = _runs(doc[own][later], start[later], start[later] + length)
        return pa.record_batch([pa.array(d), pa.array(s.astype(np.int32)), pa.array(e.astype(np.int32))], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, np.zeros((4, 0), np.int64)
        for batch in batches:
            bytes_of = pc.binary_length(batch.column("piece"))
            yield batch.filter(pc.is_null(bytes_of)).select(names)
            windows = batch.filter(pc.less(bytes_of, GRAM))
            if len(windows):
                # the first places of the last anchor so far go before them
                halves = np.frombuffer(b"".join(windows.column("piece").to_pylist()), np.int64)
                key, half, doc, start = found = np.concatenate([first, np.stack([
                    windows.column("anchor").to_numpy(), halves, *(
                        windows.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start"))])], axis=1)
                order = np.lexsort((start, doc, half, key))
                later = _later(order, _numbers(found[:2].T, order), doc, start)
                first = found[:, order[~later]]
                first = first[:, first[0] == key.max()]
                again = order[later]
                d, s, e = _runs(doc[again], start[again], start[again] + length)
                yield pa.record_batch([pa.array(d), pa.array(s.astype(np.int32)), pa.array(e.astype(np.int32))], names)
            batch = batch.filter(pc.greater_equal(bytes_of, GRAM))
            if not len(batch):
                continue
            anchor = batch.column("anchor").to_numpy()
            ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
            weight = np.cumsum(pc.binary_length(batch.column("piece")).to_numpy())
            if held and held[-1].column("anchor")[-1].as_py() != anchor[0] and size >= INDEX_BYTES:
                yield index(pa.Table.from_batches(held))
                held, size = [], 0
            start = 0
            for end in ends[:-1].tolist():
                if size + weight[end - 1] - (weight[start - 1] if start else 0) >= INDEX_BYTES:
                    yield index(pa.Table.from_batches([*held, batch.slice(start, end - start)]))
                    held, size, start = [], 0, end
            held.append(batch.slice(start))
            size += int(weight[-1] - (weight[start - 1] if start else 0))
        if held:
            yield index(pa.Table.from_batches(held))
    return run


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_chunks(batches):
        kept, removed = [], []
        data = texts.data.tobytes()
        for head, end, found in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(),
                                    texts.rows.column(texts.rows.schema.get_field_index("found")).to_pylist()):
            own, parts, at = [], [], head
            for x in sorted((x["start"], x["stop"]) for x in found or ()):
                if own and x[0] <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], x[1])
                else:
                    own.append({"start": x[0], "stop": x[1]})
            for x in own:
                parts.append(data[at:head + x["start"]])
                at = head + x["stop"]
            kept.append(b"".join([*parts, data[at:end]]))
            removed.append(own)
        yield pa.record_batch([texts.rows.column(0), pa.array(np.diff(texts.bounds)), pa.array(kept, pa.binary()), pa.array(
            removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
            ["doc_id", "n_bytes", "kept", "removed"])


def pieces_to_compare(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of ``texts`` (``doc_id, text``) that may hold repeats, by anchor:
    ``anchor, doc_id, start, stop, piece``. No anchor has more than INDEX_BYTES of
    pieces. A null piece is known as a repeat; one of 8 bytes is half the digest of a
    window, with the other half as ``anchor``."""
    places = texts.mapInArrow(_places(length), "anchor long, digest long, doc_id long, start int, stop int")
    copies = Window.partitionBy("anchor", "digest").orderBy("doc_id", "start")
    same = Window.partitionBy("anchor")
    ranked = places.repartition("anchor").withColumn("again", F.col("digest").isNull() | (F.rank().over(copies) > 1))
    size = F.sum(F.when(~F.col("again"), F.col("stop") - F.col("start"))).over(same)
    judged = ranked.select("anchor", "doc_id", "start", "stop", "again", (size > INDEX_BYTES).alias("common"),
                           (F.min("digest").over(same) < F.max("digest").over(same)).alias("differs"))
    found = judged.where("again or differs").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "stop", "again", "common")).alias("found"))
    return texts.join(found, "doc_id").mapInArrow(
        _cut(length), "anchor long, doc_id long, start int, stop int, piece binary")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove what an earlier text, or the same text before, has already said:
    ``doc_id, n_bytes, kept, removed``.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller ``doc_id``, or in the same one further
    left. Strings are judged on the texts as given and never cross documents.
    ``kept`` has the remaining bytes, which may end inside a character;
    ``removed`` lists the maximal runs taken out, in bytes. Null texts are
    empty; texts shorter than ``length`` stay whole. ``length`` is a multiple of
    4 and at least 64. Repeated rows of one ``doc_id`` are one document. Rows without
    a ``doc_id`` have no place in the order and are left out. Other columns of
    ``documents`` are ignored.
    """
    if length % max(LETTERS) or length < 2 * GRAM:
        raise ValueError(f"length must be a multiple of {max(LETTERS)} and at least {2 * GRAM}, not {length}")
    # the filter makes both joins below share one shuffle of the texts
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias(
        "text")).where("doc_id is not null")
    repeats = pieces_to_compare(texts, length).repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start").mapInArrow(_compare(length), "doc_id long, start int, stop int")
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,stop:int>>")
