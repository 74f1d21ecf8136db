"""Licence notices in texts, by a positional index of their rare words.

The index maps the rarest words of each licence notice, those found in the fewest
documents of the corpus, to the places where the notice has them. Where several
of them lie in a text at about the distances that a notice has them at, the notice is
compared there in order, whatever words stand between its own, and its key phrases must
be present word for word. Each notice has as many words in the index as it takes to
find all of its places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import LOWER, Spans, Texts, hashes, spans, text_chunks

_BYTES = np.arange(256)
#: Bytes of words once A-Z is lower-cased: letters, digits, all beyond ASCII.
WORD = (_BYTES >= 0x80) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))

#: Notices by label, from short ones to whole licences: the words to look for, and key phrases that must be there.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", ["permission is hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
     ["creative commons attribution noncommercial"]),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     ["creative commons attribution 4"]),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     ["gnu general public license version 3"]),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either "
              "version 3 of the license", ["gnu general public license", "version 3 of the license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license v 2"]),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     ["gnu lesser general public license"]),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     ["creative commons attribution sharealike"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ["permission to use copy modify"]),
    *((label, f"spdx license identifier {name}", [f"spdx license identifier {name}"]) for label, name in (
        ("mit", "mit"), ("apache-2", "apache 2 0"), ("gpl-3", "gpl 3 0"), ("lgpl", "lgpl"), ("bsd", "bsd"), ("isc", "isc"),
        ("mpl-2", "mpl 2 0"))),
]

#: How many of a notice's rarest words must lie at its distances.
AGREEING = 2
#: Share of a notice's words that must be there in order.
LEAST_MATCH = 0.8
#: Words that may stand between a notice's own: these, or so large a share of them.
INSERTED, INSERTED_SHARE = 4, 0.2


def _hash(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    texts = Texts(pa.record_batch([pa.array([0])], ["row"]), data, np.array([0, len(data)]))
    return hashes(data, spans(texts, WORD))


class LicenseIndex:
    """The notices' words, as hashes, and the postings of the rare ones."""

    def __init__(self, notices: list[tuple[str, str, list[str]]]):
        self.labels = [label for label, _, _ in notices]
        self.words = [_hash(text.split()) for _, text, _ in notices]
        self.keys = [[_hash(key.split()) for key in keys] for _, _, keys in notices]
        self.vocabulary = np.unique(np.concatenate(self.words))

    def known(self, words: np.ndarray) -> np.ndarray:
        """Which words the notices have."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return self.vocabulary[at] == words

    def postings(self, rarity: dict[int, float]) -> dict[int, list[tuple[int, int]]]:
        """Notices and places of each notice's rarest words. A match may lack some
        of a notice's words; even if those are all among the rarest, AGREEING of
        them are left."""
        out: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for notice, words in enumerate(self.words):
            may_lack = int(np.sum(np.arange(len(words)) / len(words) >= LEAST_MATCH))
            rare = set(sorted(set(words.tolist()), key=lambda w: (-rarity.get(w, 0.0), w))[:may_lack + AGREEING])
            for place, word in enumerate(words.tolist()):
                if word in rare:
                    out[word].append((notice, place))
        return dict(out)

    def match(self, words: np.ndarray, places: np.ndarray,
              postings: dict[int, list[tuple[int, int]]]) -> dict[str, float]:
        """Labels and match shares of the notices found in one text. ``places``
        are those of its licence words."""
        votes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, word in zip(places.tolist(), words[places].tolist(), strict=True):
            for notice, at in postings.get(word, ()):
                votes[notice].append((place - at, word))
        out: dict[str, float] = {}
        for notice, found in votes.items():
            wanted, label = self.words[notice], self.labels[notice]
            slack = max(INSERTED, int(INSERTED_SHARE * len(wanted)))
            found.sort()
            last, judged = 0, -1
            for k, (start, _) in enumerate(found):
                # the places whose starts differ by no more than inserted words can make them
                while last < len(found) and found[last][0] <= start + slack:
                    last += 1
                if last == judged or len({word for _, word in found[k:last]}) < AGREEING:
                    continue
                judged = last
                part = words[max(start, 0):start + slack + len(wanted)]
                share = in_order(part, wanted) / len(wanted)
                if share >= LEAST_MATCH and all(phrase_places(part, key).size for key in self.keys[notice]):
                    out[label] = max(out.get(label, 0.0), share)
        return out


def in_order(words: np.ndarray, wanted: np.ndarray) -> int:
    """How many of the wanted words are there in order, with others between them: the
    longest common subsequence, with a bit for each wanted word."""
    bits: dict[int, int] = defaultdict(int)
    for k, word in enumerate(wanted.tolist()):
        bits[word] |= 1 << k
    every = (1 << len(wanted)) - 1
    open_ = every
    for word in words.tolist():
        if own := open_ & bits.get(word, 0):
            open_ = (open_ + own | open_ - own) & every
    return len(wanted) - open_.bit_count()


def phrase_places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand one after another."""
    places = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        places = places[words[places + k] == phrase[k]]
    return places


def _words(texts: Texts) -> tuple[Spans, np.ndarray]:
    data = LOWER[texts.data]
    found = spans(Texts(texts.rows, data, texts.bounds), WORD)
    return found, hashes(data, found)


def word_rarity(documents: DataFrame, index: LicenseIndex) -> dict[int, float]:
    """Inverse document frequency of the notices' words over all documents: at
    most one number for each word of the notices."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(index.vocabulary), np.int64), 0
        for texts in text_chunks(batches):
            found, words = _words(texts)
            known = index.known(words)
            pairs = np.unique(found.owner[known] * len(total) + np.searchsorted(index.vocabulary, words[known]))
            total += np.bincount(pairs % len(total), minlength=len(total))
            rows += len(texts)
        yield pa.record_batch([pa.array(np.append(np.arange(len(total)), -1)), pa.array(np.append(total, rows))], ["word", "n"])
    counts = {r["word"]: r["n"] for r in documents.select("text").mapInArrow(run, "word long, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).collect()}
    return {int(w): float(np.log((counts.get(-1, 0) + 1) / (counts.get(k, 0) + 1)))
            for k, w in enumerate(index.vocabulary.tolist())}


def scan_licenses(documents: DataFrame, phrases: dict[str, str],
                  notices: list[tuple[str, str, list[str]]] = NOTICES) -> DataFrame:
    """Licences named in every whole text: ``doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels, score``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. ``phrases`` maps a phrase to its label: ``n_base`` counts the
    places where a phrase's words stand one after another, ``first_word`` and
    ``last_word`` are the first and last of their starts (from 0, else null).
    ``labels`` adds those of the notices found by the index. Both label lists
    are distinct, sorted and joined by commas. ``score`` is 1 if a phrase is
    found, else the best notice's share of words that are there, else 0.
    ``notices`` lists labels, texts and key phrases, in lower-case words. Null and
    empty texts have no words. Repeated rows are judged alike. Other columns are ignored.
    """
    texts_only = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = LicenseIndex(notices)
    postings = index.postings(word_rarity(texts_only, index))
    wanted = [(_hash(phrase.split()), label) for phrase, label in phrases.items()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            found, words = _words(texts)
            cuts = np.searchsorted(found.owner, np.arange(len(texts) + 1))
            base: dict[int, list[tuple[int, str]]] = defaultdict(list)
            for phrase, label in wanted:
                for place in phrase_places(words, phrase).tolist():
                    row = int(found.owner[place])
                    if place + len(phrase) <= cuts[row + 1]:
                        base[row].append((place - int(cuts[row]), label))
            known = np.flatnonzero(index.known(words))
            edges = np.searchsorted(found.owner[known], np.arange(len(texts) + 1))
            rows = []
            for row in range(len(texts)):
                places = known[edges[row]:edges[row + 1]] - cuts[row]
                more = index.match(words[cuts[row]:cuts[row + 1]], places, postings) if len(places) >= AGREEING else {}
                starts, labels = [p for p, _ in base[row]], {label for _, label in base[row]}
                rows.append((len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                             ",".join(sorted(labels | set(more))), 1.0 if starts else max(more.values(), default=0.0)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
            yield pa.record_batch([texts.rows.column(0), pa.array(np.diff(cuts)), *(
                pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], names)
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return texts_only.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                      "base_labels string, labels string, score double")
