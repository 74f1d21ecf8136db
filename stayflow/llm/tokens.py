"""Token ids of many texts, with each word encoded once and looked up afterwards.

A tokenizer splits a text at white space before it merges letters, so a text's
ids are those of its words, each with the white space before it, in a row. Most
words of a corpus are repeated, and a look-up costs far less than the merges.
"""

from __future__ import annotations

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from stayflow.llm.text import Spans, Texts, hashes

# Spark runs one task for each core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Texts are cut before blanks and newlines. Those with other white space, or
#: with the string of a special token, are encoded whole: cutting them could
#: part what the tokenizer's own pattern keeps together.
_BREAK = np.isin(np.arange(256), [0x0A, 0x20])
_OTHER_SPACE = (r"[\t\v\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
#: Words held by one encoder, and the longest held, in bytes. Frequent words come
#: early, so the first ones stay.
HELD_WORDS, HELD_BYTES = 300_000, 64


class Encoder:
    """Ids by a tokenizer file of the ``tokenizers`` library. Strings of special
    tokens give those tokens, as the library has it, or with ``special_as_text`` are
    ordinary text."""

    def __init__(self, path: str, special_as_text: bool = False):
        self.special_as_text = special_as_text
        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next((i, t.content.encode()) for i, t in special.items())
        self.whole = "|".join([_OTHER_SPACE, *(re.escape(t.content) for t in special.values())])
        self.held: dict[int, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        ending = self.tokenizer.model.end_of_word_suffix or "" if isinstance(self.tokenizer.model, BPE) else ""
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(ending))
        self.drops_blanks = self._length(" a") == 1
        # characters up to this first byte keep their length when the tokenizer normalises them
        self.plain = 0xFF if self.tokenizer.normalizer is None else 0xC3
        letters = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x100)) if c != 0xAD]
        self.joins = all(self._length(" " + c) == len(c.encode()) + (not self.drops_blanks) for c in letters)

    def _length(self, text: str) -> int:
        """Bytes that a text's tokens stand for, in vocabularies with one letter a byte."""
        return int(self.sizes[self.tokenizer.encode(text, add_special_tokens=False).ids].sum())

    def _whole(self, text: bytes) -> bytes:
        self.tokenizer.encode_special_tokens = self.special_as_text
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _joined(self, words: list[bytes]) -> list[bytes]:
        """Words that start with a blank and end without one are encoded in a row.
        Their lengths in bytes tell which tokens are whose."""
        groups = [b"".join(words[i:i + 50]).decode() for i in range(0, len(words), 50)]
        found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), "<u4")
        lengths = [len(w.lstrip()) for w in words] if self.drops_blanks else list(map(len, words))
        ends, reached = np.cumsum(lengths), np.cumsum(self.sizes[ids])
        last = np.searchsorted(reached, ends)
        if len(words) and (reached[-1] != ends[-1] or (reached[last] != ends).any()):
            return self._marked(words)
        data, cuts = ids.tobytes(), [0, *(4 * last + 4).tolist()]
        return [data[a:b] for a, b in pairwise(cuts)]

    def _marked(self, words: list[bytes]) -> list[bytes]:
        """Any words are encoded with a special token between them."""
        self.tokenizer.encode_special_tokens = False
        groups = [self.mark.join(words[i:i + 50]).decode() for i in range(0, len(words), 50)]
        out = []
        for found in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            cuts = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)], strict=True)]
        return out

    def encode(self, texts: Texts, text: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each row closed by ``end_id``, as unsigned 32-bit
        integers, and where the rows start and end in them."""
        filled = np.flatnonzero(np.diff(texts.bounds))
        whole = pc.match_substring_regex(texts.rows.column(texts.rows.schema.get_field_index(text)).cast(
            pa.string()).fill_null(""), self.whole).to_numpy(zero_copy_only=False)
        first = _BREAK[texts.data]
        first[1:] &= ~first[:-1]
        for row in np.flatnonzero(whole):
            first[texts.bounds[row]:texts.bounds[row + 1]] = False
        first[texts.bounds[filled]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(first))[:len(starts)]
        owner = np.searchsorted(texts.bounds, starts, "right") - 1

        keys, example, word = np.unique(hashes(texts.data, Spans(np.ones(len(first), bool), starts, ends, owner)),
                                        return_index=True, return_inverse=True)
        found = list(map(self.held.get, keys.tolist()))
        new = [k for k, ids in enumerate(found) if ids is None]
        data = texts.data.tobytes()
        spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
        new_words = [data[a:b] for a, b in spans]
        alone = whole[owner[example[new]]]
        joined = np.zeros(len(starts), bool)
        if self.joins and len(starts):
            joined = _BREAK[texts.data[starts]] & ~_BREAK[texts.data[ends - 1]] & (
                np.maximum.reduceat(texts.data, starts) <= self.plain)
        joined = joined[example[new]] & ~alone
        for chosen, encode in ((joined, self._joined), (~joined & ~alone, self._marked)):
            places = np.flatnonzero(chosen).tolist()
            for k, ids in zip(places, encode([new_words[k] for k in places]), strict=True):
                found[new[k]] = ids
        for k in np.flatnonzero(alone).tolist():
            found[new[k]] = self._whole(new_words[k])
        if len(self.held) < HELD_WORDS:
            short = [k for k, w in zip(new, new_words, strict=True) if len(w) <= HELD_BYTES]
            short = short[:HELD_WORDS - len(self.held)]
            self.held.update(zip(keys[short].tolist(), (found[k] for k in short), strict=True))

        # every word's ids, from those of the distinct words
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        heads = np.cumsum(sizes) - sizes
        lengths = sizes[word]
        before = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(total) + np.repeat(heads[word] - before, lengths)]
        edges = np.append(before, total)[np.searchsorted(owner, np.arange(1, len(texts) + 1))]
        return np.insert(ids, edges, end_id), np.append(0, edges + np.arange(1, len(texts) + 1))


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if (path, special_as_text) not in _encoders:
        _encoders[path, special_as_text] = Encoder(path, special_as_text)
    return _encoders[path, special_as_text]
