"""Counts over the words, lines and characters of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stayflow.llm.text import NOT_NEWLINE, NOT_SPACE, Spans, Texts, hashes, mix, shingles, spans

_BYTES = np.arange(256)


def _set(characters: str) -> np.ndarray:
    return np.isin(_BYTES, list(characters.encode()))


CHARACTER = (_BYTES & 0xC0) != 0x80  # first byte of a character
SYMBOL = _set("#*$%&|<>")
DIGIT = _set("0123456789")
UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
LETTER = UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
STOP, PAUSE, SHOUT = _set(".?"), _set(",;:"), _set("!")


@dataclass
class Found:
    """Words and filled lines of some texts, with what repeats within a text."""

    words: Spans
    repeated_word: np.ndarray
    lines: Spans
    repeated_line: np.ndarray
    line_of_word: np.ndarray


def _earlier(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a value occurs more than once in its row, and whether it did
    before, for each value."""
    key = mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def find(texts: Texts, run: int = 3) -> Found:
    """Words end at ASCII white space. A word repeats if it lies in a run of
    ``run`` words that the text has twice or more. A line repeats if an earlier
    one of the text equals it; lines without a word are left out."""
    words = spans(texts, NOT_SPACE)
    runs, first = shingles(hashes(texts.data, words), words.owner, run)
    twice, _ = _earlier(runs, words.owner[first])
    repeated = np.zeros(len(words) + run, bool)
    for k in range(run):
        repeated[first[twice] + k] = True
    lines = spans(texts, NOT_NEWLINE)
    line_hashes = hashes(texts.data, lines)
    line = np.searchsorted(lines.starts, words.starts, "right") - 1
    filled = np.zeros(len(lines), bool)
    filled[line] = True
    lines = Spans(lines.mask, lines.starts[filled], lines.ends[filled], lines.owner[filled])
    return Found(words, repeated[:len(words)], lines, _earlier(line_hashes[filled], lines.owner)[1],
                 (np.cumsum(filled) - 1)[line])


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[ends] - total[starts]


def word_counts(texts: Texts, found: Found) -> dict[str, np.ndarray]:
    """Counts for each text."""
    n, words = len(texts), found.words
    heads, tails = texts.bounds[:-1], texts.bounds[1:]
    return {
        "n_words": np.bincount(words.owner, minlength=n),
        "word_chars": _sums(CHARACTER[texts.data] & words.mask, heads, tails),
        "n_symbols": _sums(SYMBOL[texts.data], heads, tails),
        "n_dup_lines": np.bincount(found.lines.owner[found.repeated_line], minlength=n),
        "n_repeat_words": np.bincount(words.owner[found.repeated_word], minlength=n),
    }


#: What is measured of a text or a line, all between about 0 and 2.
MEASURES = ("size", "word length", "symbols", "digits", "capitals", "stops", "pauses", "shouts", "other signs",
            "words with symbols", "repeated words", "distinct words", "repeated lines", "line length")


def measures(texts: Texts, found: Found, starts: np.ndarray, ends: np.ndarray, words_of: np.ndarray,
             lines_of: np.ndarray) -> np.ndarray:
    """MEASURES of stretches of the texts. ``words_of`` and ``lines_of`` tell
    which stretch each word and line belongs to. Stretches without words have
    zeros but for what their characters say."""
    n, words = len(starts), found.words
    data = texts.data

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        return _sums(table[data], starts, ends) / of

    characters = np.maximum(_sums(CHARACTER[data] & words.mask, starts, ends), 1)
    n_words = np.bincount(words_of, minlength=n)
    some = np.maximum(n_words, 1)
    n_lines = np.maximum(np.bincount(lines_of, minlength=n), 1)
    marked = _sums(SYMBOL[data], words.starts, words.ends) > 0
    _, again = _earlier(hashes(data, words), words_of)
    signs = ~(LETTER | DIGIT | SYMBOL | STOP | PAUSE | SHOUT | ~NOT_SPACE)
    return np.stack([
        np.log1p(n_words) / 6, characters / some / 8, share(SYMBOL, characters) * 4, share(DIGIT, characters) * 4,
        share(UPPER, characters), share(STOP, some) * 4, share(PAUSE, some) * 4, share(SHOUT, some), share(signs, some) * 2,
        np.bincount(words_of[marked], minlength=n) / some, np.bincount(words_of[found.repeated_word], minlength=n) / some,
        1 - np.bincount(words_of[again], minlength=n) / some,
        np.bincount(lines_of[found.repeated_line], minlength=n) / n_lines, np.log1p(n_words / n_lines) / 4,
    ], axis=1)


def text_measures(texts: Texts, found: Found) -> np.ndarray:
    return measures(texts, found, texts.bounds[:-1], texts.bounds[1:], found.words.owner, found.lines.owner)


def line_measures(texts: Texts, found: Found) -> np.ndarray:
    return measures(texts, found, found.lines.starts, found.lines.ends, found.line_of_word, np.arange(len(found.lines)))
