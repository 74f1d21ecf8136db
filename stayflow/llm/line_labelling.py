"""Content and boilerplate lines, by a linear-chain conditional random field.

Each line's statistics and its neighbour's label speak for content or
boilerplate; Viterbi decoding finds the likeliest labels of a text's lines
together. Texts keep their place if enough of their words are content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.chain_field import ChainField, decode, fit
from stayflow.llm.statistics import MEASURES, find, line_measures, word_counts
from stayflow.llm.text import NOT_NEWLINE, Spans, Texts, hashes, mix, spans, text_chunks

#: Labelled texts that the field learns from at most, chosen by hash, and the
#: most consecutive lines of such a text.
TRAINING_TEXTS, TRAINING_LINES = 5_000, 40
#: A line of a good text is boilerplate if it is in at least so many texts, and in so
#: many times more than the text's other lines.
SHARED, TIMES_MORE = 5, 4


def _line_hashes(texts: Texts) -> tuple[Spans, np.ndarray]:
    lines = spans(texts, NOT_NEWLINE)
    return lines, hashes(texts.data, lines)


def texts_with_lines(documents: DataFrame, lines: np.ndarray) -> np.ndarray:
    """In how many texts each of some lines is, given and counted by sorted distinct
    hashes. Each task counts for itself, so a common line costs it one row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lines), np.int64)
        for texts in text_chunks(batches):
            found, values = _line_hashes(texts)
            at = np.minimum(np.searchsorted(lines, values), len(lines) - 1)
            known = lines[at] == values
            pairs = np.unique(found.owner[known] * len(lines) + at[known])
            total += np.bincount(pairs % len(lines), minlength=len(lines))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["line", "n"])

    out = np.zeros(len(lines), np.int64)
    if len(lines):
        for line, n in documents.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "line long, n long").groupBy(
                "line").agg(F.sum("n")).collect():  # at most a row for each of the lines
            out[line] = n
    return out


def train(documents: DataFrame, labels: DataFrame) -> ChainField:
    """Learn from labelled texts (``doc_id, label``). The lines of those labelled 1 are
    content, but for lines that many texts have while the rest of this one is its own,
    such as menus and footers. Those are boilerplate, as are all lines of other texts. At most TRAINING_TEXTS
    of them are used, and of a text with more than TRAINING_LINES lines so many
    consecutive ones, from a place chosen by hash. Without filled texts of both
    labels every line is content."""
    known = labels.where("label in (0, 1)")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    all_content = ChainField(np.append(np.zeros(len(MEASURES)), 1.0), np.zeros((2, 2)))
    if len(counts) < 2:
        return all_content
    # as many of either label, so that the rarer one counts
    share = F.when(F.col("label") == 1, TRAINING_TEXTS / 2 / counts[1]).otherwise(TRAINING_TEXTS / 2 / counts[0])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            found = find(texts)
            values = line_measures(texts, found).astype(np.float32)
            lines, marks = _line_hashes(texts)
            marks = marks[np.searchsorted(lines.starts, found.lines.starts)]
            cuts = np.searchsorted(found.lines.owner, np.arange(len(texts) + 1))
            filled = np.flatnonzero(np.diff(cuts))
            spare = np.maximum(np.diff(cuts) - TRAINING_LINES, 0).astype(np.uint64)
            start = cuts[:-1] + (mix(texts.column("place").view(np.uint64)) % (spare + np.uint64(1))).astype(np.int64)
            end = np.minimum(start + TRAINING_LINES, cuts[1:])
            yield pa.record_batch([pa.array(texts.column("label")[filled].astype(np.int32)), pa.array(
                [values[start[i]:end[i]].tobytes() for i in filled], pa.binary()), pa.array(
                [marks[start[i]:end[i]].tobytes() for i in filled], pa.binary())], ["label", "lines", "marks"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select(
        "text", "label", F.xxhash64("doc_id").alias("place")).mapInArrow(run, "label int, lines binary, marks binary").collect()
    if len({row["label"] for row in rows}) < 2:
        return all_content
    statistics = np.zeros((len(rows), TRAINING_LINES, len(MEASURES)))
    filled, marks = np.zeros((len(rows), TRAINING_LINES), bool), np.zeros((len(rows), TRAINING_LINES))
    known = np.unique(np.frombuffer(b"".join(row["marks"] for row in rows if row["label"]), np.uint64))
    n_texts = texts_with_lines(documents, known)
    for k, row in enumerate(rows):
        lines = np.frombuffer(row["lines"], np.float32).reshape(-1, len(MEASURES))
        statistics[k, :len(lines)], filled[k, :len(lines)] = lines, True
        if row["label"]:
            n = n_texts[np.searchsorted(known, np.frombuffer(row["marks"], np.uint64))]
            marks[k, :len(lines)] = (n < SHARED) | (n <= TIMES_MORE * np.median(n))
    return fit(statistics, marks, filled)


def label_lines(documents: DataFrame, field: ChainField, least_content: float = 0.5) -> DataFrame:
    """Counts and the content share of every whole text: ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines,
    content_share, mostly_content``.

    Words end at ASCII white space. ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` filled lines equal to an earlier one, and
    ``n_repeat_words`` words inside three-word runs found twice or more.
    ``content_share`` is the share of words in lines labelled content; a text
    is mostly content if it is at least ``least_content``. Null, empty and blank
    texts have zeros throughout and aren't. Repeated rows are judged alike. Other
    columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            found = find(texts)
            counts = word_counts(texts, found)
            evidence = field.evidence(line_measures(texts, found)).tolist()
            cuts = np.searchsorted(found.lines.owner, np.arange(len(texts) + 1)).tolist()
            labels = [x for a, b in zip(cuts[:-1], cuts[1:]) for x in decode(evidence[a:b], field.pairs)]
            good = np.bincount(found.words.owner[np.array(labels, bool)[found.line_of_word]], minlength=len(texts))
            share = good / np.maximum(counts["n_words"], 1)
            yield pa.record_batch([texts.rows.column(0), *(pa.array(c) for c in counts.values()), pa.array(np.diff(cuts)),
                                   pa.array(share), pa.array((share >= least_content) & (counts["n_words"] > 0))], names)
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    names = ["doc_id", *counted, "content_share", "mostly_content"]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id long, {', '.join(f'{c} long' for c in counted)}, content_share double, mostly_content boolean")
