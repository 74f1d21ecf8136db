"""Benchmark passages in documents, found by winnowing.

A fingerprint is the smallest hash of each run of consecutive word grams. Two
texts that share a window of words share its smallest gram hash too, so every
document with a shared window is found by joining the fingerprints of both
sides. Those documents are then compared with the benchmark window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.sources.storage import materialise

#: Bytes between words: ASCII without letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words whose hash can become a fingerprint.
GRAM = 4
#: Rows about the benchmark that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Words of a text: ASCII letters (A-Z lower-cased), digits and all
    characters beyond ASCII. Null texts have none."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _runs(items: str, size: int, of) -> Column:
    """``of`` every run of ``size`` consecutive elements, none if there are fewer."""
    last = F.size(items) - (size - 1)
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: of(F.slice(items, i, size)))).otherwise(
        F.array().cast("array<bigint>"))


def _marks(texts: DataFrame, window: int, short: list[int]) -> DataFrame:
    """Adds ``marks``: fingerprints of ``words``, and the hashes of all runs of
    the ``short`` lengths."""
    grams = texts.withColumn("grams", _runs("words", GRAM, F.xxhash64))
    found = [_runs("grams", window - GRAM + 1, F.array_min), *(_runs("words", n, F.xxhash64) for n in short)]
    return grams.withColumn("marks", F.array_distinct(F.concat(*found))).drop("grams")


def _windows(texts: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """Every run of the given lengths: ``size``, ``place`` (from 0), ``hash``."""
    def runs(n: int) -> Column:
        return F.transform(_runs("words", n, F.xxhash64), lambda h, i: F.struct(
            F.lit(n).alias("size"), i.alias("place"), h.alias("hash")))
    return texts.select(*keep, F.explode(F.concat(*map(runs, lengths))).alias("run")).select(*keep, "run.*")


def _sent(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of documents that lie in benchmark passages: ``doc_id, n_words,
    n_hit, items, contaminated``.

    Each run of ``window`` consecutive words of a benchmark item is a window; an
    item with fewer words is one window as a whole, an item without words none.
    A document word is hit if it lies in an occurrence of any window. ``items``
    has the ids of the items found as strings, in string order; ``contaminated``
    tells if any word is hit. Null and empty texts have no words, and items
    without an id are left out. ``doc_id`` is unique. Other columns of both
    tables are ignored, and repeated items count once.
    """
    docs = documents.select("doc_id", words("text").alias("words"))
    tests = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where(F.size("words") > 0)
    lengths = sorted(r[0] for r in tests.select(F.least(F.size("words"), F.lit(window))).distinct().collect())
    short = [n for n in lengths if n < window]

    # an item below the window length counts as a whole only
    whole = tests.where(F.size("words") < window).select("item_id", F.xxhash64("words").alias("hash"),
                                                      F.size("words").alias("size"))
    runs = _windows(tests.where(F.size("words") >= window), [window], "item_id").select("item_id", "hash", "size")
    windows = materialise(runs.unionByName(whole).groupBy("size", "hash").agg(
        F.collect_set("item_id").alias("items")))
    marks = materialise(_marks(tests.where(F.size("words") >= window), window, []).select(
        F.explode("marks").alias("mark")).unionByName(whole.select(F.col("hash").alias("mark"))).distinct())

    marked = _marks(docs, window, short).select(
        "doc_id", F.size("words").alias("n_words"), F.explode_outer("marks").alias("mark"))
    judged = materialise(marked.join(_sent(marks.withColumn("known", F.lit(True))), "mark", "left").groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"), F.max(F.coalesce("known", F.lit(False))).alias("candidate")))

    candidates = docs.join(judged.where("candidate").select("doc_id"), "doc_id", "left_semi")
    hits = _windows(candidates, lengths or [window], "doc_id").join(_sent(windows), ["size", "hash"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "size")).alias("hits"), F.collect_set("items").alias("items"))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["place"], h["place"] + h["size"] - 1)))
    found = hits.select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return judged.join(found, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))
