"""Corpus jobs ``(spark, tables_folder) -> DataFrame``, one for each operator of
this package, over the whole tables ``documents``, ``pages``, ``conversations``,
``benchmark`` and ``labels`` in the folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import chat_format, line_labelling
from stayflow.llm.conversation_trie import prefix_trie
from stayflow.llm.decontamination import contamination
from stayflow.llm.html_text import extract_text
from stayflow.llm.license_scan import scan_licenses
from stayflow.llm.near_duplicates import near_duplicates
from stayflow.llm.quality_classifier import quality_scores
from stayflow.llm.sequence_packing import pack_documents
from stayflow.llm.suffix_dedup import remove_repeats
from stayflow.llm.token_files import read_token_files, token_digests, write_token_files
from stayflow.llm.url_filter import judge_urls
from stayflow.sources.storage import work_path

#: Phrases that name a licence, and its label.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Verdicts by host and start of path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; a
    document of the other fifth is ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, tables, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(_table(spark, tables, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_by_line_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Keep documents with enough words, little repetition and mostly content."""
    documents = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    found = line_labelling.label_lines(documents, line_labelling.train(documents, labels))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("mostly_content")).alias("kept"), "content_share")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped where at least 85% of their three-word shingles agree."""
    return near_duplicates(_table(spark, tables, "documents"), shingle_words=3, percent=85)


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once repeated 100-byte passages are cut."""
    cut = remove_repeats(_table(spark, tables, "documents"), length=100)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, size=2048)


def documents_in_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to ORC files and read their digests back."""
    documents = _table(spark, tables, "documents")
    path = work_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(documents, path, _tokenizer("byte_bpe_50k.json"), end_id=0,
                      parts=documents.rdd.getNumPartitions())  # as many files as the scan has splits
    return token_digests(read_token_files(spark, path))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of the text under the loss mask, read back from
    the formatted conversations. ``turns`` has ``conv_id, turn, role, text``."""
    formatted = chat_format.format_conversations(turns.select(
        "conv_id", "turn", "role", chat_format.text_part("text").alias("parts")))
    read = formatted.select("conv_id", "formatted", chat_format.read_turns("formatted").alias("turns"),
                            chat_format.read_loss("formatted", "loss").alias("loss_text"))
    every_turn = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every_turn, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as one text, with the first of them."""
    for batch in batches:
        found: list[list] = []
        for conv_id, depth, member in zip(*(c.to_pylist() for c in batch.columns)):
            if found and found[-1][:2] == [conv_id, depth]:
                found[-1][3].append(str(member))
            else:
                found.append([conv_id, depth, member, [str(member)]])
        yield pa.record_batch([*(pa.array([f[i] for f in found], pa.int64()) for i in range(3)),
                               pa.array([",".join(f[3]) for f in found], pa.string())], ["conv_id", "depth", "first", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, which follow one another, with commas between."""
    node, digest = None, None
    for batch in batches:
        found = []
        for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (conv_id, depth):
                digest.update(b",")
            else:
                if digest:
                    found.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(found)
    yield _digest_rows([(*node, digest.hexdigest())] if digest else [])


def _digest_rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the conversations' prefix trie, with a digest of the ids of those
    that end there. Ids are joined in many tasks and read as a stream by one for
    each node, so a node's ids never lie in memory together."""
    nodes, ends = prefix_trie(turns, conversations)
    joined = ends.select("conv_id", "depth", "member").orderBy("conv_id", "depth", "member").mapInArrow(
        _joined_ids, "conv_id long, depth long, first long, ids string")
    digests = joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first").select(
        "conv_id", "depth", "ids").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict on every page's address, by rules or by a trained model."""
    return judge_urls(_table(spark, tables, "pages"), URL_RULES)


def text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, tables, "pages"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of ten words or more that
    the benchmark has as well, and of which items."""
    found = contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def licenses_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents name, by phrases and by notices."""
    return scan_licenses(_table(spark, tables, "documents"), LICENSE_PHRASES)
