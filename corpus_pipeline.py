"""From raw documents to packed training sequences.

Documents of low quality go, near duplicates are reduced to one, passages that an
earlier document has are cut out, documents with benchmark passages go, and the
rest is packed. Every stage takes and returns the columns of ``documents``, but
the last, which returns the pieces of the packed sequences. ``doc_id`` is unique;
rows without one are dropped. ``n_chars`` is kept right if there is such a column.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.decontamination import contamination
from stayflow.llm.near_duplicates import near_duplicates
from stayflow.llm.quality_classifier import quality_scores
from stayflow.llm.sequence_packing import pack_documents
from stayflow.llm.suffix_dedup import remove_repeats
from stayflow.sources.storage import work_path

#: Documents whose chance of good quality is below this are rejected.
LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    good = quality_scores(docs, labels).where(F.col("score") >= LEAST_QUALITY).select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    kept = near_duplicates(docs, shingle_words=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has. What is
    left of a character cut in two goes as well, and so do documents of which
    nothing is left; texts that were null or empty before stay."""
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    rest = "rest" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    changed = remove_repeats(docs, length=100).where(F.size("removed") > 0).select("doc_id", whole.alias(rest))
    joined = docs.join(changed, "doc_id", "left").where(F.col(rest).isNull() | (F.col(rest) != ""))
    new = {"text": F.coalesce(rest, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length(rest), "n_chars").cast(docs.schema["n_chars"].dataType)
    return joined.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of ten words that the benchmark has. Shorter
    items have no such passage; as a whole they can be common words."""
    words = F.regexp_count("text", F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"))
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(words >= 10)
    return docs.join(contamination(docs, benchmark, window=10).where("contaminated").select("doc_id"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=1, size=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to a
    new folder of the shared storage and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
