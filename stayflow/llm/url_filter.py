"""Allow or block pages by their address.

Rules decide where one fits. Elsewhere a logistic regression on hashed character
n-grams of host and path decides, trained on a small table of labelled addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the n-grams, and the number of hashed features.
GRAMS, FEATURES = (3, 4, 5), 1 << 14
#: Labelled addresses that a model learns from at most, chosen by hash.
LABELLED_ROWS = 20_000

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``. Both are empty if the url
    is null or has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(url, _PARTS, 2)})


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest fitting rule, else null. A rule is a host and the start of a
    path, such as ``example.org/en/``; it fits the host and its subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits is the longest
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _grams() -> Column:
    """Character n-grams of host and path, told apart by a first letter."""
    def of(text: Column, kind: str, n: int) -> Column:
        last = F.length(text) - (n - 1)
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(
            F.lit(kind), F.substr(text, i, F.lit(n))))).otherwise(F.array().cast("array<string>"))
    host, path = F.concat(F.lit("."), "host", F.lit("/")), F.col("path")
    return F.concat(*(of(text, kind, n) for text, kind in ((host, "h"), (path, "p")) for n in GRAMS))


def train(labelled: DataFrame) -> PipelineModel | None:
    """A model from ``host, path, blocked``; None if one label is missing. Of
    more than LABELLED_ROWS rows, a share of about that many is used."""
    counts = {r["blocked"]: r["n"] for r in labelled.groupBy("blocked").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts.get(True) or not counts.get(False):
        return None
    share = min(1.0, LABELLED_ROWS / sum(counts.values()))
    spread = F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000))
    rows = labelled.where(spread <= share * 1_000_000).select(
        F.col("blocked").cast("double").alias("label"), _grams().alias("grams")).coalesce(4).persist()
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(maxIter=20, regParam=0.01),
    ]).fit(rows)
    rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """A verdict for each page: ``page_id, host, path, rule, verdict``.

    ``rules`` maps a rule to ``allow`` or ``block``; the longest that fits
    decides and is named. Other pages get the model's verdict. The model learns
    from ``labelled`` (``url, blocked``), by default from the distinct addresses
    that rules decide. Without labels of both kinds such pages are allowed.
    Null and malformed urls have an empty host and path and are judged like all
    others. Other columns of ``pages`` are ignored.
    """
    ruled = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", fitting_rule(rules))
    verdicts = reduce(lambda c, r: c.when(F.col("rule") == r[0], r[1]), rules.items(), F.when(F.lit(False), ""))
    known = with_host_and_path(labelled).select("host", "path", "blocked") if labelled is not None else ruled.where(
        "rule is not null").select("host", "path", (verdicts == "block").alias("blocked")).distinct()
    model = train(known)
    if model is None:
        return ruled.select("page_id", "host", "path", "rule", F.coalesce(verdicts, F.lit("allow")).alias("verdict"))
    scored = model.transform(ruled.withColumn("grams", _grams()))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(verdicts, learned).alias("verdict"))
