"""Diagnosis categories that occur together in a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import clean_code, non_blank
from stayflow.schema import DIAGNOSIS_SLOTS, STAY_KEY


def comorbidity_pairs(episodes: DataFrame, length: int = 3) -> DataFrame:
    """Pairs of categories (the first ``length`` characters of a cleaned code) that at
    least one stay has: ``category_a, category_b`` (in order), ``n_both, n_a, n_b`` stays,
    and ``lift``, how many times more often than by chance they meet.

    A stay has each category once, whatever the slot or episode. Stays with the same
    categories are counted together first, so pairs are made once for each different
    set, and summed before they are shuffled. The number of categories bounds a set.
    """
    codes = F.filter(F.transform(F.array(*DIAGNOSIS_SLOTS), clean_code), non_blank)
    found = episodes.select(*STAY_KEY, F.explode(F.transform(codes, lambda c: F.left(c, F.lit(length)))).alias("category"))
    stays = found.groupBy(*STAY_KEY).agg(F.array_sort(F.collect_set("category")).alias("categories"))
    sets = stays.groupBy("categories").agg(F.count(F.lit(1)).alias("n"))
    # the empty category stands for any, and so pairs with each one and with itself
    every = F.concat(F.array(F.lit("")), "categories")
    firsts = sets.select("n", every.alias("every"), F.posexplode(every).alias("place", "category_a"))
    rest = F.when(F.col("category_a") == "", F.col("every")).otherwise(F.slice("every", F.col("place") + 2, F.size("every")))
    pairs = firsts.select("n", "category_a", F.explode(rest).alias("category_b")).groupBy("category_a", "category_b").agg(
        F.sum("n").alias("n_both"))
    alone = pairs.where("category_a = ''")
    n_stays = alone.where("category_b = ''").select("n_both").scalar()
    counts = alone.where("category_b != ''")
    return (pairs.where("category_a != ''")
            .join(counts.select(F.col("category_b").alias("category_a"), F.col("n_both").alias("n_a")), "category_a")
            .join(counts.select("category_b", F.col("n_both").alias("n_b")), "category_b")
            .select("category_a", "category_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") * n_stays / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
