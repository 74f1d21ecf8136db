"""Numbers and totals within groups that are spread over several blocks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from stayflow.operators.ordering import in_blocks, numbered, running_totals


def made_up_rows(spark):
    """One group holds nine rows of ten; ``place`` and ``block`` are ordinary columns."""
    return spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(99).alias("group"),
        F.when(F.col("id") % 11 != 0, F.xxhash64("id")).alias("at"), "id", F.lit("x").alias("block"))


def test_numbers_equal_those_of_a_window(spark):
    rows = made_up_rows(spark)
    found = numbered(rows, ["group"], "place", F.asc_nulls_last("at"), "id")
    window = Window.partitionBy("group").orderBy(F.asc_nulls_last("at"), "id")
    expected = rows.withColumn("place", F.row_number().over(window))
    assert found.columns == expected.columns
    assert found.exceptAll(expected).count() == 0 and found.count() == 20_000


def test_large_group_lies_in_several_blocks(spark):
    spread = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = in_blocks(made_up_rows(spark), ["group"], "at", "id")
        assert blocks.where("group = 99").select("_block").distinct().count() > 4
        found = running_totals(blocks, ["group"], {"bits": F.col("id")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
        window = Window.partitionBy("group").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, 0)
        expected = made_up_rows(spark).select("id", F.bit_xor("id").over(window).alias("bits"))
        assert found.select("id", "bits").exceptAll(expected).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", spread)


def test_no_rows(spark):
    assert numbered(made_up_rows(spark).limit(0), ["group"], "n", "id").count() == 0
