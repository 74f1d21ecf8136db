"""Audits and extracts on small tables built here. All names are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir, duck_connect, rows_of_spark
from stayflow.functions.expressions import fold_text
from stayflow.operators import audits, derived
from stayflow.operators.changes import validate_changes
from stayflow.operators.cohorts import C_DISCHARGED, cohort_stays
from stayflow.plans import audit_jobs, change_jobs
from stayflow.schema import ANALYSIS_COLUMNS
from stayflow.sources.tables import read_changes, read_episodes


def test_extract_keeps_order_and_cap(spark):
    """The rows come in order, and only those with the smallest ids."""
    con = duck_connect(data_dir("odd"))
    for n in (1, 40, 700):
        job = audit_jobs.episode_extract(spark, data_dir("odd"), n)
        sql = audit_jobs.EPISODE_EXTRACT_SQL.replace("LIMIT 100000", f"LIMIT {n}")
        assert [tuple(r) for r in job.collect()] == con.execute(sql).fetchall()
        assert job.count() == n


def test_analysis_extract_keeps_order(spark):
    job = audit_jobs.episodes_analysis_extract(spark, data_dir("odd"))
    assert job.columns == ANALYSIS_COLUMNS and len(ANALYSIS_COLUMNS) == 53
    assert [tuple(r) for r in job.collect()] == duck_connect(data_dir("odd")).execute(
        audit_jobs.EPISODES_ANALYSIS_EXTRACT_SQL).fetchall()


def test_copies_that_differ_by_a_moved_value(spark):
    rows = [(1, "K703", None), (1, None, "K703"), (2, None, "C50"), (2, None, "C50"), (3, "x", "y")]
    found = audits.duplicate_records(spark.createDataFrame(rows, "uri long, a string, b string"))
    assert rows_of_spark(found) == [(1, 2, 2), (2, 2, 1)]


def test_chain_of_many_patients(spark):
    """Each patient shares an identifier with the next."""
    chain = [(p, str(u)) for p in range(1, 151) for u in (p, p + 1)]
    found = derived.link_components(spark.createDataFrame([*chain, (900, "x"), (901, None)], "link_no long, upi_number string"))
    assert rows_of_spark(found) == sorted([*((p, 1, 150) for p in range(1, 151)), (900, 900, 1), (901, 901, 1)], key=repr)


def test_missing_column_is_named(spark, tmp_path):
    read_episodes(spark, data_dir("sf0.001")).drop("main_condition").write.parquet(str(tmp_path / "episodes.parquet"))
    with pytest.raises(AnalysisException, match="main_condition"):
        cohort_stays(read_episodes(spark, str(tmp_path)), C_DISCHARGED)


def test_preview_shows_the_stored_table(spark, tmp_path):
    spark.createDataFrame([(dt.date(2000, 1, 1), 1)], "Admission_Date date, URI long").write.parquet(
        str(tmp_path / "episodes.parquet"))
    assert rows_of_spark(audit_jobs.episode_columns_preview(spark, str(tmp_path))) == [
        (1, "admission_date", "date"), (2, "uri", "bigint")]


def test_rejected_changes_are_stored(spark, tmp_path):
    # some changes get a type that doesn't exist
    changes = read_changes(spark, data_dir("odd")).withColumn(
        "change_type", F.expr("if(change_id % 5 = 0, 'merge', change_type)"))
    judged = validate_changes(read_episodes(spark, data_dir("odd")), changes)
    change_jobs.store_quarantined(changes, judged, str(tmp_path / "rejected"))
    bad = judged.where("status != 'ok'").select("change_id")
    stored = spark.read.parquet(str(tmp_path / "rejected"))
    assert stored.count() == changes.join(bad, "change_id", "left_semi").count() > 0


def test_names_fold_letters_without_a_single_capital(spark):
    names = spark.createDataFrame([("STRASSE  a",), (" Straße A",)], "n string")
    assert names.select(fold_text(F.col("n"))).distinct().count() == 1
