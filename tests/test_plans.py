"""Physical plans: the rollup shuffles once, and cohort questions stay in the JVM."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from stayflow.operators.stays import build_stays
from stayflow.plans import activity_jobs, cohort_jobs, stay_jobs
from stayflow.sources.tables import read_episodes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rollup_has_one_exchange_and_prunes_columns(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = build_stays(read_episodes(spark, data_dir("sf0.001")), columns=["admission_date", "main_condition"])
        plan = _explain(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.split("\n\n")[0].count("Exchange (") == 1
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "surname" not in read_schema and "main_condition" in read_schema


def test_no_python_in_cohort_plans(spark):
    base = data_dir("sf0.001")
    for df in [stay_jobs.stays_alcohol_by_year(spark, base), cohort_jobs.episodes_alcohol_by_year(spark, base),
               cohort_jobs.episodes_cancer_stay_list(spark, base), activity_jobs.daily_occupancy_by_hospital(spark, base)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_filter_reaches_the_scan(spark):
    df = cohort_jobs.episodes_cancer_by_year(spark, data_dir("sf0.001"))
    plan = _explain(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "admission_date" in pushed


def test_semi_join_form_is_left_semi(spark):
    from pyspark.sql import functions as F

    from stayflow.operators.cohorts import episodes_of_qualifying_stays

    e = read_episodes(spark, data_dir("sf0.001"))
    plan = _plan(episodes_of_qualifying_stays(e, F.col("main_condition").rlike("C")))
    assert "LeftSemi" in plan


def test_rollup_of_bucketed_episodes_needs_no_shuffle(spark):
    from stayflow.schema import STAY_KEY
    from stayflow.sources.tables import store_bucketed

    store_bucketed(read_episodes(spark, data_dir("sf0.001")), "episodes_by_stay", STAY_KEY, 4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _explain(build_stays(spark.table("episodes_by_stay")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Exchange (" not in plan.split("\n\n")[0]
    assert build_stays(spark.table("episodes_by_stay")).count() == build_stays(
        read_episodes(spark, data_dir("sf0.001"))).count()


def test_reading_one_year_prunes_other_years(spark):
    df = stay_jobs.stays_store_by_year(spark, data_dir("sf0.001"), year=2000)
    plan = _explain(df)
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "admission_year" in scan and "2000" in scan
    assert df.where("admission_year <> 2000").count() == 0


def test_year_partitioned_store_round_trips(spark):
    from conftest import duck_connect, rows_of_duck, rows_of_spark
    from stayflow.operators.stays import STAY_COLUMNS

    base = data_dir("sf0.01")
    stored = stay_jobs.store_stays_by_year(spark, base, "stays_round_trip_by_year")
    assert rows_of_spark(stored.select(*STAY_COLUMNS)) == rows_of_duck(duck_connect(base), stay_jobs.STAYS_BUILD_SQL)
    one = stay_jobs.stays_store_by_year(spark, base, year=2000, table="stays_round_trip_one_year")
    assert one.count() == stored.where("admission_year = 2000").count() > 0


def test_stay_date_anomalies_order_day_summaries_not_episodes(spark):
    """The running maximum sees one summary row per stay and day: the window's
    exchange is keyed on the stay alone and comes after the per-day
    aggregation, the final per-stay aggregate reuses it, and the scan reads
    only the five columns the flags need."""
    from stayflow.plans import audit_jobs

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _explain(audit_jobs.stay_date_anomalies(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == 3
    assert tree.index("Window (") < tree.index("Exchange (")
    below_window = tree[tree.index("Window ("):]
    assert "HashAggregate (" in below_window.split("Exchange (")[1]
    partitionings = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    window_key = partitionings[-1]  # node details are listed from the scan upwards
    assert "link_no" in window_key and "cis_marker" in window_key and "admission_date" not in window_key
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    fields = read_schema.split("struct<", 1)[1].rstrip(">").split(",")
    assert sorted(f.split(":")[0] for f in fields) == sorted(
        ["uri", "link_no", "cis_marker", "admission_date", "discharge_date"])
