"""Laws of the person, release, comparison and care-level jobs that a statement of
their rows can't show."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stayflow.operators.audits import identifier_crosscheck
from stayflow.operators.changes import merge_episodes
from stayflow.operators.cohorts import ALCOHOL_DISCHARGED, C5_ADMITTED
from stayflow.operators.comorbidity import comorbidity_pairs
from stayflow.operators.comparisons import cohort_revision
from stayflow.operators.risk import emergency_risk
from stayflow.plans import person_jobs, stay_jobs
from stayflow.schema import DIAGNOSIS_SLOTS
from stayflow.sources.tables import read_changes, read_episodes


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_persons_only_add_two_columns(spark):
    found = person_jobs.stays_by_person_build(spark, data_dir("odd"))
    assert rows(found.drop("person_id", "person_stay_no")) == rows(stay_jobs.stays(spark, data_dir("odd")))
    gaps = found.groupBy("person_id").agg(F.max("person_stay_no").alias("top"), F.count(F.lit(1)).alias("n")).where("top != n")
    assert gaps.count() == 0


def test_no_changes_gain_and_lose_nothing(spark):
    episodes, changes = read_episodes(spark, data_dir("odd")), read_changes(spark, data_dir("odd"))
    questions = {"cancer": C5_ADMITTED, "alcohol": ALCOHOL_DISCHARGED}
    still = cohort_revision(episodes, changes.limit(0), questions)
    assert still.count() and still.where("n_gained + n_lost > 0 or n_before != n_after").count() == 0
    twice = cohort_revision(episodes, changes.union(changes).orderBy(F.rand(1)), questions)
    assert rows(twice) == rows(cohort_revision(episodes, changes, questions))
    assert merge_episodes(episodes, changes).count()


def test_slots_don_t_matter_to_comorbidity(spark):
    episodes = read_episodes(spark, data_dir("odd"))
    swapped = episodes.select(*(F.col(dict(zip(DIAGNOSIS_SLOTS, DIAGNOSIS_SLOTS[::-1])).get(c, c)).alias(c) for c in episodes.columns))
    assert rows(comorbidity_pairs(swapped)) == rows(comorbidity_pairs(episodes))
    assert comorbidity_pairs(episodes.limit(0)).count() == 0


def test_release_has_no_rare_combination(spark):
    base = data_dir("sf0.01")
    found = person_jobs.research_release_build(spark, base, secret="a secret", k=7).cache()
    stays = stay_jobs.stays(spark, base).select("admission_id", "admission_date").collect()
    assert found.count() == len(stays)
    traits = ["age_band", "sex", "council_area"]
    shown = found.where(" or ".join(f"{c} is not null" for c in traits))
    assert shown.count() and shown.groupBy(*traits).agg(F.count_distinct("study_id").alias("n")).where("n < 7").count() == 0
    keys = {r.link_no: r.study_id for r in spark.table("research_release_key").collect()}
    assert all(v == hmac.new(b"a secret", str(k).encode(), hashlib.sha256).hexdigest() for k, v in keys.items())
    firsts: dict[int, dt.date] = {}
    for r in stays:
        patient = int(r.admission_id.split("-")[0])
        firsts[patient] = min(firsts.get(patient, r.admission_date), r.admission_date)
    expected = sorted((keys[p], (r.admission_date - firsts[p]).days) for r in stays for p in [int(r.admission_id.split("-")[0])])
    assert sorted((r.study_id, r.days_from_first) for r in found.collect()) == expected
    assert found.groupBy("study_id").agg(F.max("stay_no").alias("top"), F.count(F.lit(1)).alias("n")).where("top != n").count() == 0


def test_the_future_doesn_t_change_a_risk(spark):
    episodes, day = read_episodes(spark, data_dir("sf0.01")), dt.date(2020, 1, 1)
    found = emergency_risk(episodes, day).cache()
    blind = emergency_risk(episodes.where(F.col("discharge_date") < F.lit(day)), day)
    assert rows(found.select("link_no", F.round("risk", 9))) == rows(blind.select("link_no", F.round("risk", 9)))
    assert blind.where("admitted").count() == 0 < found.where("admitted").count()
    assert found.where("risk < 0 or risk > 1 or risk is null").count() == 0
    assert emergency_risk(episodes.limit(0), day).count() == 0


def test_surnames_are_folded(spark):
    made_up = spark.createDataFrame([(1, 1, "Straße "), (2, 1, "STRASSE"), (3, 2, "Muir"), (4, 2, "Moore"), (5, 3, None), (6, 3, "Orr")],
                                    "uri long, link_no long, surname string").selectExpr(
        "*", "'u' upi_number", "date'1950-01-01' dob", "'1' sex")
    assert [r.link_no for r in identifier_crosscheck(made_up).collect()] == [2]


def test_table_whose_folder_is_taken(spark):
    """A folder that an earlier session's catalog left in a table's place is neither an
    obstacle nor touched; the table can be replaced again."""
    left = os.path.join(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), "left_behind")
    spark.range(3).write.parquet(left)
    for n in (5, 7):
        stay_jobs.store_table(spark.range(n), "left_behind")
        assert spark.table("left_behind").count() == n
    assert spark.read.parquet(left).count() == 3


def test_histories_move_only_the_cohort(spark):
    """Copies are removed from the cohort's episodes, not from the whole table."""
    plan = person_jobs.alcohol_cohort_histories(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [link_no") < plan.index("Join Inner") and "Aggregate [uri" not in plan
