"""How the answer to a cohort question differs: before and after changes to the
episodes, and between the stay table and the episode table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import stay_id, year_of
from stayflow.operators import cohorts as C
from stayflow.operators.changes import merge_episodes
from stayflow.schema import STAY_KEY
from stayflow.sources.storage import materialise


def _one(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def touched_stay_keys(episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Keys of the stays that changed episodes are in, or were in before."""
    before = episodes.join(changes.select("uri").distinct(), "uri", "left_semi").select(*STAY_KEY)
    return before.unionByName(changes.select(*STAY_KEY)).distinct()


def cohort_revision(episodes: DataFrame, changes: DataFrame, questions: dict[str, C.Cohort]) -> DataFrame:
    """Yearly counts of each question's stays before and after ``changes``:
    ``question, year, n_before, n_after, n_gained, n_lost``.

    A stay is gained by a year if only the changed episodes count it there, and lost if
    only the old ones do. Years in which neither counts a stay have no row. Stays that
    no change touches are rolled up once, as they are the same on both sides.
    """
    keys = materialise(touched_stay_keys(episodes, changes).select(F.col("link_no").alias("_l"), F.col("cis_marker").alias("_c")))
    same = (F.col("link_no") == F.col("_l")) & F.col("cis_marker").eqNullSafe(F.col("_c"))
    changed = merge_episodes(episodes.join(keys, same, "left_semi"), changes)
    ids = keys.select(stay_id("_l", "_c").alias("admission_id"), F.lit(True).alias("touched"))
    sides = []
    for question, cohort in questions.items():
        year = year_of("admission_date").alias("year")
        before = C.cohort_stays(episodes, cohort).select("admission_id", year).join(ids, "admission_id", "left")
        after = C.cohort_stays(changed, cohort).select("admission_id", year)
        for side, is_before, is_after in ((before, F.lit(True), F.col("touched").isNull()), (after, F.lit(False), F.lit(True))):
            sides.append(side.select(F.lit(question).alias("question"), "admission_id", "year", is_before.alias("before"),
                                     is_after.alias("after")))
    stays = _one(sides).groupBy("question", "admission_id", "year").agg(
        F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    return stays.groupBy("question", "year").agg(
        F.count_if("before").alias("n_before"), F.count_if("after").alias("n_after"),
        F.count_if(F.col("after") & ~F.col("before")).alias("n_gained"),
        F.count_if(F.col("before") & ~F.col("after")).alias("n_lost"))


def _by_question(rows: DataFrame, tests: dict[str, Column], year: Column) -> DataFrame:
    """``question, admission_id, year`` for each question that a row answers, in one
    pass over the rows."""
    answered = F.filter(F.array(*(F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in tests.items())),
                        lambda name: name.isNotNull())
    return rows.select(F.explode(answered).alias("question"), "admission_id", year.alias("year"))


def compared_answers(stays: DataFrame, episodes: DataFrame) -> DataFrame:
    """The study's questions answered from the stay table and from the episodes:
    ``question, year, n_stay_side, n_episode_side, n_both``.

    Either side is a set of pairs of a stay and a year. That is the year in which the
    stay began; in the yearly counts from episodes, that in which a matching episode
    began, so that a stay can be in several years.
    """
    year = year_of("admission_date")
    stay_side = _by_question(stays, {
        "cancer": C.C5_ADMITTED.test(), "cancer_either_end": C.C5_EITHER_END.test(),
        "alcohol": C.ALCOHOL_DISCHARGED.test(), "cancer_list": C.C_DISCHARGED.test()}, year)
    named = episodes.withColumn("admission_id", stay_id())
    cancer = C.C5_ADMITTED.test()
    episode_side = _one([
        _by_question(named.where(cancer), {"cancer": cancer, "cancer_either_end": cancer}, year),
        C.episodes_by_stay_match(named, C.ALCOHOL_DISCHARGED).select(F.lit("alcohol").alias("question"), "admission_id",
                                                                     year.alias("year")),
        C.list_stays_from_episodes(episodes, C.C_DISCHARGED).select(
            F.lit("cancer_list").alias("question"), "admission_id", year_of("start_cis").alias("year"))])
    pairs = _one([stay_side.withColumn("stay_side", F.lit(True)), episode_side.withColumn("stay_side", F.lit(False))]).groupBy(
        "question", "admission_id", "year").agg(
        F.bool_or("stay_side").alias("stay_side"), F.bool_or(~F.col("stay_side")).alias("episode_side"))
    return pairs.groupBy("question", "year").agg(
        F.count_if("stay_side").alias("n_stay_side"), F.count_if("episode_side").alias("n_episode_side"),
        F.count_if(F.col("stay_side") & F.col("episode_side")).alias("n_both"))
