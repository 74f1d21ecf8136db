"""Stays by person: one history for everyone recorded under several patient keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import stay_id
from stayflow.operators.derived import link_components
from stayflow.operators.ordering import numbered
from stayflow.operators.stays import STAY_COLUMNS, build_stays
from stayflow.schema import STAY_KEY
from stayflow.sources.storage import sent


def stays_by_person(episodes: DataFrame) -> DataFrame:
    """The stay table with ``person_id`` and ``person_stay_no`` before its columns.

    Persons are those of ``link_components``. A person's stays are numbered from 1 by
    admission date, discharge date, patient key and marker (nulls last), across all
    their keys. Stays aren't merged, even if they overlap. Only keys and dates are
    put in order, and no person's stays need to fit into one task.
    """
    dated = episodes.groupBy(*STAY_KEY).agg(
        F.min("admission_date").alias("start"), F.max("discharge_date").alias("end"))
    owned = dated.join(link_components(episodes).select("link_no", "person_id"), "link_no")
    order = [F.asc_nulls_last(c) for c in ("start", "end", *STAY_KEY)]
    numbers = numbered(owned, ["person_id"], "person_stay_no", *order).select(
        stay_id().alias("admission_id"), "person_id", "person_stay_no")
    return build_stays(episodes).join(numbers, "admission_id").select("person_id", "person_stay_no", *STAY_COLUMNS)


def cohort_histories(episodes: DataFrame, index_stays: DataFrame, columns: list[str], related: Column) -> DataFrame:
    """Every episode of every patient who has an index stay, placed in time around it.

    ``index_stays`` has ``link_no, cis_marker, admission_date``; a patient's index stay
    is the earliest, ties to the smaller marker, null last. Returns ``uri,
    index_admission_id, days_from_index, phase`` (``index`` for its episodes, else
    ``before`` or ``after`` by admission date), ``alcohol_related`` (``related`` of the
    episode) and ``columns``.
    """
    first = F.struct("admission_date", F.col("cis_marker").isNull(), "cis_marker")
    index = index_stays.groupBy("link_no").agg(F.min_by(F.struct("admission_date", "cis_marker"), first).alias("index"))
    # only the cohort's episodes are moved, and copies of an episode meet at its patient
    found = episodes.join(sent(index), "link_no").dropDuplicates(["link_no", "uri"])
    days = F.date_diff("admission_date", F.col("index.admission_date"))
    phase = F.when(F.col("cis_marker").eqNullSafe(F.col("index.cis_marker")), "index").when(days < 0, "before").otherwise("after")
    marker = F.coalesce(F.col("index.cis_marker").cast("string"), F.lit(""))
    return found.select("uri", F.concat(F.col("link_no").cast("string"), F.lit("-"), marker).alias("index_admission_id"),
                        days.alias("days_from_index"), phase.alias("phase"), related.alias("alcohol_related"), *columns)
