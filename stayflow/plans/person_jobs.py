"""Jobs about persons and where they live: one stay history a person, whole histories
of a cohort, current geographies, and a release for outside researchers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stayflow.functions.expressions import any_matches
from stayflow.operators import cohorts as C
from stayflow.operators.persons import cohort_histories, stays_by_person
from stayflow.operators.release import GEOGRAPHY, pseudonym, release_stays, with_current_geography
from stayflow.operators.risk import emergency_risk
from stayflow.operators.stays import STAY_COLUMNS, build_stays
from stayflow.plans.derived_jobs import PATIENT_LINK_COMPONENTS_SQL
from stayflow.plans.stay_jobs import PERIOD_SQL, STAYS_SQL, _any_slot
from stayflow.schema import ANALYSIS_COLUMNS, DIAGNOSIS_SLOTS
from stayflow.sources.tables import read_episodes, read_postcodes, store_table


def stays_by_person_build(spark: SparkSession, base_dir: str, table: str = "stays_by_person") -> DataFrame:
    """Store the stay table with a person and the person's stay numbers, replacing an
    earlier one, and return the stored rows."""
    store_table(stays_by_person(read_episodes(spark, base_dir)), table)
    return spark.table(table)


STAYS_BY_PERSON_SQL = f"""
SELECT p.person_id, CAST(row_number() OVER (PARTITION BY p.person_id ORDER BY s.admission_date NULLS LAST,
  s.discharge_date NULLS LAST, s.link_no, s.cis_marker NULLS LAST) AS INT) AS person_stay_no,
  {', '.join(f's.{c}' for c in STAY_COLUMNS)}
FROM ({STAYS_SQL}) s JOIN ({PATIENT_LINK_COMPONENTS_SQL}) p USING (link_no)
"""


def alcohol_cohort_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every episode of everyone in the alcohol cohort, from before, during and after
    their first alcohol-related stay."""
    episodes = read_episodes(spark, base_dir)
    index = C.cohort_stays(episodes, C.ALCOHOL_DISCHARGED, keep_keys=True)
    related = any_matches(DIAGNOSIS_SLOTS, C.ALCOHOL_DISCHARGED.pattern)
    return cohort_histories(episodes, index, ANALYSIS_COLUMNS, related)


ALCOHOL_COHORT_HISTORIES_SQL = f"""
WITH i AS (
  SELECT link_no, cis_marker AS index_marker, admission_id, admission_date AS index_date FROM ({STAYS_SQL})
  WHERE discharge_date BETWEEN {PERIOD_SQL} AND sex <> '9' AND {_any_slot(C.ALCOHOL_PATTERN)}
  QUALIFY row_number() OVER (PARTITION BY link_no ORDER BY admission_date, cis_marker NULLS LAST) = 1
)
SELECT e.uri, i.admission_id AS index_admission_id, CAST(e.admission_date - i.index_date AS INT) AS days_from_index,
  CASE WHEN e.cis_marker IS NOT DISTINCT FROM i.index_marker THEN 'index'
       WHEN e.admission_date < i.index_date THEN 'before' ELSE 'after' END AS phase,
  COALESCE({' OR '.join(f"COALESCE(regexp_matches(e.{c}, '{C.ALCOHOL_PATTERN}'), false)" for c in DIAGNOSIS_SLOTS)}, false)
    AS alcohol_related, {', '.join(f'e.{c}' for c in ANALYSIS_COLUMNS)}
FROM (SELECT DISTINCT * FROM episodes) e JOIN i USING (link_no)
"""


def stays_current_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stay with the area and deprivation of its first postcode, as the directory
    has them now."""
    stays = build_stays(read_episodes(spark, base_dir), columns=["admission_id", "admission_date", "dr_postcode"])
    return with_current_geography(stays, read_postcodes(spark, base_dir)).drop("dr_postcode")


STAYS_CURRENT_GEOGRAPHY_SQL = f"""
WITH d AS (
  SELECT *, upper(regexp_replace(postcode, '\\s', '', 'g')) AS clean FROM postcode_directory
  QUALIFY row_number() OVER (PARTITION BY clean ORDER BY date_introduced DESC, postcode) = 1
)
SELECT s.admission_id, s.admission_date, {', '.join(f'd.{c}' for c in GEOGRAPHY)}
FROM ({STAYS_SQL}) s LEFT JOIN d ON d.clean = upper(regexp_replace(s.dr_postcode, '\\s', '', 'g'))
"""


def research_release_build(spark: SparkSession, base_dir: str, secret: str = "demo", k: int = 5,
                           table: str = "research_release") -> DataFrame:
    """Store the release, replacing an earlier one, and return it. The key from study
    ids to patients goes to a table of its own, which stays in the house."""
    episodes = read_episodes(spark, base_dir)
    store_table(release_stays(episodes, read_postcodes(spark, base_dir), secret, k), table)
    patients = episodes.select("link_no").distinct()
    store_table(patients.select(pseudonym(patients["link_no"], secret).alias("study_id"), "link_no"), f"{table}_key")
    return spark.table(table)


def emergency_admission_risk(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Each patient's risk of an emergency admission in the year from ``day``."""
    return emergency_risk(read_episodes(spark, base_dir), day)
