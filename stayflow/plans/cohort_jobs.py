"""Cohort jobs at episode grain, and the general parameterised cohort count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stayflow.functions.expressions import ALCOHOL_PATTERN, CANCER_C5_PATTERN, STUDY_PERIOD
from stayflow.operators import cohorts as C
from stayflow.plans.stay_jobs import PERIOD_SQL, STAYS_SQL, _any_slot
from stayflow.sources.tables import read_episodes

EPISODES_CANCER_BY_YEAR_SQL = f"""
SELECT CAST(year(admission_date) AS INT) AS year,
       count(DISTINCT CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '')) AS n_stays
FROM episodes
WHERE admission_date BETWEEN {PERIOD_SQL} AND regexp_matches(main_condition, 'C5')
GROUP BY 1
"""

# Each episode first learns whether its stay has an alcohol-coded episode
# discharged in the period.
EPISODES_ALCOHOL_BY_YEAR_SQL = f"""
WITH flagged AS (
  SELECT link_no, cis_marker, sex, admission_date, discharge_date,
         bool_or(discharge_date BETWEEN {PERIOD_SQL} AND {_any_slot(ALCOHOL_PATTERN)})
           OVER (PARTITION BY link_no, cis_marker) AS alcohol_stay
  FROM episodes WHERE cis_marker IS NOT NULL
)
SELECT CAST(year(admission_date) AS INT) AS year, count(DISTINCT (link_no, cis_marker)) AS n_stays
FROM flagged
WHERE alcohol_stay AND sex <> '9' AND discharge_date BETWEEN {PERIOD_SQL}
GROUP BY ALL
"""

EPISODES_CANCER_STAY_LIST_SQL = f"""
WITH q AS (
  SELECT DISTINCT link_no, cis_marker FROM episodes
  WHERE discharge_date BETWEEN {PERIOD_SQL} AND regexp_matches(main_condition, 'C')
), r AS (
  SELECT e.link_no, e.cis_marker, min(admission_date) AS start_cis, max(discharge_date) AS end_cis,
         first(hbres_currentdate ORDER BY admission_date, discharge_date NULLS LAST, admission, discharge, uri) AS hb
  FROM episodes e JOIN q ON e.link_no = q.link_no AND e.cis_marker = q.cis_marker
  GROUP BY e.link_no, e.cis_marker
)
SELECT CAST(link_no AS VARCHAR) || '-' || CAST(cis_marker AS VARCHAR) AS admission_id, start_cis, end_cis, hb
FROM r WHERE end_cis BETWEEN {PERIOD_SQL}
"""


def episodes_cancer_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stays among episodes admitted in the study period with a C5
    main diagnosis, by each episode's admission year."""
    return C.episode_stay_counts(read_episodes(spark, base_dir), C.C5_ADMITTED)


def episodes_alcohol_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stays among period-discharged episodes (sex not 9) whose stay
    holds an alcohol-coded episode discharged in the period, by episode admission year."""
    return C.episode_stay_counts_by_stay_match(read_episodes(spark, base_dir), C.ALCOHOL_DISCHARGED)


def episodes_cancer_stay_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays with a C-coded episode discharged in the study period, rolled up
    over all their episodes, kept when they end in the period."""
    return C.list_stays_from_episodes(read_episodes(spark, base_dir), C.C_DISCHARGED)


def cohort_counts(
    spark: SparkSession,
    base_dir: str,
    pattern: str = CANCER_C5_PATTERN,
    slots: tuple[str, ...] = ("main_condition",),
    period: tuple[dt.date | str, dt.date | str] = STUDY_PERIOD,
    basis: str = "admission",
    exclude_sex9: bool = False,
    grain: str = "stay",
) -> DataFrame:
    """General cohort count by admission year at stay or episode grain. The period's ends
    are dates, or dates written out like ``1 April 1997``."""
    cohort = C.Cohort(pattern, tuple(slots), period, basis, exclude_sex9)
    episodes = read_episodes(spark, base_dir)
    if grain == "stay":
        return C.count_cohort_stays(episodes, cohort)
    if grain == "episode":
        return C.episode_stay_counts(episodes, cohort)
    raise ValueError(f"grain must be 'stay' or 'episode', not {grain!r}")


COHORT_COUNTS_SQL = f"""
SELECT CAST(year(admission_date) AS INT) AS year, count(*) AS n_stays FROM ({STAYS_SQL})
WHERE admission_date BETWEEN {PERIOD_SQL} AND regexp_matches(main_condition, 'C5')
GROUP BY 1
"""
