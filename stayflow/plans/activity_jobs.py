"""Hospital activity jobs: bed days, census, transfers, readmissions, spells
and lookups of residence boards and diagnosis chapters.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. The ``*_SQL`` constants state in plain SQL what the matching job
returns; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.expressions import CANCER_ANY_PATTERN
from stayflow.operators import activity as A
from stayflow.operators import cohorts as C
from stayflow.operators.spells import build_spells
from stayflow.operators.stays import build_stays
from stayflow.plans.stay_jobs import ORDER_SQL, STAYS_SQL
from stayflow.sources.tables import read_clinical_codes, read_episodes, read_hospitals, read_postcodes

STAY_ID_SQL = "CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '')"
CLEAN_CODE_SQL = "replace(upper(trim({c})), '.', '')"


def hospital_activity_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hospital and discharge year: episodes, distinct stays and bed days, named."""
    return A.hospital_activity(read_episodes(spark, base_dir), read_hospitals(spark, base_dir))


HOSPITAL_ACTIVITY_BY_YEAR_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM episodes WHERE discharge_date IS NOT NULL),
a AS (
  SELECT location, CAST(year(discharge_date) AS INT) AS year, count(*) AS n_episodes,
         count(DISTINCT {STAY_ID_SQL}) AS n_stays,
         CAST(COALESCE(sum(length_of_stay), 0) AS BIGINT) AS bed_days
  FROM e GROUP BY 1, 2
)
SELECT a.location, a.year, h.hospital_name, a.n_episodes, a.n_stays, a.bed_days
FROM a LEFT JOIN hospitals h ON h.location = a.location
"""


def cross_boundary_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes treated outside the patient's residence board, per year and
    board pair: how much care each board provides to, and buys from, others."""
    return A.cross_boundary_flows(read_episodes(spark, base_dir))


CROSS_BOUNDARY_FLOWS_SQL = """
SELECT CAST(year(admission_date) AS INT) AS year, hbres_currentdate AS hb_residence,
       hbtreat_currentdate AS hb_treatment, count(DISTINCT uri) AS n_episodes, count(DISTINCT link_no) AS n_patients
FROM episodes
WHERE hbres_currentdate IS NOT NULL AND hbtreat_currentdate IS NOT NULL AND hbres_currentdate <> hbtreat_currentdate
GROUP BY 1, 2, 3
"""


def bed_days_by_board_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupied bed days per treating board and calendar year, split at year ends."""
    return A.bed_days_by_board_year(read_episodes(spark, base_dir))


BED_DAYS_BY_BOARD_YEAR_SQL = """
WITH e AS (SELECT DISTINCT uri, hbtreat_currentdate, admission_date, discharge_date FROM episodes
           WHERE discharge_date > admission_date),
n AS (
  SELECT hbtreat_currentdate,
         unnest(generate_series(CAST(admission_date AS TIMESTAMP),
                                CAST(discharge_date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
  FROM e
)
SELECT hbtreat_currentdate, CAST(year(night) AS INT) AS year, count(*) AS bed_days FROM n GROUP BY 1, 2
"""


def daily_occupancy_by_hospital(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midnight census per hospital and day."""
    return A.daily_occupancy(read_episodes(spark, base_dir))


DAILY_OCCUPANCY_BY_HOSPITAL_SQL = """
WITH e AS (SELECT DISTINCT uri, location, admission_date,
                  COALESCE(discharge_date, DATE '2025-01-01') AS leave FROM episodes
           WHERE location IS NOT NULL),
n AS (
  SELECT location, unnest(generate_series(CAST(admission_date AS TIMESTAMP),
                                          CAST(leave AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
  FROM e WHERE leave > admission_date
)
SELECT location, CAST(d AS DATE) AS day, count(*) AS occupied FROM n GROUP BY 1, 2
"""


def hospital_transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between hospitals within stays, by origin, destination and year."""
    return A.transfer_flows(read_episodes(spark, base_dir))


def transfer_flows_sql(column: str) -> str:
    """Moves between consecutive episodes of a stay whose ``column`` differs, as SQL."""
    return f"""
WITH e AS (SELECT DISTINCT * FROM episodes),
m AS (
  SELECT lag({column}) OVER (PARTITION BY link_no, cis_marker ORDER BY {ORDER_SQL}) AS from_{column},
         {column} AS to_{column}, CAST(year(admission_date) AS INT) AS year
  FROM e
)
SELECT from_{column}, to_{column}, year, count(*) AS n_transfers FROM m
WHERE from_{column} IS NOT NULL AND to_{column} IS NOT NULL AND from_{column} <> to_{column}
GROUP BY 1, 2, 3
"""


HOSPITAL_TRANSFER_FLOWS_SQL = transfer_flows_sql("location")


def specialty_transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Handovers between specialties within stays, by origin, destination and
    year: how patients move between clinical teams during one admission."""
    return A.transfer_flows(read_episodes(spark, base_dir), "specialty")


SPECIALTY_TRANSFER_FLOWS_SQL = transfer_flows_sql("specialty")


def first_cancer_stay_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's first stay with C in its main-diagnosis history. Only
    stays with a C-coded episode are reduced (no histories are built), then
    one aggregation per patient picks the earliest."""
    cohort = C.Cohort(CANCER_ANY_PATTERN, basis="any")
    stays = C.cohort_stays(read_episodes(spark, base_dir), cohort, firsts=("age_in_years",), keep_keys=True)
    return A.first_stay_per_patient(stays)


FIRST_CANCER_STAY_PER_PATIENT_SQL = f"""
WITH s AS (SELECT * FROM ({STAYS_SQL}) WHERE regexp_matches(main_condition, 'C')),
r AS (
  SELECT *, row_number() OVER (PARTITION BY link_no ORDER BY admission_date, cis_marker NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY link_no) AS n_cancer_stays
  FROM s
)
SELECT link_no, admission_id, admission_date, age_in_years, n_cancer_stays FROM r WHERE rn = 1
"""


def multimorbidity_by_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stay: distinct known diagnosis codes and chapters, and unknown codes."""
    return A.multimorbidity(read_episodes(spark, base_dir), read_clinical_codes(spark, base_dir))


_SLOTS_SQL = ", ".join(["main_condition"] + [f"other_condition_{i}" for i in range(1, 6)])

MULTIMORBIDITY_BY_STAY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM episodes),
k AS (SELECT code, min(chapter) AS chapter FROM clinical_codes WHERE scheme = 'diagnosis' GROUP BY code),
c AS (
  SELECT link_no, cis_marker, {CLEAN_CODE_SQL.format(c="code")} AS code
  FROM (SELECT link_no, cis_marker, unnest([{_SLOTS_SQL}]) AS code FROM e)
),
j AS (SELECT c.link_no, c.cis_marker, c.code, k.code IS NOT NULL AS known, k.chapter
      FROM c LEFT JOIN k ON k.code = c.code WHERE c.code IS NOT NULL AND c.code <> ''),
s AS (SELECT DISTINCT link_no, cis_marker FROM e)
SELECT {STAY_ID_SQL.replace('link_no', 's.link_no').replace('cis_marker', 's.cis_marker')} AS admission_id,
       count(DISTINCT j.code) FILTER (WHERE j.known) AS n_codes,
       count(DISTINCT j.chapter) FILTER (WHERE j.known) AS n_chapters,
       count(DISTINCT j.code) FILTER (WHERE NOT j.known) AS n_unknown
FROM s LEFT JOIN j ON j.link_no = s.link_no AND j.cis_marker IS NOT DISTINCT FROM s.cis_marker
GROUP BY s.link_no, s.cis_marker
"""


def stays_by_chapter_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays per chapter of the first main condition and admission year."""
    return A.stays_by_chapter_year(read_episodes(spark, base_dir), read_clinical_codes(spark, base_dir))


STAYS_BY_CHAPTER_YEAR_SQL = f"""
WITH e AS (SELECT DISTINCT *, {CLEAN_CODE_SQL.format(c="main_condition")} AS code FROM episodes),
k AS (SELECT code, min(chapter) AS chapter FROM clinical_codes WHERE scheme = 'diagnosis' GROUP BY code),
s AS (
  SELECT link_no, cis_marker, min(admission_date) AS admission_date,
         first(code ORDER BY {ORDER_SQL}) FILTER (WHERE code IS NOT NULL AND code <> '') AS code
  FROM e GROUP BY link_no, cis_marker
)
SELECT COALESCE(k.chapter, 'unknown') AS chapter, CAST(year(s.admission_date) AS INT) AS year,
       count(*) AS n_stays
FROM s LEFT JOIN k ON k.code = s.code GROUP BY 1, 2
"""


def readmissions_within_28_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per discharge year: stays, and stays followed by a readmission within 28 days.
    A stay's dates are a plain minimum and maximum over its episodes (re-sent
    copies cannot change either), so no episode lists are gathered."""
    stays = read_episodes(spark, base_dir).groupBy("link_no", "cis_marker").agg(
        F.min("admission_date").alias("admission_date"), F.max("discharge_date").alias("discharge_date"))
    return A.readmissions(stays, 28)


READMISSIONS_WITHIN_28_DAYS_SQL = f"""
WITH s AS (
  SELECT *, lead(admission_date) OVER (PARTITION BY link_no ORDER BY admission_date, cis_marker NULLS LAST)
         AS next_admission
  FROM ({STAYS_SQL})
)
SELECT CAST(year(discharge_date) AS INT) AS year, count(*) AS n_stays,
       CAST(sum(CASE WHEN next_admission - discharge_date BETWEEN 0 AND 28 THEN 1 ELSE 0 END) AS BIGINT)
         AS n_readmitted
FROM s WHERE discharge_date IS NOT NULL GROUP BY 1
"""


def stays_by_board_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays by residence board of their first postcode and admission year."""
    stays = build_stays(read_episodes(spark, base_dir), columns=["admission_date", "dr_postcode"])
    return A.stays_by_board_year(stays, read_postcodes(spark, base_dir))


STAYS_BY_BOARD_YEAR_SQL = f"""
WITH d AS (SELECT regexp_replace(upper(postcode), '\\s', '', 'g') AS pc, min(hb_residence) AS hb_residence
           FROM postcode_directory GROUP BY 1),
s AS (SELECT regexp_replace(upper(dr_postcode), '\\s', '', 'g') AS pc, admission_date FROM ({STAYS_SQL}))
SELECT COALESCE(d.hb_residence, 'unknown') AS hb_residence, CAST(year(s.admission_date) AS INT) AS year,
       count(*) AS n_stays
FROM s LEFT JOIN d ON d.pc = s.pc GROUP BY 1, 2
"""


def location_spells_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay split into runs of consecutive episodes at one location."""
    return build_spells(read_episodes(spark, base_dir), "location")


def specialty_spells_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay split into runs of consecutive episodes under one specialty."""
    return build_spells(read_episodes(spark, base_dir), "specialty")


def consultant_spells_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay split into runs of consecutive episodes under one consultant."""
    return build_spells(read_episodes(spark, base_dir), "consultant_hcp_responsible")


def spells_sql(by: str) -> str:
    """SQL of the spells of ``by``: runs of consecutive equal values within a stay."""
    return f"""
WITH e AS (SELECT DISTINCT link_no, cis_marker, uri, admission_date, discharge_date, admission, discharge,
                           {by}, length_of_stay FROM episodes),
m AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR {by} IS DISTINCT FROM lag({by}) OVER w THEN 1 ELSE 0 END AS st
  FROM e WINDOW w AS (PARTITION BY link_no, cis_marker ORDER BY {ORDER_SQL})
),
n AS (
  SELECT *, sum(st) OVER (PARTITION BY link_no, cis_marker ORDER BY {ORDER_SQL}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_no
  FROM m
)
SELECT {STAY_ID_SQL} AS admission_id, CAST(spell_no AS INT) AS spell_no, any_value({by}) AS {by},
       min(admission_date) AS start_date, max(discharge_date) AS end_date, count(*) AS n_episodes,
       CAST(sum(length_of_stay) AS BIGINT) AS length_of_stay
FROM n GROUP BY link_no, cis_marker, spell_no
"""


LOCATION_SPELLS_SQL = spells_sql("location")
SPECIALTY_SPELLS_SQL = spells_sql("specialty")
CONSULTANT_SPELLS_SQL = spells_sql("consultant_hcp_responsible")
