"""Profiling, identifier and data-quality jobs over the episode extract.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; parameters have defaults so the job runs as it stands. The
``*_SQL`` constants state in plain SQL what the matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators import audits as A
from stayflow.operators.stays import build_stays, code_history
from stayflow.plans.stay_jobs import ORDER_SQL, STAYS_SQL
from stayflow.schema import ANALYSIS_COLUMNS, EPISODE_COLUMNS, EPISODE_FIELDS
from stayflow.sources.tables import read_episodes, table_path

EPISODES_DISTINCT_SQL = "(SELECT DISTINCT * FROM episodes)"


def column_usage_by_year(spark: SparkSession, base_dir: str,
                         column: str = "discharge_transfer_to_location") -> DataFrame:
    """Per admission year, the episodes with a value in ``column``."""
    return A.column_usage(read_episodes(spark, base_dir), column)


COLUMN_USAGE_BY_YEAR_SQL = """
SELECT CAST(year(admission_date) AS INT) AS year, count(DISTINCT uri) AS n_populated
FROM episodes WHERE discharge_transfer_to_location IS NOT NULL GROUP BY 1
"""


def column_fill_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and populated rows of every episode column, per admission year."""
    episodes = read_episodes(spark, base_dir).select(*EPISODE_COLUMNS)
    return A.column_fill(episodes, EPISODE_COLUMNS)


def _column_fill_sql() -> str:
    parts = []
    for name, dtype in EPISODE_FIELDS:
        test = f"{name} IS NOT NULL"
        if dtype.typeName() == "string":
            test += f" AND regexp_matches({name}, '\\S')"
        parts.append(f"SELECT '{name}' AS column_name, year, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {test}) AS n_filled FROM e GROUP BY year")
    return ("WITH e AS (SELECT DISTINCT *, CAST(year(admission_date) AS INT) AS year FROM episodes)\n"
            + "\nUNION ALL\n".join(parts))


# One aggregate per episode column, stacked: the profile without bit masks.
COLUMN_FILL_BY_YEAR_SQL = _column_fill_sql()


def episode_extract(spark: SparkSession, base_dir: str, n: int = 100_000) -> DataFrame:
    """The ``n`` episodes with the smallest record id, in patient and episode order."""
    return A.episode_extract(read_episodes(spark, base_dir), n)


EPISODE_EXTRACT_SQL = """
WITH d AS (SELECT DISTINCT * FROM episodes),
     k AS (SELECT * FROM d ORDER BY uri LIMIT 100000)
SELECT dr_postcode, sex, age_in_years, age_in_months, length_of_stay, location, specialty,
       admission_date, admission_type, discharge_date, discharge_type, main_condition,
       other_condition_1, other_condition_2, other_condition_3, other_condition_4, other_condition_5,
       main_operation, other_operation_1, other_operation_2, other_operation_3,
       inpatient_daycase_identifier, upi_number, link_no, cis_marker
FROM k ORDER BY link_no, admission_date, discharge_date NULLS LAST, admission, discharge, uri
"""


def episodes_analysis_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct episode in the wide column set, in patient and episode order."""
    return A.in_episode_order(read_episodes(spark, base_dir), ANALYSIS_COLUMNS)


EPISODES_ANALYSIS_EXTRACT_SQL = f"""
SELECT {', '.join(ANALYSIS_COLUMNS)} FROM (SELECT DISTINCT * FROM episodes)
ORDER BY link_no, admission_date, discharge_date NULLS LAST, admission, discharge, uri
"""


def episodes_per_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct episode with the number of episodes in its stay."""
    return A.with_episode_count(read_episodes(spark, base_dir))


EPISODES_PER_STAY_SQL = """
WITH d AS (SELECT DISTINCT uri, link_no, cis_marker FROM episodes)
SELECT uri, link_no, cis_marker, count(*) OVER (PARTITION BY link_no, cis_marker) AS n_episodes FROM d
"""


def upi_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct second identifiers per patient key seen on more than one episode."""
    return A.identifier_cardinality(read_episodes(spark, base_dir), "link_no", "upi_number")


UPI_PER_PATIENT_SQL = """
SELECT link_no, count(DISTINCT upi_number) AS n_distinct FROM episodes
GROUP BY link_no HAVING count(DISTINCT uri) > 1
"""


def patients_per_upi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct patient keys per second identifier seen on more than one episode."""
    return A.identifier_cardinality(read_episodes(spark, base_dir), "upi_number", "link_no")


PATIENTS_PER_UPI_SQL = """
SELECT upi_number, count(DISTINCT link_no) AS n_distinct FROM episodes
WHERE upi_number IS NOT NULL GROUP BY upi_number HAVING count(DISTINCT uri) > 1
"""


def _most_frequent(episodes: DataFrame, column: str) -> DataFrame:
    """A one-row frame holding the non-null ``column`` value on the most
    distinct episodes (smallest value on ties): a realistic lookup target."""
    counts = episodes.where(F.col(column).isNotNull()).groupBy(column).agg(F.count_distinct("uri").alias("_n"))
    return counts.agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(column))


def history_by_patient(spark: SparkSession, base_dir: str, link_no: int | None = None) -> DataFrame:
    """One patient's episodes by patient key; by default the patient with most episodes."""
    episodes = read_episodes(spark, base_dir)
    if link_no is None:
        keys = _most_frequent(episodes, "link_no")
    else:
        keys = spark.range(1).select(F.lit(link_no).cast("bigint").alias("link_no"))
    return A.patient_history(episodes, keys, "link_no")


HISTORY_BY_PATIENT_SQL = """
WITH c AS (SELECT link_no, count(DISTINCT uri) AS n FROM episodes GROUP BY link_no),
     k AS (SELECT link_no FROM c ORDER BY n DESC, link_no LIMIT 1)
SELECT DISTINCT uri, link_no, cis_marker, upi_number, age_in_years, dob,
       COALESCE(first_forename, '') || ' ' || COALESCE(surname, '') AS name, admission_date
FROM episodes WHERE link_no IN (SELECT link_no FROM k)
"""


def history_by_upi(spark: SparkSession, base_dir: str, upi_number: str | None = None) -> DataFrame:
    """All episodes carrying one second identifier; by default the one on most episodes."""
    episodes = read_episodes(spark, base_dir)
    if upi_number is None:
        keys = _most_frequent(episodes, "upi_number")
    else:
        keys = spark.range(1).select(F.lit(upi_number).cast("string").alias("upi_number"))
    return A.patient_history(episodes, keys, "upi_number")


HISTORY_BY_UPI_SQL = """
WITH c AS (SELECT upi_number, count(DISTINCT uri) AS n FROM episodes WHERE upi_number IS NOT NULL
           GROUP BY upi_number),
     k AS (SELECT upi_number FROM c ORDER BY n DESC, upi_number LIMIT 1)
SELECT DISTINCT uri, link_no, cis_marker, upi_number, age_in_years, dob,
       COALESCE(first_forename, '') || ' ' || COALESCE(surname, '') AS name, admission_date
FROM episodes WHERE upi_number IN (SELECT upi_number FROM k)
"""


def diagnosis_history_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay's main-diagnosis history and its length in characters."""
    return A.history_length(code_history(read_episodes(spark, base_dir), "main_condition"))


DIAGNOSIS_HISTORY_LENGTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM episodes),
h AS (
  SELECT link_no, cis_marker,
         string_agg(main_condition, '|' ORDER BY admission_date, discharge_date NULLS LAST, admission,
                    discharge, uri) FILTER (WHERE main_condition <> '') AS diag
  FROM d GROUP BY link_no, cis_marker)
SELECT link_no, cis_marker, diag, CAST(length(diag) AS INT) AS lengthchar FROM h
"""


def episode_columns_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The episode table's columns and types, from its schema alone."""
    return A.preview_table(spark, spark.read.parquet(table_path(base_dir, "episodes")))


def duplicate_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids on more than one row, and whether the copies are identical."""
    return A.duplicate_records(read_episodes(spark, base_dir).select(*EPISODE_COLUMNS))


DUPLICATE_RECORD_AUDIT_SQL = """
WITH r AS (SELECT uri, count(*) AS n_rows FROM episodes GROUP BY uri HAVING count(*) > 1),
     v AS (SELECT uri, count(*) AS n_versions FROM (SELECT DISTINCT * FROM episodes) GROUP BY uri)
SELECT r.uri, r.n_rows, v.n_versions FROM r JOIN v USING (uri)
"""


def length_of_stay_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes whose recorded length of stay disagrees with their dates."""
    return A.length_of_stay_mismatches(read_episodes(spark, base_dir))


LENGTH_OF_STAY_CONSISTENCY_SQL = """
SELECT DISTINCT uri, length_of_stay, CAST(discharge_date - admission_date AS INT) AS days,
       CAST(length_of_stay - (discharge_date - admission_date) AS INT) AS difference
FROM episodes
WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND length_of_stay IS NOT NULL
  AND length_of_stay <> discharge_date - admission_date
"""


def age_dob_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes whose recorded age disagrees with birth and admission dates."""
    return A.age_mismatches(read_episodes(spark, base_dir))


AGE_DOB_CONSISTENCY_SQL = """
WITH a AS (
  SELECT DISTINCT uri, dob, admission_date, age_in_years,
         CAST(year(admission_date) - year(dob)
              - CASE WHEN month(admission_date) < month(dob)
                       OR (month(admission_date) = month(dob) AND day(admission_date) < day(dob))
                     THEN 1 ELSE 0 END AS INT) AS computed_age
  FROM episodes WHERE dob IS NOT NULL AND age_in_years IS NOT NULL)
SELECT * FROM a WHERE age_in_years <> computed_age
"""


def name_variants_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients recorded under more than one name once case and blanks are ignored."""
    return A.name_variants(read_episodes(spark, base_dir))


# Text trimmed of surrounding white space, then lower-cased.
_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_FOLD_SQL = "lower(regexp_replace(" + _TRIM_SQL.format(c="coalesce({c}, '')") + ", '\\s+', ' ', 'g'))"

NAME_VARIANTS_PER_PATIENT_SQL = f"""
WITH n AS (SELECT DISTINCT link_no,
                  {_FOLD_SQL.format(c='first_forename')} || ' ' || {_FOLD_SQL.format(c='surname')} AS name
           FROM episodes)
SELECT link_no, count(*) AS n_names, list_sort(list(name)) AS names
FROM n WHERE name <> ' ' GROUP BY link_no HAVING count(*) > 1
"""


def patient_identifier_crosscheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients whose second identifiers, birth dates, sexes or surnames conflict."""
    return A.identifier_crosscheck(read_episodes(spark, base_dir))


_SURNAME_SQL = "lower(" + _TRIM_SQL.format(c="surname") + ")"

PATIENT_IDENTIFIER_CROSSCHECK_SQL = f"""
SELECT link_no, count(DISTINCT uri) AS n_episodes, count(DISTINCT upi_number) AS n_upi,
       count(DISTINCT dob) AS n_dob, count(DISTINCT sex) AS n_sex, count(DISTINCT {_SURNAME_SQL}) AS n_surname
FROM episodes GROUP BY link_no
HAVING count(DISTINCT upi_number) > 1 OR count(DISTINCT dob) > 1 OR count(DISTINCT sex) > 1
    OR count(DISTINCT {_SURNAME_SQL}) > 1
"""


def upi_per_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays whose episodes carry more than one second identifier."""
    return A.identifiers_per_stay(read_episodes(spark, base_dir))


UPI_PER_STAY_SQL = """
WITH p AS (SELECT DISTINCT link_no, cis_marker, upi_number FROM episodes WHERE upi_number IS NOT NULL)
SELECT CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '') AS admission_id,
       count(*) AS n_upi, list_sort(list(upi_number)) AS upis
FROM p GROUP BY link_no, cis_marker HAVING count(*) > 1
"""


def upi_changes_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients whose second identifier changes from one stay to the next."""
    stays = build_stays(read_episodes(spark, base_dir), columns=["admission_date", "upi_number"], keep_keys=True)
    return A.identifier_changes(stays)


UPI_CHANGES_OVER_TIME_SQL = f"""
WITH s AS (SELECT link_no, cis_marker, admission_date, upi_number FROM ({STAYS_SQL}) WHERE upi_number IS NOT NULL),
o AS (SELECT *, lag(upi_number) OVER (PARTITION BY link_no ORDER BY admission_date, cis_marker NULLS LAST) AS prev,
             row_number() OVER (PARTITION BY link_no ORDER BY admission_date, cis_marker NULLS LAST) AS k,
             count(*) OVER (PARTITION BY link_no) AS n
      FROM s)
SELECT link_no, max(upi_number) FILTER (WHERE k = 1) AS first_upi, max(upi_number) FILTER (WHERE k = n) AS last_upi,
       count(*) FILTER (WHERE prev <> upi_number) AS n_changes
FROM o GROUP BY link_no HAVING count(*) FILTER (WHERE prev <> upi_number) > 0
"""


def stay_marker_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients whose supplied stay numbers skip values or run out of date order."""
    return A.marker_gaps(read_episodes(spark, base_dir))


STAY_MARKER_GAPS_SQL = """
WITH m AS (SELECT link_no, cis_marker, min(admission_date) AS first_adm FROM episodes
           WHERE cis_marker IS NOT NULL GROUP BY link_no, cis_marker),
o AS (SELECT link_no, max(CASE WHEN EXISTS (SELECT 1 FROM m m2 WHERE m2.link_no = m.link_no
                                    AND m2.cis_marker > m.cis_marker AND m2.first_adm < m.first_adm)
                          THEN 1 ELSE 0 END) = 1 AS out_of_order,
             count(*) AS n_markers, max(cis_marker) AS max_marker, min(cis_marker) AS min_marker
      FROM m GROUP BY link_no)
SELECT link_no, n_markers, max_marker, (max_marker <> n_markers OR min_marker <> 1) AS has_gaps, out_of_order
FROM o WHERE max_marker <> n_markers OR min_marker <> 1 OR out_of_order
"""


def stay_date_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays with open or reversed episodes, gaps between episodes or no marker."""
    return A.stay_date_flags(read_episodes(spark, base_dir))


_STAY_ID_SQL = "CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '')"

STAY_DATE_ANOMALIES_SQL = f"""
WITH e AS (SELECT DISTINCT link_no, cis_marker, uri, admission_date, discharge_date, admission, discharge
           FROM episodes),
o AS (SELECT *, max(discharge_date) OVER (PARTITION BY link_no, cis_marker ORDER BY {ORDER_SQL}
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM e),
f AS (SELECT link_no, cis_marker, count(*) AS n_episodes, bool_or(discharge_date IS NULL) AS has_open,
             bool_or(coalesce(discharge_date < admission_date, false)) AS has_reversed,
             bool_or(coalesce(admission_date > latest_before, false)) AS has_gap, cis_marker IS NULL AS no_marker
      FROM o GROUP BY link_no, cis_marker)
SELECT {_STAY_ID_SQL} AS admission_id, n_episodes, has_open, has_reversed, has_gap, no_marker
FROM f WHERE has_open OR has_reversed OR has_gap OR no_marker
"""


def oversized_stays(spark: SparkSession, base_dir: str, min_episodes: int = 50) -> DataFrame:
    """Stays with at least ``min_episodes`` episodes, with their history length."""
    return A.oversized_stays(read_episodes(spark, base_dir), min_episodes)


def oversized_stays_sql(min_episodes: int = 50) -> str:
    """The oversized-stay list as SQL, for a given size threshold."""
    return f"""
WITH e AS (SELECT DISTINCT link_no, cis_marker, uri, admission_date, discharge_date, admission, discharge,
                  main_condition FROM episodes)
SELECT {_STAY_ID_SQL} AS admission_id, count(*) AS n_episodes, min(admission_date) AS first_admission,
       max(discharge_date) AS last_discharge,
       CAST(coalesce(length(string_agg(main_condition, '|' ORDER BY {ORDER_SQL})
                            FILTER (WHERE main_condition <> '')), 0) AS INT) AS history_chars
FROM e GROUP BY link_no, cis_marker HAVING count(*) >= {min_episodes}
"""


OVERSIZED_STAYS_SQL = oversized_stays_sql()
