"""Jobs that build, store and query the stay table.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. The ``*_SQL`` constants state, in plain SQL over tables
registered under their names, what the matching job returns; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators import cohorts as C
from stayflow.operators.stays import STAY_COLUMNS, build_stays
from stayflow.sources.storage import materialise
from stayflow.sources.tables import (
    drop_table,
    list_tables,
    preview_columns,
    read_episodes,
    save_table,
    store_table,
)

STAYS_TABLE = "stays"

# Episode order as SQL, and the stay rollup written with ordered aggregates.
ORDER_SQL = "admission_date, discharge_date NULLS LAST, admission, discharge, uri"


def _hist(col: str, name: str | None = None) -> str:
    return f"string_agg({col}, '|' ORDER BY {ORDER_SQL}) FILTER (WHERE {col} <> '') AS {name or col}"


def _first(col: str, name: str | None = None) -> str:
    return f"first({col} ORDER BY {ORDER_SQL}) AS {name or col}"


def stays_sql(source: str = "episodes") -> str:
    """The stay rollup over the episodes of ``source`` (a table name or a parenthesised query)."""
    return f"""
WITH e AS (SELECT DISTINCT * FROM {source})
SELECT CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '') AS admission_id,
  {_first('upi_number')}, min(admission_date) AS admission_date, max(discharge_date) AS discharge_date,
  {_first('admission_type')}, {_first('discharge_type')},
  CAST(sum(length_of_stay) AS BIGINT) AS length_of_stay, {_first('dr_postcode')}, {_first('sex')},
  {_first('age_in_years')}, {_first('age_in_months')}, {_first('inpatient_daycase_identifier')},
  {_first('location', 'location_first')}, {_hist('location', 'location_string')},
  {_first('specialty', 'specialty_first')}, {_hist('specialty', 'specialty_string')},
  {_hist('main_condition')}, {_hist('other_condition_1')}, {_hist('other_condition_2')},
  {_hist('other_condition_3')}, {_hist('other_condition_4')}, {_hist('other_condition_5')},
  {_hist('main_operation')}, {_hist('other_operation_1')}, {_hist('other_operation_2')},
  {_hist('other_operation_3')},
  link_no, cis_marker, count(*) AS n_episodes
FROM e GROUP BY link_no, cis_marker
"""


STAYS_SQL = stays_sql()

STAYS_BUILD_SQL = f"SELECT {', '.join(STAY_COLUMNS)} FROM ({STAYS_SQL})"

ALCOHOL_SQL_PATTERN = C.ALCOHOL_PATTERN


def _any_slot(pattern: str) -> str:
    slots = ["main_condition"] + [f"other_condition_{i}" for i in range(1, 6)]
    return "(" + " OR ".join(f"regexp_matches({s}, '{pattern}')" for s in slots) + ")"


PERIOD_SQL = "DATE '1997-04-01' AND DATE '2006-03-31'"

STAYS_CANCER_BY_YEAR_SQL = f"""
SELECT CAST(year(admission_date) AS INT) AS year, count(*) AS n_stays FROM ({STAYS_SQL})
WHERE admission_date BETWEEN {PERIOD_SQL} AND regexp_matches(main_condition, 'C5')
GROUP BY 1
"""

STAYS_CANCER_EITHER_END_SQL = f"""
SELECT count(*) AS n_stays FROM ({STAYS_SQL})
WHERE (admission_date BETWEEN {PERIOD_SQL} OR discharge_date BETWEEN {PERIOD_SQL})
  AND regexp_matches(main_condition, 'C5')
"""

STAYS_OVERLAPPING_PERIOD_SQL = f"""
SELECT count(*) AS n_stays FROM ({STAYS_SQL})
WHERE admission_date <= DATE '2006-03-31'
  AND (discharge_date >= DATE '1997-04-01' OR discharge_date IS NULL)
  AND regexp_matches(main_condition, 'C5')
"""

STAYS_ALCOHOL_BY_YEAR_SQL = f"""
SELECT CAST(year(admission_date) AS INT) AS year, count(*) AS n_stays FROM ({STAYS_SQL})
WHERE discharge_date BETWEEN {PERIOD_SQL} AND sex IS NOT NULL AND sex <> '9'
  AND {_any_slot(ALCOHOL_SQL_PATTERN)}
GROUP BY 1
"""

STAYS_CANCER_LIST_SQL = f"""
SELECT admission_id, admission_date, discharge_date, dr_postcode FROM ({STAYS_SQL})
WHERE discharge_date BETWEEN {PERIOD_SQL} AND regexp_matches(main_condition, 'C')
"""


def stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stay table built from the episode extract (not stored)."""
    return build_stays(read_episodes(spark, base_dir))


def stays_build(spark: SparkSession, base_dir: str, table: str = STAYS_TABLE) -> DataFrame:
    """Build the stay table from every episode, store it as catalog table
    ``table`` (replacing an earlier one) and return the stored rows."""
    store_table(build_stays(read_episodes(spark, base_dir)), table)
    return spark.table(table)


def stays_cancer_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays admitted in the study period with C5 in the main-diagnosis history, by admission year."""
    return C.count_cohort_stays(read_episodes(spark, base_dir), C.C5_ADMITTED)


def stays_cancer_either_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """C5 stays admitted or discharged in the study period: one count."""
    return C.total_cohort_stays(read_episodes(spark, base_dir), C.C5_EITHER_END)


def stays_overlapping_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """C5 stays overlapping the study period at all, spanning stays included: one count."""
    return C.total_cohort_stays(read_episodes(spark, base_dir), C.C5_OVERLAPPING)


def stays_alcohol_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alcohol-related stays discharged in the study period (sex not 9), by admission year."""
    return C.count_cohort_stays(read_episodes(spark, base_dir), C.ALCOHOL_DISCHARGED)


def stays_cancer_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays discharged in the study period whose main-diagnosis history contains C."""
    return C.cohort_stays(read_episodes(spark, base_dir), C.C_DISCHARGED, firsts=("dr_postcode",))


def stays_table_roundtrip(spark: SparkSession, base_dir: str, table: str = "stays_roundtrip") -> DataFrame:
    """Store the stay table under ``table``, confirm it is listed and that a
    zero-row preview shows the 26 columns, read it back, and drop it once the
    rows read back are safely materialised."""
    store_table(build_stays(read_episodes(spark, base_dir)), table)
    if table not in list_tables(spark):
        raise RuntimeError(f"stored table {table} is not listed")
    if [f.name for f in preview_columns(spark.table(table))] != STAY_COLUMNS:
        raise RuntimeError(f"stored table {table} does not have the stay columns")
    rows = materialise(spark.table(table))
    drop_table(spark, table)
    return rows


def store_stays_by_year(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Build the stay table and store it as catalog table ``table`` partitioned
    by calendar year of admission (``admission_year``), replacing any earlier
    table; returns the stored table."""
    built = build_stays(read_episodes(spark, base_dir)).withColumn(
        "admission_year", F.year("admission_date").cast("int")
    )
    # rows of one year go to few tasks, so each year has few files
    save_table(spark, built.hint("rebalance", "admission_year").write.partitionBy("admission_year").format("parquet"), table)
    return spark.table(table)


def stays_store_by_year(spark: SparkSession, base_dir: str, year: int = 2000,
                        table: str = "stays_by_year") -> DataFrame:
    """Store the stay table partitioned by admission year (overwriting) and
    read back one year; the filter on the partition column prunes every other
    year's files."""
    stored = store_stays_by_year(spark, base_dir, table)
    return stored.where(F.col("admission_year") == F.lit(year)).select(*STAY_COLUMNS, "admission_year")


def stays_store_by_year_sql(year: int = 2000) -> str:
    """One stored admission year of the stay table, as SQL over the episodes."""
    return (f"SELECT {', '.join(STAY_COLUMNS)}, CAST(year(admission_date) AS INT) AS admission_year "
            f"FROM ({STAYS_SQL}) WHERE year(admission_date) = {year}")


STAYS_STORE_BY_YEAR_SQL = stays_store_by_year_sql()


def stays_cancer_by_year_from_store(spark: SparkSession, base_dir: str, table: str = "stays_by_admission_year",
                                    rebuild: bool = True) -> DataFrame:
    """The C5 admissions question answered from the stored, year-partitioned
    stay table, the way a team reuses the rollup: the admission period is also
    stated on the partition column, so only the period's years are read, and
    the answer is a filtered count with no rollup and no shuffle of episodes.
    ``rebuild=False`` uses the table as it was stored before."""
    stored = store_stays_by_year(spark, base_dir, table) if rebuild else spark.table(table)
    lo, hi = C.C5_ADMITTED.period
    in_years = F.col("admission_year").between(F.lit(lo.year), F.lit(hi.year))
    return C.stay_counts(stored.where(in_years), C.C5_ADMITTED)
