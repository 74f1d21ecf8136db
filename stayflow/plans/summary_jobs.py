"""Headline summaries of stays and episodes per year: activity, demography,
length of stay, waiting times, deaths, frequent diagnoses and procedures.

Quantiles are exact (Spark's ``percentile``, linear interpolation between
neighbours at position 1 + q(n-1)); the aggregation keeps one count per
distinct value, so a large group costs memory in proportion to its distinct
values, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.functions.expressions import DEATH_DISCHARGE_TYPES, clean_code, order_key, year_of
from stayflow.operators.stays import build_stays
from stayflow.plans.stay_jobs import ORDER_SQL, STAYS_SQL
from stayflow.schema import EPISODE_ORDER, PROCEDURE_SLOTS, STAY_KEY
from stayflow.sources.tables import read_episodes

TOP_CODES = 10


def stays_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per admission year: stays, patients, bed days, day cases, mean length
    of stay and stays with more than one episode."""
    stays = build_stays(read_episodes(spark, base_dir),
                        columns=["admission_date", "length_of_stay", "inpatient_daycase_identifier"],
                        keep_keys=True)
    return stays.groupBy(year_of("admission_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_distinct("link_no").alias("n_patients"),
        F.coalesce(F.sum("length_of_stay"), F.lit(0)).cast("bigint").alias("bed_days"),
        F.count(F.when(F.col("inpatient_daycase_identifier") == F.lit("D"), 1)).alias("n_daycase"),
        F.avg("length_of_stay").alias("mean_los"),
        F.count(F.when(F.col("n_episodes") > 1, 1)).alias("n_multi_episode"),
    )


STAYS_YEARLY_SUMMARY_SQL = f"""
SELECT CAST(year(admission_date) AS INT) AS year, count(*) AS n_stays, count(DISTINCT link_no) AS n_patients,
       CAST(COALESCE(sum(length_of_stay), 0) AS BIGINT) AS bed_days,
       count(*) FILTER (WHERE inpatient_daycase_identifier = 'D') AS n_daycase,
       avg(length_of_stay) AS mean_los, count(*) FILTER (WHERE n_episodes > 1) AS n_multi_episode
FROM ({STAYS_SQL}) GROUP BY 1
"""


def age_sex_profile_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays per admission year, ten-year age band and sex."""
    stays = build_stays(read_episodes(spark, base_dir), columns=["admission_date", "age_in_years", "sex"])
    band = (F.floor(F.col("age_in_years") / 10) * 10).cast("int")
    return stays.groupBy(year_of("admission_date").alias("year"), band.alias("age_band"), "sex").agg(
        F.count(F.lit(1)).alias("n_stays")
    )


AGE_SEX_PROFILE_BY_YEAR_SQL = f"""
SELECT CAST(year(admission_date) AS INT) AS year, CAST(10 * floor(age_in_years / 10) AS INT) AS age_band, sex,
       count(*) AS n_stays
FROM ({STAYS_SQL}) GROUP BY 1, 2, 3
"""


def length_of_stay_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distribution of stay length per first specialty."""
    stays = build_stays(read_episodes(spark, base_dir), columns=["specialty_first", "length_of_stay"])
    los = F.col("length_of_stay")
    return stays.where(los.isNotNull()).groupBy("specialty_first").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.avg(los).alias("mean_los"),
        F.percentile(los, 0.5).alias("median_los"),
        F.percentile(los, 0.9).alias("p90_los"),
        F.max(los).cast("bigint").alias("max_los"),
    )


LENGTH_OF_STAY_BY_SPECIALTY_SQL = f"""
SELECT specialty_first, count(*) AS n_stays, avg(length_of_stay) AS mean_los,
       quantile_cont(length_of_stay, 0.5) AS median_los, quantile_cont(length_of_stay, 0.9) AS p90_los,
       CAST(max(length_of_stay) AS BIGINT) AS max_los
FROM ({STAYS_SQL}) WHERE length_of_stay IS NOT NULL GROUP BY 1
"""


def waiting_time_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days waited by elective admissions per specialty and admission year."""
    e = read_episodes(spark, base_dir)
    waits = (
        e.where(F.col("waiting_list_date").isNotNull() & (F.col("days_waiting") >= 0))
        .select("uri", "specialty", "admission_date", "days_waiting")
        .dropDuplicates(["uri"])
    )
    days = F.col("days_waiting")
    return waits.groupBy("specialty", year_of("admission_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_waits"),
        F.percentile(days, 0.5).alias("median_days"),
        F.percentile(days, 0.9).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


WAITING_TIME_BY_SPECIALTY_SQL = """
WITH e AS (SELECT DISTINCT uri, specialty, admission_date, days_waiting FROM episodes
           WHERE waiting_list_date IS NOT NULL AND days_waiting >= 0)
SELECT specialty, CAST(year(admission_date) AS INT) AS year, count(*) AS n_waits,
       quantile_cont(days_waiting, 0.5) AS median_days, quantile_cont(days_waiting, 0.9) AS p90_days,
       max(days_waiting) AS max_days
FROM e GROUP BY 1, 2
"""


def in_hospital_deaths_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays and deaths per discharge year; a death is read from the last
    episode's discharge type. One aggregation on the stay key; re-sent copies
    cannot change a maximum or the last value, so none are removed."""
    e = read_episodes(spark, base_dir)
    last_type = F.max_by(F.trim(F.col("discharge_type")), F.struct(*order_key(*EPISODE_ORDER)))
    stays = e.groupBy(*STAY_KEY).agg(F.max("discharge_date").alias("discharge_date"), last_type.alias("_last"))
    death = F.coalesce(F.col("_last").isin(*DEATH_DISCHARGE_TYPES), F.lit(False))
    return (
        stays.where(F.col("discharge_date").isNotNull())
        .groupBy(year_of("discharge_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_stays"), F.count(F.when(death, 1)).alias("n_deaths"))
    )


IN_HOSPITAL_DEATHS_BY_YEAR_SQL = f"""
WITH s AS (
  SELECT link_no, cis_marker, max(discharge_date) AS discharge_date,
         last(trim(discharge_type) ORDER BY {ORDER_SQL}) AS last_type
  FROM (SELECT DISTINCT * FROM episodes) GROUP BY link_no, cis_marker
)
SELECT CAST(year(discharge_date) AS INT) AS year, count(*) AS n_stays,
       count(*) FILTER (WHERE last_type IN ('40', '41', '42', '43')) AS n_deaths
FROM s WHERE discharge_date IS NOT NULL GROUP BY 1
"""


def top_main_conditions_by_year(spark: SparkSession, base_dir: str, top: int = TOP_CODES) -> DataFrame:
    """The ``top`` most frequent cleaned main diagnosis codes per admission year.

    Counts are reduced to one row per (year, code) before ranking, so the
    ranking window sees at most the number of distinct codes per year.
    """
    e = read_episodes(spark, base_dir)
    code = clean_code("main_condition")
    d = e.select("uri", year_of("admission_date").alias("year"), code.alias("code")).where(
        F.col("code").isNotNull() & (F.col("code") != F.lit(""))
    ).dropDuplicates(["uri"])
    counts = d.groupBy("year", "code").agg(F.count(F.lit(1)).alias("n_episodes"))
    w = Window.partitionBy("year").orderBy(F.desc("n_episodes"), F.asc("code"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "year", "rank", "code", "n_episodes"
    )


TOP_MAIN_CONDITIONS_BY_YEAR_SQL = """
WITH e AS (SELECT DISTINCT uri, CAST(year(admission_date) AS INT) AS year,
                  replace(upper(trim(main_condition)), '.', '') AS code FROM episodes),
c AS (SELECT year, code, count(*) AS n_episodes FROM e WHERE code IS NOT NULL AND code <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY n_episodes DESC, code) AS INT) AS rank FROM c)
SELECT year, rank, code, n_episodes FROM r WHERE rank <= 10
"""


def operations_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procedures per code and admission year over the four procedure slots,
    with how many were the main procedure."""
    e = read_episodes(spark, base_dir).select("uri", "admission_date", *PROCEDURE_SLOTS).dropDuplicates(["uri"])
    slots = F.array(*[F.struct(F.col(c).alias("code"), F.lit(c == "main_operation").alias("main"))
                      for c in PROCEDURE_SLOTS])
    ops = e.select(year_of("admission_date").alias("year"), F.explode(slots).alias("op")).where(
        F.col("op.code").isNotNull() & (F.col("op.code") != F.lit(""))
    )
    return ops.groupBy("year", F.col("op.code").alias("code")).agg(
        F.count(F.lit(1)).alias("n_operations"), F.count(F.when(F.col("op.main"), 1)).alias("n_main")
    )


OPERATIONS_BY_YEAR_SQL = """
WITH e AS (SELECT DISTINCT uri, admission_date, main_operation, other_operation_1, other_operation_2,
                  other_operation_3 FROM episodes),
o AS (
  SELECT admission_date, main_operation AS code, 1 AS is_main FROM e
  UNION ALL SELECT admission_date, other_operation_1, 0 FROM e
  UNION ALL SELECT admission_date, other_operation_2, 0 FROM e
  UNION ALL SELECT admission_date, other_operation_3, 0 FROM e
)
SELECT CAST(year(admission_date) AS INT) AS year, code, count(*) AS n_operations,
       CAST(sum(is_main) AS BIGINT) AS n_main
FROM o WHERE code IS NOT NULL AND code <> '' GROUP BY 1, 2
"""


# Approximate and sampled views -------------------------------------------------

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
PATIENT_COUNT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTERS = 20


def approx_patients_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct patients admitted per year: one HyperLogLog++
    sketch per year, merged across tasks, so no patient list is shuffled.
    Repeated rows cannot change a distinct count."""
    e = read_episodes(spark, base_dir)
    return e.groupBy(year_of("admission_date").alias("year")).agg(
        F.approx_count_distinct("link_no", PATIENT_COUNT_RSD).cast("bigint").alias("n_patients_approx")
    )


def approx_los_quantiles_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stay length per first
    specialty, from a mergeable quantile sketch per group."""
    stays = build_stays(read_episodes(spark, base_dir), columns=["specialty_first", "length_of_stay"])
    q = F.percentile_approx("length_of_stay", [0.5, 0.9], QUANTILE_ACCURACY)
    return stays.where(F.col("length_of_stay").isNotNull()).groupBy("specialty_first").agg(
        F.count(F.lit(1)).alias("n_stays"), q.alias("_q")
    ).select(
        "specialty_first", "n_stays", F.col("_q")[0].cast("bigint").alias("median_los"),
        F.col("_q")[1].cast("bigint").alias("p90_los"),
    )


def approx_top_main_conditions(spark: SparkSession, base_dir: str, top: int = HEAVY_HITTERS) -> DataFrame:
    """The most frequent cleaned main diagnosis codes with their counts.

    The code vocabulary is small, so counting every code is as cheap as a
    sketch: the map-side aggregate emits one row per code per task. Re-sent
    copies are removed on (uri, code) first so they cannot inflate a count.
    """
    e = read_episodes(spark, base_dir)
    code = clean_code("main_condition")
    d = e.select("uri", code.alias("code")).where(F.col("code").isNotNull() & (F.col("code") != F.lit("")))
    counts = d.dropDuplicates(["uri"]).groupBy("code").agg(F.count(F.lit(1)).alias("n_approx"))
    return counts.orderBy(F.desc("n_approx"), F.asc("code")).limit(top)


def stays_sample_by_year(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable random sample of whole stays: each stay is kept when a
    seeded hash of its id falls below ``fraction``, independently of the
    others, so the same seed and input give the same sample on any cluster
    layout. Every admission year is sampled at the same rate."""
    stays = build_stays(read_episodes(spark, base_dir))
    draw = F.pmod(F.xxhash64(F.col("admission_id"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return stays.where(draw < F.lit(fraction)).withColumn("sample_year", year_of("admission_date"))
