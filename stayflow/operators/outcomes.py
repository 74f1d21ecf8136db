"""Deaths against those expected for a hospital's patients, and recent activity whose
records are still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.expressions import DEATH_DISCHARGE_TYPES, clean_code, non_blank, order_key, year_of
from stayflow.operators.activity import diagnosis_lookup
from stayflow.schema import EPISODE_ORDER, STAY_KEY

#: Admission types that are emergencies.
EMERGENCY_TYPES = ("20", "39")


def standardised_mortality(episodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Deaths per hospital and discharge year, and how many there would be at the
    average risk of the same kind of patient: ``location, year, n_stays, n_deaths,
    expected_deaths, ratio``.

    Patients are of the same kind if ten-year age band, sex, diagnosis chapter and
    whether they came as an emergency agree, nulls included. Their risk is the share
    of deaths over all hospitals and years. Stays are counted by hospital, year and kind
    before risks are looked up, so no kind of patient is gathered in one task.
    """
    first = F.struct(*order_key(*EPISODE_ORDER))
    code = clean_code("main_condition")
    stays = episodes.groupBy(*STAY_KEY).agg(
        F.max("discharge_date").alias("discharge_date"), F.max_by(F.trim("discharge_type"), first).alias("last_type"),
        F.min_by("location", first).alias("location"), F.min_by("age_in_years", first).alias("age"),
        F.min_by("sex", first).alias("sex"), F.min_by("admission_type", first).alias("admission_type"),
        F.min_by(code, F.when(non_blank(code), first)).alias("code")).where("discharge_date is not null")
    chaptered = stays.join(diagnosis_lookup(codes), "code", "left")
    kind = ["age_band", "sex", "chapter", "emergency"]
    counts = chaptered.groupBy(
        "location", year_of("discharge_date").alias("year"), (F.floor(F.col("age") / 10) * 10).alias("age_band"), "sex",
        F.coalesce("chapter", F.lit("unknown")).alias("chapter"),
        F.coalesce(F.col("admission_type").between(*EMERGENCY_TYPES), F.lit(False)).alias("emergency"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_type").isin(*DEATH_DISCHARGE_TYPES)).alias("deaths"))
    alike = Window.partitionBy(*kind)
    expected = F.col("n") * F.sum("deaths").over(alike) / F.sum("n").over(alike)
    return counts.withColumn("expected", expected).groupBy("location", "year").agg(
        F.sum("n").alias("n_stays"), F.sum("deaths").alias("n_deaths"), F.sum("expected").alias("expected_deaths")).withColumn(
        "ratio", F.when(F.col("expected_deaths") > 0, F.col("n_deaths") / F.col("expected_deaths")))


def forecast_late_records(episodes: DataFrame) -> DataFrame:
    """Episodes of each discharge month so far, and how many there will be once all
    records are in: ``month, n_received, n_expected, completeness``.

    A record's delay is the number of months from discharge to its arrival. Growth from
    one delay to the next is taken from all months old enough to show it, and a month
    is expected to grow as they did at every delay that it has yet to reach. Episodes
    are reduced to counts by month and delay first; the rest works on those.
    """
    def months(date: str) -> Column:
        return F.year(date) * 12 + F.month(date)

    records = episodes.select("uri", months("discharge_date").alias("m"), months("date_record_inserted").alias("arrived")
                              ).dropDuplicates(["uri"])
    counts = records.groupBy("m", "arrived").agg(F.count(F.lit(1)).alias("n"))
    latest = counts.select(F.max("arrived")).scalar()
    aged = counts.where("m is not null").withColumn("age", latest - F.col("m")).where("age >= 0").withColumn(
        "delay", F.greatest(F.col("arrived") - F.col("m"), F.lit(0)))
    # n records count towards each delay from their own up to their month's age
    changes = aged.select(F.explode(F.array(
        F.struct(F.col("delay").alias("d"), F.col("n").alias("upto"), F.lit(0).cast("long").alias("before")),
        F.struct((F.col("delay") + 1).alias("d"), F.lit(0).cast("long").alias("upto"), F.col("n").alias("before")),
        F.struct((F.col("age") + 1).alias("d"), (-F.col("n")).alias("upto"), (-F.col("n")).alias("before")))).alias("x")
    ).select("x.*").groupBy("d").agg(F.sum("upto").alias("upto"), F.sum("before").alias("before"))
    so_far = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)  # a row for each month at most
    totals = changes.select("d", F.sum("upto").over(so_far).alias("upto"), F.sum("before").over(so_far).alias("before"))
    growth = totals.where("before > 0").select(F.collect_list(F.struct("d", (F.col("upto") / F.col("before")).alias("g")))).scalar()
    received = aged.groupBy("m", "age").agg(F.sum("n").alias("n_received")).withColumn("growth", growth)
    expected = F.aggregate(F.array_sort(F.filter("growth", lambda x: x["d"] > F.col("age"))), F.col("n_received").cast("double"),
                           lambda total, x: total * x["g"])
    month = F.make_date(F.floor((F.col("m") - 1) / 12).cast("int"), ((F.col("m") - 1) % 12 + 1).cast("int"), F.lit(1))
    return received.select(month.alias("month"), "n_received", expected.alias("n_expected")).withColumn(
        "completeness", F.col("n_received") / F.col("n_expected"))
