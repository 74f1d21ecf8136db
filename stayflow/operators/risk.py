"""Each patient's risk of an emergency admission in the coming year, from their
hospital history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import DEATH_DISCHARGE_TYPES, order_key
from stayflow.operators.outcomes import EMERGENCY_TYPES
from stayflow.schema import EPISODE_ORDER, STAY_KEY

SIGNS = ["stays", "emergencies", "recent_stays", "recent_emergencies", "days_in_hospital", "since_last", "age"]


def _stays(episodes: DataFrame) -> DataFrame:
    first = F.struct(*order_key(*EPISODE_ORDER))
    return episodes.groupBy(*STAY_KEY).agg(
        F.min("admission_date").alias("start"), F.max("discharge_date").alias("end"), F.min_by("age_in_years", first).alias("age"),
        F.coalesce(F.min_by("admission_type", first).between(*EMERGENCY_TYPES), F.lit(False)).alias("emergency"),
        F.coalesce(F.max_by(F.trim("discharge_type"), first).isin(*DEATH_DISCHARGE_TYPES), F.lit(False)).alias("died"))


def _history(episodes: DataFrame, day: dt.date) -> DataFrame:
    """Living patients with what their stays up to ``day`` say about them."""
    on = F.lit(day)
    recent = F.col("start") >= F.add_months(on, -12)
    last = F.struct("start", F.col("cis_marker").isNull(), "cis_marker")

    def log(count: Column) -> Column:
        return F.log1p(count.cast("double"))

    return _stays(episodes.where(F.col("discharge_date") < on)).groupBy("link_no").agg(
        F.count(F.lit(1)).alias("n_stays"), F.max_by("died", last).alias("died"), log(F.count(F.lit(1))).alias("stays"),
        log(F.count_if("emergency")).alias("emergencies"), log(F.count_if(recent)).alias("recent_stays"),
        log(F.count_if(recent & F.col("emergency"))).alias("recent_emergencies"),
        log(F.sum(F.greatest(F.date_diff("end", "start"), F.lit(0)))).alias("days_in_hospital"),
        log(F.greatest(F.date_diff(on, F.max("end")), F.lit(0))).alias("since_last"),
        F.coalesce(F.max(F.col("age") + F.date_diff(on, "start") / 365.25), F.lit(50.0)).alias("age")).where("not died")


def _with_outcome(patients: DataFrame, episodes: DataFrame, day: dt.date) -> DataFrame:
    """Add ``admitted``: whether an emergency brought the patient in within a year."""
    on = F.lit(day)
    came = _stays(episodes).where(F.col("emergency") & (F.col("start") >= on) & (F.col("start") < F.add_months(on, 12))).select(
        "link_no", F.lit(True).alias("came")).distinct()
    return patients.join(came, "link_no", "left").withColumn("admitted", F.coalesce("came", F.lit(False))).drop("came")


def emergency_risk(episodes: DataFrame, day: dt.date) -> DataFrame:
    """For each living patient with a stay that ended before ``day``: ``link_no,
    n_stays, admitted, risk``.

    ``risk`` is learned from what was known on ``day``: how the patients of a year
    before fared until then. Later episodes decide ``admitted`` and nothing else. Where
    that year has no emergency, or nothing but emergencies, all get its share.
    """
    known, year_before = episodes.where(F.col("discharge_date") < F.lit(day)), day.replace(
        year=day.year - 1, day=min(day.day, 28) if day.month == 2 else day.day)
    past = _with_outcome(_history(known, year_before), known, year_before).select(*SIGNS, F.col("admitted").cast("int").alias("label"))
    share = past.agg(F.avg("label")).first()[0] or 0.0
    patients = _with_outcome(_history(known, day), episodes, day)
    if share in (0.0, 1.0):
        return patients.select("link_no", "n_stays", "admitted", F.lit(share).alias("risk"))
    signs = VectorAssembler(inputCols=SIGNS, outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(signs.transform(past))
    return model.transform(signs.transform(patients)).select(
        "link_no", "n_stays", "admitted", vector_to_array("probability")[1].alias("risk"))
