"""Stays with today's geography, and stays that may leave the house."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import clean_postcode, stay_id
from stayflow.operators.ordering import numbered
from stayflow.operators.stays import build_stays

GEOGRAPHY = ["postcode", "hb_residence", "council_area", "urban_rural_code", "deprivation_quintile"]


def with_current_geography(stays: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the directory's GEOGRAPHY columns to ``stays``, by ``dr_postcode``. Case and
    blanks don't matter, deleted postcodes count as well, and of several matches the one
    introduced last wins, then the smallest. All are null without a match."""
    newest = F.struct(-F.unix_date("date_introduced"), "postcode")
    places = directory.groupBy(clean_postcode("postcode").alias("_postcode")).agg(
        F.min_by(F.struct(*GEOGRAPHY), newest).alias("_place"))
    joined = stays.withColumn("_postcode", clean_postcode("dr_postcode")).join(places, "_postcode", "left")
    return joined.select(*stays.columns, *(F.col(f"_place.{c}").alias(c) for c in GEOGRAPHY))


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value's text, as lower-case hex."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (bytes(k ^ pad for k in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def release_stays(episodes: DataFrame, directory: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Stays without direct identifiers: ``study_id, stay_no, days_from_first,
    length_of_stay, main_condition, main_operation, age_band, sex, council_area``.

    ``study_id`` is the patient's pseudonym, the same in every release with the same
    ``secret``. Dates become days from the patient's first admission. Age band, sex and
    area are all null where fewer than ``k`` patients have a stay with that combination.
    """
    stays = build_stays(episodes, columns=["admission_id", "admission_date", "discharge_date", "length_of_stay", "dr_postcode", "sex",
                                           "age_in_years", "main_condition", "main_operation"], keep_keys=True)
    placed = with_current_geography(stays, directory).withColumn("age_band", (F.floor(F.col("age_in_years") / 10) * 10).cast("int"))
    traits = ["age_band", "sex", "council_area"]
    patients = placed.select("link_no", *traits).distinct().groupBy(*traits).agg(F.count(F.lit(1)).alias("n"))
    common = patients.where(F.col("n") >= k).select(*(F.col(c).alias(f"_{c}") for c in traits), F.lit(True).alias("common"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits]
    dated = episodes.groupBy("link_no", "cis_marker").agg(F.min("admission_date").alias("start"), F.max("discharge_date").alias("end"))
    numbers = numbered(dated, ["link_no"], "stay_no", *(F.asc_nulls_last(c) for c in ("start", "end", "cis_marker"))).select(
        stay_id().alias("admission_id"), "stay_no")
    first = episodes.groupBy("link_no").agg(F.min("admission_date").alias("first"))
    return placed.join(common, same, "left").join(numbers, "admission_id").join(first, "link_no").select(
        pseudonym(F.col("link_no"), secret).alias("study_id"), "stay_no",
        F.date_diff("admission_date", "first").alias("days_from_first"), "length_of_stay", "main_condition", "main_operation",
        *(F.when(F.col("common"), F.col(c)).alias(c) for c in traits))
