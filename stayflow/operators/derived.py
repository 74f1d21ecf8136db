"""Derived stay views and patient linkage: dated operations and compact code
lists per stay, stays re-derived from date chains, persons linked through
shared identifiers, and code and postcode audits against the lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.functions.expressions import clean_code, clean_postcode, non_blank, order_key, stay_id, year_of
from stayflow.operators.components import connected_components
from stayflow.schema import (
    DIAGNOSIS_SLOTS,
    EPISODE_ORDER,
    PROCEDURE_CLINICIANS,
    PROCEDURE_DATES,
    PROCEDURE_SLOTS,
    STAY_KEY,
)

OPERATION_TYPE = "array<struct<code:string,op_date:date,clinician:string>>"


def _per_stay(episodes: DataFrame, key: list[str], payload: dict[str, Column]) -> DataFrame:
    """Group episodes on ``key`` into a sorted array ``_eps`` of structs holding
    the order key and the named per-episode values. Exact re-sent copies give
    equal structs and collapse in the set during map-side aggregation."""
    fields = order_key(*EPISODE_ORDER) + [v.alias(k) for k, v in payload.items()]
    return episodes.groupBy(*key).agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("_eps"))


def operations_dated(episodes: DataFrame) -> DataFrame:
    """Per stay, its operations in episode order then slot order, each with
    the date and clinician of its slot: ``admission_id, operations``."""
    slots = F.array(*[
        F.struct(F.col(c).alias("code"), F.col(d).alias("op_date"), F.col(k).alias("clinician"))
        for c, d, k in zip(PROCEDURE_SLOTS, PROCEDURE_DATES, PROCEDURE_CLINICIANS)
    ])
    ops = F.filter(slots, lambda o: non_blank(o["code"]))
    g = _per_stay(episodes, STAY_KEY, {"ops": ops})
    return g.select(
        stay_id().alias("admission_id"),
        F.flatten(F.transform("_eps", lambda e: e["ops"])).cast(OPERATION_TYPE).alias("operations"),
    )


def compact_codes(episodes: DataFrame) -> DataFrame:
    """Per stay, its distinct diagnosis and procedure codes in order of first
    appearance (episode order, then slot order): ``admission_id, diagnoses, procedures``."""
    def values(cols: list[str]) -> Column:
        return F.filter(F.array(*[F.col(c) for c in cols]), non_blank)

    g = _per_stay(episodes, STAY_KEY, {"d": values(DIAGNOSIS_SLOTS), "p": values(PROCEDURE_SLOTS)})
    return g.select(
        stay_id().alias("admission_id"),
        F.array_distinct(F.flatten(F.transform("_eps", lambda e: e["d"]))).alias("diagnoses"),
        F.array_distinct(F.flatten(F.transform("_eps", lambda e: e["p"]))).alias("procedures"),
    )


def stays_from_dates(episodes: DataFrame) -> DataFrame:
    """Re-derive stays from dates, per patient: walking the patient's episodes
    in episode order (the supplied marker ignored), a new stay starts at an
    episode admitted after the latest discharge of the current stay so far;
    an open episode keeps the stay open. ``uri, link_no, cis_marker, derived_stay``.

    Because episodes are walked in admission order, every earlier stay ended
    before the current one began, so "latest discharge of the current stay"
    can be replaced by "latest discharge of all earlier episodes". That is a
    running maximum, which splits into independent pieces: the walk runs per
    (patient, admission day) in parallel, and only one summary row per
    patient and day is scanned in patient order to carry the running maximum,
    the open flag and the stay count across days. A patient with a very long
    history is therefore never walked in one task; its sequential part is
    bounded by its number of admission days.
    """
    key = ["link_no", "admission_date"]
    cols = ["uri", "link_no", "cis_marker", "admission_date", "discharge_date", "admission", "discharge"]
    order = [F.asc_nulls_last(c) for c in EPISODE_ORDER]
    day = Window.partitionBy(*key).orderBy(*order)
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    e = episodes.select(*cols)
    # Exact re-sent copies sort next to each other within their day.
    e = e.withColumn("_prev_uri", F.lag("uri").over(day)).where(
        F.col("_prev_uri").isNull() | (F.col("_prev_uri") != F.col("uri")))
    is_open = F.col("discharge_date").isNull()
    e = e.select(
        *cols,
        F.max("discharge_date").over(before).alias("_day_max"),
        F.coalesce(F.max(is_open).over(before), F.lit(False)).alias("_day_open"),
        F.row_number().over(day).alias("_day_rn"),
    )
    earlier_days = Window.partitionBy("link_no").orderBy("admission_date").rowsBetween(
        Window.unboundedPreceding, -1)
    days = e.groupBy(*key).agg(F.max("discharge_date").alias("_m"), F.max(is_open).alias("_o"))
    carry = days.select(
        *key,
        F.max("_m").over(earlier_days).alias("_carry_max"),
        F.coalesce(F.max("_o").over(earlier_days), F.lit(False)).alias("_carry_open"),
        F.count(F.lit(1)).over(earlier_days).alias("_earlier_days"),
    )
    j = e.join(carry, key)
    latest = F.greatest("_carry_max", "_day_max")
    open_before = F.col("_carry_open") | F.col("_day_open")
    first = (F.col("_earlier_days") == 0) & (F.col("_day_rn") == 1)
    starts = first | (~open_before & F.coalesce(F.col("admission_date") > latest, F.lit(False)))
    flagged = j.withColumn("_new", starts.cast("int"))
    # Stay numbers: starts so far within the day plus those of earlier days.
    flagged = flagged.withColumn("_day_starts", F.sum("_new").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    per_day = flagged.groupBy(*key).agg(F.sum("_new").alias("_s"))
    offsets = per_day.select(*key, F.coalesce(F.sum("_s").over(earlier_days), F.lit(0)).alias("_offset"))
    return flagged.join(offsets, key).select(
        "uri", "link_no", "cis_marker", (F.col("_offset") + F.col("_day_starts")).cast("int").alias("derived_stay"))


def link_components(episodes: DataFrame) -> DataFrame:
    """Persons from patient keys linked by a shared second identifier, directly
    or through chains: ``link_no, person_id, component_size``; ``person_id`` is
    the smallest ``link_no`` of the component.

    Only identifiers that two or more patients share are links; all other
    patients are persons of their own and take no part in the rounds.
    """
    pairs = episodes.where("upi_number is not null").select("link_no", "upi_number").distinct()
    shared = pairs.groupBy("upi_number").agg(
        F.min("link_no").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = pairs.join(shared, "upi_number").where("link_no > first").select("link_no", "first")
    linked = connected_components(links)
    persons = linked.join(linked.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
    return episodes.select("link_no").distinct().join(persons.withColumnRenamed("id", "link_no"), "link_no", "left").select(
        "link_no", F.coalesce("component", "link_no").alias("person_id"), F.coalesce("n", F.lit(1).cast("long")).alias(
            "component_size"))


def code_validity(episodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored codes that are not exactly a code of their slot's scheme, per
    slot: ``slot, stored_code, n_episodes, cleaned, fixable``.

    Values are counted per (slot, stored value) first, so the lookup joins see
    distinct values only.
    """
    slots = [(c, "diagnosis") for c in DIAGNOSIS_SLOTS] + [(c, "procedure") for c in PROCEDURE_SLOTS]
    d = episodes.select("uri", *[c for c, _ in slots]).dropDuplicates(["uri"])
    pairs = d.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("slot"), F.lit(s).alias("scheme"), F.col(c).alias("stored_code")) for c, s in slots
    ])).alias("v")).select("v.*").where(F.col("stored_code").isNotNull())
    counts = pairs.groupBy("slot", "scheme", "stored_code").agg(F.count(F.lit(1)).alias("n_episodes"))
    lookup = codes.select("code", "scheme").distinct()
    invalid = counts.join(lookup, (counts["stored_code"] == lookup["code"]) & (counts["scheme"] == lookup["scheme"]),
                          "left_anti")
    cleaned = invalid.withColumn("cleaned", clean_code("stored_code"))
    fix = lookup.select(F.col("code").alias("_fix_code"), F.col("scheme").alias("_fix_scheme"), F.lit(True).alias("_ok"))
    joined = cleaned.join(fix, (F.col("cleaned") == F.col("_fix_code")) & (F.col("scheme") == F.col("_fix_scheme")),
                          "left")
    return joined.select("slot", "stored_code", "n_episodes", "cleaned",
                         F.coalesce("_ok", F.lit(False)).alias("fixable"))


def postcode_matches(episodes: DataFrame, directory: DataFrame) -> DataFrame:
    """Per admission year: episodes whose postcode is null, matches the
    directory exactly, matches after upper-casing and removing blanks, or not
    at all. Episodes are reduced to counts per (year, postcode) before the
    directory lookups."""
    d = episodes.select("uri", year_of("admission_date").alias("year"), "dr_postcode").dropDuplicates(["uri"])
    counts = d.groupBy("year", "dr_postcode").agg(F.count(F.lit(1)).alias("n"))
    exact = directory.select(F.col("postcode").alias("dr_postcode")).distinct().withColumn("_exact", F.lit(True))
    normal = directory.select(clean_postcode("postcode").alias("_pc")).distinct().withColumn("_normal", F.lit(True))
    j = counts.join(exact, "dr_postcode", "left").join(
        normal, clean_postcode("dr_postcode") == F.col("_pc"), "left")
    outcome = (
        F.when(F.col("dr_postcode").isNull(), F.lit("null"))
        .when(F.col("_exact").isNotNull(), F.lit("exact"))
        .when(F.col("_normal").isNotNull(), F.lit("normalized"))
        .otherwise(F.lit("unmatched"))
    )
    return j.groupBy("year", outcome.alias("outcome")).agg(F.sum("n").cast("bigint").alias("n_episodes"))
