"""Hospital activity measures: bed days, census, transfers, readmissions and
lookups of residence boards and diagnosis chapters.

Lookup tables (hospitals, clinical codes, the postcode directory) are of
fixed size whatever the volume of activity. They are joined without a hint:
Spark broadcasts them while they are measured small, and shuffles otherwise.

Time-spanning measures never explode an episode into one row per day.
Bed days are split per calendar year (at most a few rows per episode); the
daily census is computed from +1/-1 events per hospital and day, so work grows
with the number of episodes and the output, not with total bed days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.functions.expressions import clean_code, clean_postcode, order_key, stay_id, year_of
from stayflow.operators.spells import with_previous
from stayflow.schema import DIAGNOSIS_SLOTS, EPISODE_ORDER, STAY_KEY

# Last day of the extract: open episodes are present up to and including it.
EXTRACT_END = dt.date(2024, 12, 31)


def distinct_by_uri(episodes: DataFrame, columns: list[str]) -> DataFrame:
    """The listed columns of each distinct episode. Re-sent rows are exact
    copies, so which copy is kept does not matter; pruning first keeps the
    shuffle on ``uri`` narrow."""
    cols = ["uri"] + [c for c in columns if c != "uri"]
    return episodes.select(*cols).dropDuplicates(["uri"])


def postcode_boards(directory: DataFrame) -> DataFrame:
    """Directory postcodes in matching form (upper case, no blanks) with their
    residence board, deleted postcodes included: ``_pc, hb_residence``."""
    return (
        directory.select(clean_postcode("postcode").alias("_pc"), "hb_residence")
        .groupBy("_pc")
        .agg(F.min("hb_residence").alias("hb_residence"))
    )


def stays_by_board_year(stays: DataFrame, directory: DataFrame) -> DataFrame:
    """Stays by residence board of their first postcode and admission year;
    'unknown' for a null or unmatched postcode."""
    boards = postcode_boards(directory)
    s = stays.select(clean_postcode("dr_postcode").alias("_pc"), year_of("admission_date").alias("year"))
    joined = s.join(boards, "_pc", "left")
    return joined.groupBy(F.coalesce("hb_residence", F.lit("unknown")).alias("hb_residence"), "year").agg(
        F.count(F.lit(1)).alias("n_stays")
    )


def hospital_activity(episodes: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per hospital and discharge year: distinct episodes, distinct stays and
    summed length of stay, with the hospital's name."""
    d = distinct_by_uri(
        episodes.where(F.col("discharge_date").isNotNull()),
        ["location", "discharge_date", "link_no", "cis_marker", "length_of_stay"],
    )
    agg = d.groupBy("location", year_of("discharge_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_distinct(F.struct(*STAY_KEY)).alias("n_stays"),
        F.coalesce(F.sum("length_of_stay"), F.lit(0)).cast("bigint").alias("bed_days"),
    )
    names = hospitals.select("location", "hospital_name").dropDuplicates(["location"])
    return agg.join(names, "location", "left").select(
        "location", "year", "hospital_name", "n_episodes", "n_stays", "bed_days"
    )


def cross_boundary_flows(episodes: DataFrame) -> DataFrame:
    """Episodes treated by a health board other than the patient's residence
    board, per admission year, residence board and treating board: distinct
    episodes and distinct patients. Both boards must be known.

    One aggregation on (year, residence, treatment): each distinct count is
    first reduced on (group, uri) or (group, link_no), which Spark spreads over
    all tasks, so a board pair holding most episodes is not counted in one task.
    """
    flows = episodes.where(
        F.col("hbres_currentdate").isNotNull() & F.col("hbtreat_currentdate").isNotNull()
        & (F.col("hbres_currentdate") != F.col("hbtreat_currentdate"))
    )
    return flows.groupBy(
        year_of("admission_date").alias("year"),
        F.col("hbres_currentdate").alias("hb_residence"),
        F.col("hbtreat_currentdate").alias("hb_treatment"),
    ).agg(F.count_distinct("uri").alias("n_episodes"), F.count_distinct("link_no").alias("n_patients"))


def nights_by_year(admitted: Column, discharged: Column) -> Column:
    """Array of ``(year, nights)`` for the nights ``admitted <= d < discharged``,
    one element per calendar year touched; empty when there are no nights."""
    last_night = F.date_sub(discharged, 1)
    years = F.sequence(F.year(admitted), F.year(last_night))

    def per_year(y: Column) -> Column:
        start = F.greatest(admitted, F.make_date(y, F.lit(1), F.lit(1)))
        end = F.least(discharged, F.make_date(y + 1, F.lit(1), F.lit(1)))
        return F.struct(y.alias("year"), F.datediff(end, start).cast("bigint").alias("nights"))

    return F.when(discharged > admitted, F.transform(years, per_year)).otherwise(
        F.array().cast("array<struct<year:int,nights:bigint>>")
    )


def bed_days_by_board_year(episodes: DataFrame) -> DataFrame:
    """Occupied bed days per treating board and calendar year, an episode's
    nights split across the years they fall in."""
    d = distinct_by_uri(
        episodes.where(F.col("discharge_date") > F.col("admission_date")),
        ["hbtreat_currentdate", "admission_date", "discharge_date"],
    )
    per_year = d.select(
        "hbtreat_currentdate", F.explode(nights_by_year(F.col("admission_date"), F.col("discharge_date"))).alias("n")
    )
    return per_year.groupBy("hbtreat_currentdate", F.col("n.year").alias("year")).agg(
        F.sum("n.nights").cast("bigint").alias("bed_days")
    )


def daily_occupancy(episodes: DataFrame, extract_end: dt.date = EXTRACT_END) -> DataFrame:
    """Midnight census per hospital and day: distinct episodes with
    ``admission_date <= day < discharge_date`` (an open episode through
    ``extract_end``). Days with nobody present are absent.

    Each episode contributes +1 on its admission day and -1 on its leaving day;
    a running sum per hospital over the days with events gives the census,
    which holds until the next event day, so each level is spread over its
    run of days only at the end. The window per hospital sees one row per
    event day, never one per episode, so a very large hospital costs no more.
    """
    leave = F.coalesce(F.col("discharge_date"), F.lit(extract_end + dt.timedelta(days=1)))
    d = distinct_by_uri(
        episodes.where(F.col("location").isNotNull()), ["location", "admission_date", "discharge_date"]
    ).select("location", "admission_date", leave.alias("_leave"))
    d = d.where(F.col("_leave") > F.col("admission_date"))
    events = d.select("location", F.col("admission_date").alias("day"), F.lit(1).alias("delta")).unionByName(
        d.select("location", F.col("_leave").alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = events.groupBy("location", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("location").orderBy("day")
    levels = per_day.select(
        "location", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occupied"),
        F.lead("day").over(w).alias("_next"),
    ).where((F.col("occupied") > 0) & F.col("_next").isNotNull())
    return levels.select(
        "location",
        F.explode(F.sequence(F.col("day"), F.date_sub("_next", 1))).alias("day"),
        F.col("occupied").cast("bigint").alias("occupied"),
    )


def transfer_flows(episodes: DataFrame, column: str = "location") -> DataFrame:
    """Moves within stays: consecutive episodes (in episode order) whose
    non-null ``column`` values differ, by origin, destination and the later
    episode's admission year. With ``location`` these are moves between
    hospitals; with ``specialty``, handovers between specialties.

    The previous episode comes from :func:`~stayflow.operators.spells.with_previous`,
    which orders episodes within (stay, admission day) only, so a very large
    stay is not ordered in one task; re-sent copies are dropped there.
    """
    origin, destination = f"from_{column}", f"to_{column}"
    e = with_previous(episodes, column)
    moves = e.select(
        F.col("_prev").alias(origin),
        F.col(column).alias(destination),
        year_of("admission_date").alias("year"),
    ).where(
        F.col(origin).isNotNull() & F.col(destination).isNotNull() & (F.col(origin) != F.col(destination))
    )
    return moves.groupBy(origin, destination, "year").agg(F.count(F.lit(1)).alias("n_transfers"))


def first_stay_per_patient(stays: DataFrame, count_name: str = "n_cancer_stays") -> DataFrame:
    """Per patient, the earliest of the given stays (ties to the smaller
    marker, null last) and how many there are. ``stays`` needs ``link_no,
    cis_marker, admission_id, admission_date, age_in_years``; one aggregation
    on the patient key, combined map-side."""
    first = F.struct(F.col("admission_date"), F.col("cis_marker").isNull(), F.col("cis_marker"))
    picked = F.min_by(F.struct("admission_id", "admission_date", "age_in_years"), first)
    return stays.groupBy("link_no").agg(picked.alias("s"), F.count(F.lit(1)).alias(count_name)).select(
        "link_no", "s.admission_id", "s.admission_date", "s.age_in_years", count_name
    )


def diagnosis_lookup(codes: DataFrame) -> DataFrame:
    """Valid diagnosis codes with their chapter: ``code, chapter``, one row per code."""
    return (
        codes.where(F.col("scheme") == F.lit("diagnosis"))
        .groupBy("code")
        .agg(F.min("chapter").alias("chapter"))
    )


def multimorbidity(episodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Per stay: distinct known diagnosis codes over all six slots, their
    distinct chapters, and distinct cleaned codes that are not known.

    Codes are reduced to distinct (stay, code) pairs by a partial aggregation
    before the shuffle, so the shuffle carries each stay's code set once.
    """
    cleaned = F.filter(
        F.array(*[clean_code(c) for c in DIAGNOSIS_SLOTS]), lambda x: x.isNotNull() & (x != F.lit(""))
    )
    pairs = episodes.select(*STAY_KEY, F.explode_outer(cleaned).alias("code")).distinct()
    lookup = diagnosis_lookup(codes).withColumn("_known", F.lit(True))
    joined = pairs.join(lookup, "code", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.groupBy(*STAY_KEY).agg(
        # a stay has each code once, so only chapters can repeat
        F.count(F.when(known, F.col("code"))).alias("n_codes"),
        F.count_distinct(F.when(known, F.col("chapter"))).alias("n_chapters"),
        F.count(F.when(~known, F.col("code"))).alias("n_unknown"),
    ).select(stay_id().alias("admission_id"), "n_codes", "n_chapters", "n_unknown")


def stays_by_chapter_year(episodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Stays per chapter of their first non-empty (cleaned) main condition and
    admission year; 'unknown' when a stay has no such code or it is not known."""
    code = clean_code("main_condition")
    empty = code.isNull() | (code == F.lit(""))
    rank = F.struct(empty.alias("_empty"), *order_key(*EPISODE_ORDER))
    stays = episodes.groupBy(*STAY_KEY).agg(
        F.min("admission_date").alias("admission_date"),
        F.min_by(F.when(~empty, code), rank).alias("code"),
    )
    lookup = diagnosis_lookup(codes)
    joined = stays.join(lookup, "code", "left")
    return joined.groupBy(
        F.coalesce("chapter", F.lit("unknown")).alias("chapter"), year_of("admission_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("n_stays"))


def readmissions(stays: DataFrame, days: int = 28) -> DataFrame:
    """Per discharge year: stays with a discharge date, and those whose
    patient's next stay (by admission date, then marker, null last) is
    admitted 0 to ``days`` days after this stay's discharge.
    ``stays`` needs ``link_no, cis_marker, admission_date, discharge_date``.

    The next stay is either a later stay admitted the same day (then its
    admission date is this stay's) or the first stay of the patient's next
    admission day. So stays are ordered only within (patient, day), and the
    patient-wide ordering runs over one row per admission day: a patient
    with a very long history is not ordered in a single task.
    """
    same_day = Window.partitionBy("link_no", "admission_date")
    s = stays.select(
        "link_no", "admission_date", "discharge_date",
        F.row_number().over(same_day.orderBy(F.asc_nulls_last("cis_marker"))).alias("_rn"),
        F.count(F.lit(1)).over(same_day).alias("_n"),
    )
    day_list = stays.select("link_no", "admission_date").distinct()
    next_day = day_list.select(
        "link_no", "admission_date",
        F.lead("admission_date").over(Window.partitionBy("link_no").orderBy("admission_date")).alias("_next_day"),
    )
    j = s.join(next_day, ["link_no", "admission_date"])
    next_admission = F.when(F.col("_rn") < F.col("_n"), F.col("admission_date")).otherwise(F.col("_next_day"))
    gap = F.datediff(next_admission, F.col("discharge_date"))
    readmitted = F.coalesce((gap >= 0) & (gap <= days), F.lit(False))
    return j.where(F.col("discharge_date").isNotNull()).groupBy(year_of("discharge_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_stays"), F.sum(readmitted.cast("bigint")).alias("n_readmitted")
    )
