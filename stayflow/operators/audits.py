"""Profiling, identifier and data-quality audits of the episode extract.

Counts of episodes use ``count_distinct("uri")`` so re-sent copies count
once without a separate de-duplication pass; Spark plans a distinct
aggregate as a partial aggregation on (group, uri), which also spreads a hot
group over all tasks. Row-level audits filter first and de-duplicate only
the rows that fail, so the shuffle carries the few flagged rows, not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stayflow.functions.expressions import (
    completed_years,
    display_name,
    fold_text,
    non_blank,
    stay_id,
    trim_blanks,
    year_of,
)
from stayflow.operators.stays import distinct_episodes
from stayflow.schema import EPISODE_ORDER, EXTRACT_COLUMNS, STAY_KEY


def column_usage(episodes: DataFrame, column: str = "discharge_transfer_to_location") -> DataFrame:
    """Per admission year, episodes with a non-null ``column``: ``year, n_populated``.
    Years without a populated value are absent."""
    return (
        episodes.where(F.col(column).isNotNull())
        .groupBy(year_of("admission_date").alias("year"))
        .agg(F.count_distinct("uri").alias("n_populated"))
    )


# Markers per block when checking their order (see ``marker_gaps``).
MARKER_BLOCK = 64

# Filled flags are packed into 60-bit words, so the shuffle that removes
# re-sent copies carries a few longs per episode instead of the whole row.
_FLAG_BITS = 60


def column_fill(episodes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column and admission year: episodes and populated episodes (not null
    and, for text, not blank).

    Each row is reduced to its ``uri``, year and a bit mask of which columns are
    populated; re-sent copies are exact, so removing repeated uris from that
    narrow projection is enough. One aggregation per year then sums the bits,
    and an unpivot gives one row per column.
    """
    columns = columns or list(episodes.columns)
    types = dict(episodes.dtypes)

    def filled(c: str) -> Column:
        test = F.col(c).isNotNull()
        if types[c] == "string":
            test = test & (trim_blanks(F.col(c)) != F.lit(""))
        return F.coalesce(test, F.lit(False))

    words = [columns[i:i + _FLAG_BITS] for i in range(0, len(columns), _FLAG_BITS)]
    masks = []
    for w, cols in enumerate(words):
        bits = [F.when(filled(c), F.lit(1 << b)).otherwise(F.lit(0)).cast("long") for b, c in enumerate(cols)]
        mask = bits[0]
        for bit in bits[1:]:
            mask = mask.bitwiseOR(bit)
        masks.append(mask.alias(f"_w{w}"))
    narrow = episodes.select("uri", year_of("admission_date").alias("year"), *masks).dropDuplicates(["uri"])
    sums = []
    for w, cols in enumerate(words):
        for b, c in enumerate(cols):
            bit = F.shiftright(F.col(f"_w{w}"), b).bitwiseAND(F.lit(1))
            sums.append(F.sum(bit).alias(f"f{w}_{b}"))
    wide = narrow.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"f{w}_{b}").alias("n_filled"))
        for w, cols in enumerate(words) for b, c in enumerate(cols)
    ])).alias("s")
    return wide.select("year", "n_rows", stacked).select(
        "s.column_name", "year", "n_rows", F.coalesce("s.n_filled", F.lit(0)).cast("long").alias("n_filled")
    )


def _smallest_uris(episodes: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct uris. A cut-off a little above them, from an
    approximate quantile, is filtered on at the scan, so that only about ``n``
    rows are sorted, whatever the size of the table."""
    uris = episodes.select("uri")
    share = 1.2 * n / max(uris.count(), 1)
    while share < 0.5:
        top = uris.agg(F.percentile_approx("uri", share)).first()[0]
        below = uris.where(F.col("uri") <= top).distinct()
        if below.count() >= n:
            return below.orderBy("uri").limit(n)
        share *= 2
    return uris.distinct().orderBy("uri").limit(n)


def in_episode_order(episodes: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of distinct episodes under lower-case names, by patient and
    episode order (nulls last)."""
    ordered = distinct_episodes(episodes).orderBy(*[F.asc_nulls_last(c) for c in ["link_no", *EPISODE_ORDER]])
    return ordered.select(*[F.col(c).alias(c.lower()) for c in columns])


def episode_extract(episodes: DataFrame, n: int = 100_000, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` distinct episodes with the smallest ``uri``, in patient and
    episode order, with lower-case names. Two column sets are declared:
    ``EXTRACT_COLUMNS`` (the default) and ``ANALYSIS_COLUMNS``."""
    return in_episode_order(episodes.join(_smallest_uris(episodes, n), "uri", "left_semi"), columns or EXTRACT_COLUMNS)


def with_episode_count(episodes: DataFrame) -> DataFrame:
    """Each distinct episode with the number of distinct episodes in its stay
    (``n_episodes``); a null marker groups with the patient's other null rows.

    Stay sizes are an aggregation (combined map-side) joined back on the stay
    key rather than a window, so a very large stay is split across tasks by
    adaptive execution's skew handling instead of landing in one partition.
    """
    d = distinct_episodes(episodes.select("uri", *STAY_KEY))
    sizes = d.groupBy(*STAY_KEY).agg(F.count(F.lit(1)).alias("n_episodes")).select(
        F.col("link_no").alias("_l"), F.col("cis_marker").alias("_c"), "n_episodes")
    same_stay = (d["link_no"] == sizes["_l"]) & d["cis_marker"].eqNullSafe(sizes["_c"])
    return d.join(sizes, same_stay).select("uri", *STAY_KEY, "n_episodes")


def identifier_cardinality(episodes: DataFrame, key: str, other: str) -> DataFrame:
    """Per non-null ``key`` seen on more than one distinct episode: the number of
    distinct non-null ``other`` values, as ``key, n_distinct``."""
    return (
        episodes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct("uri").alias("_n"), F.count_distinct(other).alias("n_distinct"))
        .where(F.col("_n") > 1)
        .select(key, "n_distinct")
    )


def patient_history(episodes: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Episodes whose ``column`` equals a value in the one-column frame ``keys``,
    with identifiers, age, birth date, display name and admission date."""
    hits = episodes.join(keys.select(F.col(column)).distinct(), column, "left_semi")
    return distinct_episodes(hits).select(
        "uri", "link_no", "cis_marker", "upi_number", "age_in_years", "dob",
        display_name().alias("name"), "admission_date",
    )


def history_length(histories: DataFrame, column: str = "diag") -> DataFrame:
    """Add ``lengthchar``, the history's length in characters (null for null)."""
    return histories.withColumn("lengthchar", F.length(column).cast("int"))


def preview_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A table's columns and Spark type names, taken from its schema alone."""
    rows = [(i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def duplicate_records(episodes: DataFrame) -> DataFrame:
    """Uris on more than one row: ``uri, n_rows, n_versions`` (distinct whole
    rows, null equal to null; 1 means exact copies).

    The repeated uris are found first, so that whole rows are compared for those
    only.
    """
    repeated = episodes.groupBy("uri").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("uri")
    versions = episodes.join(repeated, "uri", "left_semi").groupBy(*episodes.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("uri").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))


def length_of_stay_mismatches(episodes: DataFrame) -> DataFrame:
    """Episodes whose recorded length of stay differs from their date difference."""
    days = F.datediff("discharge_date", "admission_date")
    bad = episodes.where(
        F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull()
        & F.col("length_of_stay").isNotNull() & (F.col("length_of_stay") != days)
    ).select("uri", "length_of_stay", days.cast("int").alias("days"))
    return distinct_episodes(bad).withColumn("difference", (F.col("length_of_stay") - F.col("days")).cast("int"))


def age_mismatches(episodes: DataFrame) -> DataFrame:
    """Episodes whose recorded age in years differs from the completed years
    between birth date and admission date."""
    computed = completed_years("dob", "admission_date")
    bad = episodes.where(
        F.col("dob").isNotNull() & F.col("admission_date").isNotNull() & F.col("age_in_years").isNotNull()
        & (F.col("age_in_years") != computed)
    ).select("uri", "dob", "admission_date", "age_in_years", computed.alias("computed_age"))
    return distinct_episodes(bad)


def name_variants(episodes: DataFrame) -> DataFrame:
    """Patients recorded under more than one name once blanks and case are
    ignored: ``link_no, n_names, names`` (sorted)."""
    name = F.concat(fold_text("first_forename"), F.lit(" "), fold_text("surname"))
    forms = episodes.select("link_no", name.alias("name")).where(F.col("name") != F.lit(" ")).distinct()
    return (
        forms.groupBy("link_no")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("n_names") > 1)
    )


def identifier_crosscheck(episodes: DataFrame) -> DataFrame:
    """Per patient: distinct episodes, second identifiers, birth dates, sexes and
    surnames (trimmed, case-folded); patients where any of the four exceeds one."""
    # upper case first, so that letters with a longer upper-case form fold as well; the
    # replacement changes nothing, but without it the optimizer would drop upper case
    surname = F.lower(F.regexp_replace(F.upper(trim_blanks("surname")), "^$", ""))
    agg = episodes.groupBy("link_no").agg(
        F.count_distinct("uri").alias("n_episodes"),
        F.count_distinct("upi_number").alias("n_upi"),
        F.count_distinct("dob").alias("n_dob"),
        F.count_distinct("sex").alias("n_sex"),
        F.count_distinct(surname).alias("n_surname"),
    )
    return agg.where((F.col("n_upi") > 1) | (F.col("n_dob") > 1) | (F.col("n_sex") > 1) | (F.col("n_surname") > 1))


def identifiers_per_stay(episodes: DataFrame) -> DataFrame:
    """Stays whose episodes carry more than one distinct non-null second identifier."""
    pairs = episodes.where(F.col("upi_number").isNotNull()).select(*STAY_KEY, "upi_number").distinct()
    return (
        pairs.groupBy(*STAY_KEY)
        .agg(F.count(F.lit(1)).alias("n_upi"), F.array_sort(F.collect_list("upi_number")).alias("upis"))
        .where(F.col("n_upi") > 1)
        .select(stay_id().alias("admission_id"), "n_upi", "upis")
    )


def identifier_changes(stays: DataFrame) -> DataFrame:
    """From stays with ``link_no, cis_marker, admission_date, upi_number``: patients
    whose second identifier changes between consecutive stays (stays with a null
    identifier skipped): ``link_no, first_upi, last_upi, n_changes``.

    A stay's predecessor is the previous stay admitted the same day or, for a
    day's first stay, the last stay of the patient's previous admission day.
    Stays are ordered within (patient, day) and days within patient, so no
    patient's whole history is ordered in one task.
    """
    s = stays.where(F.col("upi_number").isNotNull())
    marker_order = F.struct(F.col("cis_marker").isNull(), F.col("cis_marker"))
    same_day = Window.partitionBy("link_no", "admission_date").orderBy(F.asc_nulls_last("cis_marker"))
    s = s.select("link_no", "admission_date", "cis_marker", "upi_number",
                 F.lag("upi_number").over(same_day).alias("_prev_same_day"))
    days = s.groupBy("link_no", "admission_date").agg(
        F.max_by("upi_number", marker_order).alias("_day_last"))
    days = days.select(
        "link_no", "admission_date", "_day_last",
        F.lag("_day_last").over(Window.partitionBy("link_no").orderBy("admission_date")).alias("_prev_day_last"),
    )
    j = s.join(days, ["link_no", "admission_date"])
    prev = F.coalesce(F.col("_prev_same_day"), F.col("_prev_day_last"))
    change = (prev.isNotNull() & (prev != F.col("upi_number"))).cast("long")
    ordering = F.struct(F.col("admission_date"), F.col("cis_marker").isNull(), F.col("cis_marker"))
    return (
        j.groupBy("link_no")
        .agg(
            F.min_by("upi_number", ordering).alias("first_upi"),
            F.max_by("upi_number", ordering).alias("last_upi"),
            F.sum(change).alias("n_changes"),
        )
        .where(F.col("n_changes") > 0)
    )


def marker_gaps(episodes: DataFrame) -> DataFrame:
    """Per patient over its non-null stay markers: count, largest, whether the
    markers skip numbers or do not start at 1, and whether a marker's earliest
    admission is later than that of a larger marker."""
    per_marker = (
        episodes.where(F.col("cis_marker").isNotNull())
        .groupBy("link_no", "cis_marker")
        .agg(F.min("admission_date").alias("_first"))
    )
    # "Some smaller marker began later" is a running maximum over markers. It
    # runs within blocks of markers, and only one row per block is carried
    # across a patient's blocks, so no patient's markers are ordered in one task.
    block = (F.col("cis_marker") / F.lit(MARKER_BLOCK)).cast("long")
    per_marker = per_marker.withColumn("_block", block)
    earlier = Window.unboundedPreceding
    in_block = Window.partitionBy("link_no", "_block").orderBy("cis_marker").rowsBetween(earlier, -1)
    local = per_marker.withColumn("_local_max", F.max("_first").over(in_block))
    blocks = per_marker.groupBy("link_no", "_block").agg(F.max("_first").alias("_bmax"))
    carry = blocks.select("link_no", "_block", F.max("_bmax").over(
        Window.partitionBy("link_no").orderBy("_block").rowsBetween(earlier, -1)).alias("_carry"))
    flagged = local.join(carry, ["link_no", "_block"]).withColumn(
        "_late", F.greatest("_carry", "_local_max") > F.col("_first"))
    agg = flagged.groupBy("link_no").agg(
        F.count(F.lit(1)).alias("n_markers"),
        F.max("cis_marker").alias("max_marker"),
        F.min("cis_marker").alias("_min"),
        F.max(F.coalesce("_late", F.lit(False))).alias("out_of_order"),
    )
    agg = agg.withColumn("has_gaps", (F.col("max_marker") != F.col("n_markers")) | (F.col("_min") != 1))
    return agg.where(F.col("has_gaps") | F.col("out_of_order")).select(
        "link_no", "n_markers", "max_marker", "has_gaps", "out_of_order"
    )


def stay_date_flags(episodes: DataFrame) -> DataFrame:
    """Stays with an open episode, a reversed episode, a gap (an episode
    admitted after the latest discharge of the episodes before it, in episode
    order) or no marker.

    Episode order starts with the admission date, so the episodes before an
    episode are those of the stay's earlier days and those of its own day
    that sort before it by discharge date. The stay is therefore first reduced
    to one summary row per admission day (distinct episodes, earliest and
    latest discharge, open and reversed flags), and the running maximum runs
    over those days only:

    - when an earlier day has a discharge date, a gap opens on this day
      exactly when the latest such date is before this day (the day's first
      episode sees nothing else);
    - otherwise the smallest "latest discharge before" on this day is the
      day's earliest discharge, seen by its second episode.

    A stay holding a large share of all rows is thus never sorted in one
    task: its summary has one row per day. The per-day aggregates ignore
    re-sent copies, which share their original's admission date.
    """
    d = F.col("admission_date")
    days = episodes.groupBy(*STAY_KEY, "admission_date").agg(
        F.count_distinct("uri").alias("_n"),
        F.min("discharge_date").alias("_first_out"),
        F.max("discharge_date").alias("_last_out"),
        F.max(F.col("discharge_date").isNull()).alias("_open"),
        F.max(F.coalesce(F.col("discharge_date") < d, F.lit(False))).alias("_reversed"),
    )
    w = Window.partitionBy(*STAY_KEY).orderBy("admission_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_last_out").over(w)
    gap = F.when(before.isNotNull(), before < d).otherwise(
        (F.col("_n") > 1) & F.coalesce(F.col("_first_out") < d, F.lit(False)))
    flags = days.select(*STAY_KEY, "_n", "_open", "_reversed", gap.alias("_gap")).groupBy(*STAY_KEY).agg(
        F.sum("_n").alias("n_episodes"),
        F.max("_open").alias("has_open"),
        F.max("_reversed").alias("has_reversed"),
        F.max("_gap").alias("has_gap"),
    ).select(stay_id().alias("admission_id"), "n_episodes", "has_open", "has_reversed", "has_gap",
             F.col("cis_marker").isNull().alias("no_marker"))
    return flags.where(F.col("has_open") | F.col("has_reversed") | F.col("has_gap") | F.col("no_marker"))


def oversized_stays(episodes: DataFrame, min_episodes: int = 50) -> DataFrame:
    """Stays with at least ``min_episodes`` distinct episodes, with their date
    range and the length of their main-diagnosis history.

    Nothing is gathered per stay: the history's length is the summed length of
    its non-empty codes plus one separator between each pair, whatever their
    order. Stay sizes come from a distinct count that Spark spreads over
    (stay, uri); only the episodes of the oversized stays are then
    de-duplicated and measured, and their keys are joined, never broadcast
    blindly (adaptive execution broadcasts them when they are measured small).
    """
    sizes = (
        episodes.groupBy(*STAY_KEY)
        .agg(F.count_distinct("uri").alias("n_episodes"), F.min("admission_date").alias("first_admission"),
             F.max("discharge_date").alias("last_discharge"))
        .where(F.col("n_episodes") >= min_episodes)
    )
    keys = sizes.select(F.col("link_no").alias("_l"), F.col("cis_marker").alias("_c"))
    big = episodes.join(keys, (episodes["link_no"] == keys["_l"]) & episodes["cis_marker"].eqNullSafe(keys["_c"]),
                        "left_semi")
    code = F.col("main_condition")
    kept = non_blank(code)
    lengths = big.select(*STAY_KEY, "uri", "main_condition").dropDuplicates(["uri"]).groupBy(*STAY_KEY).agg(
        F.sum(F.when(kept, F.length(code)).otherwise(0)).alias("_chars"),
        F.count(F.when(kept, 1)).alias("_codes"),
    )
    chars = F.col("_chars") + F.greatest(F.col("_codes") - 1, F.lit(0))
    lengths = lengths.select(F.col("link_no").alias("_l"), F.col("cis_marker").alias("_c"), "_chars", "_codes")
    on = (sizes["link_no"] == lengths["_l"]) & sizes["cis_marker"].eqNullSafe(lengths["_c"])
    return sizes.join(lengths, on).select(
        stay_id().alias("admission_id"), F.col("n_episodes").cast("long").alias("n_episodes"),
        "first_admission", "last_discharge", chars.cast("int").alias("history_chars"),
    )
