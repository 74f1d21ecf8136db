"""Cohort questions at stay or episode grain.

A :class:`Cohort` names a code pattern, the diagnosis slots it is tested on,
a period, the date basis and whether sex '9' is excluded. The stay grain
tests a stay row and its code histories; the episode grain tests each
episode's own values and counts distinct stays. The two give different
answers on the same data by design: a stay counts once in its admission year,
while at episode grain it counts in every year one of its matching episodes
began.

Questions that ask "does the stay have a qualifying episode?" first find the
qualifying stays' keys (a filtered scan whose date bounds reach Parquet) and
then keep only those stays' episodes with a semi-join on the stay key
(:func:`episodes_of_qualifying_stays`). Adaptive execution broadcasts the keys
when they are measured small, so the table itself is never shuffled; only the
cohort's episodes reach the aggregation.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import (
    ALCOHOL_PATTERN,
    CANCER_ANY_PATTERN,
    CANCER_C5_PATTERN,
    STUDY_PERIOD,
    any_matches,
    day,
    in_period,
    order_key,
    stay_id,
    year_of,
)
from stayflow.operators.stays import build_stays
from stayflow.schema import DIAGNOSIS_SLOTS, EPISODE_ORDER, STAY_KEY

BASES = ("admission", "discharge", "either", "overlap", "any")

# A pattern made only of letters, digits and alternation bars matches a
# '|'-joined history exactly when it matches one of the history's values.
_LITERAL_ALTERNATION = re.compile(r"[A-Za-z0-9]+(\|[A-Za-z0-9]+)*")


@dataclass(frozen=True)
class Cohort:
    """A cohort definition: ``pattern`` (unanchored, case-sensitive regex on
    stored text) tested on ``slots``, dates on ``basis`` within ``period``, whose
    ends can be written out (``1 April 1997``)."""

    pattern: str
    slots: tuple[str, ...] = ("main_condition",)
    period: tuple[dt.date | str, dt.date | str] = STUDY_PERIOD
    basis: str = "admission"
    exclude_sex9: bool = False

    def __post_init__(self) -> None:
        if self.basis not in BASES:
            raise ValueError(f"basis must be one of {BASES}, not {self.basis!r}")
        bad = [s for s in self.slots if s not in DIAGNOSIS_SLOTS]
        if bad:
            raise ValueError(f"unknown diagnosis slots: {bad}")

    # The tests are plain predicates (null where an input is null, which a
    # filter treats as false) so that date bounds reach the Parquet scan;
    # aggregations wrap them in ``coalesce(.., false)`` themselves.
    def date_test(self) -> Column:
        if self.basis == "any":
            return F.lit(True)
        if self.basis == "overlap":
            # An open stay (no discharge) overlaps from its admission on.
            lo, hi = day(self.period[0]), day(self.period[1])
            return (F.col("admission_date") <= hi) & (
                F.col("discharge_date").isNull() | (F.col("discharge_date") >= lo))
        adm, dis = in_period("admission_date", self.period), in_period("discharge_date", self.period)
        return {"admission": adm, "discharge": dis, "either": adm | dis}[self.basis]

    def episode_bound(self) -> Column:
        """What the date test of a stay implies for each of its episodes: none is
        admitted before the stay, or discharged after it."""
        if self.basis == "admission":
            return F.col("admission_date") >= day(self.period[0])
        if self.basis == "discharge":
            return F.col("discharge_date").isNull() | (F.col("discharge_date") <= day(self.period[1]))
        return F.lit(True)

    def sex_test(self) -> Column:
        if not self.exclude_sex9:
            return F.lit(True)
        return F.col("sex") != F.lit("9")

    def code_test(self) -> Column:
        return any_matches(list(self.slots), self.pattern)

    def test(self) -> Column:
        return self.date_test() & self.sex_test() & self.code_test()

    def columns(self) -> list[str]:
        return ["admission_date", "discharge_date", "sex", *self.slots]


def cohort_stays(episodes: DataFrame, cohort: Cohort, firsts: tuple[str, ...] = (),
                 keep_keys: bool = False) -> DataFrame:
    """Stays passing ``cohort`` at stay grain, built straight from episodes:
    ``admission_id, admission_date, discharge_date`` and the first-episode
    value of each column in ``firsts`` (preceded by ``link_no, cis_marker``
    when ``keep_keys``).

    When the pattern is a plain alternation of codes, a stay's history
    matches exactly when one of its episodes' values does. The stays with a
    matching episode are found first and only their episodes are reduced,
    with plain aggregates (earliest admission, latest discharge, the first
    episode's values); the semi-join is broadcast by adaptive execution when
    the cohort's keys are measured small and shuffled otherwise. Other
    patterns are tested on the rolled-up histories themselves.
    """
    needed = tuple(dict.fromkeys((*firsts, *(("sex",) if cohort.exclude_sex9 else ()))))
    if _LITERAL_ALTERNATION.fullmatch(cohort.pattern):
        # Only stays with a matching episode can pass: find their keys (a null
        # marker is a stay of its own), keep just their episodes, and reduce
        # those, so the shuffle carries the cohort rather than the table.
        keys = episodes.where(cohort.code_test() & cohort.episode_bound()).select(
            F.col("link_no").alias("_l"), F.col("cis_marker").alias("_c")).distinct()
        same_stay = (episodes["link_no"] == keys["_l"]) & episodes["cis_marker"].eqNullSafe(keys["_c"])
        candidates = episodes.join(keys, same_stay, "left_semi")
        first_key = F.struct(*order_key(*EPISODE_ORDER))
        stays = candidates.groupBy(*STAY_KEY).agg(
            F.min("admission_date").alias("admission_date"),
            F.max("discharge_date").alias("discharge_date"),
            *[F.min_by(F.col(c), first_key).alias(c) for c in needed],
        )
        passing = stays.where(cohort.date_test() & cohort.sex_test())
    else:
        cols = ["admission_id", "admission_date", "discharge_date", *cohort.slots, *needed]
        stays = build_stays(episodes, columns=list(dict.fromkeys(cols)), keep_keys=True)
        passing = stays.where(cohort.date_test() & cohort.sex_test() & cohort.code_test())
    keys = [F.col(k) for k in STAY_KEY] if keep_keys else []
    return passing.select(*keys, stay_id().alias("admission_id"), "admission_date", "discharge_date", *firsts)


def count_cohort_stays(episodes: DataFrame, cohort: Cohort) -> DataFrame:
    """Stays passing ``cohort`` by calendar year of admission: ``year, n_stays``."""
    return cohort_stays(episodes, cohort).groupBy(year_of("admission_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_stays"))


def total_cohort_stays(episodes: DataFrame, cohort: Cohort) -> DataFrame:
    """Number of stays passing ``cohort``; always exactly one row."""
    return cohort_stays(episodes, cohort).agg(F.count(F.lit(1)).alias("n_stays"))


# The cohorts of the standard questions.
C5_ADMITTED = Cohort(CANCER_C5_PATTERN, basis="admission")
C5_EITHER_END = Cohort(CANCER_C5_PATTERN, basis="either")
ALCOHOL_DISCHARGED = Cohort(ALCOHOL_PATTERN, slots=tuple(DIAGNOSIS_SLOTS), basis="discharge", exclude_sex9=True)
C_DISCHARGED = Cohort(CANCER_ANY_PATTERN, basis="discharge")
C5_OVERLAPPING = Cohort(CANCER_C5_PATTERN, basis="overlap")


def stay_counts(stays: DataFrame, cohort: Cohort) -> DataFrame:
    """Stays passing ``cohort``, counted by calendar year of admission: ``year, n_stays``."""
    return (
        stays.where(cohort.test())
        .groupBy(year_of("admission_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_stays"))
    )


def stay_total(stays: DataFrame, cohort: Cohort) -> DataFrame:
    """Number of stays passing ``cohort``; always exactly one row."""
    return stays.where(cohort.test()).agg(F.count(F.lit(1)).alias("n_stays"))


def stays_overlapping(stays: DataFrame, pattern: str = CANCER_C5_PATTERN,
                      period: tuple[dt.date, dt.date] = STUDY_PERIOD) -> DataFrame:
    """Stays whose history matches ``pattern`` and which overlap ``period`` at
    all (an open stay overlaps from its admission on); one row."""
    lo, hi = F.lit(period[0]), F.lit(period[1])
    overlap = (F.col("admission_date") <= hi) & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= lo))
    return stays.where(overlap & any_matches(["main_condition"], pattern)).agg(
        F.count(F.lit(1)).alias("n_stays")
    )


def list_stays(stays: DataFrame, cohort: Cohort,
               columns: tuple[str, ...] = ("admission_id", "admission_date", "discharge_date", "dr_postcode")
               ) -> DataFrame:
    """The stays passing ``cohort``, with ``columns``."""
    return stays.where(cohort.test()).select(*columns)


def episode_stay_counts(episodes: DataFrame, cohort: Cohort) -> DataFrame:
    """Episode grain: distinct stays among episodes passing ``cohort`` by the
    episode's admission year. A null marker counts as one value per patient.
    Re-sent copies cannot change a distinct count, so no de-duplication is needed."""
    return (
        episodes.where(cohort.test())
        .groupBy(year_of("admission_date").alias("year"))
        .agg(F.count_distinct(F.struct(*STAY_KEY)).alias("n_stays"))
    )


def episodes_by_stay_match(episodes: DataFrame, cohort: Cohort) -> DataFrame:
    """Episodes on ``cohort``'s date basis (and sex test) whose stay has an
    episode passing the full cohort test (whatever that episode's sex). Episodes
    with a null marker never count, as they match no stay.

    Both the qualifying and the kept episodes pass the date test, so it is
    applied first, at the scan. The qualifying stays' keys then select the
    kept episodes through a semi-join on the stay key.
    """
    dated = episodes.where(cohort.date_test())
    return episodes_of_qualifying_stays(dated, dated.where(cohort.code_test())).where(cohort.sex_test())


def episode_stay_counts_by_stay_match(episodes: DataFrame, cohort: Cohort) -> DataFrame:
    """Distinct stays among the episodes of ``episodes_by_stay_match``, by each
    episode's admission year: ``year, n_stays``."""
    return episodes_by_stay_match(episodes, cohort).groupBy(year_of("admission_date").alias("year")).agg(
        F.count_distinct(F.struct(*STAY_KEY)).alias("n_stays"))


def episodes_of_qualifying_stays(episodes: DataFrame, qualifies: Column | DataFrame) -> DataFrame:
    """Episodes whose stay (equal, non-null ``link_no`` and ``cis_marker``) has at
    least one episode satisfying ``qualifies`` (a condition, or the qualifying
    episodes themselves): an equi self semi-join. Spark's adaptive execution
    broadcasts the qualifying keys when their measured size is small and falls
    back to a shuffled join otherwise."""
    hits = qualifies if isinstance(qualifies, DataFrame) else episodes.where(qualifies)
    keys = hits.select(*STAY_KEY).distinct()
    return episodes.join(keys, on=STAY_KEY, how="left_semi")


def list_stays_from_episodes(episodes: DataFrame, cohort: Cohort = C_DISCHARGED,
                             board: str = "hbres_currentdate") -> DataFrame:
    """Stays with an episode passing ``cohort``, rolled up over all their
    episodes (earliest admission, latest discharge, first episode's ``board``),
    kept when the stay ends in the period: ``admission_id, start_cis, end_cis, hb``.

    The qualifying stays are found first (their date bounds reach the scan),
    and only their episodes are rolled up: an equi semi-join on the stay key,
    which adaptive execution turns into a broadcast when the cohort's keys are
    measured small and keeps as a shuffled join otherwise. The rollup, which
    orders episodes to find the first one, then runs on the cohort only.
    """
    first_key = F.struct(*order_key(*EPISODE_ORDER))
    qualifying = episodes.where(F.col("cis_marker").isNotNull() & cohort.test())
    rolled = (
        episodes_of_qualifying_stays(episodes, qualifying)
        .groupBy(*STAY_KEY)
        .agg(
            F.min("admission_date").alias("start_cis"),
            F.max("discharge_date").alias("end_cis"),
            F.min_by(F.col(board), first_key).alias("hb"),
        )
    )
    return rolled.where(in_period("end_cis", cohort.period)).select(
        stay_id().alias("admission_id"), "start_cis", "end_cis", "hb"
    )
