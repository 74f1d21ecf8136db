"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alcohol-related diagnosis codes (ICD-10 prefixes), matched anywhere in a code history.
ALCOHOL_CODES = [
    "E244", "E512", "F10", "G312", "G621", "G721", "I426", "K292", "K70", "K852", "K860",
    "O354", "P043", "Q860", "R780", "T510", "T511", "T519", "X45", "X65", "Y15", "Y573",
    "Y90", "Y91", "Z502", "Z714", "Z721",
]
ALCOHOL_PATTERN = "|".join(ALCOHOL_CODES)
CANCER_C5_PATTERN = "C5"
CANCER_ANY_PATTERN = "C"

# The study period used by the cohort questions, both ends included.
STUDY_PERIOD = (dt.date(1997, 4, 1), dt.date(2006, 3, 31))

# Discharge types that record a death.
DEATH_DISCHARGE_TYPES = ["40", "41", "42", "43"]

HISTORY_SEPARATOR = "|"


def stay_id(link_no: str = "link_no", cis_marker: str = "cis_marker") -> Column:
    """'link_no-cis_marker', with an empty marker when it is null ('12-')."""
    return F.concat(
        F.col(link_no).cast("string"), F.lit("-"), F.coalesce(F.col(cis_marker).cast("string"), F.lit(""))
    )


def display_name(first: str = "first_forename", last: str = "surname") -> Column:
    """First name, one space, surname; a null part counts as empty."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def clean_code(c: Column | str) -> Column:
    """A code trimmed, upper-cased and without dots ('c50.9 ' becomes 'C509')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(F.upper(F.trim(col)), F.lit("."), F.lit(""))


def clean_postcode(c: Column | str) -> Column:
    """A postcode upper-cased with every blank removed ('qa12  3bd' becomes 'QA123BD')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(col), r"\s", "")


def trim_blanks(c: Column | str) -> Column:
    """Text without leading and trailing white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def fold_text(c: Column | str) -> Column:
    """Text trimmed, inner runs of blanks collapsed and case-folded; null counts
    as empty. Upper case comes first, so that letters with a longer upper-case
    form fold as well (``Straße`` and ``STRASSE``); the optimizer would drop it if
    lower case followed directly."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.upper(trim_blanks(F.coalesce(col, F.lit("")))), r"\s+", " "))


def written_date(text: str) -> Column:
    """A date written out in words ('1 April 1997') as a date column; parsed
    with an explicit pattern, so it never depends on an implicit cast."""
    return F.to_date(F.lit(text), "d MMMM yyyy")


def day(value: dt.date | str) -> Column:
    """A date, or one written out in words, as a date column."""
    return written_date(value) if isinstance(value, str) else F.lit(value)


def in_period(c: Column | str, period: tuple[dt.date | str, dt.date | str] = STUDY_PERIOD) -> Column:
    """Date within ``period``, both ends included; null is never in it."""
    col = F.col(c) if isinstance(c, str) else c
    return col.between(day(period[0]), day(period[1]))


def any_matches(columns: list[str], pattern: str) -> Column:
    """Unanchored, case-sensitive regex match in any of ``columns``; false when all are null."""
    return reduce(or_, [F.coalesce(F.col(c).rlike(pattern), F.lit(False)) for c in columns])


def year_of(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col).cast("int")


def completed_years(born: Column | str, on: Column | str) -> Column:
    """Whole years from ``born`` to ``on``. A birthday on ``on`` counts as
    completed; a 29 February birthday completes on 1 March in other years."""
    b = F.col(born) if isinstance(born, str) else born
    d = F.col(on) if isinstance(on, str) else on
    years = F.year(d) - F.year(b)
    not_yet = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (years - F.when(not_yet, 1).otherwise(0)).cast("int")


def order_key(*columns: str) -> list[Column]:
    """Sort-key fields for ascending, nulls-last ordering inside a struct:
    a null flag before each nullable column."""
    out: list[Column] = []
    for c in columns:
        out.append(F.col(c).isNull().alias(f"_{c}_null"))
        out.append(F.col(c).alias(f"_{c}"))
    return out


def non_blank(c: Column) -> Column:
    """True for values that are neither null nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def history(values: Column, sep: str = HISTORY_SEPARATOR) -> Column:
    """Join an ordered array's non-null, non-empty values; null when none remain."""
    return F.nullif(F.array_join(F.array_remove(values, ""), sep), F.lit(""))
