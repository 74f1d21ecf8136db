"""Declared schemas and column sets of the hospital activity tables.

The episode extract is read with a declared schema: every known column is
cast to its declared type, names are normalised to lower case, required
columns are checked, and any extra columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType()

# Episode record, in stored order (62 columns).
EPISODE_FIELDS: list[tuple[str, T.DataType]] = [
    ("uri", _L), ("link_no", _L), ("cis_marker", _I), ("admission", _I), ("discharge", _I),
    ("upi_number", _S), ("first_forename", _S), ("second_forename", _S), ("surname", _S),
    ("dob", _D), ("sex", _S), ("marital_status", _S), ("ethnic_group", _S), ("dr_postcode", _S),
    ("gp_practice_code", _S), ("hbres_keydate", _S), ("hbres_currentdate", _S),
    ("hbtreat_keydate", _S), ("hbtreat_currentdate", _S), ("urban_rural_code", _S),
    ("location", _S), ("provider_code", _S), ("specialty", _S), ("significant_facility", _S),
    ("consultant_hcp_responsible", _S), ("patient_category", _S), ("waiting_list_date", _D),
    ("waiting_list_type", _S), ("days_waiting", _I), ("admission_date", _D),
    ("admission_type", _S), ("admission_reason", _S), ("admission_transfer_from", _S),
    ("admission_transfer_from_loc", _S), ("discharge_date", _D), ("discharge_type", _S),
    ("discharge_transfer_to", _S), ("discharge_transfer_to_location", _S),
    ("length_of_stay", _I), ("age_in_years", _I), ("age_in_months", _I),
    ("inpatient_daycase_identifier", _S), ("main_condition", _S), ("other_condition_1", _S),
    ("other_condition_2", _S), ("other_condition_3", _S), ("other_condition_4", _S),
    ("other_condition_5", _S), ("main_operation", _S), ("date_of_main_operation", _D),
    ("clinician_main_operation", _S), ("other_operation_1", _S), ("date_of_other_operation_1", _D),
    ("clinician_other_operation_1", _S), ("other_operation_2", _S),
    ("date_of_other_operation_2", _D), ("clinician_other_operation_2", _S),
    ("other_operation_3", _S), ("date_of_other_operation_3", _D),
    ("clinician_other_operation_3", _S), ("date_record_inserted", _TS), ("date_last_amended", _TS),
]
EPISODE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EPISODE_FIELDS])
EPISODE_COLUMNS = [n for n, _ in EPISODE_FIELDS]

# Change feed: change metadata, then the episode image without the two record timestamps.
CHANGE_META_FIELDS: list[tuple[str, T.DataType]] = [
    ("change_id", _L), ("change_type", _S), ("changed_at", _TS), ("received_at", _TS),
    ("batch_number", _L),
]
CHANGE_IMAGE_COLUMNS = [n for n in EPISODE_COLUMNS if n not in ("date_record_inserted", "date_last_amended")]
CHANGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CHANGE_META_FIELDS]
    + [f for f in EPISODE_SCHEMA.fields if f.name in CHANGE_IMAGE_COLUMNS]
)

HOSPITAL_SCHEMA = T.StructType([
    T.StructField("location", _S), T.StructField("hospital_name", _S),
    T.StructField("hb_treatment", _S), T.StructField("provider_code", _S),
    T.StructField("location_type", _S), T.StructField("beds", _I),
    T.StructField("opened_date", _D), T.StructField("closed_date", _D),
])
CLINICAL_CODE_SCHEMA = T.StructType([
    T.StructField("code", _S), T.StructField("scheme", _S), T.StructField("chapter", _S),
    T.StructField("description", _S), T.StructField("valid_from", _D), T.StructField("valid_to", _D),
])
POSTCODE_SCHEMA = T.StructType([
    T.StructField("postcode", _S), T.StructField("hb_residence", _S),
    T.StructField("council_area", _S), T.StructField("urban_rural_code", _I),
    T.StructField("deprivation_quintile", _I), T.StructField("date_introduced", _D),
    T.StructField("date_deleted", _D),
])

# Stay key and episode order inside a stay.
STAY_KEY = ["link_no", "cis_marker"]
EPISODE_ORDER = ["admission_date", "discharge_date", "admission", "discharge", "uri"]

DIAGNOSIS_SLOTS = ["main_condition"] + [f"other_condition_{i}" for i in range(1, 6)]
PROCEDURE_SLOTS = ["main_operation"] + [f"other_operation_{i}" for i in range(1, 4)]
PROCEDURE_DATES = ["date_of_main_operation"] + [f"date_of_other_operation_{i}" for i in range(1, 4)]
PROCEDURE_CLINICIANS = ["clinician_main_operation"] + [f"clinician_other_operation_{i}" for i in range(1, 4)]

# The 25-column inspection set, in the order an extract returns it.
EXTRACT_COLUMNS = [
    "dr_postcode", "sex", "age_in_years", "age_in_months", "length_of_stay", "location",
    "specialty", "admission_date", "admission_type", "discharge_date", "discharge_type",
    *DIAGNOSIS_SLOTS, *PROCEDURE_SLOTS, "inpatient_daycase_identifier", "upi_number",
    "link_no", "cis_marker",
]


# The wide column set for analysis: no names, birth dates or record-keeping.
ANALYSIS_COLUMNS = [
    "dr_postcode", "sex", "marital_status", "ethnic_group", "gp_practice_code", "location", "specialty",
    "significant_facility", "consultant_hcp_responsible", "patient_category", "provider_code", "waiting_list_date",
    "admission_date", "waiting_list_type", "admission_type", "admission_reason", "admission_transfer_from",
    "admission_transfer_from_loc", "discharge_date", "discharge_type", "discharge_transfer_to",
    "discharge_transfer_to_location", *DIAGNOSIS_SLOTS,
    "main_operation", "date_of_main_operation", "clinician_main_operation",
    "other_operation_1", "date_of_other_operation_1", "clinician_other_operation_1",
    "other_operation_2", "date_of_other_operation_2", "clinician_other_operation_2",
    "other_operation_3", "date_of_other_operation_3", "clinician_other_operation_3",
    "age_in_years", "age_in_months", "days_waiting", "length_of_stay", "urban_rural_code",
    "inpatient_daycase_identifier", "upi_number", "hbres_keydate", "hbres_currentdate", "hbtreat_keydate",
    "hbtreat_currentdate", "link_no", "cis_marker",
]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def normalise_names(df: DataFrame) -> DataFrame:
    """Lower-case, snake-case column names (``UPI_NUMBEr`` becomes ``upi_number``)."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def upper_names(df: DataFrame) -> DataFrame:
    """Upper-case column names, the form some relational stores expect."""
    return df.toDF(*[c.upper() for c in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail early, naming every missing column, instead of deep inside a plan."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, required: Iterable[str] = ()) -> DataFrame:
    """Apply a declared schema: normalise names, check required columns, cast
    declared columns to their types (in declared order) and keep extra columns after them.

    ``required`` columns must be present. Other declared columns may be absent:
    an operator that needs one of them then fails with an error that names it,
    rather than giving an answer from nulls.
    """
    df = normalise_names(df)
    require_columns(df, required)
    have = set(df.columns)
    declared = [f.name for f in schema.fields]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in have]
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)
