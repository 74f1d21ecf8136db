"""Jobs for derived stay views, patient linkage and lookup audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import derived as D
from stayflow.plans.stay_jobs import ORDER_SQL
from stayflow.sources.tables import read_clinical_codes, read_episodes, read_postcodes

STAY_ID_SQL = "CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '')"


def stay_operations_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay's ordered operations with their dates and clinicians."""
    return D.operations_dated(read_episodes(spark, base_dir))


def stays_compact_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay's distinct diagnosis and procedure codes in order of first appearance."""
    return D.compact_codes(read_episodes(spark, base_dir))


def _slot_rows(cols: list[str], with_dates: bool) -> str:
    parts = []
    for i, c in enumerate(cols):
        if with_dates:
            d = "date_of_main_operation" if c == "main_operation" else f"date_of_{c}"
            k = "clinician_main_operation" if c == "main_operation" else f"clinician_{c}"
            parts.append(f"SELECT link_no, cis_marker, {ORDER_SQL.replace(' NULLS LAST', '')}, {i} AS slot, "
                         f"{c} AS code, {d} AS op_date, {k} AS clinician FROM e")
        else:
            parts.append(f"SELECT link_no, cis_marker, {ORDER_SQL.replace(' NULLS LAST', '')}, {i} AS slot, "
                         f"{c} AS code FROM e")
    return "\n  UNION ALL ".join(parts)


_OPS = ["main_operation", "other_operation_1", "other_operation_2", "other_operation_3"]
_DIAG = ["main_condition"] + [f"other_condition_{i}" for i in range(1, 6)]
_SLOT_ORDER = f"{ORDER_SQL}, slot"

STAY_OPERATIONS_DATED_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM episodes),
o AS ({_slot_rows(_OPS, True)}),
s AS (SELECT DISTINCT link_no, cis_marker FROM e),
a AS (
  SELECT link_no, cis_marker,
         list({{'code': code, 'op_date': op_date, 'clinician': clinician}} ORDER BY {_SLOT_ORDER}) AS operations
  FROM o WHERE code IS NOT NULL AND code <> '' GROUP BY link_no, cis_marker
)
SELECT {STAY_ID_SQL.replace('link_no', 's.link_no').replace('cis_marker', 's.cis_marker')} AS admission_id,
       COALESCE(a.operations, []) AS operations
FROM s LEFT JOIN a ON a.link_no = s.link_no AND a.cis_marker IS NOT DISTINCT FROM s.cis_marker
"""


def _first_appearance(cols: list[str], name: str) -> str:
    return f"""{name}_v AS (
  SELECT link_no, cis_marker, code, min(pos) AS first_pos FROM (
    SELECT link_no, cis_marker, code,
           row_number() OVER (PARTITION BY link_no, cis_marker ORDER BY {_SLOT_ORDER}) AS pos
    FROM ({_slot_rows(cols, False)}) WHERE code IS NOT NULL AND code <> ''
  ) GROUP BY link_no, cis_marker, code
),
{name} AS (SELECT link_no, cis_marker, list(code ORDER BY first_pos) AS codes FROM {name}_v GROUP BY 1, 2)"""


STAYS_COMPACT_CODES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM episodes),
s AS (SELECT DISTINCT link_no, cis_marker FROM e),
{_first_appearance(_DIAG, 'dg')},
{_first_appearance(_OPS, 'pr')}
SELECT {STAY_ID_SQL.replace('link_no', 's.link_no').replace('cis_marker', 's.cis_marker')} AS admission_id,
       COALESCE(dg.codes, []) AS diagnoses, COALESCE(pr.codes, []) AS procedures
FROM s
LEFT JOIN dg ON dg.link_no = s.link_no AND dg.cis_marker IS NOT DISTINCT FROM s.cis_marker
LEFT JOIN pr ON pr.link_no = s.link_no AND pr.cis_marker IS NOT DISTINCT FROM s.cis_marker
"""


def stays_from_date_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay numbers re-derived from episode dates, beside the supplied marker."""
    return D.stays_from_dates(read_episodes(spark, base_dir))


STAYS_FROM_DATE_CHAINS_SQL = f"""
WITH RECURSIVE
o AS (
  SELECT *, row_number() OVER (PARTITION BY link_no ORDER BY {ORDER_SQL}) AS rn
  FROM (SELECT DISTINCT uri, link_no, cis_marker, admission_date, discharge_date, admission, discharge FROM episodes)
),
r AS (
  SELECT uri, link_no, cis_marker, rn, 1 AS stay, discharge_date AS m, discharge_date IS NULL AS open
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.uri, o.link_no, o.cis_marker, o.rn,
         CASE WHEN NOT r.open AND o.admission_date > r.m THEN r.stay + 1 ELSE r.stay END,
         CASE WHEN NOT r.open AND o.admission_date > r.m THEN o.discharge_date
              ELSE greatest(r.m, o.discharge_date) END,
         CASE WHEN NOT r.open AND o.admission_date > r.m THEN o.discharge_date IS NULL
              ELSE r.open OR o.discharge_date IS NULL END
  FROM r JOIN o ON o.link_no = r.link_no AND o.rn = r.rn + 1
)
SELECT uri, link_no, cis_marker, CAST(stay AS INT) AS derived_stay FROM r
"""


def patient_link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient keys grouped into persons through shared second identifiers."""
    return D.link_components(read_episodes(spark, base_dir))


PATIENT_LINK_COMPONENTS_SQL = """
WITH RECURSIVE
p AS (SELECT DISTINCT link_no, upi_number FROM episodes WHERE upi_number IS NOT NULL),
ed AS (SELECT DISTINCT a.link_no AS s, b.link_no AS d FROM p a JOIN p b USING (upi_number) WHERE a.link_no <> b.link_no),
n AS (SELECT DISTINCT link_no FROM episodes),
reach(s, d) AS (
  SELECT link_no, link_no FROM n
  UNION
  SELECT r.s, ed.d FROM reach r JOIN ed ON ed.s = r.d
)
SELECT s AS link_no, min(d) AS person_id, count(DISTINCT d) AS component_size FROM reach GROUP BY s
"""


def code_validity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored codes that are not valid lookup codes, and whether cleaning fixes them."""
    return D.code_validity(read_episodes(spark, base_dir), read_clinical_codes(spark, base_dir))


def _validity_sql() -> str:
    rows = [f"SELECT uri, '{c}' AS slot, 'diagnosis' AS scheme, {c} AS stored_code FROM e" for c in _DIAG]
    rows += [f"SELECT uri, '{c}' AS slot, 'procedure' AS scheme, {c} AS stored_code FROM e" for c in _OPS]
    union = "\n  UNION ALL ".join(rows)
    return f"""
WITH e AS (SELECT DISTINCT * FROM episodes),
v AS ({union}),
k AS (SELECT DISTINCT code, scheme FROM clinical_codes),
c AS (SELECT slot, scheme, stored_code, count(*) AS n_episodes FROM v WHERE stored_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.slot, c.stored_code, c.n_episodes, replace(upper(trim(c.stored_code)), '.', '') AS cleaned,
       EXISTS (SELECT 1 FROM k WHERE k.code = replace(upper(trim(c.stored_code)), '.', '') AND k.scheme = c.scheme)
         AS fixable
FROM c WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.code = c.stored_code AND k.scheme = c.scheme)
"""


CODE_VALIDITY_AUDIT_SQL = _validity_sql()


def postcode_match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per admission year, how episode postcodes match the directory."""
    return D.postcode_matches(read_episodes(spark, base_dir), read_postcodes(spark, base_dir))


POSTCODE_MATCH_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT uri, admission_date, dr_postcode FROM episodes),
x AS (SELECT DISTINCT postcode FROM postcode_directory),
nm AS (SELECT DISTINCT regexp_replace(upper(postcode), '\\s', '', 'g') AS pc FROM postcode_directory)
SELECT CAST(year(admission_date) AS INT) AS year,
       CASE WHEN dr_postcode IS NULL THEN 'null'
            WHEN dr_postcode IN (SELECT postcode FROM x) THEN 'exact'
            WHEN regexp_replace(upper(dr_postcode), '\\s', '', 'g') IN (SELECT pc FROM nm) THEN 'normalized'
            ELSE 'unmatched' END AS outcome,
       count(*) AS n_episodes
FROM e GROUP BY 1, 2
"""
