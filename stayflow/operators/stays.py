"""Episodes to stays: the core rollup.

A stay is every episode sharing ``(link_no, cis_marker)``; a null marker forms
one stay per patient. The rollup is one ``groupBy`` on the stay key: each stay's
distinct episodes are gathered once as a sorted array of structs (sort key
first, then only the payload the caller asked for), and every output column is
read off that array. Exact re-sent copies of an episode produce identical
structs, so ``collect_set`` removes them during the map-side partial
aggregation, before the shuffle, with no separate de-duplication pass.

Plan: scan (pruned to the payload) -> partial ObjectHashAggregate ->
one exchange on the stay key -> final aggregate -> projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import HISTORY_SEPARATOR, history, order_key, stay_id
from stayflow.schema import DIAGNOSIS_SLOTS, EPISODE_ORDER, PROCEDURE_SLOTS, STAY_KEY, require_columns
from stayflow.sources.storage import materialise, sent


def _default_firsts() -> dict[str, str]:
    return {
        "upi_number": "upi_number",
        "admission_type": "admission_type",
        "discharge_type": "discharge_type",
        "dr_postcode": "dr_postcode",
        "sex": "sex",
        "age_in_years": "age_in_years",
        "age_in_months": "age_in_months",
        "inpatient_daycase_identifier": "inpatient_daycase_identifier",
        "location_first": "location",
        "specialty_first": "specialty",
    }


def _default_histories() -> dict[str, str]:
    h = {"location_string": "location", "specialty_string": "specialty"}
    h.update({c: c for c in DIAGNOSIS_SLOTS + PROCEDURE_SLOTS})
    return h


# The stored stay table's columns, in order.
STAY_COLUMNS = [
    "admission_id", "upi_number", "admission_date", "discharge_date", "admission_type",
    "discharge_type", "length_of_stay", "dr_postcode", "sex", "age_in_years", "age_in_months",
    "inpatient_daycase_identifier", "location_first", "location_string", "specialty_first",
    "specialty_string", *DIAGNOSIS_SLOTS, *PROCEDURE_SLOTS,
]
STAY_DDL = (
    "admission_id string, upi_number string, admission_date date, discharge_date date, "
    "admission_type string, discharge_type string, length_of_stay bigint, dr_postcode string, "
    "sex string, age_in_years int, age_in_months int, inpatient_daycase_identifier string, "
    "location_first string, location_string string, specialty_first string, specialty_string string, "
    + ", ".join(f"{c} string" for c in DIAGNOSIS_SLOTS + PROCEDURE_SLOTS)
)


@dataclass(frozen=True)
class StaySpec:
    """What a stay row holds.

    ``firsts`` maps an output column to the episode column whose value on the
    first episode (in episode order, even if null) it takes; ``lasts`` the same
    for the last episode; ``histories`` maps an output column to the episode
    column whose non-empty values are joined in episode order.
    """

    key: tuple[str, ...] = tuple(STAY_KEY)
    order: tuple[str, ...] = tuple(EPISODE_ORDER)
    firsts: dict[str, str] = field(default_factory=_default_firsts)
    lasts: dict[str, str] = field(default_factory=dict)
    histories: dict[str, str] = field(default_factory=_default_histories)
    separator: str = HISTORY_SEPARATOR


DEFAULT_SPEC = StaySpec()


def stay_sources(columns: list[str]) -> list[str]:
    """Episode columns that these columns of the stay table are built from."""
    from_episodes = {**DEFAULT_SPEC.firsts, **DEFAULT_SPEC.histories, "length_of_stay": "length_of_stay"}
    return list(dict.fromkeys([*DEFAULT_SPEC.key, *DEFAULT_SPEC.order, *(from_episodes[c] for c in columns if c in from_episodes)]))


def distinct_episodes(episodes: DataFrame) -> DataFrame:
    """One row per ``uri``. Re-sent rows are exact copies, so which copy is kept
    does not matter. The shuffle is on ``uri``, which is evenly spread."""
    return episodes.dropDuplicates(["uri"])


def without_copies(episodes: DataFrame) -> DataFrame:
    """One row per ``uri``, for whole tables: only the ids are counted, in a job of its
    own, and only rows of repeated ids are moved. If those are many, all rows are."""
    again = sent(episodes.groupBy("uri").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("uri").alias("_uri")))
    same = F.col("uri").eqNullSafe(F.col("_uri"))
    return episodes.join(again, same, "left_anti").unionByName(distinct_episodes(episodes.join(again, same, "left_semi")))


def episode_array(episodes: DataFrame, payload: list[str], key: list[str] | None = None,
                  order: list[str] | None = None) -> Column:
    """Aggregate expression: the group's distinct episodes as an array of
    structs sorted in episode order (nulls last). Fields are ``_<col>`` for the
    sort key and the payload names as given."""
    order = list(order or EPISODE_ORDER)
    fields = order_key(*order) + [F.col(c).alias(c) for c in payload if c not in order]
    # Payload columns that are also sort columns are read from the key fields.
    return F.sort_array(F.collect_set(F.struct(*fields)))


def _field(e: Column, name: str, order: list[str]) -> Column:
    return e[f"_{name}"] if name in order else e[name]


def build_stays(
    episodes: DataFrame,
    spec: StaySpec = DEFAULT_SPEC,
    columns: list[str] | None = None,
    keep_keys: bool = False,
) -> DataFrame:
    """Roll episodes up into one row per stay.

    ``columns`` selects output columns (default: all 26 of the stay table, in
    order); only the episode columns they need are shuffled. ``keep_keys`` adds
    ``link_no``, ``cis_marker`` and ``n_episodes`` (distinct episodes) for
    operators that work on from the stay table.
    """
    key, order = list(spec.key), list(spec.order)
    wanted = list(columns or STAY_COLUMNS)
    firsts = {k: v for k, v in spec.firsts.items() if k in wanted}
    lasts = {k: v for k, v in spec.lasts.items() if k in wanted}
    hists = {k: v for k, v in spec.histories.items() if k in wanted}
    payload: list[str] = []
    for src in [*firsts.values(), *lasts.values(), *hists.values()]:
        if src not in payload and src not in order:
            payload.append(src)
    if "length_of_stay" in wanted:
        payload.append("length_of_stay")
    require_columns(episodes, key + order + payload, "episodes")

    grouped = episodes.groupBy(*key).agg(episode_array(episodes, payload, key, order).alias("_eps"))
    eps = F.col("_eps")
    out: dict[str, Column] = {}
    out["admission_id"] = stay_id(key[0], key[1]) if len(key) == 2 else F.concat_ws("-", *key)
    out["admission_date"] = F.array_min(eps["_admission_date"])
    out["discharge_date"] = F.array_max(eps["_discharge_date"])
    if "length_of_stay" in wanted:
        out["length_of_stay"] = F.aggregate(
            F.transform(eps, lambda e: e["length_of_stay"].cast("bigint")),
            F.lit(None).cast("bigint"),
            lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x),
        )
    first, last = F.element_at(eps, 1), F.element_at(eps, -1)
    for name, src in firsts.items():
        out[name] = _field(first, src, order)
    for name, src in lasts.items():
        out[name] = _field(last, src, order)
    for name, src in hists.items():
        out[name] = history(_field(eps, src, order), spec.separator)
    selected = [out[c].alias(c) for c in wanted]
    if keep_keys:
        selected = [F.col(k) for k in key] + [F.size(eps).cast("bigint").alias("n_episodes")] + selected
    return grouped.select(*selected)


def code_history(episodes: DataFrame, column: str = "main_condition", max_episodes: int | None = None,
                 separator: str = HISTORY_SEPARATOR) -> DataFrame:
    """Each stay's ordered history of one code column: ``link_no, cis_marker, diag``.

    ``max_episodes`` optionally restricts the input to the episodes with the
    smallest ``uri`` (a repeatable cap); by default every episode counts.
    """
    if max_episodes is not None:
        episodes = cap_by_uri(episodes, max_episodes)
    grouped = episodes.groupBy(*STAY_KEY).agg(episode_array(episodes, [column]).alias("_eps"))
    return grouped.select(
        *STAY_KEY, history(F.col("_eps")[column], separator).alias("diag")
    )


def _smallest_bound(values: DataFrame, n: int, ranges: int = 1000) -> int | None:
    """The ``n``-th smallest of distinct whole numbers, or the largest if there are
    fewer: counts by range narrow it down, to a thousandth each time."""
    column = F.col(values.columns[0])
    low, high, count = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if count <= n:
        return high
    while low < high:
        width = -(-(high - low + 1) // ranges)
        # counts of at most ``ranges`` ranges
        counts = values.where(column.between(low, high)).groupBy(F.floor((column - low) / F.lit(width)).alias("k")).count()
        for k, found in sorted(tuple(r) for r in counts.collect()):
            if found >= n:
                break
            n -= found
        low, high = low + k * width, min(high, low + (k + 1) * width - 1)
    return low


def cap_by_uri(episodes: DataFrame, n: int) -> DataFrame:
    """The ``n`` distinct episodes with the smallest ``uri``: a repeatable cap. The
    largest of these is found first, and then no row moves to one task for the cap."""
    if n <= 0:
        return episodes.limit(0)
    bound = _smallest_bound(materialise(episodes.select("uri").distinct()), n)
    return distinct_episodes(episodes.where(F.col("uri") <= F.lit(bound)))
