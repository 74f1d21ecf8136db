"""Properties of the stay rollup on generated episodes (invented values):
it agrees with a plain-Python rollup, whatever the input order, partitioning
or repeated deliveries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from stayflow.operators.stays import STAY_COLUMNS, build_stays
from stayflow.schema import EPISODE_ORDER, EPISODE_SCHEMA, conform

BASE = dt.date(2000, 1, 1)
CODES = ["C509", "K703", "F102", "", None, "c50.9 "]

episode = st.fixed_dictionaries({
    "link_no": st.integers(1, 3),
    "cis_marker": st.one_of(st.none(), st.integers(1, 2)),
    "admission_date": st.integers(0, 30).map(lambda d: BASE + dt.timedelta(days=d)),
    "discharge_offset": st.one_of(st.none(), st.integers(-2, 10)),
    "admission": st.integers(0, 1),
    "discharge": st.integers(0, 1),
    "length_of_stay": st.one_of(st.none(), st.integers(0, 9)),
    "sex": st.sampled_from(["1", "2", "9", None]),
    "location": st.sampled_from(["A", "B", None]),
    "main_condition": st.sampled_from(CODES),
    "other_condition_1": st.sampled_from(CODES),
})


def _rows(draws):
    out = []
    for i, d in enumerate(draws):
        r = dict(d)
        off = r.pop("discharge_offset")
        r["discharge_date"] = None if off is None else r["admission_date"] + dt.timedelta(days=off)
        r["uri"] = i + 1
        out.append(r)
    return out


def _python_rollup(rows):
    stays: dict[tuple, list] = {}
    for r in rows:
        stays.setdefault((r["link_no"], r["cis_marker"]), []).append(r)
    out = {}
    for (link, marker), eps in stays.items():
        eps.sort(key=lambda r: tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in EPISODE_ORDER))
        first = eps[0]
        los = [e["length_of_stay"] for e in eps if e["length_of_stay"] is not None]
        dis = [e["discharge_date"] for e in eps if e["discharge_date"] is not None]

        def hist(c):
            vals = [e[c] for e in eps if e[c]]
            return "|".join(vals) if vals else None

        out[f"{link}-{'' if marker is None else marker}"] = (
            min(e["admission_date"] for e in eps), max(dis) if dis else None, sum(los) if los else None,
            first["sex"], first["location"], hist("location"), hist("main_condition"), hist("other_condition_1"),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(episode, min_size=1, max_size=25), st.randoms(use_true_random=False), st.integers(1, 4))
def test_rollup_matches_python(spark, draws, rnd, parts):
    rows = _rows(draws)
    # Re-deliver some rows and shuffle the arrival order.
    delivered = rows + [r for r in rows if rnd.random() < 0.3]
    rnd.shuffle(delivered)
    cols = list(rows[0])
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in delivered],
                               EPISODE_SCHEMA.__class__([EPISODE_SCHEMA[c] for c in cols]))
    absent = {f.name: F.lit(None).cast(f.dataType) for f in EPISODE_SCHEMA if f.name not in cols}
    got = build_stays(conform(df.repartition(parts).withColumns(absent), EPISODE_SCHEMA))
    assert got.columns == STAY_COLUMNS
    got_rows = {r["admission_id"]: (r["admission_date"], r["discharge_date"], r["length_of_stay"], r["sex"],
                                    r["location_first"], r["location_string"], r["main_condition"],
                                    r["other_condition_1"]) for r in got.collect()}
    assert got_rows == _python_rollup(rows)
