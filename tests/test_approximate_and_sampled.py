"""Approximate and sampled jobs, checked against exact answers computed in
DuckDB within each job's stated error bounds."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir, duck_connect
from stayflow.plans import summary_jobs as MJ
from stayflow.plans.stay_jobs import STAYS_BUILD_SQL, STAYS_SQL

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_patient_counts_within_five_percent(spark, scale):
    got = {r["year"]: r["n_patients_approx"] for r in MJ.approx_patients_by_year(spark, data_dir(scale)).collect()}
    exact = dict(duck_connect(data_dir(scale)).execute(
        "SELECT CAST(year(admission_date) AS INT), count(DISTINCT link_no) FROM episodes GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= max(0.05 * n, 5), (year, got[year], n)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_are_values_of_nearby_rank(spark, scale):
    con = duck_connect(data_dir(scale))
    rows = con.execute(f"SELECT specialty_first, list(length_of_stay ORDER BY length_of_stay) FROM ({STAYS_SQL}) "
                       "WHERE length_of_stay IS NOT NULL GROUP BY 1").fetchall()
    values = dict(rows)
    got = MJ.approx_los_quantiles_by_specialty(spark, data_dir(scale)).collect()
    assert len(got) == len(values)
    for r in got:
        v = values[r["specialty_first"]]
        n = len(v)
        assert r["n_stays"] == n
        for q, est in ((0.5, r["median_los"]), (0.9, r["p90_los"])):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (r, q)
            assert min(abs(k - rank) for k in ranks) <= 0.01 * n + 1e-9 or ranks[0] <= rank <= ranks[-1]


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    con = duck_connect(data_dir(scale))
    exact = dict(con.execute(
        "SELECT code, count(*) FROM (SELECT DISTINCT uri, replace(upper(trim(main_condition)), '.', '') AS code "
        "FROM episodes) WHERE code IS NOT NULL AND code <> '' GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r["code"]: r["n_approx"] for r in MJ.approx_top_main_conditions(spark, data_dir(scale)).collect()}
    assert len(got) <= 20
    for code, n in got.items():
        assert abs(n - exact[code]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for code, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert code in got


def test_sample_is_whole_repeatable_and_sized(spark):
    base = data_dir("sf0.1")
    sample = MJ.stays_sample_by_year(spark, base, fraction=0.01, seed=5)
    again = MJ.stays_sample_by_year(spark, base, fraction=0.01, seed=5)
    rows = sample.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    ids = [r["admission_id"] for r in rows]
    assert len(ids) == len(set(ids))
    con = duck_connect(base)
    con.execute(f"CREATE TEMP TABLE stays AS {STAYS_BUILD_SQL}")
    per_year = dict(con.execute("SELECT CAST(year(admission_date) AS INT), count(*) FROM stays GROUP BY 1").fetchall())
    kept: dict[int, int] = {}
    for r in rows:
        kept[r["sample_year"]] = kept.get(r["sample_year"], 0) + 1
    for year, n in per_year.items():
        k, f = kept.get(year, 0), 0.01
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (year, k, n)
    some = rows[:50]
    for r in some:
        stored = con.execute("SELECT * FROM stays WHERE admission_id = ?", [r["admission_id"]]).fetchone()
        assert tuple(r)[:-1] == stored
