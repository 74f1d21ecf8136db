"""Audit jobs without a SQL statement, checked against plain-Python
versions of the same rules over the small tables with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from conftest import data_dir
from stayflow.plans import audit_jobs as UJ
from stayflow.schema import EPISODE_COLUMNS, EPISODE_ORDER

SCALE = "odd"


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    df = pd.read_parquet(os.path.join(data_dir(SCALE), "episodes.parquet"))
    df = df.astype(object).where(df.notna(), None)
    seen, out = set(), []
    for r in df.to_dict("records"):
        if r["uri"] not in seen:
            seen.add(r["uri"])
            out.append(r)
    for r in out:
        if r["cis_marker"] is not None:
            r["cis_marker"] = int(r["cis_marker"])
    return out


def _order_key(r):
    return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in EPISODE_ORDER)


def _stays(rows):
    stays: dict[tuple, list] = {}
    for r in rows:
        stays.setdefault((r["link_no"], r["cis_marker"]), []).append(r)
    for eps in stays.values():
        eps.sort(key=_order_key)
    return stays


def _sid(key):
    return f"{key[0]}-{'' if key[1] is None else key[1]}"


def test_stay_date_anomalies(spark, rows):
    want = {}
    for key, eps in _stays(rows).items():
        has_open = any(e["discharge_date"] is None for e in eps)
        has_reversed = any(e["discharge_date"] is not None and e["discharge_date"] < e["admission_date"] for e in eps)
        has_gap, latest = False, None
        for e in eps:
            if latest is not None and e["admission_date"] > latest:
                has_gap = True
            if e["discharge_date"] is not None:
                latest = e["discharge_date"] if latest is None else max(latest, e["discharge_date"])
        no_marker = key[1] is None
        if has_open or has_reversed or has_gap or no_marker:
            want[_sid(key)] = (len(eps), has_open, has_reversed, has_gap, no_marker)
    got = {r["admission_id"]: tuple(r)[1:] for r in UJ.stay_date_anomalies(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_oversized_stays(spark, rows):
    want = {}
    for key, eps in _stays(rows).items():
        if len(eps) >= 20:
            hist = "|".join(e["main_condition"] for e in eps if e["main_condition"])
            discharges = [e["discharge_date"] for e in eps if e["discharge_date"] is not None]
            want[_sid(key)] = (len(eps), min(e["admission_date"] for e in eps),
                               max(discharges) if discharges else None, len(hist))
    got = {r["admission_id"]: tuple(r)[1:] for r in UJ.oversized_stays(spark, data_dir(SCALE), 20).collect()}
    assert want and got == want


def _fold(s):
    return re.sub(r"\s+", " ", (s or "").strip()).lower()


def test_name_variants(spark, rows):
    names: dict[int, set] = {}
    for r in rows:
        n = f"{_fold(r['first_forename'])} {_fold(r['surname'])}"
        if n != " ":
            names.setdefault(r["link_no"], set()).add(n)
    want = {k: (len(v), sorted(v)) for k, v in names.items() if len(v) > 1}
    got = {r["link_no"]: (r["n_names"], list(r["names"]))
           for r in UJ.name_variants_per_patient(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_identifier_crosscheck(spark, rows):
    per: dict[int, dict] = {}
    for r in rows:
        p = per.setdefault(r["link_no"], {"uri": set(), "upi": set(), "dob": set(), "sex": set(), "sur": set()})
        p["uri"].add(r["uri"])
        for k, c in (("upi", "upi_number"), ("dob", "dob"), ("sex", "sex")):
            if r[c] is not None:
                p[k].add(r[c])
        if r["surname"] is not None:
            p["sur"].add(r["surname"].strip().lower())
    want = {k: (len(p["uri"]), len(p["upi"]), len(p["dob"]), len(p["sex"]), len(p["sur"]))
            for k, p in per.items()
            if max(len(p["upi"]), len(p["dob"]), len(p["sex"]), len(p["sur"])) > 1}
    got = {r["link_no"]: tuple(r)[1:] for r in UJ.patient_identifier_crosscheck(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_upi_changes_over_time(spark, rows):
    per: dict[int, list] = {}
    for key, eps in _stays(rows).items():
        upi = eps[0]["upi_number"]
        if upi is not None:
            adm = min(e["admission_date"] for e in eps)
            per.setdefault(key[0], []).append((adm, key[1] is None, key[1] or 0, upi))
    want = {}
    for link, stays in per.items():
        stays.sort()
        changes = sum(1 for a, b in zip(stays, stays[1:]) if a[3] != b[3])
        if changes:
            want[link] = (stays[0][3], stays[-1][3], changes)
    got = {r["link_no"]: tuple(r)[1:] for r in UJ.upi_changes_over_time(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_column_fill_by_year(spark, rows):
    years: dict[int, list] = {}
    for r in rows:
        years.setdefault(r["admission_date"].year, []).append(r)
    want = {}
    for y, rs in years.items():
        for c in EPISODE_COLUMNS:
            filled = sum(1 for r in rs if r[c] is not None and not (isinstance(r[c], str) and r[c].strip() == ""))
            want[(c, y)] = (len(rs), filled)
    got = {(r["column_name"], r["year"]): (r["n_rows"], r["n_filled"])
           for r in UJ.column_fill_by_year(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_columns_preview_reads_no_rows(spark):
    got = [tuple(r) for r in UJ.episode_columns_preview(spark, data_dir(SCALE)).collect()]
    assert [r[1] for r in got] == EPISODE_COLUMNS
    assert got[0] == (1, "uri", "bigint") and dict((r[1], r[2]) for r in got)["dob"] == "date"


def test_marker_order_across_blocks(spark, monkeypatch):
    from conftest import duck_connect, rows_of_duck, rows_of_spark
    from stayflow.operators import audits

    # Tiny blocks make the carried maximum across blocks do the work.
    monkeypatch.setattr(audits, "MARKER_BLOCK", 2)
    got = rows_of_spark(UJ.stay_marker_gaps(spark, data_dir(SCALE)))
    assert got == rows_of_duck(duck_connect(data_dir(SCALE)), UJ.STAY_MARKER_GAPS_SQL)


def test_stay_date_flags_with_copies_and_reversed_episodes(spark):
    """Invented episodes over a few days: open and reversed episodes, several
    episodes a day, null markers, and re-sent copies of every kind of row."""
    import datetime as dt
    import random

    from stayflow.operators.audits import stay_date_flags

    rng = random.Random(7)
    base = dt.date(2001, 1, 1)
    rows, uri = [], 0
    for link_no in range(1, 41):
        for marker in (1, 2, None):
            for _ in range(rng.randint(1, 6)):
                uri += 1
                adm = base + dt.timedelta(days=rng.randint(0, 6))
                out = None if rng.random() < 0.15 else adm + dt.timedelta(days=rng.randint(-2, 3))
                row = (uri, link_no, marker, adm, out, rng.randint(0, 1), rng.randint(0, 1))
                rows.extend([row] * rng.choice([1, 1, 2, 3]))
    columns = ["uri", "link_no", "cis_marker", "admission_date", "discharge_date", "admission", "discharge"]
    df = spark.createDataFrame(rows, "uri long, link_no long, cis_marker int, admission_date date, "
                                     "discharge_date date, admission int, discharge int")
    unique = [dict(zip(columns, r)) for r in dict.fromkeys(rows)]
    want = {}
    for key, eps in _stays(unique).items():
        has_open = any(e["discharge_date"] is None for e in eps)
        has_reversed = any(e["discharge_date"] is not None and e["discharge_date"] < e["admission_date"]
                           for e in eps)
        has_gap, latest = False, None
        for e in eps:
            if latest is not None and e["admission_date"] > latest:
                has_gap = True
            if e["discharge_date"] is not None:
                latest = e["discharge_date"] if latest is None else max(latest, e["discharge_date"])
        if has_open or has_reversed or has_gap or key[1] is None:
            want[_sid(key)] = (len(eps), has_open, has_reversed, has_gap, key[1] is None)
    got = {r["admission_id"]: tuple(r)[1:] for r in stay_date_flags(df).collect()}
    assert any(v[2] for v in want.values()) and any(v[3] for v in want.values())
    assert got == want


def test_cross_boundary_flows_count_each_episode_and_patient_once(spark):
    """Invented episodes: re-sent copies, unknown boards on either side and
    treatment at home must not add to the flows between boards."""
    import datetime as dt
    import random

    from stayflow.operators.activity import cross_boundary_flows

    rng = random.Random(11)
    boards = ["HB1", "HB2", "HB3", None]
    rows = []
    for uri in range(1, 401):
        row = (uri, rng.randint(1, 60), dt.date(rng.choice([2001, 2002, 2003]), rng.randint(1, 12), 1),
               rng.choice(boards), rng.choice(boards))
        rows.extend([row] * rng.choice([1, 1, 2]))
    df = spark.createDataFrame(rows, "uri long, link_no long, admission_date date, "
                                     "hbres_currentdate string, hbtreat_currentdate string")
    want: dict[tuple, tuple[set, set]] = {}
    for uri, link_no, day, res, treat in set(rows):
        if res is not None and treat is not None and res != treat:
            uris, patients = want.setdefault((day.year, res, treat), (set(), set()))
            uris.add(uri)
            patients.add(link_no)
    got = {(r["year"], r["hb_residence"], r["hb_treatment"]): (r["n_episodes"], r["n_patients"])
           for r in cross_boundary_flows(df).collect()}
    assert got == {k: (len(u), len(p)) for k, (u, p) in want.items()}
