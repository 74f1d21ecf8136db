"""Hand-built episodes (all invented) that separate the stay-grain and
episode-grain answers of each cohort question, plus laws of the rollup."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from stayflow.operators import cohorts as C
from stayflow.operators.audits import identifier_cardinality
from stayflow.operators.stays import STAY_COLUMNS, build_stays
from stayflow.schema import EPISODE_SCHEMA, MissingColumnsError, conform

COLUMNS = ["uri", "link_no", "cis_marker", "admission_date", "discharge_date", "admission", "discharge",
           "length_of_stay", "upi_number", "sex", "location", "discharge_type", "hbres_currentdate",
           "main_condition", "other_condition_5"]

# Invented episodes: 21 rows forming 13 stays, each probing one edge.
ROWS = """
3,1,1,2000-01-05,2000-01-09,1,1,4,U1,2,A,40,HB2,C509,
1,1,1,1999-12-28,2000-01-02,0,0,5,U1,2,A,12,HB1,C509,
2,1,1,2000-01-02,2000-01-05,1,0,3,U1,2,B,13,HB1,I219,
4,1,2,2001-06-01,2001-06-01,0,1,0,U1B,2,A,10,HB2,S720,F101
5,2,1,1997-03-25,1997-04-01,0,0,7,U2,2,A,12,HB1,J189,
6,2,1,1997-04-01,1997-04-04,1,1,3,U2,2,A,10,HB1,C541,
7,3,1,2002-02-02,2002-02-02,1,1,0,U3,1,B,10,HB4,C349,
8,3,1,2002-02-02,2002-02-02,0,0,0,,1,A,12,HB3,R074,
9,4,1,2003-03-03,2003-03-04,0,1,1,U4,9,A,10,HB1,F102,
10,5,1,2003-03-03,2003-03-04,0,1,1,U5,,A,10,HB1,K703,
11,6,1,1997-03-20,1997-03-31,0,0,11,U6,1,A,12,HB1,C349,K703
12,6,1,1997-03-31,1997-04-05,1,1,5,U6,1,B,10,HB1,J189,
13,7,1,1997-01-01,2006-06-01,0,1,3438,U7,2,C,10,HB1,C509,
14,8,1,2006-03-29,2006-03-31,0,0,2,U8,1,A,12,HB1,C349,T510
15,8,1,2006-03-31,2006-04-02,1,1,2,U8,1,A,10,HB1,I219,
16,9,1,2004-05-05,,0,0,,U9,1,B,,HB1,N390,
17,9,1,2004-05-05,2004-05-05,0,0,0,U9,1,A,12,HB1,E119,
18,10,1,2005-07-07,2005-07-08,0,1,,U1,2,A,10,HB1,,
19,11,,2005-08-08,2005-08-09,0,1,1,,1,A,10,HB1,F102,
20,12,1,1998-12-30,1999-01-02,0,0,3,U12,1,A,12,HB1,F102,
21,12,1,1999-01-02,1999-01-03,1,1,1,U12X,1,A,10,HB1,R074,
"""


def _parse(value: str, name: str):
    if value == "":
        return None
    if name.endswith("_date"):
        return dt.date.fromisoformat(value)
    if name in ("uri", "link_no", "cis_marker", "admission", "discharge", "length_of_stay"):
        return int(value)
    return value


@pytest.fixture(scope="module")
def episodes(spark):
    rows = [tuple(_parse(v, n) for v, n in zip(line.split(","), COLUMNS)) for line in ROWS.strip().splitlines()]
    raw = spark.createDataFrame(rows, "uri long, link_no long, cis_marker int, admission_date date, "
                                      "discharge_date date, admission int, discharge int, length_of_stay int, "
                                      "upi_number string, sex string, location string, discharge_type string, "
                                      "hbres_currentdate string, main_condition string, other_condition_5 string")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in EPISODE_SCHEMA if f.name not in raw.columns}
    return conform(raw.withColumns(absent), EPISODE_SCHEMA)


@pytest.fixture(scope="module")
def stays(episodes):
    return build_stays(episodes).cache()


def _by_year(df):
    return {r["year"]: r["n_stays"] for r in df.collect()}


def test_stay_rows(stays):
    got = {r["admission_id"]: r for r in stays.collect()}
    assert len(got) == 13
    assert got["1-1"]["location_string"] == "A|B|A"
    assert got["1-1"]["main_condition"] == "C509|I219|C509"
    assert got["1-1"]["length_of_stay"] == 12
    assert got["1-1"]["discharge_type"] == "12"
    assert got["1-1"]["admission_date"] == dt.date(1999, 12, 28)
    assert got["1-1"]["discharge_date"] == dt.date(2000, 1, 9)
    assert got["3-1"]["upi_number"] is None
    assert got["3-1"]["main_condition"] == "R074|C349"
    assert got["9-1"]["main_condition"] == "E119|N390"
    assert got["10-1"]["length_of_stay"] is None
    assert got["10-1"]["main_condition"] is None
    assert "11-" in got
    assert stays.columns == STAY_COLUMNS


def test_stay_grain_answers(stays):
    assert _by_year(C.stay_counts(stays, C.C5_ADMITTED)) == {1999: 1}
    assert C.stay_total(stays, C.C5_EITHER_END).first()["n_stays"] == 2
    assert _by_year(C.stay_counts(stays, C.ALCOHOL_DISCHARGED)) == {1997: 1, 1998: 1, 2001: 1, 2005: 1}
    listed = {r["admission_id"] for r in C.list_stays(stays, C.C_DISCHARGED).collect()}
    assert listed == {"1-1", "2-1", "3-1", "6-1"}


def test_overlap_counts_spanning_stay(stays):
    assert C.stays_overlapping(stays).first()["n_stays"] == 3


def test_episode_grain_answers(episodes):
    assert _by_year(C.episode_stay_counts(episodes, C.C5_ADMITTED)) == {1997: 1, 1999: 1, 2000: 1}
    got = _by_year(C.episode_stay_counts_by_stay_match(episodes, C.ALCOHOL_DISCHARGED))
    assert got == {1998: 1, 1999: 1, 2001: 1, 2006: 1}
    listed = {(r["admission_id"], r["hb"]) for r in C.list_stays_from_episodes(episodes).collect()}
    assert listed == {("1-1", "HB1"), ("2-1", "HB1"), ("3-1", "HB3")}


def test_identifier_audits(episodes):
    per_patient = {r["link_no"]: r["n_distinct"]
                   for r in identifier_cardinality(episodes, "link_no", "upi_number").collect()}
    assert per_patient == {1: 2, 12: 2, 2: 1, 3: 1, 6: 1, 8: 1, 9: 1}
    per_upi = {r["upi_number"]: r["n_distinct"]
               for r in identifier_cardinality(episodes, "upi_number", "link_no").collect()}
    assert per_upi == {"U1": 2, "U2": 1, "U6": 1, "U8": 1, "U9": 1}


def test_repeated_rows_and_input_order_do_not_matter(episodes, stays):
    doubled = episodes.unionByName(episodes.where("uri % 2 = 1")).repartition(5).orderBy(F.rand(7))
    a = sorted(map(tuple, build_stays(doubled).collect()))
    b = sorted(map(tuple, stays.collect()))
    assert a == b


def test_length_of_stay_is_conserved(episodes, stays):
    total_in = episodes.agg(F.sum("length_of_stay")).first()[0]
    total_out = stays.agg(F.sum("length_of_stay")).first()[0]
    assert total_in == total_out


def test_missing_required_columns_fail_early(spark):
    with pytest.raises(MissingColumnsError):
        conform(spark.createDataFrame([(1,)], "uri long"), EPISODE_SCHEMA, ["uri", "link_no"])


def test_extra_columns_pass_through(spark):
    df = conform(spark.createDataFrame([(1, "x")], "URI long, Extra_Col string"), EPISODE_SCHEMA, ["uri"])
    assert df.columns[-1] == "extra_col"
    assert df.dtypes == [("uri", "bigint"), ("extra_col", "string")]


@pytest.mark.parametrize("cohort", [C.C5_ADMITTED, C.C5_EITHER_END, C.ALCOHOL_DISCHARGED, C.C_DISCHARGED,
                                    C.C5_OVERLAPPING, C.Cohort("^C5|J18", basis="admission"),
                                    C.Cohort("9\\|", basis="discharge")])
def test_stays_from_episodes_agree_with_stored_stays(episodes, stays, cohort):
    direct = sorted(map(tuple, C.count_cohort_stays(episodes, cohort).collect()))
    stored = sorted(map(tuple, C.stay_counts(stays, cohort).collect()))
    assert direct == stored


def test_written_dates_parse(spark):
    from stayflow.functions.expressions import STUDY_PERIOD, written_date

    row = spark.range(1).select(written_date("1 April 1997").alias("a"), written_date("31 March 2006").alias("b")).first()
    assert (row["a"], row["b"]) == STUDY_PERIOD


def test_column_names_normalise_both_ways(spark):
    from stayflow.schema import normalise_names, upper_names

    df = spark.createDataFrame([(1, "x")], "`UPI_NUMBEr` long, `Link No` string")
    assert normalise_names(df).columns == ["upi_number", "link_no"]
    assert upper_names(normalise_names(df)).columns == ["UPI_NUMBER", "LINK_NO"]


def test_cohort_laws_on_the_test_tables(spark):
    from conftest import data_dir
    from stayflow.plans import cohort_jobs, stay_jobs

    base = data_dir("sf0.01")
    listed = {r["admission_id"] for r in stay_jobs.stays_cancer_list(spark, base).collect()}
    from_episodes = {r["admission_id"] for r in cohort_jobs.episodes_cancer_stay_list(spark, base).collect()}
    assert from_episodes <= listed
    admitted = sum(r["n_stays"] for r in stay_jobs.stays_cancer_by_year(spark, base).collect())
    either_end = stay_jobs.stays_cancer_either_end(spark, base).first()["n_stays"]
    overlapping = stay_jobs.stays_overlapping_period(spark, base).first()["n_stays"]
    assert admitted <= either_end <= overlapping


def test_cohort_period_written_out(spark):
    from stayflow.plans.cohort_jobs import cohort_counts

    base, words = data_dir("sf0.01"), ("1 April 1997", "31 March 2006")
    for grain in ("stay", "episode"):
        found = rows_of_spark(cohort_counts(spark, base, period=words, grain=grain))
        assert found and found == rows_of_spark(cohort_counts(spark, base, grain=grain))


@pytest.mark.parametrize("n", [0, 1, 7, 399, 400, 1000])
def test_cap_takes_the_smallest_ids(spark, n):
    from stayflow.operators.stays import cap_by_uri

    ids = [(i * i * 7919) - 5000 for i in range(400)]
    made_up = spark.createDataFrame([(i, "x") for i in ids + ids[:50]], "uri long, sex string")
    assert sorted(r.uri for r in cap_by_uri(made_up, n).collect()) == sorted(ids)[:n]
