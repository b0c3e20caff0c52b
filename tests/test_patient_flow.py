"""Stays of results, census, subtotals, time to readmission, likely same patients and diagnosis rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from cohortkit.plans import census, diagnoses, identities, readmissions, result_stays
from tests.helpers import assert_same_rows

DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2014, 1, 1)
ENCOUNTERS = "encounter_id long, patient_id string, admit_ts timestamp, discharge_ts timestamp, facility string, admission_type string"
DISCHARGES = "encounter_id long, disposition string"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (result_stays.results_to_stays, result_stays.RESULTS_TO_STAYS_SQL),
        (census.daily_census, census.DAILY_CENSUS_SQL),
        (readmissions.readmission_cube, readmissions.READMISSION_CUBE_SQL),
        (readmissions.time_to_readmission, readmissions.TIME_TO_READMISSION_SQL),
        (identities.likely_same_patients, identities.LIKELY_SAME_PATIENTS_SQL),
    ],
    ids=["stays", "census", "cube", "survival", "same"],
)
def test_queries_equal_their_sql(spark, data_dir, tables, query, sql):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(query(spark, folder), folder, sql)


def test_results_find_the_stay_admitted_last_among_those_that_cover_them(spark):
    # One patient with most rows, stays from microseconds to months, and times on their borders.
    random.seed(5)
    units = [dt.timedelta(microseconds=1), dt.timedelta(minutes=20), HOUR, 7 * HOUR, DAY, 40 * DAY]
    stays, times = [], [T0 - HOUR]
    for i in range(120):
        start = T0 + random.choice([random.randrange(60) * DAY, random.randrange(60 * 24) * HOUR, random.random() * 60 * DAY])
        end = start + random.choice([0, 1, random.random() * 3]) * random.choice(units)
        stays.append((i, "a" if i % 4 else "b", start, end))
        times += [start, end, end + units[0], start - units[0]]
    rows = [(i, "a" if i % 3 else "b", t) for i, t in enumerate(times)] + [(-1, None, T0), (-2, "a", None), (-3, "c", T0)]
    open_ended = [(500, "a", T0, None), (501, None, T0, T0 + 90 * DAY), (502, "a", T0 + DAY, T0)]
    got = result_stays.stays_of_results(
        spark.createDataFrame(rows, "result_id long, patient_id string, result_ts timestamp"),
        spark.createDataFrame(stays + stays[:9] + open_ended, "encounter_id long, patient_id string, admit_ts timestamp, discharge_ts timestamp"),
    )
    want = {}
    for id_, patient, at in rows:
        fits = [(start, -e) for e, p, start, end in stays if at and p == patient and start <= at <= end]
        want[id_] = -max(fits)[1] if fits else None
    assert dict(map(tuple, got.collect())) == want and len(set(want.values())) > 60


def test_stays_are_spread_before_they_are_cut(spark, capsys):
    stays = spark.createDataFrame([], ENCOUNTERS)
    result_stays.stays_of_results(spark.createDataFrame([], "result_id long, patient_id string, result_ts timestamp"), stays).explain()
    assert f", {result_stays.CUTTING_TASKS}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_a_stay_gives_a_piece_for_each_day_and_each_end(spark):
    def micros(day, hour, minute=0):
        return ((day * 24 + hour) * 60 + minute) * 60_000_000

    # Stay 8 fills the same hours of the first day as stay 9, which was admitted later, and comes twice.
    stays = [(9, "a", micros(0, 10, 30), micros(3, 15, 20)), *[(8, "a", micros(0, 10, 20), micros(1, 0) - 1)] * 2]
    pieces = result_stays.stay_pieces(spark.createDataFrame(stays, "encounter_id long, patient_id string, _from long, _to long"))
    got = sorted((r._from, r._to, r.encounter_id) for r in pieces.collect())
    assert got == [
        (micros(0, 10, 20), micros(0, 11) - 1, 8),
        (micros(0, 10, 30), micros(0, 11) - 1, 9),
        (micros(0, 11), micros(1, 0) - 1, 9),
        (micros(1, 0), micros(2, 0) - 1, 9),
        (micros(2, 0), micros(3, 0) - 1, 9),
        (micros(3, 0), micros(3, 15) - 1, 9),
        (micros(3, 15), micros(3, 15, 20), 9),
    ]


def test_pieces_of_stays_are_shuffled_once(spark, capsys):
    stays = spark.createDataFrame([], ENCOUNTERS)
    result_stays.stays_of_results(spark.createDataFrame([], "result_id long, patient_id string, result_ts timestamp"), stays).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(patient_id") == 2  # the pieces and the results


def test_beds_are_counted_at_midnight_only(spark):
    rows = [
        (1, None, T0, T0 + 2 * DAY, "n", None),  # the midnight of the discharge doesn't count
        (2, "a", T0 + HOUR, T0 + 5 * HOUR, "n", None),
        (3, "a", T0 + HOUR, T0 + DAY + HOUR, "n", None),
        (3, "a", T0 + HOUR, T0 + DAY + HOUR, "n", None),
        (4, "a", T0 + 5 * DAY, T0 + 6 * DAY, "n", None),
        (5, "a", T0, None, "n", None),
        (6, "a", T0, T0, None, None),
    ]
    got = sorted(map(tuple, census.occupied_beds(spark.createDataFrame(rows, ENCOUNTERS)).collect()))
    assert got == [("n", T0, 1), ("n", T0 + DAY, 2), ("n", T0 + 5 * DAY, 1)]


def test_deaths_and_transfers_are_no_index_stays(spark):
    rows = [
        (1, "a", T0, T0 + DAY, "n", None),
        (2, "a", T0 + 2 * DAY, T0 + 3 * DAY, "s", "Urgent"),
        (3, "a", T0 + 4 * DAY, T0 + 100 * DAY, "s", "Urgent"),
        (4, "b", T0, T0 + DAY, "n", "Urgent"),
    ]
    out = spark.createDataFrame([(2, "Transfer"), (4, "Died"), (3, "transfer")], DISCHARGES)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in readmissions.readmissions_by_groups(spark.createDataFrame(rows, ENCOUNTERS), out).collect()}
    first, second = dt.date(2014, 1, 1), dt.date(2014, 4, 1)
    assert len(got) == 2 * 7 + 1
    assert got["", None, None, None] == (2, 1, 0.5)
    assert got["admission_type", None, None, None] == (1, 1, 1.0)
    assert got["facility,quarter", "s", None, second] == (1, 0, 0.0)
    assert got["facility,admission_type,quarter", "n", None, first] == (1, 1, 1.0)


def test_patients_who_did_not_return_are_followed_to_the_end_of_the_records(spark):
    rows = [
        (1, "a", T0, T0 + DAY, "n", None),
        (2, "a", T0 + 3 * DAY, T0 + 4 * DAY, "n", None),  # back on day 2
        (3, "b", T0, T0 + 5 * DAY, "n", None),  # followed for 5 days
        (4, "c", T0, T0 + DAY, "n", None),  # back on day 9
        (5, "c", T0 + 10 * DAY, T0 + 30 * DAY, "n", None),  # discharged after the records end
        (6, "d", T0, T0 + DAY, "n", None),  # died
    ]
    followed = readmissions.days_until_return(spark.createDataFrame(rows, ENCOUNTERS), spark.createDataFrame([(6, "Died")], DISCHARGES))
    assert sorted(map(tuple, followed.collect())) == [(2, True), (5, False), (6, False), (9, True)]
    assert sorted(map(tuple, readmissions.not_back_by_day(followed).collect())) == [(2, 4, 1, 0.75), (9, 1, 1, 0.0)]


def test_names_that_differ_by_one_character_are_one_person(spark):
    # Made-up people.
    names = ["Ann Lee", " ann  LEE", "Anne Lee", "Ann Le", "Nan Lee", "Änn Lee", "", "A", "B", "AB", None, "Anne Leen"]
    row = "struct<name string, age int, gender string>"
    own = spark.createDataFrame([(f"p{i:02}", (n, 40, "fF"[i % 2])) for i, n in enumerate(names)] * 2, f"patient_id string, demographics {row}")
    other = spark.createDataFrame([("p00", ("Zoe", 1, "F")), ("q", ("ANN LEE", 40, "F")), ("r", ("Ann Lee", 41, "F")), ("s", None)], f"partner_id string, demographics {row}")
    got = {(r.id_a, r.id_b): r.name_difference for r in identities.similar_people(identities.people(own, other)).collect()}

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    listed = {f"p{i:02}": " ".join(n.lower().split()) for i, n in enumerate(names) if n} | {"q": "ann lee"}
    want = {(a, b): d for a, b in itertools.combinations(sorted(listed), 2) if (d := distance(listed[a], listed[b])) <= 1}
    assert got == want and want["p00", "q"] == 0 and want["p00", "p05"] == 1


def test_rules_equal_counted_sets(spark):
    random.seed(3)
    rows = [(i, random.choices("abcdefgh", [9, 8, 7, 6, 2, 1, 1, 1], k=random.randrange(7)) + [None] * (i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows + rows[:50] + [(999, None)], "encounter_id long, diagnosis_codes array<string>")
    coded = [{c for c in codes if c} for _, codes in rows if set(codes) - {None}]
    counts = Counter(s for codes in coded for k in range(1, 8) for s in itertools.combinations(sorted(codes), k))
    least = 0.05 * len(coded)
    want = {}
    for codes, n in counts.items():
        for then in codes if len(codes) > 1 and n >= least else ():
            rest = tuple(c for c in codes if c != then)
            want[rest, then] = (n, n / counts[rest], n / counts[rest] * len(coded) / counts[then,])
    got = {(tuple(r.if_codes), r.then_code): tuple(r)[2:] for r in diagnoses.rules(df, 0.05).collect()}
    assert {k: pytest.approx(v) for k, v in want.items()} == got and max(len(k[0]) for k in got) > 1
    assert diagnoses.rules(df.where("false")).collect() == []
