"""Reports on small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit import schemas
from cohortkit.operators.filters import assign_points
from cohortkit.plans import cohorts, encounters, labfeed, posts, readmissions, scoring

T0 = dt.datetime(2014, 6, 1)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
RESULTS = "result_id long, patient_id string, test_name string, test_value double, result_ts timestamp, loaded_at timestamp, encounter_id long"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def lab_results(spark):
    return spark.createDataFrame(
        [
            (1, "a", "HGB", 13.0, T0, T0 + HOUR, 10),
            (2, "a", "HGB", 11.0, T0 + DAY, T0 + 3 * DAY, 10),
            (3, "a", "HGB", 9.5, T0 + DAY, T0 + 2 * DAY, 11),
            (4, "a", "NA", 150.0, T0, T0 + 25 * HOUR, None),
            (5, "b", "NA", 120.0, T0, T0 + 24 * HOUR, 99),
            (6, "b", "NA", 140.0, None, T0, 11),
            (7, None, "NA", 100.0, T0, T0, 12),
            (8, "b", "K", 1.0, T0, T0, 12),
        ],
        RESULTS,
    )


def test_result_changes(spark):
    got = rows(cohorts.result_changes(lab_results(spark)))
    # Of two results at one time the one with the smaller id is the latest.
    assert got == [("a", "HGB", T0 + DAY, 11.0, T0 + DAY, 9.5, 1.5)]


def test_latest_below_limits(spark):
    got = cohorts.latest_below_limits(lab_results(spark).where("patient_id IS NOT NULL"))
    assert rows(got, "patient_id", "test_name", "test_value") == [("a", "HGB", 11.0), ("b", "NA", 120.0)]


def test_late_arrivals_are_those_after_more_than_a_day(spark):
    got = rows(cohorts.late_arrivals_by_test(lab_results(spark)), "test_name", "results", "late", "max_delay_hours")
    assert got == [("HGB", 3, 1, 48.0), ("K", 1, 0, 0.0), ("NA", 3, 1, 25.0)]


def stays(spark):
    return spark.createDataFrame(
        [
            (10, "a", 3, "Urgent", T0, T0 + 3 * DAY, "north", None),
            (10, "a", 3, "Urgent", T0, T0 + 3 * DAY, "north", None),
            (11, "a", -1, "urgent", T0 + 20 * DAY, T0 + 19 * DAY, "north", None),
            (12, "b", None, None, T0, None, "south", None),
            (13, "c", 0, "Elective", T0, T0, "south", None),
        ],
        schemas.PAT_ENCOUNTERS,
    )


def test_abnormal_results_belong_to_their_encounter(spark):
    got = encounters.abnormal_results_by(lab_results(spark), stays(spark))
    # Results 1 and 2 are of stay 10, 3 and 6 of stay 11, 7 and 8 of stay 12; 4 and 5 of none.
    assert rows(got, *got.columns[:3]) == [("Urgent", 2, 1), ("urgent", 2, 1), (None, 2, 1)]


def test_encounter_quality(spark):
    got = {r.facility: r.asDict() for r in encounters.encounter_quality(stays(spark)).collect()}
    assert list(got["north"].values()) == ["north", 3, 2, 1, 0, 1, 1, 0, 1]
    assert list(got["south"].values()) == ["south", 2, 2, 0, 1, 0, 1, 1, 0]


def test_patient_list_quality(spark):
    listed = [
        ("a", ("Ann", 40, "F"), T0, "EMR_A"),
        ("a", ("Ann", 40, "F"), T0, "EMR_A"),
        ("a", ("Ann", None, "f"), T0, "EMR_A"),
        ("b", None, T0, "EMR_A"),
    ]
    row = encounters.patient_list_quality(spark.createDataFrame(listed, schemas.PATIENT)).first()
    assert (row.rows, row.distinct_rows, row.patients, row.repeated_rows, row.ids_with_differing_rows) == (4, 3, 2, 1, 1)
    assert row.missing_demographics == 1


def test_readmissions_by_score_count_patients_once(spark):
    visits = stays(spark).where("encounter_id <> 12")
    scores = spark.createDataFrame([("a", 5), ("c", 5), ("z", 5), (None, 5), ("y", 6)], "patient_id string, score long")
    got = readmissions.readmission_by_score(scores, visits)
    # Patient a returns 17 days after discharge; c has a stay and does not return.
    assert rows(got) == [(5, 3, 2, 1), (6, 1, 0, 0)]


def test_risk_by_group(spark):
    scored = spark.createDataFrame([("x", 14), ("x", 13), (None, 20)], "source string, score long")
    assert rows(scoring.risk_by_group(scored, "source")) == [("x", 2, 13.5, 1), (None, 1, 20.0, 1)]


def test_cohort_overlap_by_month(spark):
    at = lambda *day: int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    registry = spark.createDataFrame(
        [("a", at(2012, 1, 10)), ("a", at(2012, 3, 1)), ("b", at(2012, 2, 1)), ("b", at(2012, 2, 1)), ("c", at(2012, 1, 1))],
        "patient_id string, encounter_start_date long",
    )
    scores = spark.createDataFrame([("a", 20), ("b", 13), ("c", 14)], "patient_id string, score long")
    got = cohorts.cohort_overlap_by_month(registry, scores, "2014-01-01", "2014-02-01")
    # 730 days after its second-latest start, a leaves on 9 January 2014 and b on 31 January.
    assert [tuple(r)[1:] for r in got.orderBy("as_of").collect()] == [(2, 2, 1), (0, 2, 0)]


def test_unparsed_values_by_test(spark):
    loaded = spark.createDataFrame([("K", "4.1", 4.1), ("K", "pending", None), ("K", None, None), (None, "", None)], "test_name string, raw_value string, test_value double")
    assert rows(labfeed.unparsed_values_by_test(loaded)) == [("K", 3, 1, 1 / 3), (None, 1, 1, 1.0)]


def test_top_words_break_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("", 9), ("c", 1)], "word string, n long")
    assert rows(posts.top_words(counts, 3)) == [(1, "", 9), (2, "a", 2), (3, "b", 2)]


def test_points_go_to_matching_rows_only(spark):
    df = spark.createDataFrame([("a", 5), ("a", 6), ("b", 4), ("c", None), (None, 9)], "patient_id string, days int")
    assert rows(assign_points(df, "patient_id", 2, F.col("days") >= 5)) == [("a", 2), ("a", 2), (None, 2)]
