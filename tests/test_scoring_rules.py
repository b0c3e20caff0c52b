"""The readmission score on small built tables that reach every rule's edge."""

from __future__ import annotations

from pyspark.sql import types as T

from cohortkit.plans.scoring import (
    count_high_risk,
    metrics_from_components,
    orphan_scores,
    population_metrics_of,
    score_changes,
    score_components,
    score_patients,
    stratify,
)

PATIENTS = T.StructType([T.StructField("patient_id", T.StringType())])
RESULTS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("test_value", T.DoubleType()),
    ]
)
ENCOUNTERS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("length_of_stay", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
    ]
)


def _tables(spark):
    # p0..p5 are listed (p5 twice); px and py are orphans.
    patients = spark.createDataFrame([(f"p{i}",) for i in range(6)] + [("p5",)], PATIENTS)
    results = spark.createDataFrame(
        [
            ("p1", "HGB", 11.9),
            ("p1", "HGB", 12.0),
            ("p1", "NA", 134.9),
            ("p1", "NA", 135.0),
            ("p1", "hgb", 5.0),
            ("p1", " HGB", 5.0),
            ("p1", "K", 1.0),
            ("p1", None, 1.0),
            ("p1", "HGB", None),
            ("p2", "HGB", 10.0),
            ("p2", "HGB", 10.0),
            ("py", "HGB", 14.0),
            (None, "NA", 100.0),
        ],
        RESULTS,
    )
    encounters = spark.createDataFrame(
        [("p2", 4, "Elective")]
        + [("p3", 5, "Emergency")] * 3
        + [("p3", 4, "Emergency")] * 2
        + [("p4", 5, "Urgent")] * 3
        + [("p4", 1, "Elective")] * 3
        + [("p5", 1, "elective"), ("p5", 1, "")]
        + [("px", 9, "Emergency")] * 4
        + [("pn", None, None)],
        ENCOUNTERS,
    )
    return patients, results, encounters


EXPECTED = {
    "p0": 0,  # listed, nothing else
    "p1": 2,  # strict limits, exact names, nulls earn nothing
    "p2": 4,  # repeated results count; one elective encounter gives the band only
    "p3": 13,  # five encounters still give 2
    "p4": 14,  # six encounters give 5
    "p5": 4,  # 'elective' and '' are not the label
    "px": 14,  # an orphan with points is scored
    "pn": 2,  # null stay and type: the band alone
    None: 1,  # null ids form one group
}


def test_scores_follow_every_rule(spark):
    got = {r["patient_id"]: r["score"] for r in score_patients(*_tables(spark)).collect()}
    assert got == EXPECTED  # py (normal result only) has no row


def test_components_add_up_to_the_score(spark):
    rows = {r["patient_id"]: r for r in score_components(*_tables(spark)).collect()}
    p4 = rows["p4"]
    assert (p4.abnormal_results, p4.long_stays, p4.non_elective, p4.encounters, p4.band_points) == (0, 3, 3, 6, 5)
    for r in rows.values():
        assert r.score == r.abnormal_results + 2 * r.long_stays + r.non_elective + r.band_points
    assert (rows["px"].listed_rows, rows["p0"].listed_rows, rows["p5"].listed_rows) == (0, 1, 2)


def test_histogram_and_metrics(spark):
    patients, results, encounters = _tables(spark)
    scores = score_patients(patients, results, encounters)
    hist = {r["score"]: r["n_patients"] for r in stratify(scores).collect()}
    assert hist == {0: 1, 1: 1, 2: 2, 4: 2, 13: 1, 14: 2}
    assert count_high_risk(scores).collect()[0]["n"] == 2
    metrics = {r["metric"]: r["value"] for r in population_metrics_of(patients, scores).collect()}
    assert metrics == {"TOTAL_PATIENTS": 7, "READMISSION_RISK_GT_13": 2}
    folded = score_components(patients, results, encounters)
    assert {r["metric"]: r["value"] for r in metrics_from_components(folded).collect()} == metrics


def test_nobody_above_the_threshold_counts_zero(spark):
    patients, results, encounters = _tables(spark)
    assert count_high_risk(score_patients(patients, results, encounters), above=100).collect()[0]["n"] == 0


def test_orphans_exclude_listed_and_null_ids(spark):
    got = {r["patient_id"]: r["score"] for r in orphan_scores(score_components(*_tables(spark))).collect()}
    assert got == {"px": 14, "pn": 2}


def test_score_changes(spark):
    fresh = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 9)], "patient_id string, score bigint")
    published = spark.createDataFrame([("a", 1), ("b", 5), ("z", 7)], "patient_id string, score int")
    got = {tuple(r) for r in score_changes(fresh, published).collect()}
    assert got == {("a", 1, 1, "same"), ("b", 5, 2, "changed"), ("c", None, 3, "new")}


def test_adding_an_encounter_never_lowers_a_score(spark):
    patients, results, encounters = _tables(spark)
    before = {r["patient_id"]: r["score"] for r in score_patients(patients, results, encounters).collect()}
    extra = spark.createDataFrame([(pid, 0, "Elective") for pid in before if pid is not None], ENCOUNTERS)
    after = {r["patient_id"]: r["score"] for r in score_patients(patients, results, encounters.union(extra)).collect()}
    assert all(after[k] >= v for k, v in before.items())


def test_result_ignores_partitioning(spark):
    patients, results, encounters = _tables(spark)
    base = sorted(map(tuple, score_patients(patients, results, encounters).collect()), key=str)
    shuffled = score_patients(patients.repartition(3), results.repartition(5), encounters.repartition(7))
    assert sorted(map(tuple, shuffled.collect()), key=str) == base


def test_a_custom_scorecard_changes_limits_weights_and_bands(spark):
    from pyspark.sql import functions as F

    from cohortkit.functions.columns import limits_predicate
    from cohortkit.operators.aggregates import Band
    from cohortkit.plans.scoring import Rule, Scorecard

    card = Scorecard(
        result_rules=(Rule("low_potassium", lambda: limits_predicate("test_name", "test_value", {"K": 3.5}), 3),),
        encounter_rules=(Rule("very_long", lambda: F.col("length_of_stay") >= 30, 10),),
        bands=(Band(3, None, 1),),
    )
    patients = spark.createDataFrame([("a",), ("b",)], PATIENTS)
    results = spark.createDataFrame([("a", "K", 3.0), ("a", "HGB", 5.0), ("b", "K", 3.5)], RESULTS)
    encounters = spark.createDataFrame(
        [("a", 31, "Urgent"), ("b", 1, "Urgent"), ("b", 1, "Urgent"), ("b", 40, "Elective")], ENCOUNTERS
    )
    got = {r.patient_id: r.score for r in score_patients(patients, results, encounters, card).collect()}
    assert got == {"a": 3 + 10, "b": 10 + 1}
