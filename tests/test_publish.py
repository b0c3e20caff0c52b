"""Publishing jobs on small built tables: versions, reruns and reports."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit import schemas
from cohortkit.plans.labfeed import lab_results_table, load_into_results
from cohortkit.plans.publish import RiskReport, export_stay_squares, publish_risk_report, publish_scores, score_table
from cohortkit.plans.scoring import score_change_report, score_components, scoring_inputs
from cohortkit.sources import VersionedTable, read_lines
from cohortkit.sources.tables import check_schema

T0 = dt.datetime(2015, 1, 2, tzinfo=dt.timezone.utc)


def _inputs(spark):
    patients = spark.createDataFrame([("a",), ("b",), ("b",)], "patient_id string")
    results = spark.createDataFrame(
        [("a", "HGB", 10.0), ("z", "NA", 120.0), (None, "NA", 1.0)], "patient_id string, test_name string, test_value double"
    )
    encounters = spark.createDataFrame(
        [("a", 6, "Urgent")] * 6 + [(None, 1, "Elective")], "patient_id string, length_of_stay int, admission_type string"
    )
    return patients, results, encounters


def _published(spark, scratch):
    spark.createDataFrame(
        [("a", 1, T0), ("old", 7, T0)], schemas.PAT_READMISSION_RISK
    ).write.parquet(f"{scratch}/published")
    return VersionedTable(spark, f"{scratch}/scores", base=f"{scratch}/published")


def _scores(table):
    return sorted((r.patient_id, r.score) for r in table.read().collect())


def test_scoring_run_upserts_and_reports_the_null_id(spark, scratch):
    table = _published(spark, scratch)
    run = publish_scores(*_inputs(spark), table)
    assert run.null_id_score == 1 + 2  # one low sodium result and the band of one encounter
    assert _scores(table) == [("a", 1 + 12 + 6 + 5), ("b", 0), ("old", 7), ("z", 1)]
    rerun = publish_scores(*_inputs(spark), table)
    assert rerun.version == run.version + 1
    assert _scores(table) == [("a", 24), ("b", 0), ("old", 7), ("z", 1)]
    assert sorted((r.patient_id, r.score) for r in table.read(0).collect()) == [("a", 1), ("old", 7)]


def test_risk_report_is_a_whole_new_version(spark, scratch):
    report = RiskReport(VersionedTable(spark, f"{scratch}/strat"), VersionedTable(spark, f"{scratch}/metrics"))
    publish_risk_report(score_components(*_inputs(spark)), report)
    hist = {r.score: r.n_patients for r in report.stratification.read().collect()}
    assert hist == {24: 1, 0: 1, 1: 1, 3: 1}
    metrics = {r.metric: r.value for r in report.metrics.read().collect()}
    assert metrics == {"TOTAL_PATIENTS": 3, "READMISSION_RISK_GT_13": 1}
    patients, results, encounters = _inputs(spark)
    publish_risk_report(score_components(patients, results.limit(0), encounters.limit(0)), report)
    assert {r.score: r.n_patients for r in report.stratification.read().collect()} == {0: 2}


def test_lab_feed_reruns_and_resends_add_nothing(spark, scratch):
    # Made-up lab messages; feed 2 is resent later with the same payload.
    rows = [
        (1, "a", "HGB", 1384239600000, "11.0", T0, "s"),
        (2, "b", "NA", 1384239600000, " 1e2", T0, "s"),
        (2, "b", "NA", 1384239600000, " 1e2", T0 + dt.timedelta(hours=5), "s"),
    ]
    feed = spark.createDataFrame(rows, schemas.LAB_FEED)
    table = lab_results_table(spark, f"{scratch}/typed")
    load_into_results(feed, table, 1)
    first = sorted(tuple(r) for r in table.read().collect())
    load_into_results(feed, table, 1)  # a restart of the same load
    load_into_results(feed, table, 2)
    late = spark.createDataFrame([(2, "b", "NA", 1384239600000, " 1e2", T0 + dt.timedelta(days=3), "s")], schemas.LAB_FEED)
    load_into_results(late, table, 3)
    # Each load stores its own messages only.
    assert spark.read.parquet(f"{scratch}/typed/batch=3").count() == 1
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert [r.test_value for r in sorted(table.read().collect())] == [11.0, 100.0]


def test_exports_refuse_existing_folders(spark, scratch):
    encounters = spark.createDataFrame([(1, 3), (2, 4), (3, None)], "encounter_id bigint, length_of_stay int")
    export_stay_squares(encounters, f"{scratch}/all", f"{scratch}/even")
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/all").collect()) == ["", "16", "9"]
    assert [r.line for r in read_lines(spark, f"{scratch}/even").collect()] == ["16"]
    with pytest.raises(Exception):
        export_stay_squares(encounters, f"{scratch}/all", f"{scratch}/other")


def test_published_scores_keep_the_declared_schema_and_compare_as_unchanged(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    target = score_table(spark, root, f"{scratch}/versions")
    publish_scores(*scoring_inputs(spark, root), target)
    check_schema(target.read().schema, schemas.PAT_READMISSION_RISK, "scores")
    report = score_change_report(spark, root, target)
    assert [r.status for r in report.select("status").distinct().collect()] == ["same"]
