"""Running totals, scores at discharge and the readmission model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

from cohortkit.operators.running import running_totals
from cohortkit.plans import discharges
from tests.helpers import assert_same_rows

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2014, 1, 1)


def test_running_totals_cross_days_and_count_equal_instants_together(spark):
    rows = [("a", T0, 1, 1), ("a", T0 + HOUR, 2, 2), ("a", T0 + HOUR, 4, 3), ("a", T0 + 60 * HOUR, None, 4), ("a", None, 8, 5), ("b", T0, 16, 6)]
    events = spark.createDataFrame(rows, "k string, at timestamp, n long, id long")
    got = {r.id: r.n for r in running_totals(events, "k", "at", ["n"]).collect()}
    assert got == {1: 9, 2: 15, 3: 15, 4: 15, 5: 8, 6: 16}
    assert running_totals(events.limit(0), "k", "at", ["n"]).count() == 0


def test_score_at_discharge_knows_nothing_later(spark):
    encounters = [
        (1, "a", T0, T0 + 10 * HOUR, 5, "Elective"),  # 2 for the stay
        (2, "a", T0, T0 + 40 * HOUR, None, "Trauma"),  # 1 for the admission
        (2, "a", T0, T0 + 40 * HOUR, None, "Trauma"),  # repeated rows count each time
        (3, "a", T0, None, 9, "Trauma"),
        (4, None, T0, T0, 9, "Trauma"),
    ]
    results = [("a", "HGB", 11.0, T0 + 10 * HOUR), ("a", "NA", 134.0, T0 + 11 * HOUR), ("a", "NA", 135.0, T0), ("b", "NA", 1.0, T0)]
    got = discharges.scores_at_discharge(
        spark.createDataFrame(results, "patient_id string, test_name string, test_value double, loaded_at timestamp"),
        spark.createDataFrame(
            encounters,
            "encounter_id long, patient_id string, admit_ts timestamp, discharge_ts timestamp, length_of_stay int, admission_type string",
        ),
    )
    assert sorted((r.encounter_id, r.score) for r in got.collect()) == [(1, 1 + 2 + 2), (2, 2 + 2 + 1 + 1 + 2)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_scores_at_discharge_equal_their_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(discharges.score_at_discharge_run(spark, folder), folder, discharges.SCORE_AT_DISCHARGE_SQL)


def test_the_model_ranks_later_stays_and_can_be_loaded(spark, data_dir, scratch):
    got = discharges.readmission_model_run(spark, f"{data_dir}/sf0.01", model_path=f"{scratch}/model").toPandas()
    assert got.encounter_id.is_unique and got.probability.between(0, 1).all()
    ranks, again = got.probability.rank(), got.readmitted.sum()
    won = ranks[got.readmitted].sum() - again * (again + 1) / 2
    assert won / (again * (len(got) - again)) > 0.75
    assert abs(got.probability.mean() - got.readmitted.mean()) < 0.1
    assert PipelineModel.load(f"{scratch}/model").stages[-1].numFeatures == len(discharges.FEATURES)
