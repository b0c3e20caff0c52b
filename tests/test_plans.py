"""Physical plans: scans, shuffles, pushed filters and no Python in the hot path."""

from __future__ import annotations

import pytest

from cohortkit.plans import cohorts, encounters, labfeed, posts, readmissions, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_score_is_three_scans_and_one_shuffle(spark, tables):
    plan = _plan(scoring.readmission_risk(spark, tables))
    assert plan.count("FileScan parquet") == 3
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [Or(And(EqualTo(test_name,HGB),LessThan(test_value,12.0))" in plan


def test_components_and_orphans_need_no_join(spark, tables):
    for df in (scoring.risk_score_components(spark, tables), scoring.orphan_scored_patients(spark, tables)):
        plan = _plan(df)
        assert "Join" not in plan
        assert plan.count("Exchange hashpartitioning") == 1


def test_lookback_cutoff_reaches_the_scan(spark, tables):
    plan = _plan(cohorts.frequent_patients(spark, tables))
    assert "PushedFilters: [IsNotNull(encounter_start_date), GreaterThanOrEqual(encounter_start_date,1341100800000)]" in plan
    assert "ReadSchema: struct<patient_id:string,encounter_start_date:bigint>" in plan


def test_latest_by_key_is_a_hash_aggregate_with_partial_step(spark, tables):
    plan = _plan(cohorts.latest_by_key(spark, tables))
    assert "SortAggregate" not in plan
    assert "partial_max_by" in plan
    assert plan.count("Exchange") == 1


def test_latest_abnormal_filters_tests_at_the_scan(spark, tables):
    plan = _plan(cohorts.latest_abnormal_results(spark, tables))
    assert "In(test_name, [HGB,NA])" in plan


def test_text_stats_stay_in_one_aggregate_without_joins(spark, tables):
    lines = spark.read.parquet(f"{tables}/post_lines.parquet")
    plan = _plan(posts.text_stats(lines, posts.word_counts(lines)))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_readmissions_need_no_pairs_windows_or_sorts(spark, tables):
    plan = _plan(readmissions.readmission_rate(spark, tables))
    for word in ("Window", "SortAggregate", "NestedLoop", "CartesianProduct", "Sort "):
        assert word not in plan
    assert plan.count("FileScan parquet") == 2
    assert "ReadSchema: struct<encounter_id:bigint,patient_id:string,admit_ts:timestamp,discharge_ts:timestamp>" in plan


def test_result_change_sends_two_rows_per_key_and_task(spark, tables):
    plan = _plan(cohorts.latest_result_change(spark, tables))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("WindowGroupLimit") == 2
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_results_are_counted_per_encounter_before_the_join(spark, tables):
    plan = _plan(encounters.abnormal_results_by_admission_type(spark, tables))
    assert plan.count("Join") == 1
    assert "PushedFilters: [IsNotNull(encounter_id)]" in plan
    assert "SortAggregate" not in plan


def test_top_words_never_sort_every_word(spark, tables):
    plan = _plan(posts.most_frequent_words(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_cohort_trend_pairs_no_ids_with_dates(spark, tables):
    plan = _plan(cohorts.cohort_overlap(spark, tables))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert plan.count("WindowGroupLimit") == 2
    assert "SinglePartition" in plan


@pytest.mark.parametrize(
    "query",
    [
        scoring.readmission_risk,
        scoring.population_metrics,
        scoring.score_change_report,
        cohorts.latest_by_key,
        cohorts.high_risk_frequent_patients,
        cohorts.approx_distinct_patients_per_test,
        encounters.collect_by_key,
        encounters.keyed_stay_summary,
        encounters.demographics_with_fallbacks,
        posts.word_count,
        posts.total_text_length,
        posts.approx_vocabulary_size,
        cohorts.cohort_overlap,
        readmissions.readmission_rate,
        readmissions.readmission_rate_by_score,
    ],
)
def test_no_python_evaluation_in_plans(spark, tables, query):
    plan = _plan(query(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_lab_feed_parse_is_built_in(spark, tables):
    feed = spark.read.parquet(f"{tables}/lab_feed.parquet")
    plan = _plan(labfeed.collapse_resends(labfeed.typed_feed(feed)))
    assert "Python" not in plan and "Cartesian" not in plan


def test_union_of_two_rules_is_one_scan(spark, tables):
    plan = _plan(scoring.long_stay_and_non_elective(spark, tables))
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan


def test_population_metrics_need_one_scoring_shuffle(spark, tables):
    plan = _plan(scoring.population_metrics(spark, tables))
    assert plan.count("FileScan parquet") == 3
    assert plan.count("Exchange hashpartitioning") == 1
