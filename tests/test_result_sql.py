"""Every table-level query against the DuckDB SQL that states its result.

Run on the tables with nulls, repeated rows and repeated keys, and on a larger
scale of the regular tables.
"""

from __future__ import annotations

import pytest

from cohortkit.plans import cohorts, encounters, labfeed, posts, publish, readmissions, scoring
from tests.helpers import assert_same_rows

CASES = [
    (scoring.readmission_risk, scoring.READMISSION_RISK_SQL),
    (scoring.risk_score_components, scoring.RISK_SCORE_COMPONENTS_SQL),
    (scoring.risk_stratification, scoring.RISK_STRATIFICATION_SQL),
    (scoring.high_risk_count, scoring.HIGH_RISK_COUNT_SQL),
    (scoring.population_metrics, scoring.POPULATION_METRICS_SQL),
    (scoring.orphan_scored_patients, scoring.ORPHAN_SCORED_PATIENTS_SQL),
    (scoring.score_change_report, scoring.SCORE_CHANGE_REPORT_SQL),
    (scoring.risk_by_source_system, scoring.RISK_BY_SOURCE_SYSTEM_SQL),
    (scoring.threshold_filter, scoring.THRESHOLD_FILTER_SQL),
    (scoring.abnormal_result_points, scoring.ABNORMAL_RESULT_POINTS_SQL),
    (scoring.assign_long_stay_points, scoring.ASSIGN_POINTS_SQL),
    (scoring.population_fill, scoring.POPULATION_FILL_SQL),
    (scoring.count_band_points, scoring.COUNT_BAND_POINTS_SQL),
    (scoring.long_stay_encounters, scoring.LONG_STAY_ENCOUNTERS_SQL),
    (scoring.non_elective_encounters, scoring.NON_ELECTIVE_ENCOUNTERS_SQL),
    (scoring.long_stay_and_non_elective, scoring.UNION_ALL_SQL),
    (scoring.encounter_rule_counts, scoring.ENCOUNTER_RULE_COUNTS_SQL),
    (cohorts.frequent_patients, cohorts.FREQUENT_PATIENTS_SQL),
    (cohorts.lookback_filter, cohorts.LOOKBACK_FILTER_SQL),
    (cohorts.date_range_filter, cohorts.DATE_RANGE_FILTER_SQL),
    (cohorts.typed_columns, cohorts.TYPED_COLUMNS_SQL),
    (cohorts.table_scan, cohorts.TABLE_SCAN_SQL),
    (cohorts.table_scan_columns, cohorts.TABLE_SCAN_COLUMNS_SQL),
    (cohorts.latest_by_key, cohorts.LATEST_BY_KEY_SQL),
    (cohorts.latest_abnormal_results, cohorts.LATEST_ABNORMAL_RESULTS_SQL),
    (cohorts.latest_result_change, cohorts.LATEST_RESULT_CHANGE_SQL),
    (cohorts.zip_test_names_with_values, cohorts.ZIP_BY_POSITION_SQL),
    (cohorts.mean_test_value_by_test, cohorts.MEAN_TEST_VALUE_BY_TEST_SQL),
    (cohorts.late_results_by_test, cohorts.LATE_RESULTS_BY_TEST_SQL),
    (cohorts.high_risk_frequent_patients, cohorts.HIGH_RISK_FREQUENT_PATIENTS_SQL),
    (cohorts.cohort_overlap, cohorts.COHORT_OVERLAP_SQL),
    (readmissions.readmission_rate, readmissions.READMISSION_RATE_SQL),
    (readmissions.readmission_rate_by_score, readmissions.READMISSION_BY_SCORE_SQL),
    (encounters.count_by_key, encounters.COUNT_BY_KEY_SQL),
    (encounters.sum_by_key, encounters.SUM_BY_KEY_SQL),
    (encounters.mean_by_key, encounters.MEAN_BY_KEY_SQL),
    (encounters.collect_by_key, encounters.COLLECT_BY_KEY_SQL),
    (encounters.column_total, encounters.COLUMN_TOTAL_SQL),
    (encounters.row_count_of_patients, encounters.ROW_COUNT_SQL),
    (encounters.stay_squares, encounters.SQUARE_SQL),
    (encounters.even_stay_squares, encounters.EVEN_FILTER_SQL),
    (encounters.flatten_diagnosis_codes, encounters.FLATTEN_ARRAYS_SQL),
    (encounters.demographics_with_fallbacks, encounters.OPTIONAL_FIELD_SQL),
    (encounters.keyed_stay_summary, encounters.KEYED_STAY_SUMMARY_SQL),
    (encounters.abnormal_results_by_admission_type, encounters.ABNORMAL_BY_ADMISSION_TYPE_SQL),
    (encounters.encounter_quality_by_facility, encounters.ENCOUNTER_QUALITY_SQL),
    (encounters.patient_list_quality_by_source, encounters.PATIENT_LIST_QUALITY_SQL),
    (posts.lines_with_keywords, posts.CONTAINS_ALL_FILTER_SQL),
    (posts.keyword_line_count, posts.KEYWORD_LINE_COUNT_SQL),
    (posts.words_of_lines, posts.SPLIT_WORDS_SQL),
    (posts.word_count, posts.WORD_COUNT_SQL),
    (posts.most_frequent_words, posts.MOST_FREQUENT_WORDS_SQL),
    (posts.vocabulary_size, posts.VOCABULARY_SIZE_SQL),
    (posts.line_length, posts.LINE_LENGTH_SQL),
    (posts.total_text_length, posts.TOTAL_TEXT_LENGTH_SQL),
    (labfeed.load_lab_feed, labfeed.LAB_FEED_LOAD_SQL),
    (labfeed.lab_feed_unparsed_values, labfeed.LAB_FEED_UNPARSED_VALUES_SQL),
    (publish.readmission_scoring_run, publish.READMISSION_SCORING_RUN_SQL),
    (publish.upsert_high_risk_scores, publish.TABLE_UPSERT_SQL),
    (publish.risk_report_run, scoring.RISK_STRATIFICATION_SQL),
    (publish.frequent_patients_cohort_run, cohorts.FREQUENT_PATIENTS_SQL),
    (publish.latest_results_run, cohorts.LATEST_RESULTS_WITH_ID_SQL),
    (publish.posts_text_stats_run, posts.POSTS_TEXT_STATS_SQL),
    (publish.keyed_stay_summary_run, encounters.KEYED_STAY_SUMMARY_SQL),
    (publish.stay_squares_export_run, publish.STAY_SQUARES_EXPORT_SQL),
    (publish.stay_squares_text_sink, publish.TEXT_LINES_SINK_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_result_sql(spark, data_dir, tables, query, sql):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approximate_counts_within_five_percent(spark, data_dir, tables):
    from tests.helpers import duck_rows

    folder = f"{data_dir}/{tables}"
    exact_words = duck_rows(folder, posts.VOCABULARY_SIZE_SQL)[0][0]
    estimate = posts.approx_vocabulary_size(spark, folder).collect()[0]["estimate"]
    assert abs(estimate - exact_words) <= 0.05 * exact_words

    exact = dict(
        duck_rows(
            folder,
            "SELECT test_name, COUNT(DISTINCT patient_id) FROM pat_results "
            "WHERE patient_id IS NOT NULL AND test_name IS NOT NULL GROUP BY test_name",
        )
    )
    got = {r["test_name"]: r["patients"] for r in cohorts.approx_distinct_patients_per_test(spark, folder).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_stay_percentiles_within_their_rank_error(spark, data_dir, tables):
    from tests.helpers import duck_rows

    folder = f"{data_dir}/{tables}"
    stays = {}
    for kind, stay in duck_rows(folder, "SELECT admission_type, length_of_stay FROM pat_encounters"):
        stays.setdefault(kind, [])
        if stay is not None:
            stays[kind].append(stay)
    got = {r["admission_type"]: r for r in encounters.stay_length_percentiles(spark, folder).collect()}
    assert set(got) == set(stays)
    for kind, values in stays.items():
        row = got[kind]
        assert row["stays"] == len(values)
        if not values:
            assert row["mean_stay"] is None and row["p50"] is None
            continue
        assert abs(row["mean_stay"] - sum(values) / len(values)) < 1e-9
        n, eps = len(values), 1 / encounters.STAY_ACCURACY + 1 / len(values)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            below = sum(x < v for x in values) / n
            upto = sum(x <= v for x in values) / n
            assert below <= q + eps and upto >= q - eps
