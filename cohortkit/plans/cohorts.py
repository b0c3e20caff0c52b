"""Cohort selection over encounters and lab results.

* The frequent-patient cohort: ids with at least two registry encounters whose
  start lies in a lookback of exactly 730 days before an as-of time.  There is no
  upper bound, so future starts count.  The cutoff is one epoch-millisecond
  literal compared with the stored ``bigint``, so the filter reaches the Parquet
  reader and no session time zone can move it.
* The cohort over time: an id is in the cohort at an as-of time exactly when its
  second-latest encounter start lies within the lookback before it, so one
  instant per id (that start plus 730 days) says until when it belongs.  Monthly
  counts follow from a cumulative sum over months, with no join of ids to dates.
* The latest value per key: for each (patient, test) the result with the
  greatest time, ties going to the smallest result id.  It is one hash
  aggregation with a map-side partial step, so a hot patient sends one candidate
  per task and key across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import MILLIS_PER_DAY, epoch_millis_to_timestamp, limits_predicate, order_key
from cohortkit.operators.aggregates import approx_distinct_by, count_by, latest_by, second_greatest_by, top_two_by
from cohortkit.operators.filters import DEFAULT_LIMITS, date_range, lookback
from cohortkit.operators.reshape import zip_by_position
from cohortkit.plans.scoring import HIGH_RISK_ABOVE, SCORE_TERMS_SQL, readmission_risk
from cohortkit.sources.tables import TableStore

KEY = "patient_id"
LOOKBACK_DAYS = 730
MIN_ENCOUNTERS = 2
# The as-of time of the registered cohort queries; library defaults use the current time.
COHORT_AS_OF = "2014-07-01T00:00:00Z"
RANGE_START = "2013-01-01T00:00:00Z"
RANGE_END = "2014-01-01T00:00:00Z"
# First and last as-of month of the registered cohort trend (the first day of each month, UTC).
TREND_FIRST = "2012-01-01"
TREND_LAST = "2017-01-01"

LATEST_KEYS = ("patient_id", "test_name")


def frequent_keys(
    df: DataFrame,
    key: str = KEY,
    time_ms: str = "encounter_start_date",
    as_of=None,
    days: int = LOOKBACK_DAYS,
    min_count: int = MIN_ENCOUNTERS,
) -> DataFrame:
    """Ids with at least ``min_count`` rows in the lookback; null is one id."""
    recent = lookback(df.select(key, time_ms), time_ms, as_of, days)
    return count_by(recent, [key], "_n").where(F.col("_n") >= F.lit(min_count)).select(key)


def latest_results(
    results: DataFrame,
    keys: Sequence[str] = LATEST_KEYS,
    order: str = "result_ts",
    tiebreak: str = "result_id",
    values: Sequence[str] = ("test_value",),
) -> DataFrame:
    """Per key, the row with the greatest ``order`` (ties: smallest ``tiebreak``)."""
    return latest_by(results, list(keys), order, tiebreak, list(values))


def result_changes(
    results: DataFrame,
    keys: Sequence[str] = LATEST_KEYS,
    order: str = "result_ts",
    tiebreak: str = "result_id",
    value: str = "test_value",
) -> DataFrame:
    """Per key with two or more timed results: the latest, the one before it, and the change.

    "Latest" orders as ``latest_results`` does: greatest ``order``, ties to the
    smallest ``tiebreak``.  Rows with a null key or a null ``order`` are left out.
    ``change`` is latest minus previous, null when either value is.

    The table is read and shuffled once, and each task sends two rows per key at most.
    """
    keys = list(keys)
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.col(order).isNotNull())
    rows = results.where(known).select(*keys, order, tiebreak, value)
    latest, previous = F.col("_place") == 1, F.col("_place") == 2
    changes = (
        top_two_by(rows, keys, F.col(order).desc(), F.col(tiebreak).asc())
        .groupBy(*keys)
        .agg(
            F.max(F.when(latest, F.col(order))).alias(order),
            F.max(F.when(latest, F.col(value))).alias(value),
            F.max(F.when(previous, F.col(order))).alias("previous_ts"),
            F.max(F.when(previous, F.col(value))).alias("previous_value"),
        )
        .where(F.col("previous_ts").isNotNull())
    )
    return changes.select(
        *keys,
        order,
        value,
        "previous_ts",
        "previous_value",
        (F.col(value) - F.col("previous_value")).alias("change"),
    )


def latest_below_limits(results: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Keys whose latest result is below its test's limit.

    Only the tests that have a limit can qualify, and the test name is part of
    the key, so the other tests are dropped at the scan before the aggregation.
    """
    limited = results.where(F.col("test_name").isin(list(limits)))
    latest = latest_results(limited)
    return latest.where(limits_predicate("test_name", "test_value", limits)).select(
        "patient_id", "test_name", "result_ts", "test_value"
    )


def cohort_until(
    registry: DataFrame, key: str = KEY, time_ms: str = "encounter_start_date", days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per id, the last epoch-millisecond instant at which it is a frequent patient.

    An id with two or more encounter starts belongs to the cohort of every as-of
    time up to its second-latest start plus ``days``, and of no later one.  Ids
    with fewer than two timed encounters never belong and give no row; null ids
    are left out.
    """
    timed = registry.where(F.col(key).isNotNull()).select(key, time_ms)
    second = second_greatest_by(timed, key, time_ms, "_second")
    return second.select(key, (F.col("_second") + F.lit(days * MILLIS_PER_DAY)).alias("until_ms"))


def cohort_overlap_by_month(
    registry: DataFrame,
    scores: DataFrame,
    first: str = TREND_FIRST,
    last: str = TREND_LAST,
    days: int = LOOKBACK_DAYS,
    above: int = HIGH_RISK_ABOVE,
) -> DataFrame:
    """Per month from ``first`` to ``last``: ids in the frequent cohort as of the
    first of the month, ids scoring above ``above``, and ids in both.

    Each id is placed in the month holding its ``cohort_until`` instant, after a
    one-to-one join with its high-risk flag, and the ids are counted per month.
    The cohort as of the first of a month holds the ids placed in that month or a
    later one, so a cumulative sum from the latest month down gives every count.
    That sum runs over a table of one row per month (the requested months plus
    the months in which some id leaves the cohort), whose size is set by the
    span of time, not the number of rows.  Null ids are not counted.
    """
    spark = registry.sparkSession
    until_day = F.floor(F.col("until_ms") / F.lit(MILLIS_PER_DAY)).cast("int")
    leaving = cohort_until(registry, days=days).select(
        KEY, F.trunc(F.date_from_unix_date(until_day), "month").alias("as_of")
    )
    risky = scores.where(F.col(KEY).isNotNull()).select(KEY, (F.col("score") > F.lit(above)).alias("_high"))
    per_month = (
        leaving.join(risky, KEY, "full")
        .groupBy("as_of")
        .agg(
            F.count("as_of").alias("_leaving"),
            F.count_if(F.col("_high") & F.col("as_of").isNotNull()).alias("_leaving_high"),
            F.count_if(F.col("_high")).alias("_high"),
            F.lit(False).alias("_asked"),
        )
    )
    zero = F.lit(0).cast("long")
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.trunc(F.to_date(F.lit(first)), "month"), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("as_of"),
        zero.alias("_leaving"),
        zero.alias("_leaving_high"),
        zero.alias("_high"),
        F.lit(True).alias("_asked"),
    )
    later = Window.orderBy(F.col("as_of").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return (
        per_month.unionByName(months)
        .select(
            "as_of",
            "_asked",
            F.sum("_leaving").over(later).alias("frequent_patients"),
            F.sum("_high").over(whole).alias("high_risk_patients"),
            F.sum("_leaving_high").over(later).alias("frequent_high_risk_patients"),
        )
        .where(F.col("_asked"))
        .drop("_asked")
    )


def typed_registry(registry: DataFrame) -> DataFrame:
    """Registry id, patient id and the encounter start as a UTC instant."""
    return registry.select(
        "registry_id",
        "patient_id",
        epoch_millis_to_timestamp("encounter_start_date").alias("encounter_start"),
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables.


def frequent_patients(spark: SparkSession, root: str, as_of=COHORT_AS_OF) -> DataFrame:
    """Ids with two or more registry encounters in the 730 days before ``as_of``."""
    registry = TableStore(spark, root).read("encounter_registry", [KEY, "encounter_start_date"])
    return frequent_keys(registry, as_of=as_of)


def lookback_filter(spark: SparkSession, root: str, as_of=COHORT_AS_OF) -> DataFrame:
    """Registry rows no older than 730 days before ``as_of``; future rows stay."""
    return lookback(TableStore(spark, root).read("encounter_registry"), "encounter_start_date", as_of)


def date_range_filter(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Registry rows whose start lies in ``[start, end)``."""
    return date_range(TableStore(spark, root).read("encounter_registry"), "encounter_start_date", start, end)


def typed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows typed: epoch milliseconds become a timestamp."""
    return typed_registry(
        TableStore(spark, root).read("encounter_registry", ["registry_id", KEY, "encounter_start_date"])
    )


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every lab result, read against the declared schema."""
    return TableStore(spark, root).read("pat_results")


def table_scan_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the patient id and epoch start of the registry."""
    return TableStore(spark, root).read("encounter_registry", [KEY, "encounter_start_date"])


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest result per patient and test."""
    results = TableStore(spark, root).read("pat_results", ["result_id", *LATEST_KEYS, "result_ts", "test_value"])
    return latest_results(results).drop("result_id")


def latest_result_change(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest result per test beside the previous one and the change."""
    results = TableStore(spark, root).read("pat_results", ["result_id", *LATEST_KEYS, "result_ts", "test_value"])
    return result_changes(results)


def latest_abnormal_results(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose latest hemoglobin or sodium result is below its limit."""
    results = TableStore(spark, root).read("pat_results", ["result_id", *LATEST_KEYS, "result_ts", "test_value"])
    return latest_below_limits(results)


def zip_test_names_with_values(spark: SparkSession, root: str) -> DataFrame:
    """Test names and test values, each ordered by result id, paired by position."""
    results = TableStore(spark, root).read("pat_results", ["result_id", "test_name", "test_value"])
    return zip_by_position(
        results.select("result_id", "test_name"),
        results.select("result_id", "test_value"),
        "result_id",
        "result_id",
    ).select("pos", "test_name", "test_value")


def mean_test_value_by_test(spark: SparkSession, root: str) -> DataFrame:
    """Number of values and their mean per exact test name."""
    results = TableStore(spark, root).read("pat_results", ["test_name", "test_value"])
    return results.groupBy("test_name").agg(
        F.count("test_value").alias("n_values"), F.avg("test_value").alias("mean_value")
    )


def approx_distinct_patients_per_test(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct patients per exact test name."""
    results = TableStore(spark, root).read("pat_results", [KEY, "test_name"])
    known = results.where(F.col(KEY).isNotNull() & F.col("test_name").isNotNull())
    return approx_distinct_by(known, ["test_name"], KEY, name="patients")


LATE_AFTER_HOURS = 24


def late_arrivals_by_test(results: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per exact test name: timed results, those loaded more than ``late_after_hours``
    after they were taken, and the longest delay in hours.

    The delay is ``loaded_at - result_ts`` in microseconds, so no time zone enters.
    Rows without ``result_ts`` are left out.
    """
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("result_ts")
    timed = results.where(F.col("result_ts").isNotNull()).select("test_name", delay_us.alias("_delay"))
    return timed.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("_delay") > F.lit(late_after_hours * 3_600_000_000)).alias("late"),
        (F.max("_delay") / F.lit(3_600_000_000)).alias("max_delay_hours"),
    )


def late_results_by_test(spark: SparkSession, root: str) -> DataFrame:
    """How many results per test arrive more than a day after they were taken."""
    results = TableStore(spark, root).read("pat_results", ["test_name", "result_ts", "loaded_at"])
    return late_arrivals_by_test(results)


def high_risk_frequent_patients(spark: SparkSession, root: str, as_of=COHORT_AS_OF) -> DataFrame:
    """Ids scoring above 13 that are also in the frequent-patient cohort.

    Both sides hold one row per id, so the inner join is one-to-one.
    """
    risky = readmission_risk(spark, root).where(
        F.col(KEY).isNotNull() & (F.col("score") > F.lit(HIGH_RISK_ABOVE))
    )
    cohort = frequent_patients(spark, root, as_of).where(F.col(KEY).isNotNull())
    return risky.join(cohort, KEY, "inner").select(KEY, "score")


def cohort_overlap(spark: SparkSession, root: str, first: str = TREND_FIRST, last: str = TREND_LAST) -> DataFrame:
    """Monthly sizes of the frequent cohort, the high-risk set and their overlap."""
    registry = TableStore(spark, root).read("encounter_registry", [KEY, "encounter_start_date"])
    return cohort_overlap_by_month(registry, readmission_risk(spark, root), first, last)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB).  2012-07-01T00:00:00Z is 1341100800000 ms; the range
# bounds 2013-01-01 and 2014-01-01 are 1356998400000 and 1388534400000 ms.

FREQUENT_PATIENTS_SQL = """
SELECT patient_id FROM encounter_registry
WHERE encounter_start_date >= epoch_ms(TIMESTAMPTZ '2014-07-01 00:00:00+00') - 730 * 86400000::BIGINT
GROUP BY patient_id HAVING COUNT(*) >= 2
"""

LOOKBACK_FILTER_SQL = """
SELECT * FROM encounter_registry
WHERE encounter_start_date >= epoch_ms(TIMESTAMPTZ '2014-07-01 00:00:00+00') - 730 * 86400000::BIGINT
"""

DATE_RANGE_FILTER_SQL = """
SELECT * FROM encounter_registry
WHERE encounter_start_date >= epoch_ms(TIMESTAMPTZ '2013-01-01 00:00:00+00')
  AND encounter_start_date < epoch_ms(TIMESTAMPTZ '2014-01-01 00:00:00+00')
"""

TYPED_COLUMNS_SQL = """
SELECT registry_id, patient_id, make_timestamp(encounter_start_date * 1000) AS encounter_start
FROM encounter_registry
"""

TABLE_SCAN_SQL = """
SELECT result_id, patient_id, test_name, test_value, unit, result_ts, encounter_id, loaded_at FROM pat_results
"""

TABLE_SCAN_COLUMNS_SQL = "SELECT patient_id, encounter_start_date FROM encounter_registry"

LATEST_BY_KEY_SQL = """
SELECT patient_id, test_name, result_ts, test_value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id, test_name ORDER BY result_ts DESC, result_id ASC) AS rn
  FROM pat_results WHERE result_ts IS NOT NULL
) WHERE rn = 1
"""

LATEST_RESULT_CHANGE_SQL = """
WITH ranked AS (
  SELECT patient_id, test_name, result_ts, test_value,
         ROW_NUMBER() OVER (PARTITION BY patient_id, test_name ORDER BY result_ts DESC, result_id ASC) AS rn
  FROM pat_results WHERE patient_id IS NOT NULL AND test_name IS NOT NULL AND result_ts IS NOT NULL
)
SELECT a.patient_id, a.test_name, a.result_ts, a.test_value,
       b.result_ts AS previous_ts, b.test_value AS previous_value, a.test_value - b.test_value AS change
FROM ranked a JOIN ranked b ON a.patient_id = b.patient_id AND a.test_name = b.test_name
WHERE a.rn = 1 AND b.rn = 2
"""

LATEST_ABNORMAL_RESULTS_SQL = f"""
SELECT * FROM ({LATEST_BY_KEY_SQL})
WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135)
"""

LATEST_RESULTS_WITH_ID_SQL = """
SELECT patient_id, test_name, result_ts, result_id, test_value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id, test_name ORDER BY result_ts DESC, result_id ASC) AS rn
  FROM pat_results WHERE result_ts IS NOT NULL
) WHERE rn = 1
"""

ZIP_BY_POSITION_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY result_id) - 1 AS pos, test_name, test_value FROM pat_results
"""

MEAN_TEST_VALUE_BY_TEST_SQL = """
SELECT test_name, COUNT(test_value)::BIGINT AS n_values, AVG(test_value) AS mean_value
FROM pat_results GROUP BY test_name
"""

HIGH_RISK_FREQUENT_PATIENTS_SQL = SCORE_TERMS_SQL + f"""
SELECT s.patient_id, s.score FROM scored s
JOIN ({FREQUENT_PATIENTS_SQL}) f ON s.patient_id = f.patient_id
WHERE s.score > 13
"""

LATE_RESULTS_BY_TEST_SQL = """
SELECT test_name, COUNT(*)::BIGINT AS results,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(result_ts) > 24 * 3600000000::BIGINT)::BIGINT AS late,
       MAX(epoch_us(loaded_at) - epoch_us(result_ts)) / 3600000000 AS max_delay_hours
FROM pat_results WHERE result_ts IS NOT NULL GROUP BY test_name
"""

COHORT_OVERLAP_SQL = SCORE_TERMS_SQL.replace("WITH ", "WITH months AS (SELECT CAST(m AS DATE) AS as_of FROM generate_series(DATE '2012-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(m)),\n", 1) + """,
risky AS (SELECT patient_id FROM scored WHERE patient_id IS NOT NULL AND score > 13),
cohort AS (
  SELECT m.as_of, e.patient_id FROM months m
  JOIN encounter_registry e
    ON e.patient_id IS NOT NULL AND e.encounter_start_date >= epoch_ms(m.as_of::TIMESTAMP) - 730 * 86400000::BIGINT
  GROUP BY m.as_of, e.patient_id HAVING COUNT(*) >= 2
)
SELECT m.as_of,
       (SELECT COUNT(*) FROM cohort c WHERE c.as_of = m.as_of) AS frequent_patients,
       (SELECT COUNT(*) FROM risky) AS high_risk_patients,
       (SELECT COUNT(*) FROM cohort c JOIN risky r ON c.patient_id = r.patient_id WHERE c.as_of = m.as_of)
         AS frequent_high_risk_patients
FROM months m
"""
