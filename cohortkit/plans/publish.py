"""Jobs that publish tables: scores, the risk report, cohorts and exports.

Every job writes a new folder or a new version and never overwrites a path it
reads.  Keyed tables are ``VersionedTable``s: a write goes to a fresh version
folder, and readers only see versions whose commit marker exists, so a failed
write leaves the previous version readable.  Output folders are taken under the
session's shared checkpoint folder (``work_path``) unless the caller names one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.cohorts import COHORT_AS_OF, LATEST_KEYS, frequent_keys, latest_results
from cohortkit.plans.encounters import even_squares, squares, stay_summary
from cohortkit.plans.posts import text_stats, word_counts
from cohortkit.plans.scoring import (
    DEFAULT_SCORECARD,
    HIGH_RISK_ABOVE,
    KEY,
    SCORE_TERMS_SQL,
    Scorecard,
    metrics_from_components,
    score_components,
    score_patients,
    scoring_inputs,
    stratify,
)
from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore, cached
from cohortkit.sources.text import read_lines, write_lines
from cohortkit.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """What a scoring run published: the new version and the score of null-id rows."""

    version: int
    null_id_score: int | None


def publish_scores(
    patients: DataFrame,
    results: DataFrame,
    encounters: DataFrame,
    target: VersionedTable,
    card: Scorecard = DEFAULT_SCORECARD,
) -> ScoringRun:
    """Score every patient and upsert the scores by ``patient_id`` into ``target``.

    Scored ids get their new score and the run time, other rows of the target
    keep theirs, new ids are added.  Rows without an id cannot be keyed, so their
    score is reported (logged and returned) instead of written.  The scores are
    computed once and kept on executors (spilling to disk) for the report and the
    upsert; a lost executor's share is recomputed from the inputs.
    """
    scores = score_patients(patients, results, encounters, card).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unkeyed = scores.where(F.col(KEY).isNull()).select("score").limit(1).collect()
        null_score = unkeyed[0]["score"] if unkeyed else None
        if null_score is not None:
            log.warning("rows without patient_id score %s; not written", null_score)
        batch = scores.where(F.col(KEY).isNotNull()).withColumn("scored_at", F.current_timestamp())
        version = target.upsert(batch, [KEY])
        return ScoringRun(version, null_score)
    finally:
        scores.unpersist()


def score_table(spark: SparkSession, root: str, target_root: str | None = None) -> VersionedTable:
    """The published score table of a folder, kept as versions under ``target_root``.

    Until the first publish, the folder's ``pat_readmission_risk`` table is the
    current version.
    """
    store = TableStore(spark, root)
    return VersionedTable(
        spark, target_root or work_path(spark, "pat_readmission_risk"), base=store.path("pat_readmission_risk")
    )


def _as_scores(df: DataFrame) -> DataFrame:
    return df.select(KEY, F.col("score").cast("long").alias("score"))


def readmission_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """Score all patients, upsert into the published score table, read it back."""
    target = score_table(spark, root)
    publish_scores(*scoring_inputs(spark, root), target)
    return _as_scores(target.read())


def upsert_high_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the scores above 13 into the published table and read the table back.

    Repeating the upsert with the same batch gives the same table.
    """
    target = score_table(spark, root)
    scores = score_patients(*scoring_inputs(spark, root))
    batch = scores.where(F.col(KEY).isNotNull() & (F.col("score") > F.lit(HIGH_RISK_ABOVE))).withColumn(
        "scored_at", F.current_timestamp()
    )
    with cached(batch) as batch:
        target.upsert(batch, [KEY])
    return _as_scores(target.read())


@dataclass(frozen=True)
class RiskReport:
    stratification: VersionedTable
    metrics: VersionedTable


def publish_risk_report(components: DataFrame, report: RiskReport, above: int = HIGH_RISK_ABOVE) -> tuple[int, int]:
    """Publish the score histogram and the two population metrics as new versions.

    Both come from ``score_components``, which also counts each id's rows in the
    patient list, so the report needs one scoring aggregate and no second scan.
    The histogram is always a whole new version, so no score left over from an
    earlier run survives.
    """
    return (
        report.stratification.publish(stratify(components)),
        report.metrics.publish(metrics_from_components(components, above)),
    )


def risk_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the risk report of a folder of tables; return the histogram read back.

    The per-id components are computed once and kept on executors (spilling to
    disk) for the two writes.
    """
    components = score_components(*scoring_inputs(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    report = RiskReport(
        VersionedTable(spark, work_path(spark, "readmission_stratification")),
        VersionedTable(spark, work_path(spark, "metrics")),
    )
    try:
        publish_risk_report(components, report)
    finally:
        components.unpersist()
    return report.stratification.read()


def frequent_patients_cohort_run(
    spark: SparkSession, root: str, as_of=COHORT_AS_OF, out: str | None = None
) -> DataFrame:
    """Write the frequent-patient cohort as a table for later jobs; read it back."""
    registry = TableStore(spark, root).read("encounter_registry", [KEY, "encounter_start_date"])
    out = out or work_path(spark, "frequent_patients")
    frequent_keys(registry, as_of=as_of).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def latest_results_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the latest result per (patient, test) as a keyed table; read it back.

    The table is hash-partitioned by the key and sorted inside each file, so a
    later job joining or looking up by key reads few row groups per key.
    """
    results = TableStore(spark, root).read("pat_results", ["result_id", *LATEST_KEYS, "result_ts", "test_value"])
    latest = latest_results(results).select(*LATEST_KEYS, "result_ts", "result_id", "test_value")
    out = out or work_path(spark, "latest_results")
    latest.repartition(*LATEST_KEYS).sortWithinPartitions(*LATEST_KEYS).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def posts_text_stats_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write word counts as a side table, then return the one-row text statistics."""
    lines = TableStore(spark, root).read("post_lines", ["line"])
    out = out or work_path(spark, "post_word_counts")
    word_counts(lines).write.mode("errorifexists").parquet(out)
    return text_stats(lines, spark.read.parquet(out))


def keyed_stay_summary_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each patient's mean stay and admission types as a table; read it back."""
    encounters = TableStore(spark, root).read("pat_encounters", [KEY, "length_of_stay", "admission_type"])
    out = out or work_path(spark, "stay_summary")
    stay_summary(encounters).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_stay_squares(encounters: DataFrame, all_out: str, even_out: str) -> None:
    """Write every stay square, and the even ones, as text folders (one per line).

    A null square is an empty line.  Both writes fail if their folder exists.
    """
    write_lines(squares(encounters), "square", all_out)
    write_lines(even_squares(encounters), "square", even_out)


def stay_squares_export_run(spark: SparkSession, root: str) -> DataFrame:
    """Export stay squares; return the even-squares folder read back."""
    encounters = TableStore(spark, root).read("pat_encounters", ["encounter_id", "length_of_stay"])
    base = work_path(spark, "stay_squares")
    export_stay_squares(encounters, f"{base}/all", f"{base}/even")
    return read_lines(spark, f"{base}/even")


def stay_squares_text_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the stay squares as text lines to a new folder; read them back."""
    encounters = TableStore(spark, root).read("pat_encounters", ["encounter_id", "length_of_stay"])
    out = work_path(spark, "stay_square_lines")
    write_lines(squares(encounters), "square", out)
    return read_lines(spark, out)


# Result SQL (DuckDB) for the exports: the decimal text of each square.
STAY_SQUARES_EXPORT_SQL = """
SELECT CAST(length_of_stay::BIGINT * length_of_stay::BIGINT AS VARCHAR) AS line FROM pat_encounters
WHERE (length_of_stay::BIGINT * length_of_stay::BIGINT) % 2 = 0
"""

TEXT_LINES_SINK_SQL = """
SELECT COALESCE(CAST(length_of_stay::BIGINT * length_of_stay::BIGINT AS VARCHAR), '') AS line FROM pat_encounters
"""

# The published table after a scoring run: fresh scores of non-null ids, and the
# other published rows unchanged.
READMISSION_SCORING_RUN_SQL = (
    SCORE_TERMS_SQL
    + """SELECT patient_id, score FROM scored WHERE patient_id IS NOT NULL
UNION ALL
SELECT patient_id, score::BIGINT FROM pat_readmission_risk
WHERE patient_id NOT IN (SELECT patient_id FROM scored WHERE patient_id IS NOT NULL)"""
)

# The published table after upserting the scores above 13.
TABLE_UPSERT_SQL = (
    SCORE_TERMS_SQL
    + """SELECT patient_id, score FROM scored WHERE patient_id IS NOT NULL AND score > 13
UNION ALL
SELECT patient_id, score::BIGINT FROM pat_readmission_risk
WHERE patient_id NOT IN (SELECT patient_id FROM scored WHERE patient_id IS NOT NULL AND score > 13)"""
)
