"""Histories per patient: episodes of care and published scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.running import running, running_totals
from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore

KEY = "patient_id"
GAP_HOURS = 24


def care_episodes(encounters: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Overlapping and back-to-back stays of a patient merged into episodes of care.

    A stay continues an episode when it begins at most ``gap_hours`` after the latest
    discharge so far.  Stays without a patient, an admission or a discharge, and those
    discharged before they began, are left out; repeated rows count once.  One row per
    episode: ``patient_id, episode_start, episode_end, stays, facilities``.
    """
    stays = (
        encounters.where(F.col(KEY).isNotNull() & (F.col("discharge_ts") >= F.col("admit_ts")))
        .select("encounter_id", KEY, "admit_ts", "discharge_ts", "facility")
        .distinct()
    )
    # The latest discharge of the stays admitted earlier; stays admitted at one instant overlap.
    known = running(stays.withColumn("_latest", F.col("discharge_ts")), KEY, "admit_ts", ["_latest"], F.max, same_instant=False)
    gap = F.unix_micros("admit_ts") - F.unix_micros("_latest")
    begins = F.when(gap <= gap_hours * 3_600_000_000, 0).otherwise(1)
    return (
        running_totals(known.withColumn("_episode", begins), KEY, "admit_ts", ["_episode"])
        .groupBy(KEY, "_episode")
        .agg(
            F.min("admit_ts").alias("episode_start"),
            F.max("discharge_ts").alias("episode_end"),
            F.count(F.lit(1)).alias("stays"),
            F.size(F.collect_set("facility")).cast("long").alias("facilities"),
        )
        .drop("_episode")
    )


def care_episodes_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the episodes of care as a table for later jobs; read it back."""
    out = out or work_path(spark, "care_episodes")
    care_episodes(TableStore(spark, root).read("pat_encounters")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def published_scores(history: DataFrame, newest: DataFrame) -> DataFrame:
    """Every published score with the patient's score in the run before.

    ``history`` has ``entry_id, patient_id, score, run_ts`` and ``newest`` the current table's
    ``patient_id, score, scored_at``.  Where a patient has several rows of one run, the
    current table counts, or else the row written last.
    """
    rows = history.select(KEY, "run_ts", "score", "entry_id").unionByName(
        newest.select(KEY, F.col("scored_at").alias("run_ts"), "score", F.lit(2**63 - 1).alias("entry_id"))
    )
    runs = rows.groupBy(KEY, "run_ts").agg(F.max_by("score", "entry_id").cast("long").alias("score"))
    before = F.lag("score").over(Window.partitionBy(KEY).orderBy("run_ts"))
    return runs.withColumn("previous_score", before)


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's published scores with their run times, over successive scoring runs."""
    store = TableStore(spark, root)
    return published_scores(store.read("pat_risk_history"), store.read("pat_readmission_risk"))


CARE_EPISODES_SQL = """
WITH s AS (
  SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts, facility FROM pat_encounters
  WHERE patient_id IS NOT NULL AND discharge_ts >= admit_ts
), marked AS (
  SELECT *, CASE WHEN admit_ts <= max(discharge_ts) OVER (PARTITION BY patient_id ORDER BY admit_ts, encounter_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
  FROM s
), numbered AS (SELECT *, sum(begins) OVER (PARTITION BY patient_id ORDER BY admit_ts, encounter_id) AS episode FROM marked)
SELECT patient_id, min(admit_ts) AS episode_start, max(discharge_ts) AS episode_end, count(*)::BIGINT AS stays,
       count(DISTINCT facility)::BIGINT AS facilities
FROM numbered GROUP BY patient_id, episode
"""

SCORE_HISTORY_SQL = """
WITH rows AS (
  SELECT patient_id, run_ts, score, 1 AS source, entry_id FROM pat_risk_history
  UNION ALL SELECT patient_id, scored_at, score, 2, 0 FROM pat_readmission_risk
), runs AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY patient_id, run_ts ORDER BY source DESC, entry_id DESC) = 1
)
SELECT patient_id, run_ts, score::BIGINT AS score,
       (lag(score) OVER (PARTITION BY patient_id ORDER BY run_ts))::BIGINT AS previous_score
FROM runs
"""
