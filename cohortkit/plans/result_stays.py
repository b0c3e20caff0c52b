"""The stay in which a lab result was taken, for results that name no encounter.

Each day of a stay is one piece, from the first to the last whole hour that the stay fills on
that day.  Of all pieces of a patient's day with the same hours only the one that counts is
kept, 300 at most, so a result is compared with few rows however many stays its patient has.
Only results in the same hour as an admission or a discharge are compared with single stays.
No patient's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import order_key_from_long
from cohortkit.sources.tables import TableStore

KEY = "patient_id"
HOUR = 3_600_000_000
DAY = 24 * HOUR
#: Tasks that cut stays into pieces.  Spark would size them by the stays, which are far smaller than their pieces.
CUTTING_TASKS = 256


def _hour(at: str) -> Column:
    return F.floor(F.col(at) / HOUR)


def stay_pieces(stays: DataFrame) -> DataFrame:
    """``patient_id, _width, _period, _from, _to, _rank, encounter_id``: the whole hours of each day, and the hours at the ends.

    Pieces of a patient with the same times have one row, of the stay with the latest
    admission, on a tie the smallest ``encounter_id``.  ``_width`` is ``HOUR`` for an hour that a
    stay fills in part, else ``DAY``.
    """
    first_hour, last_hour = F.ceil(F.col("_from") / HOUR), F.floor((F.col("_to") + 1) / HOUR) - 1
    days = F.when(first_hour <= last_hour, F.sequence(F.floor(first_hour / 24), F.floor(last_hour / 24)))
    ends = F.filter(F.array_distinct(F.array(_hour("_from"), _hour("_to"))), lambda hour: ~hour.between(first_hour, last_hour))
    width, by_day = F.col("_width"), F.col("_width") == DAY
    start = F.when(by_day, first_hour * HOUR).otherwise(F.col("_from"))
    end = F.when(by_day, (last_hour + 1) * HOUR - 1).otherwise(F.col("_to"))
    period_start = F.col("_period") * width
    return (
        stays.withColumn("_width", F.explode(F.array(F.lit(DAY), F.lit(HOUR))))
        .withColumn("_period", F.explode(F.when(by_day, days).otherwise(ends)))
        # The join with the results needs the pieces dealt out like this, so one shuffle serves both steps.
        .repartition(KEY, "_width", "_period")
        .withColumns(
            {
                "_rank": order_key_from_long("_from", "encounter_id"),
                "_from": F.greatest(start, period_start),
                "_to": F.least(end, period_start + width - 1),
            }
        )
        .groupBy(KEY, "_width", "_period", "_from", "_to")
        # The greatest struct is found in sorted rows, in the order in which the join needs them.
        .agg(F.max(F.struct("_rank", "encounter_id")).alias("_best"))
        .select(KEY, "_width", "_period", "_from", "_to", "_best.*")
    )


def stays_of_results(results: DataFrame, encounters: DataFrame) -> DataFrame:
    """``result_id, encounter_id`` of every row of ``results``, whose ids are unique.

    The stay is that of the same patient admitted at or before ``result_ts`` and discharged
    at or after it; of several, the one admitted last, on a tie the one with the smallest
    id.  Without such a stay, or without a patient or a time, ``encounter_id`` is null.
    """
    stays = (
        encounters.where(F.col(KEY).isNotNull() & (F.col("discharge_ts") >= F.col("admit_ts")))
        .select(KEY, "encounter_id", F.unix_micros("admit_ts").alias("_from"), F.unix_micros("discharge_ts").alias("_to"))
        .repartition(CUTTING_TASKS, "encounter_id")
    )
    at = F.unix_micros("result_ts")
    periods = F.array(*[F.struct(F.lit(w).alias("_width"), F.floor(at / w).alias("_period")) for w in (DAY, HOUR)])
    asked = results.where(F.col(KEY).isNotNull() & F.col("result_ts").isNotNull()).select("result_id", KEY, at.alias("_at"), F.inline(periods))
    found = asked.join(stay_pieces(stays), [KEY, "_width", "_period"]).where("_at BETWEEN _from AND _to")
    best = found.groupBy("result_id").agg(F.max_by("encounter_id", "_rank").alias("encounter_id"))
    return results.select("result_id").join(best, "result_id", "left")


def results_to_stays(spark: SparkSession, root: str) -> DataFrame:
    """The stay of each lab result that names no encounter."""
    store = TableStore(spark, root)
    results = store.read("pat_results", ["result_id", KEY, "result_ts", "encounter_id"]).where("encounter_id IS NULL")
    return stays_of_results(results, store.read("pat_encounters", ["encounter_id", KEY, "admit_ts", "discharge_ts"]))


RESULTS_TO_STAYS_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts FROM pat_encounters)
SELECT r.result_id, e.encounter_id
FROM pat_results r LEFT JOIN e
  ON e.patient_id = r.patient_id AND e.admit_ts <= r.result_ts AND e.discharge_ts >= r.result_ts
WHERE r.encounter_id IS NULL
QUALIFY row_number() OVER (PARTITION BY r.result_id ORDER BY e.admit_ts DESC, e.encounter_id) = 1
"""
