"""Readmissions: stays followed by another admission of the same patient soon after discharge.

A stay is readmitted when the same patient is admitted again strictly after its
discharge and no later than ``days`` after it.  The index stays are the
encounters with a patient id, an admission and a discharge, discharged no
earlier than admitted; repeated rows of one encounter count once.  Any timed
admission of the patient, from any encounter, can be the readmission.

Time is cut into buckets ``days`` wide.  A readmission after a discharge in
bucket ``b`` lies either in ``b`` itself, so the latest admission of ``b`` is
after the discharge, or in ``b + 1``, so the earliest admission of ``b + 1`` is
at most ``days`` after it.  Later buckets are too far.  One aggregate per
(patient, bucket) therefore answers every stay of that bucket, and each stay is
joined with exactly one aggregate row.  No stay is paired with another stay, and
no patient's rows are sorted in one task, so a patient with a large share of
the encounters costs one partial row per bucket and task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.running import running
from cohortkit.plans.scoring import SCORE_TERMS_SQL, readmission_risk
from cohortkit.sources.tables import TableStore

KEY = "patient_id"
READMISSION_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def readmitted_stays(encounters: DataFrame, days: int = READMISSION_DAYS, keep: Sequence[str] = ()) -> DataFrame:
    """Every index stay with ``readmitted``: another admission within ``days`` after discharge.

    Output: ``encounter_id``, ``patient_id``, ``discharge_ts``, ``readmitted``
    (boolean, never null) and the columns in ``keep``, one row per encounter id.
    """
    width = F.lit(days * MICROS_PER_DAY)
    timed = encounters.where(F.col(KEY).isNotNull()).select(
        "encounter_id",
        KEY,
        F.unix_micros("admit_ts").alias("_admit"),
        F.unix_micros("discharge_ts").alias("_discharge"),
        "discharge_ts",
        *keep,
    )
    # Each admission is the latest-admission candidate of its own bucket and the
    # earliest-admission candidate of the bucket before it.
    none = F.lit(None).cast("long")
    bucket = F.floor(F.col("_admit") / width)
    reach = (
        timed.where(F.col("_admit").isNotNull())
        .select(
            KEY,
            F.inline(
                F.array(
                    F.struct(bucket.alias("_bucket"), F.col("_admit").alias("_last"), none.alias("_next")),
                    F.struct((bucket - 1).alias("_bucket"), none.alias("_last"), F.col("_admit").alias("_next")),
                )
            ),
        )
        .groupBy(KEY, "_bucket")
        .agg(F.max("_last").alias("_last_admit"), F.min("_next").alias("_next_first"))
    )
    # Rows of one encounter id are equal, so distinct rows are distinct encounters.
    stays = (
        timed.where(F.col("_admit").isNotNull() & F.col("_discharge").isNotNull() & (F.col("_admit") <= F.col("_discharge")))
        .distinct()
        .withColumn("_bucket", F.floor(F.col("_discharge") / width))
    )
    again = (F.col("_last_admit") > F.col("_discharge")) | (F.col("_next_first") <= F.col("_discharge") + width)
    return stays.join(reach, [KEY, "_bucket"], "left").select(
        "encounter_id", KEY, "discharge_ts", F.coalesce(again, F.lit(False)).alias("readmitted"), *keep
    )


def readmission_by_facility(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per exact facility of the index stay: index stays, readmissions anywhere, and their share."""
    return (
        readmitted_stays(encounters, days, ["facility"])
        .groupBy("facility")
        .agg(F.count(F.lit(1)).alias("index_stays"), F.count_if("readmitted").alias("readmissions"))
        .withColumn("readmission_share", (F.col("readmissions") / F.col("index_stays")).cast("double"))
    )


def readmission_rate_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Compare facilities by the share of their stays followed by a readmission within 30 days."""
    columns = ["encounter_id", KEY, "admit_ts", "discharge_ts", "facility"]
    return readmission_by_facility(TableStore(spark, root).read("pat_encounters", columns))


def readmission_rate_by_month(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per month of discharge (UTC): index stays, readmitted stays and their share."""
    day = F.floor(F.unix_micros("discharge_ts") / F.lit(MICROS_PER_DAY)).cast("int")
    return (
        readmitted_stays(encounters, days)
        .groupBy(F.trunc(F.date_from_unix_date(day), "month").alias("discharge_month"))
        .agg(F.count(F.lit(1)).alias("index_stays"), F.count_if("readmitted").alias("readmissions"))
        .select(
            "discharge_month",
            "index_stays",
            "readmissions",
            (F.col("readmissions") / F.col("index_stays")).cast("double").alias("readmission_rate"),
        )
    )


def without_outcomes(stays: DataFrame, discharges: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """``stays`` without those whose ``disposition`` in ``discharges`` is one of ``outcomes`` exactly."""
    return stays.join(discharges.where(F.col("disposition").isin(*outcomes)).select("encounter_id"), "encounter_id", "left_anti")


def readmissions_by_groups(encounters: DataFrame, discharges: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Readmissions by facility, admission type and quarter of discharge (UTC), with all subtotals.

    Stays that ended in death or a transfer are no index stays, but an admission after any
    other stay counts as its readmission.  ``grouped_by`` names the columns that a row is
    grouped by; the others are null.  The stays are counted per full group first, and the
    subtotals add up those counts.
    """
    groups = ["facility", "admission_type", "quarter"]
    day = F.floor(F.unix_micros("discharge_ts") / F.lit(MICROS_PER_DAY)).cast("int")
    stays = without_outcomes(readmitted_stays(encounters, days, groups[:2]), discharges, ["Died", "Transfer"])
    counted = (
        stays.groupBy(*groups[:2], F.trunc(F.date_from_unix_date(day), "quarter").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("index_stays"), F.count_if("readmitted").alias("readmissions"))
    )
    names = F.array(*[F.when(F.grouping(g) == 0, F.lit(g)) for g in groups])
    return (
        counted.cube(*groups)
        .agg(
            F.array_join(names, ",").alias("grouped_by"),
            F.sum("index_stays").alias("index_stays"),
            F.sum("readmissions").alias("readmissions"),
        )
        .where("index_stays > 0")
        .select(
            "grouped_by",
            *groups,
            "index_stays",
            "readmissions",
            (F.col("readmissions") / F.col("index_stays")).cast("double").alias("readmission_share"),
        )
    )


def days_until_return(encounters: DataFrame, discharges: DataFrame) -> DataFrame:
    """``day, returned`` of every stay that didn't end in death: full days until the next admission.

    A patient who has not come back is followed until the latest admission of all
    ``encounters``; stays that ended after it are left out.
    """
    timed = encounters.where(F.col(KEY).isNotNull()).select("encounter_id", KEY, "admit_ts", "discharge_ts").distinct()
    ended = without_outcomes(timed.where("discharge_ts >= admit_ts"), discharges, ["Died"])
    none = F.lit(None).cast("timestamp")
    events = timed.select(KEY, F.col("admit_ts").alias("at"), F.col("admit_ts").alias("next"), F.lit(False).alias("ended")).unionByName(
        ended.select(KEY, F.col("discharge_ts").alias("at"), none.alias("next"), F.lit(True).alias("ended"))
    )
    followed = running(events, KEY, "at", ["next"], F.min, same_instant=False, backwards=True).where("ended")
    last = encounters.agg(F.max("admit_ts")).scalar()
    until = F.unix_micros(F.coalesce("next", last)) - F.unix_micros("at")
    return followed.select(F.floor(until / F.lit(MICROS_PER_DAY)).cast("int").alias("day"), F.col("next").isNotNull().alias("returned"), until.alias("_until")).where(
        "_until >= 0"
    ).drop("_until")


def not_back_by_day(followed: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of patients not yet back, by ``day`` after discharge.

    One row per day with a return: ``day, at_risk, returns, not_back``.  The stays are counted
    per day, so the running sums are over as many rows as the records have days.
    """
    per_day = followed.groupBy("day").agg(F.count(F.lit(1)).alias("_n"), F.count_if("returned").alias("returns"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.withColumn("at_risk", F.sum("_n").over(later))
        .where("returns > 0")
        .select("day", "at_risk", "returns", F.product(1 - F.col("returns") / F.col("at_risk")).over(so_far).alias("not_back"))
    )


def readmission_by_score(scores: DataFrame, encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per exact score: scored patients, those with an index stay, and those with a readmitted stay.

    The stays are first reduced to one row per patient, so both joins and the
    final count are over one row per patient.  Null ids are not counted.
    """
    per_patient = readmitted_stays(encounters, days).groupBy(KEY).agg(F.bool_or("readmitted").alias("_readmitted"))
    return (
        scores.where(F.col(KEY).isNotNull())
        .join(per_patient, KEY, "left")
        .groupBy("score")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.count("_readmitted").alias("patients_with_stays"),
            F.count_if("_readmitted").alias("readmitted_patients"),
        )
    )


def alert_events(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Admissions and discharges dealt into buckets of ``days`` days: ``patient_id, bucket, event``.

    A discharge also enters the next bucket, so an admission finds every discharge of the
    ``days`` before it in its own bucket.
    """
    width = F.lit(days * MICROS_PER_DAY)

    def event(at: str, later: int, admission: bool):
        micros = F.unix_micros(at)
        found = F.struct(micros.alias("at"), F.lit(admission).alias("admission"), "encounter_id")
        return F.struct((F.floor(micros / width) + later).alias("bucket"), found.alias("event"))

    ended = F.col("discharge_ts") >= F.col("admit_ts")
    found = [event("admit_ts", 0, True), *[F.when(ended, event("discharge_ts", i, False)) for i in (0, 1)]]
    known = encounters.where(F.col(KEY).isNotNull() & F.col("admit_ts").isNotNull())
    return known.select(KEY, F.explode(F.array_compact(F.array(*found))).alias("_e")).select(KEY, "_e.*")


def returning_patients(buckets: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Admissions that follow a discharge of the same patient by at most ``days`` days.

    ``buckets`` holds the distinct ``events`` of whole ``alert_events`` buckets.  Each
    admission is returned with the latest discharge before it, on a tie that of the smallest
    encounter id.
    """
    events = buckets.select(KEY, "bucket", F.inline("events"))
    before = Window.partitionBy(KEY, "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    ended = F.when(~F.col("admission"), F.struct("at", F.bitwise_not("encounter_id").alias("id")))
    return (
        events.withColumn("_last", F.max(ended).over(before))
        .where(F.col("admission") & (F.col("at") - F.col("_last.at") <= days * MICROS_PER_DAY))
        .select(
            "encounter_id",
            KEY,
            F.timestamp_micros("at").alias("admit_ts"),
            F.bitwise_not("_last.id").alias("previous_encounter_id"),
            F.timestamp_micros("_last.at").alias("previous_discharge_ts"),
        )
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables.


def readmission_rate(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day readmission rate per month of discharge."""
    encounters = TableStore(spark, root).read("pat_encounters", ["encounter_id", KEY, "admit_ts", "discharge_ts"])
    return readmission_rate_by_month(encounters)


def readmission_rate_by_score(spark: SparkSession, root: str) -> DataFrame:
    """How often patients of each risk score were readmitted within 30 days."""
    encounters = TableStore(spark, root).read("pat_encounters", ["encounter_id", KEY, "admit_ts", "discharge_ts"])
    return readmission_by_score(readmission_risk(spark, root), encounters)


def readmission_cube(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmissions by facility, admission type and quarter with all subtotals."""
    store = TableStore(spark, root)
    columns = ["encounter_id", KEY, "admit_ts", "discharge_ts", "facility", "admission_type"]
    return readmissions_by_groups(store.read("pat_encounters", columns), store.read("pat_discharges"))


def time_to_readmission(spark: SparkSession, root: str) -> DataFrame:
    """The share of discharged patients not yet readmitted, by day after discharge."""
    store = TableStore(spark, root)
    encounters = store.read("pat_encounters", ["encounter_id", KEY, "admit_ts", "discharge_ts"])
    return not_back_by_day(days_until_return(encounters, store.read("pat_discharges")))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): every stay is checked against every other admission of its patient.

STAYS_SQL = """
stay_rows AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts FROM pat_encounters),
stays AS (
  SELECT *, EXISTS (
    SELECT 1 FROM pat_encounters o
    WHERE o.patient_id = s.patient_id AND epoch_us(o.admit_ts) > epoch_us(s.discharge_ts)
      AND epoch_us(o.admit_ts) <= epoch_us(s.discharge_ts) + 30 * 86400000000::BIGINT
  ) AS readmitted
  FROM stay_rows s
  WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL AND discharge_ts IS NOT NULL AND admit_ts <= discharge_ts
)
"""

READMISSION_RATE_SQL = "WITH " + STAYS_SQL + """
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(discharge_ts))) AS DATE) AS discharge_month,
       COUNT(*) AS index_stays,
       COUNT(*) FILTER (WHERE readmitted) AS readmissions,
       (COUNT(*) FILTER (WHERE readmitted))::DOUBLE / COUNT(*) AS readmission_rate
FROM stays GROUP BY 1
"""

READMISSION_BY_SCORE_SQL = SCORE_TERMS_SQL + "," + STAYS_SQL + """,
per_patient AS (SELECT patient_id, bool_or(readmitted) AS readmitted FROM stays GROUP BY patient_id)
SELECT s.score, COUNT(*) AS patients, COUNT(p.readmitted) AS patients_with_stays,
       COUNT(*) FILTER (WHERE p.readmitted) AS readmitted_patients
FROM scored s LEFT JOIN per_patient p ON s.patient_id = p.patient_id
WHERE s.patient_id IS NOT NULL
GROUP BY s.score
"""

READMISSION_BY_FACILITY_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts, facility FROM pat_encounters WHERE patient_id IS NOT NULL),
stays AS (
  SELECT facility, EXISTS (
    SELECT 1 FROM e AS n WHERE n.patient_id = e.patient_id AND n.encounter_id <> e.encounter_id
      AND epoch_us(n.admit_ts) > epoch_us(e.discharge_ts)
      AND epoch_us(n.admit_ts) <= epoch_us(e.discharge_ts) + 30 * 86400000000) AS readmitted
  FROM e WHERE discharge_ts >= admit_ts
)
SELECT facility, count(*)::BIGINT AS index_stays, count(*) FILTER (WHERE readmitted)::BIGINT AS readmissions,
       (count(*) FILTER (WHERE readmitted)) / count(*) AS readmission_share
FROM stays GROUP BY facility
"""

READMISSION_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts FROM pat_encounters)
SELECT n.encounter_id, n.patient_id, n.admit_ts, p.encounter_id AS previous_encounter_id, p.discharge_ts AS previous_discharge_ts
FROM e AS n JOIN e AS p ON n.patient_id = p.patient_id AND n.encounter_id <> p.encounter_id
WHERE p.discharge_ts >= p.admit_ts AND epoch_us(n.admit_ts) > epoch_us(p.discharge_ts)
  AND epoch_us(n.admit_ts) - epoch_us(p.discharge_ts) <= 30 * 86400000000
QUALIFY row_number() OVER (PARTITION BY n.encounter_id ORDER BY p.discharge_ts DESC, p.encounter_id) = 1
"""

READMISSION_CUBE_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts, facility, admission_type FROM pat_encounters WHERE patient_id IS NOT NULL),
stays AS (
  SELECT facility, admission_type, CAST(date_trunc('quarter', make_timestamp(epoch_us(discharge_ts))) AS DATE) AS quarter, EXISTS (
    SELECT 1 FROM e AS n WHERE n.patient_id = e.patient_id AND n.encounter_id <> e.encounter_id
      AND epoch_us(n.admit_ts) > epoch_us(e.discharge_ts)
      AND epoch_us(n.admit_ts) <= epoch_us(e.discharge_ts) + 30 * 86400000000) AS readmitted
  FROM e WHERE discharge_ts >= admit_ts
    AND encounter_id NOT IN (SELECT encounter_id FROM pat_discharges WHERE disposition IN ('Died', 'Transfer'))
)
SELECT concat_ws(',', CASE WHEN grouping(facility) = 0 THEN 'facility' END, CASE WHEN grouping(admission_type) = 0 THEN 'admission_type' END,
                 CASE WHEN grouping(quarter) = 0 THEN 'quarter' END) AS grouped_by,
       facility, admission_type, quarter, count(*)::BIGINT AS index_stays, count(*) FILTER (WHERE readmitted)::BIGINT AS readmissions,
       (count(*) FILTER (WHERE readmitted)) / count(*) AS readmission_share
FROM stays GROUP BY CUBE (facility, admission_type, quarter) HAVING count(*) > 0
"""

TIME_TO_READMISSION_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts FROM pat_encounters),
stays AS (
  SELECT e.discharge_ts, min(n.admit_ts) AS back, (SELECT max(admit_ts) FROM pat_encounters) AS last
  FROM e LEFT JOIN e AS n ON n.patient_id = e.patient_id AND n.encounter_id <> e.encounter_id AND n.admit_ts > e.discharge_ts
  WHERE e.patient_id IS NOT NULL AND e.discharge_ts >= e.admit_ts
    AND e.encounter_id NOT IN (SELECT encounter_id FROM pat_discharges WHERE disposition = 'Died')
  GROUP BY e.encounter_id, e.discharge_ts
), followed AS (
  SELECT (epoch_us(coalesce(back, last)) - epoch_us(discharge_ts)) // 86400000000 AS day, back IS NOT NULL AS returned
  FROM stays WHERE coalesce(back, last) >= discharge_ts
), days AS (
  SELECT day, (SELECT count(*) FROM followed AS f WHERE f.day >= d.day) AS at_risk, count(*) FILTER (WHERE returned) AS returns
  FROM followed AS d GROUP BY day HAVING returns > 0
)
SELECT day::INT AS day, at_risk::BIGINT, returns::BIGINT, CASE WHEN min(at_risk - returns) OVER w = 0 THEN 0
       ELSE exp(sum(ln((CASE WHEN at_risk = returns THEN 1 ELSE at_risk - returns END) / at_risk)) OVER w) END AS not_back
FROM days WINDOW w AS (ORDER BY day)
"""
