"""What was known about a patient when a stay ended: the score then, and the chance of a return.

Both jobs turn the tables into dated events and take running totals over each patient's
events, so that nothing recorded after a discharge can reach that stay's row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.aggregates import band_column
from cohortkit.operators.running import running_totals
from cohortkit.plans.readmissions import readmitted_stays
from cohortkit.plans.scoring import DEFAULT_SCORECARD, KEY, Rule, Scorecard
from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore
from cohortkit.sources.versioned import VersionedTable

ENCOUNTER_COLUMNS = ["encounter_id", KEY, "admit_ts", "discharge_ts", "length_of_stay", "admission_type"]
RESULT_COLUMNS = [KEY, "test_name", "test_value", "loaded_at"]


def _points(rules: tuple[Rule, ...]) -> Column:
    return reduce(lambda a, b: a + b, [F.when(r.predicate(), r.points).otherwise(0) for r in rules]).cast("long")


def scores_at_discharge(results: DataFrame, encounters: DataFrame, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """The readmission risk score of every stay's patient at its discharge.

    Results count once they are loaded, encounters once they are discharged, this stay
    included; repeated rows count each time, as in the score of today.  One row per
    ``encounter_id`` with a patient and a discharge.
    """
    abnormal = results.where(F.col(KEY).isNotNull() & F.col("loaded_at").isNotNull()).select(
        KEY, F.col("loaded_at").alias("discharge_ts"), _points(card.result_rules).alias("points")
    )
    discharged = encounters.where(F.col(KEY).isNotNull() & F.col("discharge_ts").isNotNull()).select(
        "encounter_id", KEY, "discharge_ts", _points(card.encounter_rules).alias("points"), F.lit(1).alias("stays")
    )
    events = discharged.unionByName(abnormal.where("points > 0"), allowMissingColumns=True)
    known = running_totals(events, KEY, "discharge_ts", ["points", "stays"]).where("encounter_id IS NOT NULL")
    score = F.col("points") + F.coalesce(band_column("stays", card.bands), F.lit(0))
    return known.select("encounter_id", KEY, "discharge_ts", score.cast("long").alias("score")).distinct()


def score_at_discharge_run(spark: SparkSession, root: str, table: VersionedTable | None = None) -> DataFrame:
    """Publish the score of every stay at its discharge as a new version of ``table``; read it back."""
    store = TableStore(spark, root)
    table = table or VersionedTable(spark, work_path(spark, "scores_at_discharge"))
    table.publish(
        scores_at_discharge(store.read("pat_results", RESULT_COLUMNS), store.read("pat_encounters", ENCOUNTER_COLUMNS))
    )
    return table.read()


# ---------------------------------------------------------------------------
# The chance of a return within 30 days.

#: Admissions are counted over the whole past and over these numbers of days.
RECENT_DAYS = (30, 90, 365)
_COUNTS = ["admissions", *[f"admissions_{d}" for d in RECENT_DAYS], "non_elective", "long_stays", "abnormal_results"]
_PERSON = ["age", "no_age", "female", "male"]
FEATURES = [*_COUNTS, *_PERSON, "stay_days"]


def stay_features(patients: DataFrame, results: DataFrame, encounters: DataFrame) -> DataFrame:
    """``encounter_id`` and ``FEATURES`` of every stay, from what was known at its discharge.

    Counts enter as logarithms.  Unlisted patients have no age and no gender.
    """

    def event(at: Column, stay: Column | None = None, **values: Column | int) -> Column:
        amounts = [F.coalesce(F.lit(values.get(v, 0)).cast("double"), F.lit(0.0)).alias(v) for v in (*_COUNTS, *_PERSON)]
        id_, days = (F.col("encounter_id"), stay) if stay is not None else (F.lit(None).cast("long"), F.lit(None).cast("double"))
        return F.struct(at.alias("at"), id_.alias("encounter_id"), days.alias("stay_days"), *amounts)

    def events(frame: DataFrame, *found: Column) -> DataFrame:
        return frame.where(F.col(KEY).isNotNull()).select(KEY, F.inline(F.array(*found)))

    admit, discharge = F.col("admit_ts"), F.col("discharge_ts")
    rules = {r.name: r.predicate().cast("int") for r in DEFAULT_SCORECARD.encounter_rules}
    # An admission stops being recent by an event that takes it back.
    stays = events(
        encounters.select(*ENCOUNTER_COLUMNS).distinct(),
        event(admit, admissions=1, non_elective=rules["non_elective"], **{f"admissions_{d}": 1 for d in RECENT_DAYS}),
        *[event(admit + F.expr(f"INTERVAL {24 * d} HOURS"), **{f"admissions_{d}": -1}) for d in RECENT_DAYS],
        event(discharge, (F.unix_seconds(discharge) - F.unix_seconds(admit)) / 86400.0, long_stays=rules["long_stays"]),
    ).where("at IS NOT NULL")
    abnormal = events(
        results.where(DEFAULT_SCORECARD.result_rules[0].predicate() & F.col("loaded_at").isNotNull()),
        event(F.col("loaded_at"), abnormal_results=1),
    )
    age, gender = F.col("demographics.age"), F.upper("demographics.gender")
    people = events(
        patients.select(KEY, "demographics").distinct(),
        event(
            F.lit(None).cast("timestamp"),
            age=age / 100,
            no_age=age.isNull().cast("int"),
            female=(gender == "F").cast("int"),
            male=(gender == "M").cast("int"),
        ),
    )
    known = running_totals(stays.unionByName(abnormal).unionByName(people), KEY, "at", [*_COUNTS, *_PERSON])
    logs = [F.log1p(F.greatest(c, F.lit(0.0))).alias(c) for c in _COUNTS]
    return known.where("stay_days >= 0").select("encounter_id", *logs, *_PERSON, F.log1p("stay_days").alias("stay_days"))


def train_readmission_model(stays: DataFrame) -> PipelineModel:
    """A logistic regression of ``readmitted`` on ``FEATURES``."""
    rows = stays.select(*FEATURES, F.col("readmitted").cast("double").alias("label"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[vector, LogisticRegression(regParam=0.001)]).fit(rows)


def readmission_probability(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """``stays`` with the ``probability`` of a return within 30 days."""
    scored = model.transform(stays).withColumn("probability", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "prediction")


def readmission_model_run(
    spark: SparkSession,
    root: str,
    learn_before: str = "2014-06-01T00:00:00Z",
    predict_from: str = "2014-07-01T00:00:00Z",
    predict_before: str = "2014-12-01T00:00:00Z",
    model_path: str | None = None,
) -> DataFrame:
    """Learn from past stays how likely a patient is to return within 30 days, and predict later stays.

    The model is saved at ``model_path`` and read back, so ``PipelineModel.load`` there
    scores new stays without training.  Between ``learn_before`` and ``predict_from`` lie
    the 30 days in which the last training stays could be followed by a return.
    """
    store = TableStore(spark, root)
    encounters = store.read("pat_encounters", ENCOUNTER_COLUMNS)
    known = stay_features(store.read("patient", [KEY, "demographics"]), store.read("pat_results", RESULT_COLUMNS), encounters)
    path = work_path(spark, "stays_at_discharge")
    readmitted_stays(encounters).join(known, "encounter_id").write.parquet(path)
    stays = spark.read.parquet(path)

    def instant(text: str) -> Column:
        return F.lit(text).cast("timestamp")

    model_path = model_path or work_path(spark, "readmission_model")
    train_readmission_model(stays.where(F.col("discharge_ts") < instant(learn_before))).save(model_path)
    later = stays.where((F.col("discharge_ts") >= instant(predict_from)) & (F.col("discharge_ts") < instant(predict_before)))
    return readmission_probability(PipelineModel.load(model_path), later).select("encounter_id", "readmitted", "probability")


# Result SQL (DuckDB): every stay is compared with all rows of its patient.
SCORE_AT_DISCHARGE_SQL = """
WITH stays AS (
  SELECT DISTINCT encounter_id, patient_id, discharge_ts FROM pat_encounters
  WHERE patient_id IS NOT NULL AND discharge_ts IS NOT NULL
), from_results AS (
  SELECT s.encounter_id, count(*) AS points FROM stays s JOIN pat_results r
    ON r.patient_id = s.patient_id AND r.loaded_at <= s.discharge_ts
  WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135) GROUP BY 1
), from_encounters AS (
  SELECT s.encounter_id, CASE WHEN count(*) > 5 THEN 5 ELSE 2 END
    + 2 * count(*) FILTER (WHERE length_of_stay >= 5) + count(*) FILTER (WHERE admission_type <> 'Elective') AS points
  FROM stays s JOIN pat_encounters e ON e.patient_id = s.patient_id AND e.discharge_ts <= s.discharge_ts GROUP BY 1
)
SELECT s.encounter_id, s.patient_id, s.discharge_ts, (e.points + coalesce(r.points, 0))::BIGINT AS score
FROM stays s JOIN from_encounters e USING (encounter_id) LEFT JOIN from_results r USING (encounter_id)
"""
