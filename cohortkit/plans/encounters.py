"""Keyed and whole-table statistics over encounters and the patient list.

Counts, sums and means per patient are hash aggregates with a map-side partial
step.  Lists of admission types are built from (patient, type, count) triples,
so a patient with many encounters costs one small row per distinct type until
the final list is expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import limits_predicate, optional_field, square
from cohortkit.operators.aggregates import collect_by, count_by, mean_by, row_count, sum_by, total
from cohortkit.operators.filters import DEFAULT_LIMITS
from cohortkit.operators.reshape import flatten_rows
from cohortkit.sources.tables import TableStore

KEY = "patient_id"


def stay_summary(encounters: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: mean stay (double, null if no stays) and the sorted admission types.

    One pass: a first aggregation by (key, type) keeps the stay sum, stay count
    and row count of each pair; a second by key adds them up and gathers the
    (type, count) pairs, from which the sorted list with repeats is expanded.
    """
    pairs = encounters.groupBy(key, "admission_type").agg(
        F.sum(F.col("length_of_stay").cast("long")).alias("_stay_sum"),
        F.count("length_of_stay").alias("_stay_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    grouped = pairs.groupBy(key).agg(
        (F.sum("_stay_sum") / F.sum("_stay_n")).cast("double").alias("mean_stay"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("admission_type").isNotNull(),
                    F.struct(F.col("admission_type").alias("v"), F.col("_rows").alias("n")),
                )
            )
        ).alias("_vc"),
    )
    types = F.flatten(F.transform(F.col("_vc"), lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return grouped.select(key, "mean_stay", types.alias("admission_types"))


STAY_PERCENTILES = (0.5, 0.9)
# Relative rank error of the percentile sketch: 1 / accuracy.
STAY_ACCURACY = 10_000


def stay_distribution(
    encounters: DataFrame,
    by: str = "admission_type",
    percentiles=STAY_PERCENTILES,
    accuracy: int = STAY_ACCURACY,
) -> DataFrame:
    """Per exact ``by`` value: stays with a length, their mean and approximate percentiles.

    The percentiles come from a mergeable quantile sketch, so each task ships one
    sketch per key, whatever the key's size; a returned value's rank is within
    ``n / accuracy`` of the requested one.  Rows without a length are not counted,
    and a key with none has null statistics.  Columns ``p50``, ``p90``, ... follow
    ``percentiles``.
    """
    stay = F.col("length_of_stay")
    sketch = F.percentile_approx(stay, list(percentiles), accuracy)
    grouped = encounters.groupBy(by).agg(
        F.count(stay).alias("stays"), F.avg(stay.cast("double")).alias("mean_stay"), sketch.alias("_p")
    )
    named = [F.col("_p")[i].cast("int").alias(f"p{round(q * 100)}") for i, q in enumerate(percentiles)]
    return grouped.select(by, "stays", "mean_stay", *named)


def abnormal_results_by(
    results: DataFrame, encounters: DataFrame, by: str = "admission_type", limits=DEFAULT_LIMITS
) -> DataFrame:
    """Per exact ``by`` value of the encounter a result belongs to: results and abnormal results.

    A result belongs to the encounter with its ``encounter_id``; results without
    one, or whose encounter is not in ``encounters``, are not counted.  Abnormal
    means below the test's limit.  The results are first counted per encounter
    id, a partial aggregate that leaves at most one row per encounter, and the
    encounters are reduced to one row per id, so the join is one-to-one on
    unique keys.  A null ``by`` value is one group.
    """
    per_encounter = (
        results.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            F.count(F.lit(1)).alias("_results"),
            F.count_if(limits_predicate("test_name", "test_value", limits)).alias("_abnormal"),
        )
    )
    # Rows of one encounter id are equal, so distinct rows are distinct encounters.
    kinds = encounters.select("encounter_id", by).distinct()
    return (
        per_encounter.join(kinds, "encounter_id")
        .groupBy(by)
        .agg(F.sum("_results").alias("results"), F.sum("_abnormal").alias("abnormal_results"))
        .select(
            by,
            "results",
            "abnormal_results",
            (F.col("abnormal_results") / F.col("results")).cast("double").alias("abnormal_share"),
        )
    )


# The admission types the encounter table is meant to hold, spelled exactly.
ADMISSION_TYPES = ("Elective", "Emergency", "Urgent", "Newborn", "Trauma")


def encounter_quality(encounters: DataFrame, by: str = "facility", kinds=ADMISSION_TYPES) -> DataFrame:
    """Per exact ``by`` value (null is one group): rows, encounters and counts of defects.

    Defects are counted per encounter: a missing or negative stay, an admission
    type that is null or not one of ``kinds`` exactly, a missing discharge, and a
    discharge before the admission.  ``repeated_rows`` counts the rows beyond the
    first of each encounter.  Rows of one encounter id are equal, so the first
    aggregate, over whole rows, leaves one row per encounter with its multiplicity;
    both aggregates have a map-side partial step.
    """
    columns = ["encounter_id", by, "length_of_stay", "admission_type", "admit_ts", "discharge_ts"]
    counted = encounters.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    stay, kind = F.col("length_of_stay"), F.col("admission_type")
    return counted.groupBy(by).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("encounters"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(stay.isNull()).alias("missing_stay"),
        F.count_if(stay < 0).alias("negative_stay"),
        F.count_if(kind.isNull() | ~kind.isin(list(kinds))).alias("nonstandard_admission_type"),
        F.count_if(F.col("discharge_ts").isNull()).alias("missing_discharge"),
        F.count_if(F.col("discharge_ts") < F.col("admit_ts")).alias("discharge_before_admit"),
    )


# The gender codes the patient list is meant to hold, spelled exactly.
GENDER_CODES = ("F", "M", "X", "U")


def patient_list_quality(patients: DataFrame, by: str = "source_system", genders=GENDER_CODES) -> DataFrame:
    """Per exact ``by`` value (null is one group): rows, ids and counts of defects.

    ``repeated_rows`` counts exact copies beyond the first; ``ids_with_differing_rows``
    counts ids listed with more than one distinct row.  The demographic defects
    (no record, no age, a gender that is null or not one of ``genders`` exactly)
    are counted over distinct rows.  Three aggregates, each with a map-side
    partial step: per distinct row, per id, per group.
    """
    demo = F.col("demographics")
    distinct_rows = patients.groupBy(by, KEY, "demographics", "registered_at").agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(by, KEY).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.count_if(demo.isNull()).alias("_no_demographics"),
        F.count_if(demo["age"].isNull()).alias("_no_age"),
        F.count_if(demo["gender"].isNull() | ~demo["gender"].isin(list(genders))).alias("_odd_gender"),
    )
    return per_id.groupBy(by).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_variants").alias("distinct_rows"),
        F.count(F.lit(1)).alias("patients"),
        (F.sum("_rows") - F.sum("_variants")).alias("repeated_rows"),
        F.count_if(F.col("_variants") > 1).alias("ids_with_differing_rows"),
        F.sum("_no_demographics").alias("missing_demographics"),
        F.sum("_no_age").alias("missing_age"),
        F.sum("_odd_gender").alias("nonstandard_gender"),
    )


def squares(encounters: DataFrame) -> DataFrame:
    """Encounter id and the 64-bit square of its stay (null stays null)."""
    return encounters.select("encounter_id", square("length_of_stay").alias("square"))


def even_squares(encounters: DataFrame) -> DataFrame:
    """The squares that are present and divisible by 2."""
    return squares(encounters).where(F.col("square") % F.lit(2) == 0)


# ---------------------------------------------------------------------------
# Queries over a folder of tables.


def _encounters(spark: SparkSession, root: str, columns) -> DataFrame:
    return TableStore(spark, root).read("pat_encounters", list(columns))


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Encounter rows per patient id."""
    return count_by(_encounters(spark, root, [KEY]), [KEY])


def sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Total length of stay per patient id."""
    return sum_by(_encounters(spark, root, [KEY, "length_of_stay"]), [KEY], "length_of_stay")


def mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of stay per patient id."""
    return mean_by(_encounters(spark, root, [KEY, "length_of_stay"]), [KEY], "length_of_stay")


def collect_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's admission types, sorted, repeats kept."""
    return collect_by(_encounters(spark, root, [KEY, "admission_type"]), [KEY], "admission_type", "admission_types")


def column_total(spark: SparkSession, root: str) -> DataFrame:
    """Total length of stay over all encounters."""
    return total(_encounters(spark, root, ["length_of_stay"]), "length_of_stay")


def row_count_of_patients(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the patient list."""
    return row_count(TableStore(spark, root).read("patient", [KEY]))


def stay_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay per exact admission type: count, mean, median and 90th percentile."""
    return stay_distribution(_encounters(spark, root, ["admission_type", "length_of_stay"]))


def abnormal_results_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    """Lab results and low hemoglobin or sodium results per admission type of their encounter."""
    results = TableStore(spark, root).read("pat_results", ["encounter_id", "test_name", "test_value"])
    return abnormal_results_by(results, _encounters(spark, root, ["encounter_id", "admission_type"]))


def encounter_quality_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Encounter data defects per facility, as a data-quality report."""
    columns = ["encounter_id", "facility", "length_of_stay", "admission_type", "admit_ts", "discharge_ts"]
    return encounter_quality(_encounters(spark, root, columns))


def patient_list_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Patient-list defects per source system, as a data-quality report."""
    patients = TableStore(spark, root).read("patient", [KEY, "demographics", "registered_at", "source_system"])
    return patient_list_quality(patients)


def stay_squares(spark: SparkSession, root: str) -> DataFrame:
    """The square of every encounter's length of stay."""
    return squares(_encounters(spark, root, ["encounter_id", "length_of_stay"]))


def even_stay_squares(spark: SparkSession, root: str) -> DataFrame:
    """The even squares of encounter stays."""
    return even_squares(_encounters(spark, root, ["encounter_id", "length_of_stay"]))


def flatten_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """One row per diagnosis code of each encounter."""
    return flatten_rows(
        _encounters(spark, root, ["encounter_id", "diagnosis_codes"]), "diagnosis_codes", "code", ["encounter_id"]
    )


def demographics_with_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Patient name and gender from the optional demographics record, with fallbacks."""
    patients = TableStore(spark, root).read("patient", [KEY, "demographics"])
    return patients.select(
        KEY,
        optional_field("demographics", "name", "UNKNOWN").alias("name"),
        optional_field("demographics", "gender", "U").alias("gender"),
    )


def keyed_stay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, mean length of stay and sorted admission types."""
    return stay_summary(_encounters(spark, root, [KEY, "length_of_stay", "admission_type"]))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB).  ``list_sort`` orders strings by byte, which for UTF-8
# is Unicode code point order.

COUNT_BY_KEY_SQL = "SELECT patient_id, COUNT(*)::BIGINT AS n FROM pat_encounters GROUP BY patient_id"

SUM_BY_KEY_SQL = "SELECT patient_id, SUM(length_of_stay)::BIGINT AS total FROM pat_encounters GROUP BY patient_id"

MEAN_BY_KEY_SQL = "SELECT patient_id, AVG(length_of_stay)::DOUBLE AS mean FROM pat_encounters GROUP BY patient_id"

COLLECT_BY_KEY_SQL = """
SELECT patient_id,
       list_sort(COALESCE(list(admission_type) FILTER (WHERE admission_type IS NOT NULL), []::VARCHAR[]))
         AS admission_types
FROM pat_encounters GROUP BY patient_id
"""

COLUMN_TOTAL_SQL = "SELECT COALESCE(SUM(length_of_stay), 0)::BIGINT AS total FROM pat_encounters"

ROW_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS n FROM patient"

ABNORMAL_BY_ADMISSION_TYPE_SQL = """
WITH per_encounter AS (
  SELECT encounter_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE (test_name = 'HGB' AND test_value < 12) OR (test_name = 'NA' AND test_value < 135)) AS low
  FROM pat_results WHERE encounter_id IS NOT NULL GROUP BY encounter_id
), kinds AS (SELECT DISTINCT encounter_id, admission_type FROM pat_encounters)
SELECT k.admission_type, SUM(p.n)::BIGINT AS results, SUM(p.low)::BIGINT AS abnormal_results,
       SUM(p.low)::DOUBLE / SUM(p.n) AS abnormal_share
FROM per_encounter p JOIN kinds k ON p.encounter_id = k.encounter_id
GROUP BY k.admission_type
"""

ENCOUNTER_QUALITY_SQL = """
WITH counted AS (
  SELECT encounter_id, facility, length_of_stay, admission_type, admit_ts, discharge_ts, COUNT(*) AS n
  FROM pat_encounters GROUP BY ALL
)
SELECT facility, SUM(n)::BIGINT AS rows, COUNT(*) AS encounters, (SUM(n) - COUNT(*))::BIGINT AS repeated_rows,
       COUNT(*) FILTER (WHERE length_of_stay IS NULL) AS missing_stay,
       COUNT(*) FILTER (WHERE length_of_stay < 0) AS negative_stay,
       COUNT(*) FILTER (WHERE admission_type IS NULL
                        OR admission_type NOT IN ('Elective', 'Emergency', 'Urgent', 'Newborn', 'Trauma'))
         AS nonstandard_admission_type,
       COUNT(*) FILTER (WHERE discharge_ts IS NULL) AS missing_discharge,
       COUNT(*) FILTER (WHERE discharge_ts < admit_ts) AS discharge_before_admit
FROM counted GROUP BY facility
"""

PATIENT_LIST_QUALITY_SQL = """
WITH distinct_rows AS (
  SELECT source_system, patient_id, demographics, registered_at, COUNT(*) AS n FROM patient GROUP BY ALL
), per_id AS (
  SELECT source_system, patient_id, SUM(n) AS n_rows, COUNT(*) AS variants,
         COUNT(*) FILTER (WHERE demographics IS NULL) AS no_demo,
         COUNT(*) FILTER (WHERE demographics.age IS NULL) AS no_age,
         COUNT(*) FILTER (WHERE demographics.gender IS NULL OR demographics.gender NOT IN ('F', 'M', 'X', 'U'))
           AS odd_gender
  FROM distinct_rows GROUP BY source_system, patient_id
)
SELECT source_system, SUM(n_rows)::BIGINT AS rows, SUM(variants)::BIGINT AS distinct_rows, COUNT(*) AS patients,
       (SUM(n_rows) - SUM(variants))::BIGINT AS repeated_rows,
       COUNT(*) FILTER (WHERE variants > 1) AS ids_with_differing_rows,
       SUM(no_demo)::BIGINT AS missing_demographics, SUM(no_age)::BIGINT AS missing_age,
       SUM(odd_gender)::BIGINT AS nonstandard_gender
FROM per_id GROUP BY source_system
"""

SQUARE_SQL = (
    "SELECT encounter_id, length_of_stay::BIGINT * length_of_stay::BIGINT AS square FROM pat_encounters"
)

EVEN_FILTER_SQL = f"SELECT * FROM ({SQUARE_SQL}) WHERE square % 2 = 0"

FLATTEN_ARRAYS_SQL = "SELECT encounter_id, unnest(diagnosis_codes) AS code FROM pat_encounters"

OPTIONAL_FIELD_SQL = """
SELECT patient_id, COALESCE(demographics.name, 'UNKNOWN') AS name, COALESCE(demographics.gender, 'U') AS gender
FROM patient
"""

KEYED_STAY_SUMMARY_SQL = """
SELECT patient_id, AVG(length_of_stay)::DOUBLE AS mean_stay,
       list_sort(COALESCE(list(admission_type) FILTER (WHERE admission_type IS NOT NULL), []::VARCHAR[]))
         AS admission_types
FROM pat_encounters GROUP BY patient_id
"""
