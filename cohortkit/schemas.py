"""Declared schemas of the clinical, lab-feed and text tables.

Every table is read against one of these schemas, so a renamed column or a
changed type fails at the scan instead of flowing on as nulls.  Timestamps are
UTC instants (``TimestampType``); epoch-millisecond columns stay ``bigint`` until
an operator converts them.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEMOGRAPHICS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)

PATIENT = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("demographics", DEMOGRAPHICS),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
    ]
)

PAT_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("test_value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("result_ts", T.TimestampType()),
        T.StructField("encounter_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PAT_ENCOUNTERS = T.StructType(
    [
        T.StructField("encounter_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("length_of_stay", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("admit_ts", T.TimestampType()),
        T.StructField("discharge_ts", T.TimestampType()),
        T.StructField("facility", T.StringType()),
        T.StructField("diagnosis_codes", T.ArrayType(T.StringType())),
    ]
)

ENCOUNTER_REGISTRY = T.StructType(
    [
        T.StructField("registry_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("encounter_start_date", T.LongType()),
        T.StructField("encounter_type", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

LAB_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

POST_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The published score table as it is stored.  Scores are widened to bigint on
# read; older versions may hold them as int.
PAT_READMISSION_RISK = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# Result schemas of the published outputs.
SCORES = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)

STRATIFICATION = T.StructType(
    [
        T.StructField("score", T.LongType()),
        T.StructField("n_patients", T.LongType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

PAT_RISK_HISTORY = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("run_ts", T.TimestampType()),
    ]
)

PAT_DISCHARGES = T.StructType([T.StructField("encounter_id", T.LongType()), T.StructField("disposition", T.StringType())])

PARTNER_PATIENT = T.StructType(
    [
        T.StructField("partner_id", T.StringType()),
        T.StructField("demographics", PATIENT["demographics"].dataType),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

TYPED_LAB_RESULTS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("result_ts", T.TimestampType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("test_value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "patient": PATIENT,
    "pat_results": PAT_RESULTS,
    "pat_encounters": PAT_ENCOUNTERS,
    "encounter_registry": ENCOUNTER_REGISTRY,
    "lab_feed": LAB_FEED,
    "post_lines": POST_LINES,
    "pat_readmission_risk": PAT_READMISSION_RISK,
    "pat_risk_history": PAT_RISK_HISTORY,
    "pat_discharges": PAT_DISCHARGES,
    "partner_patient": PARTNER_PATIENT,
}
