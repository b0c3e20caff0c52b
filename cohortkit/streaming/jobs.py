"""Streaming versions of the batch jobs.

Structured Streaming runs the very DataFrame code of the batch jobs: the
transformations below are the batch ones applied to streaming inputs.  Each is a
stateful aggregation whose state lives in Spark's state store, partitioned by
the grouping key across executors and saved with the query's checkpoint.
(The lab feed needs no state: its table settles copies of a message when it is read.)
Results go to a ``KeyedChangelog`` through ``foreachBatch`` in ``update`` mode, so
every micro-batch writes only the keys it changed, a replayed micro-batch
rewrites the same folder, and a restart from the checkpoint resumes after the
last committed micro-batch.  Once all input has arrived, the table equals the
batch job over the whole input, whatever the arrival order, because every
aggregate used (counts, sums, arg-max, arg-min) is order-free.

No watermark is used: any key can receive rows at any time (a late encounter can
still move a patient into another band), so no state can be dropped.  State
grows with the number of keys, not rows; the RocksDB state store provider that
``build_session`` configures keeps it off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators.aggregates import count_by
from cohortkit.operators.filters import lookback
from cohortkit.plans.cohorts import LATEST_KEYS, latest_results
from cohortkit.plans.posts import word_counts
from cohortkit.plans.readmissions import alert_events
from cohortkit.plans.scoring import DEFAULT_SCORECARD, KEY, Scorecard, score_patients
from cohortkit.streaming.changelog import KeyedChangelog


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, read with a declared schema.

    Files are taken in arrival (modification time) order, at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_into(
    stream: DataFrame,
    table: KeyedChangelog,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    then: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Start ``stream`` writing into ``table`` with progress saved in ``checkpoint``.

    ``finish`` turns each micro-batch's output into rows of ``table``, for steps that a
    stream can't take itself, such as ordering rows.  ``then`` gets the current table after each
    micro-batch, to publish what follows from it; it may run again for a replayed micro-batch.

    With ``available_now`` the query processes what has arrived, in as many
    micro-batches as the source's limits ask for, and stops.  Otherwise it runs
    until stopped, every ``processing_time`` if given.  Rerunning with the same
    checkpoint resumes after the last committed micro-batch.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        table.write_batch(finish(rows) if finish else rows, batch_id)
        if then:
            then(table.read())

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------------------
# The streaming jobs: (stream transformation, keys, schema of the kept rows).

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running occurrences per distinct word."""
    return word_counts(lines)


def word_count_table(spark: SparkSession, root: str) -> KeyedChangelog:
    return KeyedChangelog(spark, root, ["word"], WORD_COUNTS)


LATEST_RESULTS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("result_ts", T.TimestampType()),
        T.StructField("result_id", T.LongType()),
        T.StructField("test_value", T.DoubleType()),
    ]
)


def latest_results_stream(results: DataFrame) -> DataFrame:
    """Per (patient, test), the result with the greatest time, ties to the smallest id.

    The state keeps the best ranking key seen so far, so a late row replaces the
    current value only if it ranks higher.
    """
    return latest_results(results.select("result_id", *LATEST_KEYS, "result_ts", "test_value"))


def latest_results_table(spark: SparkSession, root: str) -> KeyedChangelog:
    return KeyedChangelog(spark, root, list(LATEST_KEYS), LATEST_RESULTS)


LOOKBACK_COUNTS = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("n", T.LongType())])


def lookback_counts_stream(registry: DataFrame, as_of, days: int = 730) -> DataFrame:
    """Running number of lookback rows per patient id for a fixed ``as_of``."""
    recent = lookback(registry.select(KEY, "encounter_start_date"), "encounter_start_date", as_of, days)
    return count_by(recent, [KEY])


def lookback_counts_table(spark: SparkSession, root: str) -> KeyedChangelog:
    return KeyedChangelog(spark, root, [KEY], LOOKBACK_COUNTS)


def frequent_from_counts(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """The cohort: ids whose running count reached ``min_count``."""
    return counts.where(F.col("n") >= F.lit(min_count)).select(KEY)


SCORES = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("score", T.LongType())])


def scores_stream(
    patients: DataFrame,
    results: DataFrame,
    encounters: DataFrame,
    card: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Running readmission score per patient id over three streams.

    The state holds per-id counters; every emitted row is the whole current
    score, band included, so a later encounter that moves a patient into another
    band supersedes the earlier score rather than adding to it.
    """
    return score_patients(patients, results, encounters, card)


def scores_table(spark: SparkSession, root: str) -> KeyedChangelog:
    return KeyedChangelog(spark, root, [KEY], SCORES)


ALERTS = T.StructType(
    [
        T.StructField("encounter_id", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("admit_ts", T.TimestampType()),
        T.StructField("previous_encounter_id", T.LongType()),
        T.StructField("previous_discharge_ts", T.TimestampType()),
    ]
)


def alert_buckets_stream(encounters: DataFrame) -> DataFrame:
    """The distinct admissions and discharges of each patient and 30 days, for ``returning_patients``.

    Run it with ``finish=returning_patients``.  A late row brings its bucket up again, whose
    alerts then replace the earlier ones.  A bucket holds one patient's 30 to 60 days,
    however long the stream runs.
    """
    return alert_events(encounters).groupBy(KEY, "bucket").agg(F.collect_set("event").alias("events"))


def alerts_table(spark: SparkSession, root: str) -> KeyedChangelog:
    return KeyedChangelog(spark, root, ["encounter_id"], ALERTS)
