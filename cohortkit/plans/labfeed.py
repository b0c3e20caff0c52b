"""Loading raw lab-interface messages into typed results.

The feed resends messages: a resend carries the same ``feed_id`` and payload,
sometimes with a later arrival time.  Loading keeps one row per ``feed_id`` with
the earliest arrival, so resends and reruns add nothing.  Values are parsed only
when the trimmed text is a plain decimal; units, ranges, comments and ``NaN``
give null, while the raw text is kept beside the parsed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import epoch_millis_to_timestamp, parse_plain_decimal
from cohortkit.schemas import TYPED_LAB_RESULTS
from cohortkit.session import work_path
from cohortkit.sources.tables import TableStore
from cohortkit.streaming.changelog import KeyedChangelog

FEED_KEY = "feed_id"
_PAYLOAD = [f.name for f in TYPED_LAB_RESULTS.fields if f.name not in (FEED_KEY, "received_at")]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows in the typed-results layout, one per message copy."""
    return feed.select(
        FEED_KEY,
        "patient_id",
        "test_name",
        epoch_millis_to_timestamp("ts_ms").alias("result_ts"),
        "raw_value",
        parse_plain_decimal("raw_value").alias("test_value"),
        "received_at",
    )


def collapse_resends(typed: DataFrame) -> DataFrame:
    """One row per ``feed_id``: its earliest copy.

    Copies are ordered by arrival time and then by payload (field by field in
    layout order, nulls first), so two copies that arrive at the same instant
    with different payloads still give one deterministic row.  Copies of one
    message meet in one task after a shuffle on ``feed_id``; a message has only a
    few copies, so no group grows with the data.
    """
    earliest = F.min(F.struct("received_at", *_PAYLOAD))
    # Dealt out first, so that only the gathered copies are sorted.
    collapsed = typed.repartition(FEED_KEY).groupBy(FEED_KEY).agg(earliest.alias("_p"))
    return collapsed.select(FEED_KEY, *[F.col("_p")[c].alias(c) for c in _PAYLOAD], F.col("_p.received_at"))


def lab_results_table(spark: SparkSession, root: str) -> KeyedChangelog:
    """The typed results under ``root``, loaded by batches or by a stream.

    Each load stores its own messages only.  Where a message was loaded before, reading
    keeps its earliest copy, so resends and reruns add no row.
    """
    return KeyedChangelog(spark, root, [FEED_KEY], TYPED_LAB_RESULTS, settle=collapse_resends)


def load_into_results(feed: DataFrame, results: KeyedChangelog, load: int = 0) -> None:
    """Load a batch of raw feed rows into the typed results as number ``load``.

    Neither reads nor rewrites other loads.  The same load again replaces itself, so a job
    that numbers its loads (by day, say) can be restarted at any time.
    """
    results.write_batch(collapse_resends(typed_feed(feed)), load)


def load_lab_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the lab feed of a folder of tables into a new typed results table."""
    results = lab_results_table(spark, work_path(spark, "typed_lab_results"))
    load_into_results(TableStore(spark, root).read("lab_feed"), results)
    return results.read()


def unparsed_values_by_test(loaded: DataFrame) -> DataFrame:
    """Per exact test name: loaded messages, those whose raw value is present but
    not a plain decimal, and their share (a data-quality report on the feed)."""
    unparsed = F.col("raw_value").isNotNull() & F.col("test_value").isNull()
    return (
        loaded.groupBy("test_name")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(unparsed).alias("unparsed"))
        .withColumn("unparsed_share", F.col("unparsed") / F.col("messages"))
    )


def lab_feed_unparsed_values(spark: SparkSession, root: str) -> DataFrame:
    """Feed values that do not parse as numbers, per test, after collapsing resends."""
    feed = TableStore(spark, root).read("lab_feed")
    return unparsed_values_by_test(collapse_resends(typed_feed(feed)))


# Result SQL (DuckDB): the plain-decimal rule as a regular expression, and the
# earliest copy per message.
LAB_FEED_LOAD_SQL = """
WITH typed AS (
  SELECT feed_id, patient_id, test_name, make_timestamptz(ts_ms * 1000) AS result_ts, raw_value,
         CASE WHEN regexp_full_match(trim(raw_value, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(raw_value, ' ') AS DOUBLE) END AS test_value,
         received_at
  FROM lab_feed
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY feed_id
    ORDER BY received_at, patient_id NULLS FIRST, test_name NULLS FIRST, result_ts NULLS FIRST,
             raw_value NULLS FIRST, test_value NULLS FIRST) AS rn
  FROM typed
)
SELECT feed_id, patient_id, test_name, result_ts, raw_value, test_value, received_at FROM ranked WHERE rn = 1
"""

LAB_FEED_UNPARSED_VALUES_SQL = f"""
SELECT test_name, COUNT(*)::BIGINT AS messages,
       COUNT(*) FILTER (WHERE raw_value IS NOT NULL AND test_value IS NULL)::BIGINT AS unparsed,
       (COUNT(*) FILTER (WHERE raw_value IS NOT NULL AND test_value IS NULL)) / COUNT(*) AS unparsed_share
FROM ({LAB_FEED_LOAD_SQL}) GROUP BY test_name
"""
