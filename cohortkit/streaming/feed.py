"""When the sources of a message feed send, and when they fall silent.

The stream reduces the messages to one row per source and half hour in which it sent: the
first and last time and their number.  Two messages of one half hour are never further apart,
so bursts and silences follow from these rows alone.  Partial aggregation before the shuffle
keeps a source that sends most messages from burdening one task, and the watermark lets the
state of past half hours go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.streaming.changelog import KeyedChangelog

PIECE_MINUTES = 30
BURST_MINUTES = 30
SILENT_HOURS = 3
MICROS_PER_MINUTE = 60_000_000

ACTIVITY = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("piece", T.TimestampType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)


def activity_stream(feed: DataFrame, late: str = "1 day") -> DataFrame:
    """Messages per ``source`` and half hour of ``received_at``, which may come up to ``late`` out of order."""
    return (
        feed.withWatermark("received_at", late)
        .groupBy("source", F.window("received_at", f"{PIECE_MINUTES} minutes").alias("_w"))
        .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count(F.lit(1)).alias("messages"))
        .select("source", F.col("_w.start").alias("piece"), "first_at", "last_at", "messages")
    )


def activity_table(spark: SparkSession, root: str) -> KeyedChangelog:
    return KeyedChangelog(spark, root, ["source", "piece"], ACTIVITY)


def bursts(activity: DataFrame, minutes: int = BURST_MINUTES) -> DataFrame:
    """Series of messages of one source that are at most ``minutes`` apart, from ``activity_table`` rows.

    ``minutes`` is at least ``PIECE_MINUTES``.  Output: ``source, burst_start, burst_end, messages``,
    the burst that goes on included.
    """
    if minutes < PIECE_MINUTES:
        raise ValueError(f"messages less than {PIECE_MINUTES} minutes apart can't be told from each other")
    in_order = Window.partitionBy("source").orderBy("piece")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    begins = activity.withColumn("_begins", F.when(gap <= minutes * MICROS_PER_MINUTE, 0).otherwise(1))
    return (
        begins.withColumn("_burst", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("source", "_burst")
        .agg(F.min("first_at").alias("burst_start"), F.max("last_at").alias("burst_end"), F.sum("messages").alias("messages"))
        .drop("_burst")
    )


def silences(activity: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Times in which a source sent nothing for more than ``hours``, from ``activity_table`` rows.

    Output: ``source, silent_since, resumed_at``.  Where a source has not sent again, the latest
    message of any source tells how much time has passed, and ``resumed_at`` is null.
    """
    next_at = F.lead("first_at").over(Window.partitionBy("source").orderBy("piece"))
    latest = activity.agg(F.max("last_at")).scalar()
    quiet = F.unix_micros(F.coalesce("resumed_at", latest)) - F.unix_micros("last_at")
    return (
        activity.withColumn("resumed_at", next_at)
        .where(quiet > hours * 60 * MICROS_PER_MINUTE)
        .select("source", F.col("last_at").alias("silent_since"), "resumed_at")
    )
