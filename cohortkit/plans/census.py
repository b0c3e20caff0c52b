"""Occupied beds over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.sources.tables import TableStore

MICROS_PER_DAY = 86_400_000_000


def occupied_beds(encounters: DataFrame) -> DataFrame:
    """``facility, midnight, beds``: the stays that occupy a bed at each midnight (UTC) with any.

    A stay counts from its admission until just before its discharge, and repeated rows once.
    Arrivals and departures are added up per facility and day, so the running sum is over days,
    not stays, and the days between two changes are filled in afterwards.
    """
    stays = encounters.where("discharge_ts > admit_ts").select("encounter_id", "facility", "admit_ts", "discharge_ts").distinct()

    def change(at: str, beds: int):
        return F.struct(F.ceil(F.unix_micros(at) / F.lit(MICROS_PER_DAY)).alias("day"), F.lit(beds).alias("beds"))

    changes = stays.select("facility", F.inline(F.array(change("admit_ts", 1), change("discharge_ts", -1))))
    in_order = Window.partitionBy("facility").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.groupBy("facility", "day")
        .agg(F.sum("beds").alias("beds"))
        .select("facility", "day", F.sum("beds").over(so_far).alias("beds"), F.lead("day").over(in_order).alias("_next"))
        .where("beds > 0")
        .select("facility", F.explode(F.sequence("day", F.col("_next") - 1)).alias("day"), "beds")
        .select("facility", F.timestamp_micros(F.col("day") * MICROS_PER_DAY).alias("midnight"), "beds")
    )


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Occupied beds per facility at each midnight, for planning beds and staff."""
    columns = ["encounter_id", "facility", "admit_ts", "discharge_ts"]
    return occupied_beds(TableStore(spark, root).read("pat_encounters", columns))


DAILY_CENSUS_SQL = """
WITH s AS (SELECT DISTINCT encounter_id, facility, admit_ts, discharge_ts FROM pat_encounters WHERE discharge_ts > admit_ts),
m AS (SELECT to_timestamp(d * 86400) AS midnight FROM range(
  (SELECT epoch_us(min(admit_ts)) // 86400000000 FROM s), (SELECT epoch_us(max(discharge_ts)) // 86400000000 + 2 FROM s)) AS r(d))
SELECT facility, midnight, count(*)::BIGINT AS beds FROM s JOIN m ON midnight >= admit_ts AND midnight < discharge_ts
GROUP BY facility, midnight
"""
