"""Diagnosis codes that occur together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import TableStore

LEAST_SHARE = 0.01
RULES = "if_codes array<string>, then_code string, encounters bigint, confidence double, lift double"


def frequent_sets(encounters: DataFrame, least_share: float = LEAST_SHARE) -> tuple[DataFrame, int]:
    """``codes`` (sorted), ``encounters`` of each set of codes that enough encounters have, and the number of encounters.

    Counted are the different encounters with a code.  A set is frequent if at least
    ``least_share`` of them have all its codes.  The sets are grown from trees of codes that
    Spark builds per group of codes, so no task holds all encounters.
    """
    codes = F.array_distinct(F.array_compact("diagnosis_codes")).alias("items")
    coded = encounters.select("encounter_id", codes).where(F.size("items") > 0).dropDuplicates(["encounter_id"])
    total = coded.count()
    # Half an encounter below the least number, so that rounding can't move it.
    least = math.ceil(Fraction(str(least_share)) * total) - 0.5
    model = FPGrowth(minSupport=max(0.0, least / max(total, 1)), minConfidence=0.0).fit(coded.select("items"))
    return model.freqItemsets.select(F.sort_array("items").alias("codes"), F.col("freq").alias("encounters")), total


def rules(encounters: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One rule per frequent set of two or more codes and code in it: from the set's other codes to that code.

    ``confidence`` is the share of the encounters with ``if_codes`` that have ``then_code`` too, and
    ``lift`` how many times larger that is than the share among all encounters.
    """
    if encounters.where("exists(diagnosis_codes, c -> c IS NOT NULL)").isEmpty():
        return encounters.sparkSession.createDataFrame([], RULES)
    sets, total = frequent_sets(encounters, least_share)
    conditions = sets.select(F.col("codes").alias("if_codes"), F.col("encounters").alias("_if"))
    single = sets.where(F.size("codes") == 1).select(F.col("codes")[0].alias("then_code"), F.col("encounters").alias("_then"))
    confidence = F.col("encounters") / F.col("_if")
    return (
        sets.where(F.size("codes") > 1)
        .select("codes", "encounters", F.explode("codes").alias("then_code"))
        .withColumn("if_codes", F.array_remove("codes", F.col("then_code")))
        .join(conditions, "if_codes")
        .join(single, "then_code")
        .select("if_codes", "then_code", "encounters", confidence.alias("confidence"), (confidence / (F.col("_then") / total)).alias("lift"))
    )


def diagnosis_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which diagnosis codes tend to occur together in an encounter."""
    return rules(TableStore(spark, root).read("pat_encounters", ["encounter_id", "diagnosis_codes"]))
