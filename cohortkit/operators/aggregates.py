"""Keyed and whole-table aggregates.

All of them aggregate in two steps, a partial aggregate before the shuffle and a
final one after it, so a key holding a large share of the rows sends one partial
row per task across the network, never its raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, _col, order_key


@dataclass(frozen=True)
class Band:
    """Points for a row count between ``low`` and ``high`` inclusive (no upper bound if None)."""

    low: int
    high: int | None
    points: int


# Encounter-count bands of the risk score: 1 to 5 encounters give 2 points, 6 or more give 5.
DEFAULT_BANDS: tuple[Band, ...] = (Band(1, 5, 2), Band(6, None, 5))


def band_column(count: ColumnOrName, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """Points of the first band holding ``count``; null when no band does."""
    n = _col(count)
    expr = None
    for band in bands:
        cond = n >= F.lit(band.low)
        if band.high is not None:
            cond = cond & (n <= F.lit(band.high))
        expr = F.when(cond, F.lit(band.points)) if expr is None else expr.when(cond, F.lit(band.points))
    return expr.cast("long")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; a null key is one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """64-bit sum of the non-null ``value`` per key; null where a key has none."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Double mean of the non-null ``value`` per key; null where a key has none."""
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))


def band_points(
    df: DataFrame,
    key: str,
    bands: Sequence[Band] = DEFAULT_BANDS,
    name: str = "points",
) -> DataFrame:
    """Score each key once by its row count; keys in no band give no row.

    The count is computed once and mapped through the bands, rather than one
    aggregate per band.
    """
    counted = count_by(df, [key], "_n")
    return counted.select(key, band_column("_n", bands).alias(name)).where(F.col(name).isNotNull())


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tiebreak: str,
    values: Sequence[str],
) -> DataFrame:
    """Per key, the row with the greatest ``order``; ties go to the smallest ``tiebreak``.

    ``order`` is a timestamp and ``tiebreak`` a 64-bit integer, unique within a
    key.  Rows with a null ``order`` are ignored, so a key with only such rows
    gives no row.  Output: the keys, ``order``, ``tiebreak`` and ``values`` of the
    chosen row.

    The pair (order, tiebreak) is packed into one DECIMAL(38,0) ranking key and
    every output column is a ``max_by`` over it.  Those buffers are fixed-size,
    so Spark keeps a hash aggregate with a map-side partial step: each task ships
    one candidate per key, however many rows the key has.  Fixed-size ``values``
    (numbers, timestamps) keep that property; a string value would make Spark
    fall back to sort aggregation, which is still correct.
    """
    rank = "_rank"
    ranked = df.where(F.col(order).isNotNull()).select(
        *keys, order, tiebreak, *values, order_key(order, tiebreak).alias(rank)
    )
    outputs = [order, tiebreak, *[v for v in values if v not in (order, tiebreak)]]
    return ranked.groupBy(*keys).agg(*[F.max_by(c, rank).alias(c) for c in outputs])


def top_two_by(df: DataFrame, keys: Sequence[str], *order: Column, place: str = "_place") -> DataFrame:
    """The first two rows of each key in ``order``, numbered 1 and 2 in ``place``.

    Spark applies the limit before the shuffle as well, so a task sends two rows per
    key at most, however many of its rows one key has.
    """
    ranked = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, F.row_number().over(ranked)).where(F.col(place) <= 2)


def second_greatest_by(df: DataFrame, key: str, value: str, name: str = "second") -> DataFrame:
    """Per key, the second-greatest non-null ``value``, counting repeats.

    Two rows with the same greatest value make that value the second greatest too.
    Keys with fewer than two non-null values give no row; a null key is one key.
    """
    known = df.where(F.col(value).isNotNull()).select(key, value)
    return top_two_by(known, [key], F.col(value).desc()).where("_place = 2").select(key, F.col(value).alias(name))


def collect_by(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Every non-null ``value`` of each key in one list, duplicates kept, sorted ascending.

    Strings sort by Unicode code point.  A key whose values are all null gets an
    empty list.  The values are first counted per (key, value), which is a hash
    aggregate with map-side combining; only the distinct values of a key and their
    counts meet in one task, and the list is expanded from them at the end.  A key
    holding a large share of the rows therefore costs one small row per distinct
    value until the final list is built.
    """
    name = name or value
    pairs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = pairs.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vc")
    )
    present = F.filter(F.col("_vc"), lambda x: x["v"].isNotNull())
    expanded = F.flatten(F.transform(present, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return grouped.select(*keys, expanded.alias(name))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of the non-null ``value`` (0 when there are none)."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0).cast("long")).alias(name))


def rule_counts(df: DataFrame, rules: Mapping[str, Column], rule_col: str = "rule", count_col: str = "n") -> DataFrame:
    """One ``(rule, n)`` row per named predicate, all counted in a single pass.

    Every predicate is evaluated in the same scan and aggregation, so the input is
    read once however many rules there are.
    """
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    return counts.unpivot([], list(rules), rule_col, count_col)


def sketch_size(rsd: float) -> int:
    """The HyperLogLog ``lg_config_k`` whose relative standard error is at most ``rsd``.

    A sketch of 2**k buckets has a relative standard error of about
    1.04 / sqrt(2**k).  Sketches have 2**4 to 2**21 buckets; a finer error than the
    largest gives raises ``ValueError``.
    """
    k = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    if k > 21:
        raise ValueError(f"a relative standard error of {rsd} needs more than 2**21 buckets")
    return k


def approx_distinct_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rsd: float = 0.01,
    name: str = "estimate",
) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ``value`` per key, as a double.

    Each task builds one sketch per key and the sketches are merged, so the
    estimate ignores row order and partitioning.  ``rsd`` is the relative
    standard error; the default 1% keeps a 5% bound several deviations away.
    The sketch is one binary value per key and task, so the aggregation buffer
    stays small however many buckets the sketch has.
    """
    # Sketches skip empty strings, so every value gets a first character.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), sketch_size(rsd))
    agg = F.hll_sketch_estimate(sketch).cast("double").alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)
