"""Row filters and per-row point rules.

Each filter is a plain ``where`` on built-in expressions, so Catalyst pushes the
comparisons into the Parquet scan and prunes the columns the rule does not use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import (
    ColumnOrName,
    _col,
    contains_all,
    in_date_range,
    limits_predicate,
    within_lookback,
)

# Lab limits of the risk score: a result strictly below its test's limit is abnormal.
# HGB is hemoglobin (g/dL) and NA is sodium (mmol/L); names match exactly.
DEFAULT_LIMITS: dict[str, float] = {"HGB": 12, "NA": 135}

LONG_STAY_DAYS = 5
ELECTIVE_LABEL = "Elective"


def below_limits(
    df: DataFrame,
    category: str = "test_name",
    value: str = "test_value",
    limits: Mapping[str, float] = DEFAULT_LIMITS,
) -> DataFrame:
    """Rows whose ``category`` names a limit exactly and whose ``value`` is below it.

    Case and white space count (``hgb`` and `` HGB`` are other tests); a null
    name or value is never kept.
    """
    return df.where(limits_predicate(category, value, limits))


def long_stay(column: ColumnOrName = "length_of_stay", min_days: int = LONG_STAY_DAYS) -> Column:
    """Stay of at least ``min_days`` days; null is not a long stay."""
    return _col(column) >= F.lit(min_days)


def non_elective(column: ColumnOrName = "admission_type", label: str = ELECTIVE_LABEL) -> Column:
    """Admission type present and not exactly ``label`` (``elective`` and ``''`` count)."""
    return _col(column) != F.lit(label)


def long_stay_encounters(encounters: DataFrame, min_days: int = LONG_STAY_DAYS) -> DataFrame:
    return encounters.where(long_stay("length_of_stay", min_days))


def non_elective_encounters(encounters: DataFrame, label: str = ELECTIVE_LABEL) -> DataFrame:
    return encounters.where(non_elective("admission_type", label))


def assign_points(
    df: DataFrame,
    key: str,
    points: int,
    where: Column | None = None,
    points_column: str = "points",
) -> DataFrame:
    """One ``(key, points)`` row per row matching ``where`` (every row if ``None``)."""
    matched = df if where is None else df.where(where)
    return matched.select(F.col(key), F.lit(points).cast("int").alias(points_column))


def lookback(df: DataFrame, time_ms: str, as_of=None, days: int = 730) -> DataFrame:
    """Rows whose epoch-millisecond ``time_ms`` is no older than ``days`` before ``as_of``.

    The cutoff is a literal on the raw ``bigint`` column, so the filter reaches the
    Parquet reader, and no time zone can move it.
    """
    return df.where(within_lookback(time_ms, as_of, days))


def date_range(df: DataFrame, time_ms: str, start=None, end=None) -> DataFrame:
    """Rows whose epoch-millisecond ``time_ms`` lies in ``[start, end)``."""
    return df.where(in_date_range(time_ms, start, end))


def even(df: DataFrame, column: str, n: int = 2) -> DataFrame:
    """Rows whose ``column`` is non-null and divisible by ``n``."""
    return df.where(_col(column) % F.lit(n) == 0)
