"""Values that each event of a key takes from the events before or after it.

A key's events are combined per day first, and what earlier days give enters each day as
one more event.  A task therefore orders one day of one key at a time, so a key with a large
share of the events is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def running(
    events: DataFrame,
    key: str,
    at: str,
    values: Sequence[str],
    combine: Callable[[str], Column],
    same_instant: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """``events`` with each of ``values`` replaced by what ``combine`` gives over the key's events so far.

    ``combine`` is an aggregate that can be applied to its own results, such as a sum or a
    maximum.  Events at the same instant see each other and themselves, or neither without
    ``same_instant``.  With ``backwards`` time runs from the last event to the first.  An event
    without a time comes first.  All other columns of ``events`` are kept.
    """
    time = F.unix_micros(at) * (-1 if backwards else 1)
    dated = events.withColumns({"_at": time, "_day": F.floor(time / F.lit(MICROS_PER_DAY)), "_carried": F.lit(False)})
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = dated.groupBy(key, "_day").agg(*[combine(v).alias(v) for v in values])
    carried = per_day.select(key, "_day", F.lit(True).alias("_carried"), *[combine(v).over(before).alias(v) for v in values])
    # A carried value has no time, which sorts first.
    so_far = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0 if same_instant else -1)
    return (
        dated.unionByName(carried, allowMissingColumns=True)
        .withColumns({v: combine(v).over(so_far) for v in values})
        .where(~F.col("_carried"))
        .drop("_at", "_day", "_carried")
    )


def running_totals(events: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """``events`` with each of ``values`` summed over the key's events up to and including ``at``.

    A null value adds nothing.
    """
    return running(events, key, at, values, F.sum).fillna(0, list(values))
