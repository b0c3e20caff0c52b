"""DataFrame-to-DataFrame operators: filters, aggregates and reshaping."""

from cohortkit.operators.aggregates import (
    DEFAULT_BANDS,
    Band,
    approx_distinct_by,
    band_column,
    band_points,
    collect_by,
    count_by,
    latest_by,
    mean_by,
    row_count,
    rule_counts,
    second_greatest_by,
    sum_by,
    total,
)
from cohortkit.operators.filters import (
    DEFAULT_LIMITS,
    assign_points,
    below_limits,
    date_range,
    even,
    long_stay,
    long_stay_encounters,
    lookback,
    non_elective,
    non_elective_encounters,
)
from cohortkit.operators.reshape import (
    LengthMismatch,
    RepeatedOrder,
    conform,
    copies_per_match,
    fill_population,
    flatten_rows,
    number_rows,
    split_words,
    union_all,
    zip_by_position,
)

__all__ = [
    "DEFAULT_BANDS",
    "DEFAULT_LIMITS",
    "Band",
    "LengthMismatch",
    "RepeatedOrder",
    "approx_distinct_by",
    "assign_points",
    "band_column",
    "band_points",
    "below_limits",
    "collect_by",
    "conform",
    "copies_per_match",
    "count_by",
    "date_range",
    "even",
    "fill_population",
    "flatten_rows",
    "latest_by",
    "long_stay",
    "long_stay_encounters",
    "lookback",
    "mean_by",
    "non_elective",
    "non_elective_encounters",
    "number_rows",
    "row_count",
    "rule_counts",
    "second_greatest_by",
    "split_words",
    "sum_by",
    "total",
    "union_all",
    "zip_by_position",
]
