"""Column expressions built only from Spark's built-in functions."""

from cohortkit.functions.columns import (
    PLAIN_DECIMAL,
    contains_all,
    divisible_by,
    epoch_millis_to_timestamp,
    in_date_range,
    limits_predicate,
    lookback_cutoff_millis,
    optional_field,
    order_key,
    parse_plain_decimal,
    split_on_spaces,
    square,
    text_length,
    to_epoch_millis,
    within_lookback,
)

__all__ = [
    "PLAIN_DECIMAL",
    "contains_all",
    "divisible_by",
    "epoch_millis_to_timestamp",
    "in_date_range",
    "limits_predicate",
    "lookback_cutoff_millis",
    "optional_field",
    "order_key",
    "parse_plain_decimal",
    "split_on_spaces",
    "square",
    "text_length",
    "to_epoch_millis",
    "within_lookback",
]
