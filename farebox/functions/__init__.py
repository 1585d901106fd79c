"""Column expressions shared by the operators."""

from farebox.functions.dates import cast_to_date, month_label, month_end
from farebox.functions.keys import surrogate_key, text_or_empty, trip_id
from farebox.functions.numbers import cast_to_integer, sum_or_zero, count_rows
from farebox.functions.values import (NULL_TOKENS, null_if_token, parse_double,
                                      parse_integer, parse_timestamp, unquote)

__all__ = [
    "cast_to_date", "month_label", "month_end", "surrogate_key", "text_or_empty",
    "trip_id", "cast_to_integer", "sum_or_zero", "count_rows", "NULL_TOKENS",
    "null_if_token", "parse_double", "parse_integer", "parse_timestamp", "unquote",
]
