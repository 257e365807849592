"""Column -> Column expressions. All of them are built-in Spark expressions."""

from shoplens.functions.hashing import mask_id, surrogate_id
from shoplens.functions.numeric import round_half_even_ratio
from shoplens.functions.temporal import (
    days_to_deliver,
    floor_div,
    parse_timestamp_text,
    seconds_between,
    timestamp_iso,
    timestamp_offset,
    valid_date_prefix,
)
from shoplens.functions.text import clean_city, clean_state, is_blank, strip_whitespace, title_case, upper_case

__all__ = [
    "clean_city", "clean_state", "days_to_deliver", "floor_div", "is_blank", "mask_id",
    "parse_timestamp_text", "round_half_even_ratio",
    "seconds_between", "strip_whitespace", "surrogate_id", "timestamp_iso",
    "timestamp_offset", "title_case", "upper_case", "valid_date_prefix",
]
