"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from ledgerflow.functions.codec import (
    bytes_to_text,
    decode_json,
    exact_sum,
    is_json_object,
    is_whole_integer,
    json_encode,
    json_object,
    parse_strict_date,
    parse_strict_timestamp,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    "bytes_to_text",
    "decode_json",
    "exact_sum",
    "is_json_object",
    "is_whole_integer",
    "json_encode",
    "json_object",
    "parse_strict_date",
    "parse_strict_timestamp",
    "utc_date",
    "utc_wall_clock",
]
