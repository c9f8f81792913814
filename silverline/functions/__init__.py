"""Column functions: each takes and returns a ``pyspark.sql.Column``."""

from silverline.functions.parsing import (
    ISO_TIMESTAMP_PATTERN,
    full_match,
    parse_decimal,
    parse_whole,
    parse_timestamp,
    split_fields,
)
from silverline.functions.numeric import ratio, round_half_up, to_double_rounded
from silverline.functions.json import is_json_object, json_fields, json_text_fields

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "full_match",
    "parse_decimal",
    "parse_whole",
    "parse_timestamp",
    "split_fields",
    "ratio",
    "round_half_up",
    "to_double_rounded",
    "json_fields",
    "json_text_fields",
    "is_json_object",
]
