"""Column expressions: text typing, label codes, CSV fields, station keys, hashing."""
from pluvio.functions.text import (
    DECIMAL_PATTERN,
    NA_TOKENS,
    computed_once,
    is_missing_value,
    is_na_text,
    label_code,
    md5_bucket,
    packed_items,
    packed_texts,
    parse_decimal,
    parse_decimal_or_nan,
    parse_whole_number,
    present_text,
    reading,
    station_name,
    strip_space,
    unpacked_texts,
)

__all__ = [
    "DECIMAL_PATTERN",
    "NA_TOKENS",
    "computed_once",
    "is_missing_value",
    "is_na_text",
    "label_code",
    "md5_bucket",
    "packed_items",
    "packed_texts",
    "parse_decimal",
    "parse_decimal_or_nan",
    "parse_whole_number",
    "present_text",
    "reading",
    "station_name",
    "strip_space",
    "unpacked_texts",
]
