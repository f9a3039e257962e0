"""Column expressions: trimming, normalising and parsing service-request text."""

from civicflow.functions.parse import (
    parse_coordinate,
    parse_key,
    parse_timestamp,
)
from civicflow.functions.text import (
    WHITE_SPACE,
    normalize_category,
    normalize_or_null,
    trim_text,
    trim_white_space,
)

__all__ = [
    "WHITE_SPACE",
    "normalize_category",
    "normalize_or_null",
    "parse_coordinate",
    "parse_key",
    "parse_timestamp",
    "trim_text",
    "trim_white_space",
]
