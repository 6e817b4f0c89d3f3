"""Column expressions: every function takes and returns a ``Column``."""

from encore.functions.names import NAME_PATTERN, WHITESPACE, extract_names, normalize_line_breaks
from encore.functions.text import (
    digits_or_zero,
    flag_to_int,
    leading_year,
    price_level_number,
    recode,
    title_case,
    zip_prefix,
)

__all__ = [
    "NAME_PATTERN", "WHITESPACE", "extract_names", "normalize_line_breaks", "digits_or_zero",
    "flag_to_int", "leading_year", "price_level_number", "recode", "title_case", "zip_prefix",
]
