"""Column expressions built from Spark's own functions, so they stay inside codegen."""

from epistar.functions.text import (
    ascii_trim,
    case_when_status,
    lenient_decimal,
    lenient_int,
    lenient_number,
    prefix_code,
    row_fingerprint,
    text_to_date,
)

__all__ = [
    "ascii_trim",
    "case_when_status",
    "lenient_decimal",
    "lenient_int",
    "lenient_number",
    "prefix_code",
    "row_fingerprint",
    "text_to_date",
]
