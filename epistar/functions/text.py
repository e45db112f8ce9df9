"""Scalar functions over report text.

All of them are compositions of ``pyspark.sql.functions`` and never raise on bad
input, whatever the session's ANSI setting: unusable text becomes NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from epistar.schemas import STATE_CODE_PREFIX

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE = r"[ \t\n\r\f\x0B]"

# Patterns end in \z: "$" would also match before a final line break of any kind.
# An optional sign and ASCII digits, optionally followed by '.' and a fraction that is dropped.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(?:[.][0-9]*)?\z"

# A plain decimal number: optional sign, digits, optional fraction (or a fraction alone).
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), rf"^{ASCII_SPACE}+|{ASCII_SPACE}+\z", "")


def lenient_int(c: Column | str) -> Column:
    """Read count text as a 32-bit integer the way a non-ANSI cast would.

    ' 7 ' and '\\t7' give 7, '+4' gives 4, '2.9' gives 2, '-2.9' gives -2 and '10.00' gives 10;
    '.5', '1e2', words, '', NULL, non-ASCII digits and values outside 32 bits give NULL.
    """
    digits = F.regexp_extract(ascii_trim(c), LENIENT_INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def lenient_number(c: Column | str, data_type: str = "double") -> Column:
    """Read trimmed text as a number of ``data_type``; anything that is not a plain number is NULL."""
    t = ascii_trim(c)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast(data_type))


def lenient_decimal(c: Column | str, precision: int = 10, scale: int = 3) -> Column:
    """Read trimmed text as ``decimal(precision, scale)``, rounding half away from zero.

    '21.6254' gives 21.625 and '12.97165' gives 12.972; 'N/A', '' and NULL give NULL.
    """
    return lenient_number(c, f"decimal({precision},{scale})")


def case_when_status(status: Column | str, value: Column | str, wanted: str, otherwise=0) -> Column:
    """``value`` when ``status`` equals ``wanted`` exactly, else ``otherwise`` (also for NULL status).

    A matching row with a NULL value stays NULL, so that a SUM over a group is NULL only
    when every row has the status and no usable value.
    """
    return F.when(_col(status) == F.lit(wanted), _col(value)).otherwise(F.lit(otherwise))


def prefix_code(c: Column | str, prefix: str = STATE_CODE_PREFIX) -> Column:
    """Prefix a state code as stored; NULL stays NULL (``concat``, unlike ``concat_ws``)."""
    return F.concat(F.lit(prefix), _col(c))


def text_to_date(c: Column | str, formats: Iterable[str] = ("yyyy-MM-dd",)) -> Column:
    """Read trimmed text as a date in the first of ``formats`` that parses it; NULL otherwise.

    Invalid calendar dates such as 31/02/2020 give NULL.
    """
    t = ascii_trim(c)
    parsed = [F.try_to_date(t, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def row_fingerprint(columns: Iterable[str]) -> Column:
    """A 256-bit digest of a whole row, equal for rows equal in every column (NULL equal to NULL).

    Used where a row must be remembered cheaply, such as streaming deduplication state.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)
