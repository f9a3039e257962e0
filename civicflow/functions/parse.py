"""Parsing text into keys, timestamps and coordinates.

Each parser is a cheap shape test (a regular expression) guarding a built-in conversion, so
junk never reaches the slower conversion and the accepted grammar is exactly the one stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.contract import TIMESTAMP_FORMATS
from civicflow.functions.text import _col, trim_white_space

# Optional sign and ASCII digits; the value must also fit in a signed 64-bit integer.
_KEY_SHAPE = r"^[+-]?[0-9]+$"

# Decimal float: sign, digits with an optional point (at least one digit), optional exponent.
_FLOAT_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN_SHAPE = r"^[+-]?(?i:nan)$"
_INF_SHAPE = r"^[+]?(?i:inf|infinity)$"
_NEG_INF_SHAPE = r"^-(?i:inf|infinity)$"

# Shape of the text each timestamp layout may match: one- or two-digit fields, four-digit year.
_D = r"[0-9]{1,2}"
_TIMESTAMP_SHAPES = {
    "yyyy-M-d H:m:s": rf"^[0-9]{{4}}-{_D}-{_D} {_D}:{_D}:{_D}$",
    "M/d/yyyy h:m:s a": rf"^{_D}/{_D}/[0-9]{{4}} {_D}:{_D}:{_D} (?i:am|pm)$",
    "M/d/yyyy H:m:s a": rf"^{_D}/{_D}/[0-9]{{4}} {_D}:{_D}:{_D} (?i:am|pm)$",
    "yyyy-M-d'T'H:m:s": rf"^[0-9]{{4}}-{_D}-{_D}T{_D}:{_D}:{_D}$",
    "yyyy-M-d": rf"^[0-9]{{4}}-{_D}-{_D}$",
}


# Layouts that Spark's string-to-timestamp cast reads exactly as the pattern would, once
# the text has the layout's shape.
_NATIVE_LAYOUTS = {"yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s", "yyyy-M-d"}


def parse_key(c: Column | str, trimmed: bool = False) -> Column:
    """Signed 64-bit integer from trimmed text, or NULL when the text is not one.
    Pass `trimmed=True` when the column is already trimmed."""
    t = _col(c) if trimmed else trim_white_space(_col(c))
    return F.when(t.rlike(_KEY_SHAPE), t.try_cast("long"))


def parse_timestamp(
    c: Column | str, formats: tuple[str, ...] = TIMESTAMP_FORMATS, trimmed: bool = False
) -> Column:
    """UTC timestamp from trimmed text in the first layout that fits, else NULL.

    Relies on the session time zone being UTC (see `civicflow.session.configure`).
    """
    t = _col(c) if trimmed else trim_white_space(_col(c))
    attempts = []
    for fmt in formats:
        shape = _TIMESTAMP_SHAPES.get(fmt)
        if fmt in _NATIVE_LAYOUTS:
            # Inside the exact shape these layouts are a subset of what Spark's own
            # string-to-timestamp cast reads (one- or two-digit fields, a valid date and
            # time, no fraction or zone), and the cast is far cheaper than a pattern parse.
            parsed = t.try_cast("timestamp")
        else:
            parsed = F.try_to_timestamp(t, F.lit(fmt))
        attempts.append(F.when(t.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def parse_coordinate(c: Column | str, trimmed: bool = False) -> Column:
    """Double from trimmed decimal text (or nan / inf / infinity), else NULL."""
    t = _col(c) if trimmed else trim_white_space(_col(c))
    return (
        F.when(t.rlike(_FLOAT_SHAPE), t.try_cast("double"))
        .when(t.rlike(_NAN_SHAPE), F.lit(float("nan")))
        .when(t.rlike(_INF_SHAPE), F.lit(float("inf")))
        .when(t.rlike(_NEG_INF_SHAPE), F.lit(float("-inf")))
    )
