"""Column expressions for raw text lines.

All whitespace rules use the six ASCII whitespace characters: space, tab,
line feed, vertical tab, form feed and carriage return.  Other Unicode spaces
are ordinary characters, so they stay inside ids and titles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WS_CHARS = " \t\n\x0b\f\r"
WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WS_RUN = WS_CLASS + "+"
NON_WS = "[^ \\t\\n\\x0B\\f\\r]"

# Whole-line shapes, outer whitespace allowed: blank, one field, exactly two
# fields, and "a field, whitespace, anything" (a vertex line with a name).
BLANK_LINE = f"^{WS_CLASS}*\\z"
ONE_FIELD_LINE = f"^{WS_CLASS}*{NON_WS}+{WS_CLASS}*\\z"
TWO_FIELD_LINE = f"^{WS_CLASS}*{NON_WS}+{WS_CLASS}+{NON_WS}+{WS_CLASS}*\\z"
# The same shape with the two fields captured (groups 1 and 2).
TWO_FIELDS = f"^{WS_CLASS}*({NON_WS}+){WS_CLASS}+({NON_WS}+){WS_CLASS}*\\z"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (a plain character trim)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col,
                   F.lit(WS_CHARS))


def split_ws(stripped: Column, limit: int = -1) -> Column:
    """Split an already stripped line at whitespace runs."""
    return F.split(stripped, WS_RUN, limit)


def parse_number(stripped: Column) -> Column:
    """The line as a finite double, or NULL when it is not a number."""
    value = F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def base_name(path: Column | str) -> Column:
    """The last segment of a slash-separated path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path,
                            "([^/]*)$", 1)
