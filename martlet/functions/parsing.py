"""Text-to-value parsing that never raises under ANSI mode.

Every parser returns NULL for text it does not accept, so dirty input lines are
filtered or quarantined by the caller instead of failing a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"

# Whole-number text: optional sign and decimal digits (leading zeros allowed).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal text: digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# year-month-day hour:minute:second; every field but the year has one or two digits.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


# ASCII white space removed around fields: space, tab, line feed, carriage return, vertical tab, form feed.
WHITESPACE = " \t\n\r\u000b\u000c"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes spaces only).

    ``btrim`` with a character set is a plain scan, much cheaper than a regular
    expression; parsers call it often, and the optimizer may inline a parse
    into several predicates.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def parse_integer(col: Column, type_name: str = "int") -> Column:
    """Signed decimal digits, surrounding white space ignored; NULL otherwise or on overflow."""
    text = strip_ws(col)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_decimal_number(col: Column) -> Column:
    """A plain decimal number as double (no exponent, no nan/inf); NULL otherwise."""
    text = strip_ws(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_timestamp(col: Column) -> Column:
    """``yyyy-M-d H:m:s`` (one- or two-digit fields, whole seconds) as TIMESTAMP_NTZ.

    The text is parsed as a UTC instant (an explicit ``+00:00`` offset is
    appended, so the session time zone plays no part) and its microseconds
    are laid onto the zone-less epoch. Impossible dates such as 30 February,
    fractional seconds and out-of-range fields give NULL. The input is used
    once, so the expression stays cheap even where the optimizer inlines it.
    """
    instant = F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit("yyyy-M-d H:m:s XXX"))
    micros = F.unix_micros(instant)
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")  # zone-free epoch
    return F.when(col.rlike(TIMESTAMP_TEXT), F.timestamp_add("MICROSECOND", micros, epoch))
