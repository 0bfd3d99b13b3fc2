"""Scalar column expressions.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation. Parsers validate text with
a pattern first and then use ``try_*`` conversions: with ANSI mode on, a plain
cast of bad text would fail the whole job instead of rejecting one line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

# Characters stripped around every field of a text line or message:
# space, tab, carriage return and line feed.
WHITESPACE = " \t\r\n"

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

GRAINS = ("day", "week", "month")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_field(c) -> Column:
    """Strip surrounding spaces, tabs, CR and LF (plain ``trim`` strips spaces only)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_fields(text) -> Column:
    """Split text on every comma, keeping empty trailing fields; no quoting."""
    return F.split(_col(text), ",", -1)


def field(fields, i: int) -> Column:
    """Zero-based field of a split line; null when the line is too short."""
    return F.get(_col(fields), i)


def trimmed_fields(text) -> Column:
    """Split on commas and trim every field."""
    return F.transform(split_fields(text), lambda x: F.btrim(x, F.lit(WHITESPACE)))


def concat_fields(*columns, sep: str = ",") -> Column:
    """Join fields with a separator, writing nulls as empty text.

    ``concat_ws`` alone would skip a null and shift every later field.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])


def fixed_decimals_text(c, decimals: int) -> Column:
    """A number rounded half up and written with exactly ``decimals`` decimals.

    Plain notation, no exponent and no thousands separators; built from the
    integer and fraction digits, since a decimal cast to string may use an
    exponent (zero at scale ten reads ``0E-10``).
    """
    r = F.round(_col(c).cast(DecimalType(38, 10)), decimals)
    a = F.abs(r)
    whole = F.floor(a)
    digits = F.concat(
        F.when(r < 0, F.lit("-")).otherwise(F.lit("")),
        whole.cast(DecimalType(38, 0)).cast("string"),
    )
    if decimals == 0:
        return F.when(r.isNotNull(), digits)
    # Narrow types keep the product exact: (decimals+1, decimals) x (decimals+1, 0).
    scale = F.lit(10**decimals).cast(DecimalType(decimals + 1, 0))
    # The remainder by one keeps every decimal; a difference of wide decimals would not.
    fraction = ((a % F.lit(1).cast(DecimalType(1, 0))).cast(DecimalType(decimals + 1, decimals)) * scale).cast(DecimalType(38, 0)).cast("string")
    return F.when(r.isNotNull(), F.concat(digits, F.lit("."), F.lpad(fraction, decimals, "0")))


def plain_decimal_text(c, scale: int = 10) -> Column:
    """A decimal written in plain notation with exactly ``scale`` decimals."""
    return fixed_decimals_text(c, scale)


def parse_decimal(text, precision: int = 20, scale: int = 10) -> Column:
    """Plain decimal text (optional sign, at most ``scale`` decimals) to a decimal.

    Null when the text is empty, not a plain number (``NaN``, ``1e5``, ``NA``) or
    does not fit ``decimal(precision, scale)``.
    """
    text = _col(text)
    pattern = rf"^[+-]?([0-9]+(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})$"
    return F.when(text.rlike(pattern), text.try_cast(DecimalType(precision, scale)))


def parse_int(text) -> Column:
    """Integer text (optional sign) to an int; null when invalid or out of range."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(IntegerType()))


def parse_long(text) -> Column:
    text = _col(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(LongType()))


def parse_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; null for other layouts and impossible days."""
    text = _col(text)
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_timestamp_ntz(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp; null when invalid.

    Built from its parts, so no session time zone is involved.
    """
    text = _col(text)

    def part(i):
        return F.regexp_extract(text, _TIMESTAMP_PATTERN, i).cast("int")

    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(8,6)")),
    )


def empty_or_valid(text, parsed) -> Column:
    """True when a field is empty (it becomes null) or parses."""
    return (_col(text) == F.lit("")) | _col(parsed).isNotNull()


def nonempty(text) -> Column:
    return _col(text).isNotNull() & (_col(text) != F.lit(""))


def null_if_empty(text) -> Column:
    text = _col(text)
    return F.when(text != F.lit(""), text)


def default_zero(c) -> Column:
    """A missing number counts as zero."""
    return F.coalesce(_col(c), F.lit(0))


def line_amount(price="price", qty="qty") -> Column:
    """Gross amount of a purchase line: unit price times quantity (no discount)."""
    return _col(price) * _col(qty)


def truncate_amount(c) -> Column:
    """Drop the fraction toward zero (3.99 -> 3, -1.5 -> -1), as a long."""
    return _col(c).cast(LongType())


def to_day(c) -> Column:
    """Calendar date of a time; a zone-less timestamp converts without any zone."""
    return F.to_date(_col(c))


def day_label(c) -> Column:
    """The calendar date of a time written as ``yyyy-MM-dd`` text."""
    return F.to_date(_col(c)).cast("string")


def days_between(end, start) -> Column:
    """Signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def months_after(date, n: int, snap_month_end: bool = False) -> Column:
    """Add calendar months, clamping to the target month's last day.

    With ``snap_month_end`` a date at its month's end maps to the end of the
    target month (2020-02-29 + 1 month = 2020-03-31).
    """
    date = _col(date)
    shifted = F.add_months(date, n)
    if not snap_month_end:
        return shifted
    return F.when(date == F.last_day(date), F.last_day(shifted)).otherwise(shifted)


def period_start(c, grain: str) -> Column:
    """First day of the day, week (Monday) or month holding a date or time."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    day = F.to_date(_col(c))
    if grain == "day":
        return day
    return F.trunc(day, grain)


def format_amount(c, decimals: int = 2) -> Column:
    """Round half up and write with exactly ``decimals`` decimals, no separators.

    The value is rounded as a decimal (2.675 gives 2.68, where a binary float
    would give 2.67).
    """
    return fixed_decimals_text(c, decimals)


def glob_to_regex(glob: str) -> str:
    """Translate a key glob (``*``, ``?``, ``[...]``) into an anchored regex."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = glob.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : end]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def matches_glob(c, glob: str) -> Column:
    return _col(c).rlike(glob_to_regex(glob))


__all__ = [
    "WHITESPACE",
    "GRAINS",
    "trim_field",
    "split_fields",
    "field",
    "trimmed_fields",
    "concat_fields",
    "fixed_decimals_text",
    "plain_decimal_text",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "parse_date",
    "parse_timestamp_ntz",
    "empty_or_valid",
    "nonempty",
    "null_if_empty",
    "default_zero",
    "line_amount",
    "truncate_amount",
    "to_day",
    "day_label",
    "days_between",
    "months_after",
    "period_start",
    "format_amount",
    "glob_to_regex",
    "matches_glob",
]
