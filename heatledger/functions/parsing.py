"""Parse the feed's string fields into typed values; invalid values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rlike, when

# Strings that producers use for missing values. They must match the entire field.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The only valid locations.
INDOOR, OUTDOOR = "In", "Out"

# The feed's date format, and the others that producers are known to use.
FEED_DATE_FORMAT = "dd-MM-yyyy HH:mm"
KNOWN_DATE_FORMATS = (
    FEED_DATE_FORMAT,
    "dd-MM-yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
)

_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\s*+\z"
)
_DATE_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"[0-5]\d",
}
_DATE_FIELD = re.compile("|".join(_DATE_FIELDS))


def is_null_marker(text: str) -> Column:
    """Return whether the entire string is a null marker."""
    return expr(_is_in_sql(text, NULL_MARKERS))


def parse_name(text: str) -> Column:
    """Return the device name unchanged, or null if it is empty or a null marker."""
    return expr(f"if({_is_in_sql(text, ('', *NULL_MARKERS))}, NULL, {text})")


def parse_location(text: str) -> Column:
    """Return the location if it is exactly ``In`` or ``Out``, otherwise null."""
    return expr(f"if({_is_in_sql(text, (INDOOR, OUTDOOR))}, {text}, NULL)")


def parse_number(text: str) -> Column:
    """Parse an ASCII decimal number or infinity, ignoring surrounding whitespace; ``-0`` becomes positive zero.

    The regex rejects values that a cast alone would accept: ``NaN``, hexadecimal
    numbers, and Fahrenheit values such as ``75.4F``, which Java parses as 75.4.
    """
    return when(
        rlike(text, lit(_NUMBER_PATTERN)), expr(f"try_cast({text} AS double) + 0")
    )


def parse_time(text: str, formats: Sequence[str] = (FEED_DATE_FORMAT,)) -> Column:
    """Parse a ``timestamp_ntz`` using the first format that matches the entire string.

    A format consists of the fixed-width fields ``yyyy MM dd``, optionally
    ``HH mm ss``, and literal characters. Invalid dates and times return null.
    """
    return coalesce(*[_parse_time(text, date_format) for date_format in formats])


def _parse_time(text: str, date_format: str) -> Column:
    field_exprs = {
        match.group(): f"int(substr({text}, {match.start() + 1}, {len(match.group())}))"
        for match in _DATE_FIELD.finditer(date_format)
    }
    if not {"yyyy", "MM", "dd"} <= field_exprs.keys():
        raise ValueError(f"Date format {date_format!r} needs yyyy, MM and dd")
    pattern = _DATE_FIELD.sub(
        lambda match: _DATE_FIELDS[match.group()], re.escape(date_format)
    )
    timestamp_args = ", ".join(field_exprs.get(field, "0") for field in _DATE_FIELDS)
    return when(
        rlike(text, lit(rf"\A{pattern}\z")),
        expr(f"try_make_timestamp_ntz({timestamp_args})"),
    )


def _is_in_sql(text: str, choices: Sequence[str]) -> str:
    return f"{text} IN ({', '.join(map(repr, choices))})"
