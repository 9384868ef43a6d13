"""SQL expressions for parsing speech dates."""

import re
from collections.abc import Sequence

# Common date formats: ISO 8601, US, UK and central European.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")

# The same formats with optional zero padding, plus others seen in spreadsheets and manual entry.
EXTRA_DATE_FORMATS = (
    *("yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "M-d-yyyy", "d-M-yyyy"),
    *("yyyy/M/d", "yyyyMMdd", "d MMM yyyy", "d-MMM-yyyy", "MMM d, yyyy"),
)

_MONTHS = """January February March April May June
    July August September October November December""".split()

# Regex for each date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": f"(?i:{'|'.join(f'{month}|{month[:3]}' for month in _MONTHS)})",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_speech_date(column: str, pattern: str | None = None) -> str:
    """Return SQL that parses a source date, yielding null for invalid dates.

    By default the value must start with yyyy-MM-dd. The rest is ignored, so neither a UTC offset
    nor the session time zone can shift the date. `pattern` is a Spark datetime pattern for
    sources that use a different format.
    """
    text = f"CAST({column} AS STRING)"
    if pattern is not None:
        escaped = pattern.replace("'", "\\'")
        return f"try_to_date({text}, '{escaped}')"
    return (
        f"CASE WHEN {text} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' "
        f"THEN try_cast(substr({text}, 1, 10) AS DATE) END"
    )


def parse_date_prefix(column: str, date_format: str) -> str:
    """Return SQL that parses a leading date, or yields null if invalid. Trailing text is ignored.

    A format consists of a year (`yyyy`), month (`MM`) and day (`dd`), with any non-letter
    separators. `M` and `d` also accept a single digit, and `MMM` matches an English month name.
    """
    tokens = re.findall("y+|M+|d+|[A-Za-z]+|[^A-Za-z]", date_format)
    fields = [token[0] for token in tokens if token in _FIELD_PATTERNS]
    if sorted(fields) != sorted("yMd") or sum(map(str.isalpha, tokens)) != len(fields):
        raise ValueError(
            f"A date format has a year, a month and a day of {[*_FIELD_PATTERNS]}"
        )
    pattern = "".join(
        f"({_FIELD_PATTERNS[t]})" if t in _FIELD_PATTERNS else rf"\x{{{ord(t):x}}}"
        for t in tokens
    )
    text, pattern = f"CAST({column} AS STRING)", f"r'^{pattern}'"
    year, month, day = (
        f"regexp_extract({text}, {pattern}, {fields.index(f) + 1})" for f in "yMd"
    )
    if "MMM" in tokens:
        month = f"find_in_set(initcap(left({month}, 3)), '{','.join(m[:3] for m in _MONTHS)}')"
    parsed_date = f"try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE)"
    return f"IF({text} RLIKE {pattern}, {parsed_date}, NULL)"


def parse_date_by_row_format(
    column: str, format_column: str, date_formats: Sequence[str]
) -> str:
    """Apply `parse_date_prefix` per row, using the `date_formats` entry in `format_column`."""
    cases = (
        f"WHEN {fmt!r} THEN {parse_date_prefix(column, fmt)}" for fmt in date_formats
    )
    return f"CASE {format_column} {' '.join(cases)} END"
