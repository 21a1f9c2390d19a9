"""Parse timestamp strings that may use any of several formats.

Formats support ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``; ``h`` for an hour from 1 to 12 without a
leading zero, with ``a`` for 오전 or 오후, AM or PM; and ``Z`` for an offset such as +0900. Other characters
and single-quoted text are literals. The wall-clock time is interpreted as UTC and any offset is ignored, so a
comment's date never changes. Spark's datetime patterns would apply the offset and do not support Korean markers.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    when,
)

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
STANDARD_FORMATS = (STANDARD_FORMAT,)

# Known timestamp formats used by news sites and their comment services.
NEWS_SITE_FORMATS = (
    STANDARD_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ssZ",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "yyyy.MM.dd. a h:mm",
)

FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[01][0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "h": "1[0-2]|[1-9]",
    "a": "오전|오후|AM|PM",
    "Z": "[+-][0-9]{4}",
}
PM_MARKERS = ("오후", "PM")


def utc_time(text: Column, formats: Sequence[str] = STANDARD_FORMATS) -> Column:
    """Parse a UTC timestamp with the first format that fully matches. Unmatched or invalid values become null."""
    return coalesce(*(_read(text, fmt) for fmt in formats))


def format_number(text: Column, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the format that :func:`utc_time` uses to parse the text."""
    return coalesce(
        *(
            when(_read(text, fmt).isNotNull(), index)
            for index, fmt in enumerate(formats, start=1)
        )
    )


def _read(text: Column, time_format: str) -> Column:
    parts = [match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", time_format)]
    fields = [part for part in parts if part.isascii() and part.isalpha()]
    if not {"yyyy", "MM", "dd"} <= set(fields) <= FIELD_PATTERNS.keys() or (
        "h" in fields
    ) != ("a" in fields):
        raise ValueError(
            f"the time format {time_format!r} needs a date and may use only {', '.join(FIELD_PATTERNS)}"
        )
    regex_parts = (
        (
            f"({FIELD_PATTERNS[part]})"
            if part in FIELD_PATTERNS
            else re.escape(part.strip("'"))
        )
        for part in parts
    )
    pattern = rf"\A{''.join(regex_parts)}\z"

    def extract_field(name: str) -> Column:
        return (
            regexp_extract(text, pattern, fields.index(name) + 1)
            if name in fields
            else lit("0")
        )

    if time_format == STANDARD_FORMAT:
        normalized = concat(text, lit("Z"))
    else:
        is_pm = extract_field("a").isin(*PM_MARKERS).cast("int")
        hour = (
            extract_field("HH").try_cast("int")
            + extract_field("h").try_cast("int") % 12
            + 12 * is_pm
        )
        date = concat_ws(
            "-", extract_field("yyyy"), extract_field("MM"), extract_field("dd")
        )
        normalized = format_string(
            "%s %d:%s:%sZ", date, hour, extract_field("mm"), extract_field("ss")
        )
    return when(text.rlike(pattern), normalized.try_cast("timestamp"))
