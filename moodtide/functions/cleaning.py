"""Validation and parsing of the crawler's string columns: missing values, counts and article ids."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, instr, nullifzero, substr, substring_index

# Strings that represent missing values in the crawler's files. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_TEXTS = ("", *MISSING_MARKERS)

ARTICLE_MARKER = "/article/"
INTEGER_PATTERN = r" *[+-]?[0-9]{1,18} *"


def is_missing_marker(field: str) -> Column:
    return expr(f"{quoted(field)} IN {MISSING_MARKERS}")


def is_complete(fields: Iterable[str]) -> Column:
    """Return true if none of the given columns is null, empty or a missing-value marker. Never returns null."""
    # A SQL string needs a single JVM call; ``isin`` would need one per marker per field.
    conditions = (
        f"{name} IS NOT NULL AND {name} NOT IN {MISSING_TEXTS}"
        for name in map(quoted, fields)
    )
    return expr(" AND ".join(conditions))


def is_missing(field: str) -> Column:
    return ~is_complete([field])


def is_integer(text: Column) -> Column:
    """Return true for 1 to 18 digits with an optional sign and surrounding spaces. Such values always fit a bigint."""
    return text.rlike(rf"\A{INTEGER_PATTERN}\z")


def extract_article_id(url: Column) -> Column:
    """Extract the text after the first ``/article/``, up to the next one or a ``?``. Null if the marker is absent."""
    suffix = substr(url, nullifzero(instr(url, ARTICLE_MARKER)) + len(ARTICLE_MARKER))
    return substring_index(substring_index(suffix, ARTICLE_MARKER, 1), "?", 1)


def quoted(field: str) -> str:
    """Escape and backtick-quote a column name, since file headers may contain any character."""
    return "`" + field.replace("`", "``") + "`"
