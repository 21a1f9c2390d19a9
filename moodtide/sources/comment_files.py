"""Per-file validation and loading of incoming comment CSV files.

Spark's CSV reader expects the same header in every file and cannot reject a whole file. Column order
varies between these files, so each is read as a single row and parsed with column expressions. This scales
to any number of small files; for large files, see :mod:`moodtide.sources.crawl_csv`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    arrays_overlap,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from moodtide.functions.cleaning import MISSING_TEXTS, is_integer
from moodtide.functions.times import STANDARD_FORMATS
from moodtide.sources.records import typed_comment_fields
from moodtide.sources.schemas import REQUIRED_COMMENT_FIELDS, VOTE_FIELDS

# Records are delimited by unquoted line endings, fields by unquoted commas.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
BYTE_ORDER_MARK = "\ufeff"

OK = "ok"
BAD_HEADER = "bad_header"
BAD_COUNT = "bad_count"
REPORT_COLUMNS = (
    "file_name",
    "status",
    "has_section",
    "n_records",
    "n_incomplete",
    "n_bad_counts",
)


def read_comment_folder(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Read each file in a directory as one row with ``file_name`` and ``body``."""
    # Spark reports URI-encoded file names. Escape plus signs so url_decode does not turn them into spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return reader.text(input_dir, wholetext=True).select(
        file_name.alias("file_name"), col("value").alias("body")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Parse and validate each file, adding ``header``, ``records`` (arrays of fields) and the report columns.

    A file is rejected if its header is missing a required column, or if a complete record has a
    non-integer vote count. Incomplete records are counted but do not cause rejection.
    ``body`` is retained only for rejected files.
    """
    body = col("body")
    without_bom = when(
        body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))
    ).otherwise(body)
    parsed = files.withColumn(
        "lines",
        transform(regexp_extract_all(without_bom, lit(RECORD_PATTERN), 0), _fields),
    )
    with_header = parsed.withColumns(
        {"header": get("lines", 0), "records": F.slice("lines", 2, size("lines"))}
    )

    missing_columns = array_except(lit(list(REQUIRED_COMMENT_FIELDS)), "header")
    stats = {
        "has_section": array_contains("header", "section_code"),
        "n_records": size("records").cast("bigint"),
        "n_incomplete": size(
            F.filter("records", lambda record: ~_is_complete(record))
        ).cast("bigint"),
        "n_bad_counts": size(F.filter("records", _has_bad_count)).cast("bigint"),
    }
    with_stats = with_header.withColumns(
        {name: when(size(missing_columns) == 0, value) for name, value in stats.items()}
    )
    n_bad_counts = col("n_bad_counts")
    status = (
        when(n_bad_counts.isNull(), BAD_HEADER)
        .when(n_bad_counts > 0, BAD_COUNT)
        .otherwise(OK)
    )
    return with_stats.withColumns(
        {"status": status, "body": when(status != OK, body)}
    ).drop("lines")


def get_accepted_records(
    validated: DataFrame, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Return the complete records from accepted files as typed rows, with their 1-based position as ``record_no``."""
    accepted = when(col("status") == OK, col("records"))
    records = validated.select(
        "file_name", "header", posexplode(accepted).alias("position", "record")
    )
    raw_comments = records.filter(_is_complete(col("record"))).select(
        "file_name",
        (col("position") + 1).alias("record_no"),
        *(
            _get_field(col("record"), name).alias(name)
            for name in REQUIRED_COMMENT_FIELDS
        ),
    )
    return raw_comments.select(
        "file_name", "record_no", *typed_comment_fields(time_formats)
    )


def rejected_files(validated: DataFrame) -> DataFrame:
    """Return the rejected files with their full ``body`` and rejection ``reason``."""
    return validated.filter(col("status") != OK).select(
        "file_name", col("status").alias("reason"), "body"
    )


def _fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _get_field(record: Column, name: str) -> Column:
    return get(record, array_position("header", name).cast("int") - 1)


def _is_complete(record: Column) -> Column:
    return (size(record) >= size("header")) & ~arrays_overlap(
        record, expr(f"array{MISSING_TEXTS}")
    )


def _has_bad_count(record: Column) -> Column:
    upvotes_valid, downvotes_valid = (
        is_integer(_get_field(record, name)) for name in VOTE_FIELDS
    )
    return ~(upvotes_valid & downvotes_valid) & _is_complete(record)
