"""Read and write the crawler's CSV files.

All files use Spark's CSV reader with the same dialect, regardless of size. Fields may contain line breaks,
so files are not splittable and each is read by a single task. A large crawl must be delivered as many files.
"""

import csv
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
)
from pyspark.sql.types import StringType, StructField, StructType

from moodtide.session import create_small_dataframe

DIALECT = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_FILE = 1_000_000
LARGE_FILE_BYTES = 2**30

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def write_crawl(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write raw records to a new directory of CSV files that round-trip losslessly."""
    records.write.options(
        **DIALECT, quoteAll=True, maxRecordsPerFile=records_per_file
    ).csv(output_dir)


def read_crawl(
    spark: SparkSession, path: str, required: Sequence[str], row_column: str
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header and line ending, as string columns.

    Columns may appear in any order, and extra columns are preserved. ``row_column`` is the ordering key:
    it is read from the files if present, and otherwise generated from file name and position, with gaps.
    Files over 1 GiB are read normally but trigger a warning, as each must be read by a single task.
    """
    lines = spark.read.text(path, lineSep="\n")
    (first_line,) = lines.filter("_metadata.file_block_start = 0").first() or ("",)
    header = next(csv.reader([first_line]))
    missing_columns = [name for name in required if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    # The content column is not selected, so only file metadata is read.
    file_metadata = spark.read.format("binaryFile").load(path)
    for (file_path,) in (
        file_metadata.filter(col("length") > LARGE_FILE_BYTES).select("path").take(1)
    ):
        warnings.warn(
            f"one task must read all of {file_path}; deliver a large crawl as many files",
            stacklevel=2,
        )

    records = _read_files(
        spark,
        path,
        first_line,
        StructType([StructField(name, StringType()) for name in header]),
    )
    if row_column in header:
        with_row_ids = records.withColumn(row_column, col(row_column).cast("bigint"))
    else:
        with_row_ids = _add_row_ids_in_file_order(records, row_column)
    return with_row_ids.drop("_file", "_place")


def _read_files(
    spark: SparkSession, path: str, first_line: str, schema: StructType
) -> DataFrame:
    """Read records with their source ``_file`` and a ``_place`` index that increases within each file."""
    # Set lineSep explicitly: auto-detection would also normalize line endings inside quoted fields.
    line_sep = "\r\n" if first_line.endswith("\r") else "\n"
    records = (
        spark.read.options(**DIALECT, lineSep=line_sep, enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
    row_index = monotonically_increasing_id() % _ROWS_PER_TASK
    return records.withColumns({"_file": input_file_name(), "_place": row_index})


def _add_row_ids_in_file_order(records: DataFrame, row_column: str) -> DataFrame:
    """Assign row IDs by dividing the bigint range among the files and adding each row's index to its file's offset."""
    paths = sorted(records.inputFiles())
    offset_rows = [(path, i * (2**63 // len(paths))) for i, path in enumerate(paths)]
    file_offsets = create_small_dataframe(
        records.sparkSession, offset_rows, "_file string, _start bigint"
    )
    offset = coalesce(
        "_start", raise_error(concat(lit("read a file that was not listed: "), "_file"))
    )
    return (
        records.join(file_offsets, "_file", "left")
        .withColumn(row_column, offset + col("_place"))
        .drop("_start")
    )
