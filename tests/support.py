"""Test helpers for writing input tables, running SQL over them and comparing rows."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtide.session import create_small_dataframe
from moodtide.sources import files, schemas
from moodtide.sources.tables import Table


def to_arrow_table(records, schema):
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, record)) for record in records],
        to_arrow_schema(spark_schema),
    )


def write_inputs(data_dir, **tables):
    for name, records in tables.items():
        pq.write_table(
            to_arrow_table(records, getattr(schemas, name.upper())),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression over the column ``value`` and return the results in the order of ``values``."""
    result_df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(expression.alias("result"))
    return [row["result"] for row in rows(result_df)]


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def stored(spark, output_dir, table_name):
    return Table(spark, f"{output_dir}/{table_name}").read()


def rows(result):
    """Convert a DataFrame, Arrow table or list to a list of dicts with timezone-naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [
        {name: _strip_timezone(value) for name, value in row.items()} for row in result
    ]


def index_by_key(result, *key_columns):
    """Index rows by ``key_columns`` and assert that the keys are unique. Composite keys are tuples."""
    records = rows(result)
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in records
    }
    assert len(rows_by_key) == len(records)
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        assert _is_close(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def _strip_timezone(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    def mask_floats(value):
        return (
            list(map(mask_floats, value))
            if isinstance(value, list)
            else None if isinstance(value, float) else value
        )

    return repr(mask_floats(list(row.values())))


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_commit_failure(monkeypatch, table_name, after=False):
    """Fail the table's next update once its data is written: just before the commit, or just after if ``after``."""
    original_create = files.create

    def create_or_fail(spark, path, content):
        if f"/{table_name}/_commits/" not in path:
            return original_create(spark, path, content)
        monkeypatch.setattr(files, "create", original_create)
        if after:
            original_create(spark, path, content)
        raise Stopped(table_name)

    monkeypatch.setattr(files, "create", create_or_fail)
