"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtide.llm import arrays
from moodtide.operators.joins import sparse_join
from moodtide.session import resolve_output_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_GROUP_BYTES = 16 << 20
SUM_COLUMNS = 32


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory, clean up its shuffle files and read it back.

    Unlike a checkpoint, the table is compressed, has a known size and supports column pruning.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def row_key() -> Column:
    """Build ``row``, a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("row")


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), text_or_empty().alias("text"))


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key and the input columns, nested in ``doc`` to avoid collisions with operator columns."""
    return docs.select(row_key(), struct("*").alias("doc"))


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against ``rejected`` on the ``row`` key, preserving all document columns."""
    return sparse_join(
        keyed_documents(docs), materialize(rejected.select("row")), "row", "left_anti"
    ).select("doc.*")


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` computes for each chunk of texts."""
    output_schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, chunk_bytes):
            columns = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, output_schema)


def sum_over_chunks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate rows with a ``text`` column into an array of ``shape``, calling ``accumulate(total, chunk)`` per chunk.

    Each task computes a partial sum. Spark combines these slice by slice, so only the total is collected to the driver.
    """
    size = math.prod(shape)
    n_slices = math.ceil(size / SUM_COLUMNS)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = np.zeros((n_slices, SUM_COLUMNS))
        for chunk in arrays.iter_chunks(batches):
            accumulate(slices.ravel()[:size].reshape(shape), chunk)
        nonzero_ids = np.flatnonzero(slices.any(axis=1))
        values = arrays.to_list_array(
            slices[nonzero_ids].ravel(), SUM_COLUMNS * np.arange(len(nonzero_ids) + 1)
        )
        yield pa.record_batch({"slice": nonzero_ids, "values": values})

    sums = array(*(F.sum(col("values")[i]) for i in range(SUM_COLUMNS)))
    partial_sums = df.mapInArrow(sum_partition, "slice long, values array<double>")
    collected = partial_sums.groupBy("slice").agg(sums.alias("values")).toArrow()
    total = np.zeros((n_slices, SUM_COLUMNS))
    total[collected["slice"].to_numpy()] = arrays.flatten_lists(collected["values"])[
        0
    ].reshape(-1, SUM_COLUMNS)
    return total.ravel()[:size].reshape(shape)
