"""Compute the mean cross-entropy and its gradient for several weight vectors in one pass over the examples."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from moodtide import emotions
from moodtide.models import batches
from moodtide.session import materialize

# Each task returns a full gradient, so it needs enough examples to justify that overhead.
EXAMPLES_PER_TASK = 25_000
TASKS_PER_BLOCK = 8

# Sums are serialised as binary blocks of doubles to avoid per-element processing in the JVM.
SUMS_SCHEMA = "number bigint, block bigint, sums binary"


class MeanLoss:
    """Loss over examples with ``tokens`` and ``target``, encoded once against a vocabulary that ends with the bias.

    Weight vectors are keyed by index, and vector i predicts emotion i modulo eight. If the examples have
    ``logits`` (one per vector), they are added as fixed offsets for the out-of-vocabulary tokens.
    """

    def __init__(self, examples: DataFrame, n_examples: int, vocabulary: pd.Index):
        self.context = examples.sparkSession.sparkContext
        self.n_examples = n_examples
        self.n_tasks = max(
            1,
            min(
                math.ceil(n_examples / EXAMPLES_PER_TASK),
                self.context.defaultParallelism,
            ),
        )
        ids = _lookup_token_ids(self.context.broadcast(vocabulary)).alias("ids")
        passthrough_columns = [
            name for name in ("target", "logits") if name in examples.columns
        ]
        self.examples = materialize(
            examples.select(ids, *passthrough_columns).repartition(self.n_tasks)
        )

    def evaluate(
        self, vectors: dict[int, np.ndarray]
    ) -> dict[int, tuple[float, np.ndarray]]:
        """Return the loss and gradient at each weight vector."""
        broadcast_vectors = self.context.broadcast(vectors)
        # Split the partial sums into more blocks as the task count grows, to keep each aggregation group small.
        n_blocks = math.ceil(self.n_tasks / TASKS_PER_BLOCK)

        def aggregate_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {
                vector_id: np.zeros(len(weights) + 1)
                for vector_id, weights in broadcast_vectors.value.items()
            }
            for batch in record_batches:
                for vector_id, batch_sums in _gradient_and_loss_sums(
                    batch, broadcast_vectors.value
                ):
                    sums[vector_id] += batch_sums
            for vector_id, values in sums.items():
                blocks = [block.tobytes() for block in np.array_split(values, n_blocks)]
                yield pa.record_batch(
                    {
                        "number": [vector_id] * n_blocks,
                        "block": range(n_blocks),
                        "sums": blocks,
                    }
                )

        block_sums = self.examples.mapInArrow(aggregate_partition, SUMS_SCHEMA)
        if self.n_tasks > 1:
            block_sums = block_sums.groupBy("number", "block").applyInArrow(
                _sum_blocks, SUMS_SCHEMA
            )
        packed = block_sums.toArrow().sort_by(
            [("number", "ascending"), ("block", "ascending")]
        )["sums"]
        broadcast_vectors.destroy()
        means = _unpack_matrix(packed, len(vectors)) / self.n_examples
        return {
            vector_id: (mean[-1], mean[:-1])
            for vector_id, mean in zip(sorted(vectors), means)
        }


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    total = _unpack_matrix(blocks["sums"], len(blocks)).sum(axis=0)
    return blocks.select(["number", "block"])[:1].append_column(
        "sums", [[total.tobytes()]]
    )


def _unpack_matrix(packed: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist())).reshape(n_rows, -1)


def _lookup_token_ids(vocabulary: Broadcast) -> Column:
    @arrow_udf("array<int>")
    def encode_known_tokens(token_lists: pa.Array) -> pa.Array:
        ids = batches.token_ids(token_lists, vocabulary.value).astype(np.int32)
        row_indices = batches.row_numbers(token_lists)[ids >= 0]
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(token_lists) + 1)), ids[ids >= 0]
        )

    return encode_known_tokens("tokens")


def _gradient_and_loss_sums(
    batch: pa.RecordBatch, vectors: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each weight vector's token gradients, bias gradient and loss, in that order, summed over the batch."""
    ids = batch["ids"].flatten().to_numpy().astype(int)
    row_indices = batches.row_numbers(batch["ids"])
    targets = batches.to_matrix(batch["target"])
    for vector_id, weights in vectors.items():
        logits = np.bincount(row_indices, weights[ids], len(batch)) + weights[-1]
        if "logits" in batch.column_names:
            logits += batches.to_matrix(batch["logits"])[:, vector_id]
        target = targets[:, vector_id % emotions.COUNT]
        errors = batches.sigmoid(logits) - target
        loss = (np.logaddexp(0, logits) - target * logits).sum()
        yield vector_id, np.append(
            np.bincount(ids, errors[row_indices], len(weights) - 1),
            [errors.sum(), loss],
        )
