"""The token-weight classifier: a text's logit is the bias plus the weights of its tokens."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    try_add,
    zip_with,
)

from moodtide import emotions
from moodtide.functions import text
from moodtide.models import batches
from moodtide.operators.joins import lookup_join
from moodtide.session import materialize
from moodtide.sources.schemas import WEIGHT_COLUMNS

BIAS_TOKEN = "<bias>"

MAX_BROADCAST_BYTES = 128 * 2**20


class TokenModel:
    """A linear classifier backed by a table with a ``token`` and a ``weights`` array per row.

    The array length ``width`` is eight, or a multiple of eight to score several classifiers in one pass.
    A table within ``max_broadcast_bytes`` is broadcast, so texts are scored without a shuffle.
    A larger table is joined to the tokens instead, with the same result.
    """

    def __init__(
        self,
        vectors: DataFrame,
        width: int = emotions.COUNT,
        max_tokens: int | None = text.MAX_TOKENS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.vectors = vectors
        self.width = width
        self.max_tokens = max_tokens
        self.max_broadcast_bytes = max_broadcast_bytes

    @classmethod
    def from_table(cls, weights: DataFrame, **options) -> "TokenModel":
        """Build a model from the storage schema: ``token`` and one ``w_*`` column per emotion."""
        return cls(
            weights.select("token", array(*WEIGHT_COLUMNS).alias("weights")), **options
        )

    @classmethod
    def side_by_side(cls, tables: Sequence[DataFrame], **options) -> "TokenModel":
        """Concatenate saved classifiers into one model. Use :func:`slice_logits` to extract each one's logits."""
        indexed_tables = (
            table.select(
                "token",
                lit(index).alias("number"),
                array(*WEIGHT_COLUMNS).alias("weights"),
            )
            for index, table in enumerate(tables)
        )
        weights_by_index = map_from_entries(collect_list(struct("number", "weights")))
        slices = [
            coalesce(weights_by_index[index], _zeros(emotions.COUNT))
            for index in range(len(tables))
        ]
        vectors = (
            reduce(DataFrame.union, indexed_tables)
            .groupBy("token")
            .agg(concat(*slices).alias("weights"))
        )
        return cls(vectors, emotions.COUNT * len(tables), **options)

    def to_table(self, classifier_index: int = 0) -> DataFrame:
        """Return one classifier's weights in the storage schema."""
        offset = classifier_index * emotions.COUNT
        weights = (
            get("weights", offset + i).alias(name)
            for i, name in enumerate(WEIGHT_COLUMNS)
        )
        return self.vectors.select("token", *weights)

    def fingerprint(self) -> str:
        """Return a fingerprint of the weights and token limit, independent of the source path."""
        return f"{self._summary.digest} {self.max_tokens}"

    def with_logits(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the ``logits`` array for a text column. Null text is treated as empty."""
        if self._broadcast is None:
            return self._logits_by_join(df, text.tokens(text_column, self.max_tokens))
        # Passing one text per row and tokenizing in Arrow is cheaper than passing token arrays.
        tokenize = partial(batches.split_tokens, max_tokens=self.max_tokens)
        return df.withColumn(
            "logits",
            _logits_by_lookup(self._broadcast, make_valid_utf8(text_column), tokenize),
        )

    def with_token_logits(
        self, df: DataFrame, tokens: Column | str = "tokens"
    ) -> DataFrame:
        """Add the ``logits`` array for a column of token arrays."""
        if self._broadcast is None:
            return self._logits_by_join(df, tokens)
        return df.withColumn("logits", _logits_by_lookup(self._broadcast, tokens))

    def gradients(self, examples: DataFrame, n_examples: int) -> DataFrame:
        """Compute the per-token ``gradient`` of the mean cross-entropy from ``tokens`` and ``target``."""
        error_exprs = [
            f"1 / (1 + exp(-logits[{i}])) - target[{i % emotions.COUNT}] AS error_{i}"
            for i in range(self.width)
        ]
        occurrences = (
            self.with_token_logits(examples)
            .selectExpr("tokens", *error_exprs)
            .withColumn("token", explode(array_append("tokens", BIAS_TOKEN)))
        )
        mean_errors = (
            expr(f"sum(error_{i}) / {n_examples}") for i in range(self.width)
        )
        return occurrences.groupBy("token").agg(array(*mean_errors).alias("gradient"))

    @cached_property
    def _summary(self) -> Row:
        size_expr = (
            f"zeroifnull(sum(octet_length(token) + {8 * self.width})) AS n_bytes"
        )
        return self.vectors.selectExpr(
            size_expr, "bit_xor(xxhash64(token, weights)) AS digest"
        ).first()

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """The broadcast vocabulary and weights, or None if they exceed ``max_broadcast_bytes``."""
        if self._summary.n_bytes > self.max_broadcast_bytes:
            return None
        table = self.vectors.where("token != ''").toArrow()
        # Out-of-vocabulary tokens get index -1, which selects the trailing column of zeros.
        weights = np.zeros((self.width, len(table) + 1))
        if len(table):
            weights[:, :-1] = batches.to_matrix(table["weights"]).T
        vocabulary = pd.Index(table["token"].to_numpy())
        return self.vectors.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def _logits_by_join(self, df: DataFrame, tokens: Column | str) -> DataFrame:
        indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
        occurrences = indexed.select(
            "_row", posexplode(array_append(tokens, BIAS_TOKEN)).alias("at", "token")
        )
        token_weights = lookup_join(
            occurrences, self.vectors, "token", spread_by="_row"
        )
        # Sum in token position order so identical texts get identical floating-point results.
        ordered_weights = sort_array(collect_list(struct("at", "weights")))["weights"]
        weight_sums = aggregate(
            ordered_weights,
            _zeros(self.width),
            lambda acc, x: zip_with(acc, x, try_add),
        )
        logits = token_weights.groupBy("_row").agg(weight_sums.alias("logits"))
        scored = indexed.join(logits, "_row", "left").drop("_row")
        return scored.withColumn("logits", coalesce("logits", _zeros(self.width)))


def slice_logits(logits: Column | str, classifier_index: int) -> Column:
    """Extract one classifier's eight logits from a concatenated logits array."""
    return F.slice(logits, 1 + classifier_index * emotions.COUNT, emotions.COUNT)


def explode_by_classifier(scored: DataFrame, column: str, names: Sequence) -> DataFrame:
    """Explode concatenated ``logits`` into one row per classifier, with its name in ``column``."""
    structs = (
        struct(lit(name).alias(column), slice_logits("logits", i).alias("logits"))
        for i, name in enumerate(names)
    )
    return scored.select(
        *(name for name in scored.columns if name != "logits"), inline(array(*structs))
    )


def _zeros(width: int) -> Column:
    return array_repeat(lit(0.0), width)


def _logits_by_lookup(
    broadcast_model: Broadcast,
    column: Column | str,
    tokenize: Callable[[pa.Array], pa.Array] | None = None,
) -> Column:
    """Sum the broadcast weights over a column of token arrays, or of texts if ``tokenize`` is given."""

    @arrow_udf("array<double>")
    def token_logits(values: pa.Array) -> pa.Array:
        vocabulary, weights = broadcast_model.value
        token_lists = tokenize(values) if tokenize else values
        ids = batches.token_ids(token_lists, vocabulary)
        row_indices = batches.row_numbers(token_lists)
        (bias_index,) = vocabulary.get_indexer([BIAS_TOKEN])
        logits = [
            np.bincount(row_indices, coefs[ids], len(token_lists)) + coefs[bias_index]
            for coefs in weights
        ]
        return batches.matrix_to_lists(np.column_stack(logits))

    return token_logits(column)
