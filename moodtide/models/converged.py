"""Fit token weights to convergence by minimising the mean cross-entropy plus an L2 penalty.

Each (emotion, weight decay) pair is an independent convex *problem*, and all problems share each
pass over the examples. Spark ML's ``LogisticRegression`` would need separate passes for each, and
the whole vocabulary in one process.

The weights of a bounded number of the most frequent tokens are broadcast and fitted with L-BFGS.
Any remaining weights stay in a DataFrame and are fitted using joins, alternating with the frequent
weights (block coordinate descent) until the gradient over all weights indicates convergence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    size,
    transform,
)

from moodtide import emotions
from moodtide.functions.labels import emotion_array
from moodtide.models import batches, lbfgs
from moodtide.models.mean_loss import MeanLoss
from moodtide.models.token_model import BIAS_TOKEN, TokenModel
from moodtide.session import materialize

MAX_BROADCAST_WEIGHTS = 4_000_000
TOLERANCE = 1e-5
MAX_ROUNDS = 200


@dataclass(frozen=True)
class ConvergedFit:
    """Fit result. ``objectives`` and ``biases`` have eight values per decay; None for single-class emotions."""

    model: TokenModel
    n_texts: int
    n_positive: list[int]
    n_tokens: int
    objectives: list[float | None]
    biases: list[float | None]


def fit_to_convergence(
    examples: DataFrame,
    weight_decays: Sequence[float],
    tolerance: float = TOLERANCE,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
) -> ConvergedFit:
    """Fit one classifier per weight decay in shared passes over rows with ``tokens`` and ``target``.

    ``tolerance`` is the approximate relative error of each final objective. The bias is not penalised.
    """
    if min(weight_decays) <= 0:
        raise ValueError(
            "weight decay must be positive: without it the minimum may not exist"
        )
    n_texts, n_positive = examples.agg(
        count("*"), emotion_array("count_if(target[{id}] > 0)")
    ).first()
    decays = np.repeat(np.array(weight_decays, dtype=float), emotions.COUNT)
    positive_rates = np.tile(n_positive, len(weight_decays)) / max(n_texts, 1)

    tokens = _token_statistics(examples, n_texts)
    n_tokens, tokens_per_text = tokens.agg(count("*"), F.sum("frequency")).first()
    max_broadcast_tokens = max(max_broadcast_weights // len(decays), 1)
    # Fewer than N tokens can each exceed 1/N of all occurrences, so this cutoff respects the broadcast limit.
    is_frequent = col("frequency") > (
        0
        if n_tokens <= max_broadcast_tokens
        else tokens_per_text / max_broadcast_tokens
    )
    frequent = _FrequentWeights(
        tokens.where(is_frequent), n_texts, decays, positive_rates, tolerance
    )
    if n_tokens <= max_broadcast_tokens:
        objectives, model = frequent.fit(examples), TokenModel(
            frequent.vectors(), len(decays)
        )
    else:
        objectives, model = _fit_alternating(
            examples, frequent, tokens.where(~is_frequent)
        )

    problems = range(len(decays))
    biases = [
        float(frequent.weights[i, -1]) if i in objectives else None for i in problems
    ]
    return ConvergedFit(
        model,
        n_texts,
        n_positive,
        n_tokens,
        [objectives.get(i) for i in problems],
        biases,
    )


def _token_statistics(examples: DataFrame, n_texts: int) -> DataFrame:
    """Compute each token's mean occurrences per text and an upper bound on its contribution to the loss curvature."""
    occurrences = examples.select(
        explode("tokens").alias("token"), size("tokens").alias("length")
    )
    return materialize(
        occurrences.groupBy("token").agg(
            (count("*") / n_texts).alias("frequency"),
            (F.sum("length") / (4 * n_texts)).alias("curvature"),
        )
    )


class _FrequentWeights:
    """Weight matrix for the frequent tokens, with one row per problem and the bias in the last column.

    ``decays`` holds each problem's weight decay, and the ``shares`` attribute its fraction of positive examples.
    """

    def __init__(
        self,
        tokens: DataFrame,
        n_texts: int,
        decays: np.ndarray,
        positive_rates: np.ndarray,
        tolerance: float,
    ):
        token_table = tokens.select("token", "frequency").toArrow().sort_by("token")
        self.spark = tokens.sparkSession
        self.n_texts = n_texts
        self.decays = decays
        self.shares = positive_rates
        self.tolerance = tolerance
        self.vocabulary = pd.Index([*token_table["token"].to_pylist(), BIAS_TOKEN])
        self.frequencies = np.append(token_table["frequency"].to_numpy(), 1.0)
        self.weights = np.zeros((len(decays), len(self.vocabulary)))
        self.weights[:, -1] = np.log(positive_rates + 1e-9) - np.log(
            1 - positive_rates + 1e-9
        )

    def fit(self, examples: DataFrame) -> dict[int, float]:
        """Solve each problem that has a finite minimum, and return the objective values by problem index."""
        is_penalised = self.vocabulary != BIAS_TOKEN
        searches = {}
        for problem, (decay, positive_rate) in enumerate(zip(self.decays, self.shares)):
            if 0 < positive_rate < 1:
                penalties = decay * is_penalised
                curvatures = positive_rate * (1 - positive_rate) * self.frequencies
                searches[problem] = lbfgs.search(
                    self.weights[problem], penalties, curvatures, self.tolerance
                )
        results = lbfgs.run_batched_searches(
            searches, MeanLoss(examples, self.n_texts, self.vocabulary).evaluate
        )
        for problem, (_, weights) in results.items():
            self.weights[problem] = weights
        return {
            problem: float(objective) for problem, (objective, _) in results.items()
        }

    def vectors(self) -> DataFrame:
        table = pa.table(
            {
                "token": self.vocabulary,
                "weights": batches.matrix_to_lists(self.weights.T),
            }
        )
        return materialize(self.spark.createDataFrame(table))


def _fit_alternating(
    examples: DataFrame, frequent: _FrequentWeights, rare_tokens: DataFrame
) -> tuple[dict[int, float], TokenModel]:
    """Alternate between fitting the frequent weights and taking a conservative gradient step on the rare ones.

    A rare token's loss curvature is small relative to the penalty's, so one step nearly reaches its optimum.
    """
    decays = frequent.decays
    n_problems = len(frequent.decays)
    decay = lit(decays.tolist())
    penalised_gradients = transform(
        "weights", lambda weight, i: get("gradient", i) + get(decay, i) * weight
    )
    updated_weights = transform(
        "weights",
        lambda weight, i: weight
        - get("slopes", i) / (get(decay, i) + col("curvature")),
    )

    def half_squared_norms(column: str) -> Column:
        return array(
            *(expr(f"sum(pow({column}[{i}], 2)) / 2") for i in range(n_problems))
        )

    rare_tokens = rare_tokens.withColumn("weights", array_repeat(lit(0.0), n_problems))
    for _ in range(MAX_ROUNDS):
        rare_vectors = rare_tokens.select("token", "weights")
        objectives = frequent.fit(
            TokenModel(rare_vectors, n_problems).with_token_logits(examples)
        )
        model = TokenModel(frequent.vectors().union(rare_vectors), n_problems)
        gradients = model.gradients(examples, frequent.n_texts)
        rare_tokens = materialize(
            rare_tokens.join(gradients, "token")
            .withColumn("slopes", penalised_gradients)
            .drop("gradient")
        )

        weight_terms, gradient_terms = map(
            np.array,
            rare_tokens.agg(
                half_squared_norms("weights"), half_squared_norms("slopes")
            ).first(),
        )
        rare_penalties, optimality_gaps = decays * weight_terms, gradient_terms / decays
        objectives = {
            i: value + float(rare_penalties[i]) for i, value in objectives.items()
        }
        if all(
            optimality_gaps[i] <= frequent.tolerance * value
            for i, value in objectives.items()
        ):
            return objectives, model
        rare_tokens = rare_tokens.withColumn("weights", updated_weights)
    raise RuntimeError(
        f"the weights of rare tokens did not converge in {MAX_ROUNDS} turns"
    )
