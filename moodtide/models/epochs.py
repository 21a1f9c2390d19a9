"""Epoch-based training. Examples and weights stay in DataFrames throughout, so neither has a size limit.

Only per-token aggregates are shuffled, never the examples. Every update aggregates over all
examples, so the model does not depend on how they are partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    when,
    zeroifnull,
)

from moodtide import emotions
from moodtide.functions.labels import emotion_array, for_each_emotion
from moodtide.functions.scores import logits_to_probabilities
from moodtide.models.token_model import BIAS_TOKEN, TokenModel
from moodtide.session import materialize, create_small_dataframe
from moodtide.sources.schemas import WEIGHT_COLUMNS

WEIGHT_DECAY = 0.01

# Line search candidates. Co-occurring tokens all correct the same error, so a full Newton step may overshoot.
STEP_SIZES = (0.0, *(2.0**power for power in range(-7, 2)))


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``damping`` is added to each token's curvature to limit updates to rare tokens."""

    epochs: int = 3
    weight_decay: float = WEIGHT_DECAY
    damping: float = 4.0


def train_epochs(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Iterator[DataFrame]:
    """Yield the weights after each epoch over rows with ``tokens`` and ``target``.

    Each epoch computes a diagonal Newton step per token, picks the step size that minimises the loss for each
    emotion, and then applies weight decay to all weights except the bias.
    """
    n_examples, n_positive = examples.agg(
        count("*"), emotion_array("count_if(target[{id}] > 0)")
    ).first()
    log_odds = [math.log((n + 1) / (n_examples - n + 1)) for n in n_positive]
    model = TokenModel(
        create_small_dataframe(
            examples.sparkSession,
            [(BIAS_TOKEN, log_odds)],
            "token string, weights array<double>",
        )
    )
    decay_factor = when(col("token") == BIAS_TOKEN, 1.0).otherwise(
        1 - settings.weight_decay
    )
    for _ in range(settings.epochs):
        model_with_steps = _with_newton_steps(model, examples, settings.damping)
        updated_weights = (
            decay_factor
            * (get("weights", i) + step_size * get("weights", emotions.COUNT + i))
            for i, step_size in enumerate(
                _find_best_step_sizes(model_with_steps, examples)
            )
        )
        model = TokenModel(
            model_with_steps.vectors.select(
                "token", array(*updated_weights).alias("weights")
            )
        )
        yield model.to_table()


def run_full_batch_epoch(
    weights: DataFrame,
    examples: DataFrame,
    learning_rate: float = 1.0,
    weight_decay: float = WEIGHT_DECAY,
) -> DataFrame:
    """Run one full-batch gradient descent step. The vocabulary stays fixed and the bias is not decayed."""
    gradients = TokenModel.from_table(weights).gradients(
        examples, max(examples.count(), 1)
    )
    decay = when(col("token") == BIAS_TOKEN, 0.0).otherwise(weight_decay)
    updated_weights = (
        (
            col(name)
            - learning_rate * (zeroifnull(get("gradient", i)) + decay * col(name))
        ).alias(name)
        for i, name in enumerate(WEIGHT_COLUMNS)
    )
    return weights.join(gradients, "token", "left").select("token", *updated_weights)


def _with_newton_steps(
    model: TokenModel, examples: DataFrame, damping: float
) -> TokenModel:
    """Return a model whose vectors hold each token's eight weights followed by its eight Newton steps."""
    scored = model.with_token_logits(examples).withColumn(
        "p", logits_to_probabilities("logits")
    )
    occurrences = scored.selectExpr(
        "tokens",
        *for_each_emotion("target[{id}] - p[{id}] AS error_{id}"),
        *for_each_emotion("p[{id}] * (1 - p[{id}]) AS curvature_{id}"),
    ).withColumn("token", explode(array_append("tokens", BIAS_TOKEN)))
    step = emotion_array(
        f"sum(error_{{id}}) / (sum(curvature_{{id}}) + double({damping}))"
    )
    joined = (
        occurrences.groupBy("token")
        .agg(step.alias("steps"))
        .join(model.vectors, "token", "full")
    )
    weights_and_steps = (
        coalesce(name, emotion_array("0D")) for name in ("weights", "steps")
    )
    return TokenModel(
        materialize(
            joined.select("token", concat(*weights_and_steps).alias("weights"))
        ),
        2 * emotions.COUNT,
    )


def _find_best_step_sizes(
    model_with_steps: TokenModel, examples: DataFrame
) -> list[float]:
    """Find each emotion's step size with the lowest cross-entropy. Logits are linear in it, so one pass suffices."""
    trials = model_with_steps.with_token_logits(examples).withColumn(
        "share", explode(lit(list(STEP_SIZES)))
    )
    logit = f"logits[{{id}}] + share * logits[{emotions.COUNT} + {{id}}]"
    margins = trials.selectExpr(
        "share",
        *for_each_emotion(f"(1 - 2 * target[{{id}}]) * ({logit}) AS wrong_by_{{id}}"),
    )
    loss = emotion_array(
        "sum(greatest(wrong_by_{id}, 0) + log1p(exp(-abs(wrong_by_{id}))))"
    )
    losses = dict(sorted(margins.groupBy("share").agg(loss).collect()))
    return [
        min(losses, key=lambda step_size: losses[step_size][i], default=0.0)
        for i in emotions.IDS
    ]
