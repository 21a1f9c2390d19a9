"""Training metrics logging and best-epoch selection."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from moodtide.models import metrics
from moodtide.session import materialize
from moodtide.sources.tables import Table


def select_best_epoch(
    epoch_weights: Iterable[DataFrame],
    score_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Log each epoch's metrics to ``training_log``, save the best weights as ``best_model`` and return them.

    ``score_fn`` takes weights and returns the train and validation texts with ``split``, ``emotion_ids``
    and ``logits``. Each epoch logs the twelve classification report rows of the validation split, each
    with the epoch's losses. If the validation split is empty, the last epoch is kept.
    """
    best_loss, best_model = math.inf, None
    for epoch, weights in enumerate(epoch_weights, start=1):
        counts = materialize(metrics.evaluate(score_fn(weights), "split"))
        losses = metrics.loss_log(counts).first()
        is_best = losses.validation_loss is None or losses.validation_loss < best_loss
        report = metrics.classification_report(
            counts.filter("split = 'validation'")
        ).select(
            lit(epoch).alias("epoch"),
            *(
                lit(value).cast("double").alias(name)
                for name, value in losses.asDict().items()
            ),
            lit(is_best).alias("is_new_best"),
            "report_line",
            *metrics.METRIC_COLUMNS,
            "support",
        )
        log_table = Table(weights.sparkSession, f"{output_dir}/training_log")
        (log_table.replace if epoch == 1 else log_table.append)(report)
        if is_best:
            best_loss = losses.validation_loss
            best_model = Table(
                weights.sparkSession, f"{output_dir}/best_model"
            ).replace(weights)
    if best_model is None:
        raise RuntimeError("no epoch ended with a finite validation loss")
    return best_model.read()
