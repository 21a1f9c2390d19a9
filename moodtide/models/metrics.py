"""Multi-label classification metrics, derived from confusion counts aggregated in a single pass.

Division by zero returns 0, and a row of nulls represents an empty group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, count, count_if, desc, explode

from moodtide import emotions
from moodtide.functions import scores
from moodtide.functions.labels import count_by_emotion, emotion_array, explode_emotions

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")

# SQL for the true positive, predicted positive and actual positive counts of ``emotion_id`` in a confusion row.
_COUNT_EXPRS = tuple(
    f"zeroifnull({name}[emotion_id])" for name in ("hits", "predictions", "truths")
)


def confusion_counts(texts: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate confusion counts per group from ``emotion_ids`` (the ground truth) and ``predicted_ids``.

    ``hits`` (true positives), ``predictions`` and ``truths`` are arrays with one count per emotion. The ``samples_*``
    scores, ``jaccard`` and ``hamming_loss`` are averaged over texts, as is ``loss`` if that column is present.
    """
    tp = "size(hit_ids)"
    predicted = "size(predicted_ids)"
    actual = "size(emotion_ids)"
    sample_metrics = {
        f"samples_{name}": score
        for name, score in _metric_exprs(tp, predicted, actual).items()
    }
    sample_metrics["jaccard"] = _safe_divide_sql(tp, f"{predicted} + {actual} - {tp}")
    sample_metrics["hamming_loss"] = (
        f"({predicted} + {actual} - 2 * {tp}) / {emotions.COUNT}"
    )
    if "loss" in texts.columns:
        sample_metrics["loss"] = "loss"
    return (
        texts.withColumn("hit_ids", array_intersect("emotion_ids", "predicted_ids"))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n_texts"),
            count_by_emotion("hit_ids").alias("hits"),
            count_by_emotion("predicted_ids").alias("predictions"),
            count_by_emotion("emotion_ids").alias("truths"),
            *(
                F.expr(f"avg({expr}) AS {name}")
                for name, expr in sample_metrics.items()
            ),
        )
    )


def evaluate(
    scored: DataFrame,
    *group_columns: str,
    threshold: float | str = emotions.EVALUATION_THRESHOLD,
) -> DataFrame:
    """Compute :func:`confusion_counts` and the mean cross-entropy for texts with ``emotion_ids`` and ``logits``."""
    with_loss = scored.withColumns(
        {
            "probs": scores.logits_to_probabilities("logits"),
            "loss": scores.cross_entropy("logits", "emotion_ids"),
        }
    )
    return confusion_counts(
        with_loss.withColumn("predicted_ids", scores.predicted_ids("probs", threshold)),
        *group_columns,
    )


def metrics_by_emotion(counts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each confusion row into one row per emotion, with TP, FP, FN, TN, precision, recall and F1."""
    tp, predicted, actual = _COUNT_EXPRS
    confusion_exprs = {
        "tp": tp,
        "fp": f"{predicted} - {tp}",
        "fn": f"{actual} - {tp}",
        "tn": f"zeroifnull(n_texts) - {predicted} - {actual} + {tp}",
    }
    exploded = counts.withColumn("emotion_id", explode(emotion_array("{id}")))
    return exploded.selectExpr(
        *passthrough_columns,
        "emotion_id",
        *_alias_exprs(confusion_exprs | _metric_exprs(*_COUNT_EXPRS)),
    )


def threshold_curves(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per emotion at each integer ``threshold_pct`` where they change.

    Expects ``emotion_ids`` and ``logits``. Texts are binned by percent first, so a window partition has at most 101 rows.
    """
    exploded_emotions = explode_emotions(
        threshold_pct="int(100 * probs[{id}])",
        is_true="array_contains(emotion_ids, {id})",
    )
    bins = (
        scored.withColumn("probs", scores.logits_to_probabilities("logits"))
        .select(exploded_emotions)
        .groupBy("emotion_id", "threshold_pct")
        .agg(count("*").alias("n_texts"), count_if("is_true").alias("n_true"))
    )
    emotion_window = Window.partitionBy("emotion_id")
    cumulative_window = emotion_window.orderBy(desc("threshold_pct"))
    counts = bins.withColumns(
        {
            "hits": F.sum("n_true").over(cumulative_window),
            "predictions": F.sum("n_texts").over(cumulative_window),
            "support": F.sum("n_true").over(emotion_window),
        }
    )
    metric_exprs = _alias_exprs(_metric_exprs("hits", "predictions", "support"))
    return counts.selectExpr("emotion_id", "threshold_pct", *metric_exprs, "support")


def classification_report(counts: DataFrame) -> DataFrame:
    """Explode each confusion row into twelve rows: one ``report_line`` per emotion and four averages.

    Each row has precision, recall, F1 and ``support``.
    """

    def report_line_sql(name: str, metric_exprs: dict[str, str], support: str) -> str:
        return f"struct({name} AS report_line, {', '.join(_alias_exprs(metric_exprs))}, bigint({support}) AS support)"

    def sum_over_emotions(expr: str) -> str:
        return f"aggregate(array{emotions.IDS}, 0D, (so_far, emotion_id) -> so_far + {expr})"

    emotion_metrics = _metric_exprs(*_COUNT_EXPRS)
    emotion_support = _COUNT_EXPRS[2]
    averages = {
        "micro avg": _metric_exprs(*map(sum_over_emotions, _COUNT_EXPRS)),
        "macro avg": {
            name: f"{sum_over_emotions(score)} / {emotions.COUNT}"
            for name, score in emotion_metrics.items()
        },
        "weighted avg": {
            name: _safe_divide_sql(
                sum_over_emotions(f"{score} * {emotion_support}"),
                sum_over_emotions(emotion_support),
            )
            for name, score in emotion_metrics.items()
        },
        "samples avg": {name: f"zeroifnull(samples_{name})" for name in METRIC_COLUMNS},
    }
    emotion_lines = f"transform(array{emotions.NAMES}, (name, emotion_id) -> {report_line_sql('name', emotion_metrics, emotion_support)})"
    average_lines = ", ".join(
        report_line_sql(f"'{name}'", exprs, sum_over_emotions(emotion_support))
        for name, exprs in averages.items()
    )
    return counts.selectExpr("*", f"inline({emotion_lines} || array({average_lines}))")


def loss_log(counts: DataFrame, *group_columns: str) -> DataFrame:
    """Pivot confusion rows by ``split`` into train and validation loss, plus validation Hamming loss and Jaccard."""
    return counts.groupBy(*group_columns).agg(
        F.expr("max(loss) FILTER (WHERE split = 'train') AS train_loss"),
        F.expr("max(loss) FILTER (WHERE split = 'validation') AS validation_loss"),
        F.expr("max(hamming_loss) FILTER (WHERE split = 'validation') AS hamming_loss"),
        F.expr("max(jaccard) FILTER (WHERE split = 'validation') AS jaccard"),
    )


def summary_report(scored: DataFrame) -> DataFrame:
    """Return the twelve-row classification report, with the overall Hamming loss and Jaccard index on each row."""
    report = classification_report(evaluate(scored)).fillna(
        0, ["hamming_loss", "jaccard"]
    )
    return report.select(
        "report_line", *METRIC_COLUMNS, "support", "n_texts", "hamming_loss", "jaccard"
    )


def _metric_exprs(tp: str, predicted: str, actual: str) -> dict[str, str]:
    f1_score = _safe_divide_sql(f"2 * {tp}", f"{predicted} + {actual}")
    return dict(
        zip(
            METRIC_COLUMNS,
            (_safe_divide_sql(tp, predicted), _safe_divide_sql(tp, actual), f1_score),
        )
    )


def _alias_exprs(exprs: dict[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"zeroifnull(try_divide({numerator}, {denominator}))"
