"""Convert a classifier's eight logits to probabilities, labels and losses.

Columns are passed by name. A threshold is either a number or a column name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    expr,
    inline,
    lit,
    when,
)

from moodtide import emotions
from moodtide.functions.labels import emotion_array, for_each_emotion


def logits_to_probabilities(logits: str) -> Column:
    return emotion_array(f"1 / (1 + exp(-get({logits}, {{id}})))")


def explode_thresholds() -> Column:
    """Explode each row into one row per configured threshold, with ``threshold_pct`` and ``threshold`` columns."""
    structs = (
        f"struct({pct} AS threshold_pct, {pct} / 100 AS threshold)"
        for pct in emotions.THRESHOLD_PERCENTS
    )
    return inline(array(*map(expr, structs)))


def threshold_flags(probs: str, threshold: float | str) -> Column:
    """Return a boolean array indicating whether each emotion's probability meets the threshold."""
    return emotion_array(_meets_threshold_sql(probs, threshold))


def predicted_ids(probs: str, threshold: float | str) -> Column:
    """Return the ids of the emotions that meet the threshold, in ascending order."""
    return array_remove(
        emotion_array(f"IF({_meets_threshold_sql(probs, threshold)}, {{id}}, -1)"), -1
    )


def predicted_labels(probs: str, threshold: float | str) -> Column:
    """Return the Korean names of the emotions that meet the threshold, or ``['other']`` if none does."""
    names = array_remove(
        emotion_array(
            f"IF({_meets_threshold_sql(probs, threshold)}, '{{korean}}', '')"
        ),
        "",
    )
    return when(
        array_contains(threshold_flags(probs, threshold), True), names
    ).otherwise(lit([emotions.OTHER]))


def cross_entropy(logits: str, emotion_ids: str) -> Column:
    """Compute per-row binary cross-entropy, averaged over all emotions. Numerically stable for extreme logits."""
    logit = f"get({logits}, {{id}})"
    negative_margin = f"IF(array_contains({emotion_ids}, {{id}}), -{logit}, {logit})"
    losses = for_each_emotion(
        f"greatest({negative_margin}, 0) + log1p(exp(-abs({logit})))"
    )
    return expr(f"({' + '.join(losses)}) / {emotions.COUNT}")


def _meets_threshold_sql(probs: str, threshold: float | str) -> str:
    return f"get({probs}, {{id}}) >= double({threshold})"
