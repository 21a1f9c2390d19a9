"""Score texts with any classifier."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from moodtide import emotions
from moodtide.functions import labels, scores, text
from moodtide.models import batches
from moodtide.operators.crawl import Crawl


class Classifier(Protocol):
    def with_logits(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``logits``: an array with one double per emotion."""

    def fingerprint(self) -> str:
        """Return a string that changes whenever the logits may change, used to detect stale stored results."""


@dataclass(frozen=True)
class CustomClassifier:
    """Adapter for an arbitrary Python model.

    ``load`` runs once per task and returns a function that maps n texts to n x 8 logits.
    Bump ``version`` whenever the model changes.
    """

    load: Callable[[], Callable[[list[str]], np.ndarray]]
    version: str = "1"

    def fingerprint(self) -> str:
        return f"custom {self.version}"

    def with_logits(self, df: DataFrame, text_column: str) -> DataFrame:
        @arrow_udf("array<double>")
        def custom_logits(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = self.load()
            for texts in text_batches:
                logits = np.asarray(
                    predict(texts.fill_null("").to_pylist()), dtype=float
                )
                yield batches.matrix_to_lists(
                    logits.reshape(len(texts), emotions.COUNT)
                )

        return df.withColumn("logits", custom_logits(text_column))


def with_probabilities(
    df: DataFrame, classifier: Classifier, text_column: str = "content"
) -> DataFrame:
    """Add ``pred_probs``: the eight probabilities in emotion id order."""
    scored = classifier.with_logits(df, text_column)
    return scored.withColumn(
        "pred_probs", scores.logits_to_probabilities("logits")
    ).drop("logits")


def with_predictions(
    comments: DataFrame,
    classifier: Classifier,
    threshold: float = emotions.COMMENT_THRESHOLD,
) -> DataFrame:
    """Add ``pred_probs`` and ``pred_labels`` for the comments' ``content``."""
    scored = with_probabilities(comments, classifier)
    return scored.withColumn(
        "pred_labels", scores.predicted_labels("pred_probs", threshold)
    )


def score_crawl(
    crawl: Crawl, classifier: Classifier, section: str | None = None
) -> Crawl:
    """Add ``pred_probs`` to a crawl's comments before any shuffle, optionally filtering to one section."""
    if section is not None:
        crawl = crawl.in_section(section).narrowed()
    return crawl.with_comments(with_probabilities(crawl.comments, classifier))


def score_requests(
    requests: DataFrame,
    classifier: Classifier,
    threshold: float = emotions.REQUEST_THRESHOLD,
) -> DataFrame:
    """Return one probability row per emotion for each ``request_id`` with non-blank ``text``.

    Retried requests are deduplicated. All eight rows include the stripped text and the active emotions.
    """
    stripped = requests.select("request_id", text.strip("text").alias("text"))
    scored = with_probabilities(
        stripped.filter("text != ''").distinct(), classifier, "text"
    )
    active_emotions = labels.emotion_names(
        scores.predicted_ids("pred_probs", threshold)
    )
    exploded = scored.withColumn("active_emotions", active_emotions).select(
        "*", labels.explode_emotions(emotion="'{name}'", probability="pred_probs[{id}]")
    )
    return exploded.select(
        "request_id",
        "emotion_id",
        "emotion",
        "probability",
        (col("probability") >= threshold).alias("is_active"),
        "text",
        "active_emotions",
    )
