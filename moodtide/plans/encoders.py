"""Jobs that train a classification head on a neural text encoder and score comments with an encoder."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.models.encoder import Encoder, EncoderClassifier, fit_head
from moodtide.models.epochs import WEIGHT_DECAY
from moodtide.models.saved import load_classifier
from moodtide.operators import labelled
from moodtide.operators.crawl import Crawl
from moodtide.plans.scoring import score_section
from moodtide.plans.training import publish_test_results
from moodtide.session import resolve_output_dir
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import publish


def encoder_head_training(
    spark: SparkSession,
    data_dir: str,
    encoder: str,
    output: str | None = None,
    weight_decay: float = WEIGHT_DECAY,
) -> DataFrame:
    """Train an eight-emotion head on a pretrained encoder, save it as ``encoder_head`` and predict the test split.

    The encoder's layers are frozen, so each text is encoded only once.
    """
    texts = Inputs(spark, data_dir).labelled_texts()
    output = resolve_output_dir(spark, output)
    encoder_model = Encoder(spark, encoder)
    head = fit_head(
        encoder_model.encode(labelled.remap_labels(texts, "train"), "text"),
        weight_decay,
    )
    classifier = EncoderClassifier(
        encoder_model, publish(head, f"{output}/encoder_head")
    )
    return publish_test_results(
        classifier.with_logits(labelled.remap_labels(texts, "test"), "text"), output
    )


def encoder_comment_scoring(
    spark: SparkSession,
    data_dir: str,
    encoder: str,
    head: str | None = None,
    output: str | None = None,
    section: str | None = None,
    threshold: float = COMMENT_THRESHOLD,
) -> DataFrame:
    """Score all comments with a fine-tuned encoder and write them to ``scored_comments``.

    ``head`` is the table saved by :func:`encoder_head_training`. It is optional if the encoder outputs eight logits.
    """
    classifier = load_classifier(spark, head, encoder)
    scored = score_section(
        Crawl.read(Inputs(spark, data_dir)), classifier, section, threshold
    )
    return publish(scored, f"{resolve_output_dir(spark, output)}/scored_comments")
