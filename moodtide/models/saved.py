"""Load a saved token-weight or encoder classifier."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from moodtide.models.encoder import Encoder, EncoderClassifier
from moodtide.models.scoring import Classifier
from moodtide.models.token_model import TokenModel
from moodtide.sources.inputs import Inputs
from moodtide.sources.schemas import EMOTION_MODEL
from moodtide.sources.tables import read_table


def load_classifier(
    spark: SparkSession, model: str | None = None, encoder: str | None = None
) -> Classifier:
    """Load a classifier from the ``model`` weight table, the ``encoder`` directory, or both.

    On its own, the table holds token weights. With an encoder, it holds the trained classification head.
    An encoder without a head must output eight logits.
    """
    if not model and not encoder:
        raise ValueError("name a model, an encoder or both")
    weights = read_table(spark, model, EMOTION_MODEL) if model else None
    return (
        EncoderClassifier(Encoder(spark, encoder), weights)
        if encoder
        else TokenModel.from_table(weights)
    )


@dataclass(frozen=True)
class SavedClassifier:
    """A job's paths for :func:`load_classifier`. Defaults to the model in the data directory if neither is set."""

    model: str | None = None
    encoder: str | None = None

    def load(self, inputs: Inputs) -> Classifier:
        model_path = (
            self.model if self.model or self.encoder else inputs.path("emotion_model")
        )
        return load_classifier(inputs.spark, model_path, self.encoder)
