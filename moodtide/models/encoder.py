"""Classifiers built on a neural text encoder exported to ONNX.

An encoder is a directory with ``tokenizer.json`` and ``model.onnx``. The model takes ``input_ids`` and
``attention_mask``. Its first output has either one vector per text or one per token, in which case the
first token's vector is used. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    raise_error,
    size,
    when,
)

from moodtide import emotions
from moodtide.functions.text import MAX_TOKENS
from moodtide.models import batches
from moodtide.models.token_model import BIAS_TOKEN, TokenModel
from moodtide.session import materialize, get_checkpoint_dir, create_small_dataframe
from moodtide.sources import files
from moodtide.sources.schemas import EMOTION_MODEL

INFERENCE_BATCH_SIZE = 32
MAX_FEATURES = 16_384
# Bias magnitude for an emotion whose training labels are all positive or all negative.
SATURATED_LOGIT = 20.0
PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


class Encoder:
    """Runs ONNX inference on texts. Model files are fetched once per executor and loaded once per task."""

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        max_tokens: int = MAX_TOKENS,
        batch_size: int = INFERENCE_BATCH_SIZE,
    ):
        self.tokenizer_file = _distribute_file(spark, f"{model_dir}/tokenizer.json")
        self.network_file = _distribute_file(spark, f"{model_dir}/model.onnx")
        self.fingerprint = (
            f"{files.fingerprint(spark, f'{model_dir}/model.onnx')} {max_tokens}"
        )
        self.max_tokens = max_tokens
        self.batch_size = batch_size

    def encode(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the model output for each text as ``features``.

        Inference costs far more than a shuffle, so the rows are first rebalanced across partitions.
        """

        @arrow_udf("array<float>")
        def encode_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, onnx_session = self._load()
            for texts in text_batches:
                id_lists = [
                    tokenizer.encode(text or "").ids for text in texts.to_pylist()
                ]
                yield batches.matrix_to_lists(self._run(onnx_session, id_lists))

        return df.hint("rebalance").withColumn("features", encode_texts(text_column))

    def _load(self):
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(self.tokenizer_file))
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        providers = [
            name for name in PROVIDERS if name in onnxruntime.get_available_providers()
        ]
        return tokenizer, onnxruntime.InferenceSession(
            SparkFiles.get(self.network_file), options, providers
        )

    def _run(self, onnx_session, id_lists: list[list[int]]) -> np.ndarray:
        """Return one vector per text. Texts are batched by length to minimise padding."""
        lengths = np.array([len(ids) for ids in id_lists])
        order = np.argsort(lengths, kind="stable")
        inputs = onnx_session.get_inputs()
        fixed_length = inputs[0].shape[1]
        vectors = []
        for start in range(0, len(order), self.batch_size):
            batch = order[start : start + self.batch_size]
            seq_length = (
                fixed_length
                if isinstance(fixed_length, int)
                else max(lengths[batch].max(), 1)
            )
            mask = np.arange(seq_length) < lengths[batch, np.newaxis]
            ids = np.zeros(mask.shape, dtype=np.int64)
            ids[mask] = [token for row in batch for token in id_lists[row]]
            input_tensors = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": 0 * ids,
            }
            output = onnx_session.run(
                None, {node.name: input_tensors[node.name] for node in inputs}
            )[0]
            vectors.append(
                (output[:, 0] if output.ndim == 3 else output).astype(np.float32)
            )
        return np.concatenate(vectors)[np.argsort(order)]


class EncoderClassifier:
    """An encoder with a trained classification ``head``, which is optional if the model outputs eight logits.

    A head has the same schema as a token-weight model, with one row per encoder feature and one for the bias.
    """

    def __init__(self, encoder: Encoder, head: DataFrame | None = None):
        self.encoder = encoder
        self.head = head

    def fingerprint(self) -> str:
        head_fingerprint = (
            "" if self.head is None else TokenModel.from_table(self.head).fingerprint()
        )
        return f"{self.encoder.fingerprint} {head_fingerprint}"

    def with_logits(self, df: DataFrame, text_column: str) -> DataFrame:
        if self.head is None:
            missing_head_error = raise_error(
                "the network does not end in one logit per emotion, so it needs a head"
            )
            encoder_output = col("features").cast("array<double>")
            logits = when(size("features") == emotions.COUNT, encoder_output).otherwise(
                missing_head_error
            )
        else:
            logits = _head_logits(self.head)
        return (
            self.encoder.encode(df, text_column)
            .withColumn("logits", logits)
            .drop("features")
        )


def fit_head(encoded: DataFrame, weight_decay: float) -> DataFrame:
    """Fit a head with one logistic regression per emotion, on rows with ``features`` and ``emotion_ids``."""
    examples = materialize(
        encoded.select(
            array_to_vector(col("features")).alias("features"), "emotion_ids"
        )
    )
    if examples.isEmpty():
        raise ValueError("there are no labelled texts to train a head on")
    weight_columns = []
    for emotion_id in emotions.IDS:
        labelled = examples.withColumn(
            "label", array_contains("emotion_ids", emotion_id).cast("double")
        )
        model = LogisticRegression(regParam=weight_decay).fit(labelled)
        weight_columns.append(
            [
                *model.coefficients.toArray(),
                np.clip(model.intercept, -SATURATED_LOGIT, SATURATED_LOGIT),
            ]
        )
    return create_small_dataframe(
        encoded.sparkSession,
        zip(_row_names(len(weight_columns[0]) - 1), *weight_columns),
        EMOTION_MODEL,
    )


def _row_names(n_features: int) -> list[str]:
    return [*(f"<feature {i}>" for i in range(n_features)), BIAS_TOKEN]


def _head_logits(head: DataFrame) -> Column:
    n_features = head.count() - 1
    if n_features > MAX_FEATURES:
        raise ValueError(
            f"a head may have {MAX_FEATURES} features, but this one has {n_features}"
        )
    weights = {token: values for token, *values in head.collect()}
    if weights.keys() != set(_row_names(n_features)):
        raise ValueError("the weight table is not the head of an encoder")
    matrix = np.array([weights[name] for name in _row_names(n_features)])

    @arrow_udf("array<double>")
    def compute_logits(features: pa.Array) -> pa.Array:
        return batches.matrix_to_lists(
            batches.to_matrix(features) @ matrix[:-1] + matrix[-1]
        )

    return compute_logits("features")


def _distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to the executors under a unique name, since Spark identifies added files by name alone."""
    name = f"{uuid.uuid4().hex}-{path.rsplit('/', 1)[1]}"
    spark.sparkContext.addFile(
        files.copy(spark, path, f"{get_checkpoint_dir(spark)}/{name}")
    )
    return name
