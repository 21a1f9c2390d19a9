"""Prepare the labelled dataset: map fine-grained labels to emotions and encode texts as training examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, size

from moodtide.functions import labels, text
from moodtide.functions.numbers import percent


def remap_labels(labelled: DataFrame, *splits: str) -> DataFrame:
    """Map labels to ``emotion_ids`` and drop texts with no emotion, optionally filtering to ``splits``."""
    if splits:
        labelled = labelled.filter(col("split").isin(*splits))
    return labelled.filter(labels.has_emotion("labels")).select(
        "text_id",
        "split",
        "text",
        col("labels").alias("original_labels"),
        labels.labels_to_emotion_ids("labels").alias("emotion_ids"),
    )


def encode(remapped: DataFrame, max_tokens: int = text.MAX_TOKENS) -> DataFrame:
    """Add the classifier's input ``tokens``, ``is_truncated`` and the multi-hot ``target``."""
    encoded = remapped.withColumn(
        "_runs", text.tokens("text", max_tokens=None)
    ).withColumns(
        {
            "tokens": F.slice("_runs", 1, max_tokens),
            "is_truncated": size("_runs") > max_tokens,
            "target": labels.multi_hot("emotion_ids"),
        }
    )
    return encoded.drop("_runs")


def compute_emotion_shares(remapped: DataFrame) -> DataFrame:
    """Return one row for each of the eight emotions, with ``n_texts`` and ``share_pct`` of all emotion instances."""
    counts = remapped.agg(
        labels.count_by_emotion("emotion_ids").alias("counts"),
        F.sum(size("emotion_ids")).alias("instances"),
    )
    exploded = counts.select(
        posexplode("counts").alias("emotion_id", "n_texts"), "instances"
    )
    return exploded.select(
        "emotion_id", "n_texts", percent("n_texts", "instances").alias("share_pct")
    )


def count_label_instances(labelled: DataFrame, *by: str) -> DataFrame:
    """Return ``n_instances`` per observed ``label_id``, including duplicates within a text's labels."""
    exploded = labelled.select(*by, explode("labels").alias("label_id")).filter(
        "label_id IS NOT NULL"
    )
    return exploded.groupBy(*by, "label_id").agg(count("*").alias("n_instances"))


def count_labels_per_text(labelled: DataFrame) -> DataFrame:
    """Return ``n_texts`` per observed ``n_labels`` for each ``label_set``: 'original' and 'remapped'."""
    joint_counts = labelled.groupBy(
        size(labels.drop_null_labels("labels")).alias("original"),
        size(labels.labels_to_emotion_ids("labels")).alias("remapped"),
    ).count()
    return (
        joint_counts.unpivot("count", ["original", "remapped"], "label_set", "n_labels")
        .filter("label_set = 'original' OR n_labels > 0")
        .groupBy("label_set", "n_labels")
        .agg(F.sum("count").alias("n_texts"))
    )
