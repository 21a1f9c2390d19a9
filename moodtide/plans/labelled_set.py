"""Profile the labelled dataset and prepare it for training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    length,
    lit,
    map_from_arrays,
    nullifzero,
    row_number,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from moodtide import emotions
from moodtide.functions import labels
from moodtide.functions.numbers import percent
from moodtide.operators import distributions, labelled
from moodtide.session import materialize, resolve_output_dir
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import publish

EXCLUDED, UNMAPPED = "excluded", "unmapped"
PREVIEW_LENGTH = 50
MAX_LABEL_NAMES = 10_000


def labelled_set_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute size, text length and label statistics per split and overall, and write them to ``labelled_profile``.

    Medians are exact. They are computed from frequency counts, so individual lengths are never collected.
    """
    texts = Inputs(spark, data_dir).labelled_texts()
    frequencies = texts.groupBy(
        "split",
        zeroifnull(length("text")).alias("length"),
        size(labels.drop_null_labels("labels")).alias("labels"),
    ).count()
    stat_exprs = [
        expr(statistic)
        for name in ("length", "labels")
        for statistic in (
            f"sum({name} * count) / sum(count) AS mean_{name}",
            f"percentile({name}, 0.5, count) AS median_{name}",
            f"min({name}) AS min_{name}",
            f"max({name}) AS max_{name}",
        )
    ]
    text_stats = distributions.aggregate_with_total(
        frequencies, "split", zeroifnull(F.sum("count")).alias("n_texts"), *stat_exprs
    )
    label_stats = distributions.aggregate_with_total(
        labelled.count_label_instances(texts, "split"),
        "split",
        F.sum("n_instances").alias("label_instances"),
        count_distinct("label_id").alias("distinct_labels"),
        F.min("label_id").alias("lowest_label"),
        F.max("label_id").alias("highest_label"),
    )
    profile = text_stats.join(label_stats, "split", "left").fillna(
        0, ["label_instances", "distinct_labels"]
    )
    return publish(profile, f"{resolve_output_dir(spark, output)}/labelled_profile")


def labelled_set_remap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map fine-grained labels to the eight emotions and write the texts with at least one, partitioned by split."""
    remapped = labelled.remap_labels(Inputs(spark, data_dir).labelled_texts())
    return publish(
        remapped,
        f"{resolve_output_dir(spark, output)}/remapped_texts",
        partition_by="split",
    )


def training_example_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each remapped text as input tokens and a multi-hot target for the classifier."""
    examples = labelled.encode(
        labelled.remap_labels(Inputs(spark, data_dir).labelled_texts())
    )
    return examples.select("text_id", "split", "tokens", "is_truncated", "target")


def label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fine-grained labels by descending frequency, with their names and percentage shares.

    Label instances are aggregated first, so the unpartitioned windows process only one row per label.
    """
    inputs = Inputs(spark, data_dir)
    counts = labelled.count_label_instances(inputs.labelled_texts())
    return counts.join(inputs.source_labels(), "label_id", "left").select(
        "label_id",
        "label_name",
        "n_instances",
        percent("n_instances", F.sum("n_instances").over(Window.partitionBy())).alias(
            "share_pct"
        ),
        row_number()
        .over(Window.orderBy(desc("n_instances"), "label_id"))
        .alias("label_rank"),
    )


def label_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label instances per mapping target, so that unmapped labels are not dropped silently."""
    inputs = Inputs(spark, data_dir)
    source_label_ids = inputs.source_labels().select(col("label_id").cast("int"))
    label_counts = labelled.count_label_instances(inputs.labelled_texts()).join(
        source_label_ids, "label_id", "full"
    )
    fallback_target = when(
        col("label_id") == emotions.NO_EMOTION_LABEL, EXCLUDED
    ).otherwise(UNMAPPED)
    target = coalesce(
        labels.emotion_name(labels.emotion_id_of("label_id")), fallback_target
    )
    all_targets = spark.range(1).select(
        explode(lit([*emotions.NAMES, EXCLUDED, UNMAPPED])).alias("target")
    )
    return (
        label_counts.withColumn("target", target)
        .unionByName(all_targets, allowMissingColumns=True)
        .groupBy("target")
        .agg(
            sort_array(collect_list("label_id")).alias("label_ids"),
            count("label_id").cast("int").alias("n_labels"),
            zeroifnull(F.sum("n_instances")).alias("n_instances"),
        )
    )


def label_names_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each text's fine-grained labels and mapped emotions to names, for manual review of the mapping."""
    inputs = Inputs(spark, data_dir)
    label_rows = inputs.source_labels().take(MAX_LABEL_NAMES + 1)
    if len(label_rows) > MAX_LABEL_NAMES:
        raise ValueError(
            f"source_labels has over {MAX_LABEL_NAMES} rows and cannot be a list of label names"
        )
    names_by_id = map_from_arrays(
        lit([row.label_id for row in label_rows]).cast("array<bigint>"),
        lit([row.label_name for row in label_rows]).cast("array<string>"),
    )
    decoded = transform(
        labels.drop_null_labels("labels"),
        lambda label: try_element_at(names_by_id, label.cast("bigint")),
    )
    return inputs.labelled_texts().select(
        "text_id",
        "split",
        substring("text", 1, PREVIEW_LENGTH).alias("text_start"),
        array_compact(decoded).alias("label_names"),
        labels.emotion_names(labels.labels_to_emotion_ids("labels")).alias(
            "emotion_names"
        ),
    )


def text_length_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 50
) -> DataFrame:
    """Return a histogram of text lengths across all splits, with the mean length on every row."""
    texts = Inputs(spark, data_dir).labelled_texts()
    length_counts = materialize(
        texts.groupBy(
            lit(distributions.ALL).alias("split"),
            zeroifnull(length("text")).alias("length"),
        ).agg(count("*").alias("n_texts"))
    )
    bins = distributions.equal_width_histogram(
        length_counts, ["split"], "length", "n_texts", n_bins
    )
    return bins.drop("split").withColumnRenamed("mean", "mean_length")


def labels_per_text_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of labels per text, for both fine-grained labels and emotions."""
    counts = materialize(
        labelled.count_labels_per_text(Inputs(spark, data_dir).labelled_texts())
    )
    return distributions.fill_gaps(counts, ["label_set"], "n_labels", "n_texts")


def label_count_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Return equal-width histograms of fine-grained label and emotion counts per text, for an overlay plot."""
    counts = materialize(
        labelled.count_labels_per_text(Inputs(spark, data_dir).labelled_texts())
    )
    return distributions.equal_width_histogram(
        counts, ["label_set"], "n_labels", "n_texts", n_bins
    ).drop("mean")


def remap_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each split remains after dropping texts that map to none of the eight emotions."""
    n_emotions = nullifzero(size(labels.labels_to_emotion_ids("labels")))
    counts = (
        Inputs(spark, data_dir)
        .labelled_texts()
        .groupBy("split", n_emotions.alias("n_emotions"))
        .count()
    )
    n_original = expr("zeroifnull(sum(count))")
    n_remapped = expr("zeroifnull(sum(count) FILTER (WHERE n_emotions IS NOT NULL))")
    n_instances = expr("zeroifnull(sum(count * n_emotions))")
    return distributions.aggregate_with_total(
        counts,
        "split",
        n_original.alias("n_original"),
        n_remapped.alias("n_remapped"),
        percent(n_original - n_remapped, n_original).alias("reduction_pct"),
        n_instances.alias("emotion_instances"),
        try_divide(n_instances, n_remapped).alias("mean_emotions"),
        F.min("n_emotions").alias("min_emotions"),
        F.max("n_emotions").alias("max_emotions"),
    )


def emotion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled texts per emotion to identify underrepresented classes."""
    shares = labelled.compute_emotion_shares(
        labelled.remap_labels(Inputs(spark, data_dir).labelled_texts())
    )
    return shares.select(
        "emotion_id",
        labels.emotion_name("emotion_id").alias("emotion"),
        "n_texts",
        "share_pct",
    )


def top_emotion_combinations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent emotion combinations in the labelled texts.

    Eight emotions give at most 255 combinations, so the unpartitioned windows stay small.
    """
    remapped = labelled.remap_labels(Inputs(spark, data_dir).labelled_texts())
    combinations = remapped.groupBy("emotion_ids").agg(count("*").alias("n_texts"))
    ranked = combinations.select(
        row_number()
        .over(Window.orderBy(desc("n_texts"), "emotion_ids"))
        .alias("combination_rank"),
        "emotion_ids",
        array_join(labels.emotion_names("emotion_ids"), ", ").alias("emotions"),
        "n_texts",
        percent("n_texts", F.sum("n_texts").over(Window.partitionBy())).alias(
            "share_pct"
        ),
    )
    return ranked.filter(col("combination_rank") <= k)
