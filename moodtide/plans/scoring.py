"""Jobs that score comments and user-submitted texts with a saved classifier."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    size,
    xxhash64,
)

from moodtide import emotions
from moodtide.emotions import COMMENT_THRESHOLD, REQUEST_THRESHOLD
from moodtide.functions import scores, text
from moodtide.functions.labels import explode_emotions
from moodtide.functions.numbers import percent, total
from moodtide.models.saved import SavedClassifier, load_classifier
from moodtide.models.scoring import (
    Classifier,
    score_requests,
    score_crawl,
    with_predictions,
)
from moodtide.models.token_model import BIAS_TOKEN, TokenModel, slice_logits
from moodtide.operators import labelled, ratios
from moodtide.operators.anomalies import POLITICS_SECTION
from moodtide.operators.crawl import JOINED_COLUMNS, Crawl
from moodtide.session import resolve_output_dir, create_small_dataframe
from moodtide.sources import schemas
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import Table, publish

SCORED_COLUMNS = (
    "comment_row",
    "article_id",
    "section_code",
    "comment_week",
    "pred_labels",
    "pred_probs",
)

MONTHS_PER_COMMIT = 12


def score_section(
    crawl: Crawl, classifier: Classifier, section: str | None, threshold: float
) -> DataFrame:
    """Return the comments in ``section`` (all sections if None) with ``pred_labels`` and ``pred_probs``."""
    crawl = crawl.in_section(section)
    if section is not None and not crawl.joins_in_place():
        crawl = crawl.narrowed()
    return with_predictions(crawl.joined("section_code"), classifier, threshold).select(
        *SCORED_COLUMNS
    )


def comment_emotion_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    section: str | None = POLITICS_SECTION,
    threshold: float = COMMENT_THRESHOLD,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Score a section's comments and write the predicted emotions and probabilities to ``scored_comments``."""
    inputs = Inputs(spark, data_dir)
    scored = score_section(
        Crawl.read(inputs), classifier.load(inputs), section, threshold
    )
    return publish(scored, f"{resolve_output_dir(spark, output)}/scored_comments").drop(
        "section_code"
    )


def text_emotion_prediction(
    spark: SparkSession,
    data_dir: str,
    threshold: float = REQUEST_THRESHOLD,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Return the predicted emotions and all eight probabilities for user-submitted texts."""
    inputs = Inputs(spark, data_dir)
    return score_requests(inputs.text_requests(), classifier.load(inputs), threshold)


def predict(
    spark: SparkSession,
    texts: Sequence[str],
    model: str | None = None,
    encoder: str | None = None,
    threshold: float = REQUEST_THRESHOLD,
) -> DataFrame:
    """Score a small list of ad hoc texts with a saved classifier."""
    requests = create_small_dataframe(
        spark, enumerate(texts, start=1), schemas.TEXT_REQUESTS
    )
    return score_requests(requests, load_classifier(spark, model, encoder), threshold)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output: str,
    max_months: int | None = None,
    redo: Sequence[str] = (),
    threshold: float = COMMENT_THRESHOLD,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Backfill missing or stale months of ``scored_archive``, plus those in ``redo``, and return the table.

    The crawl is joined once and staged by month, so each batch reads only its own partitions. Each commit records
    a fingerprint of every completed month: its input rows, classifier and threshold. A month is rescored if its
    fingerprint has changed or it was only partially written, and is dropped once it is no longer in the crawl.
    Checksums are compared only after the crawl has been restaged, so a restart reads no completed partitions.
    ``max_months`` limits the run to the oldest pending months, so a large backfill can be split across runs.
    """
    inputs = Inputs(spark, data_dir)
    staged = Table(spark, f"{output}/archive_by_month", "comment_month").stage(
        Crawl.fingerprint(inputs, data_dir),
        lambda: Crawl.read(inputs)
        .comments_with_articles()
        .hint("rebalance", "comment_month"),
    )
    scorer = classifier.load(inputs)
    settings = f"{scorer.fingerprint()} {threshold}"

    archive = Table(spark, f"{output}/scored_archive", "comment_month")
    recorded, current = _get_month_fingerprints(archive, staged, settings)
    pending = [
        month
        for month in sorted(current | recorded)
        if recorded.get(month) != current.get(month) or month in redo
    ]
    pending = pending[:max_months]
    # Even with no pending months, a commit may be needed to create the archive or record months found unchanged.
    while pending or not archive.was_built_from(json.dumps(recorded, default=asdict)):
        months, pending = pending[:MONTHS_PER_COMMIT], pending[MONTHS_PER_COMMIT:]
        recorded |= {month: current.get(month) for month in months}
        scored = with_predictions(staged.read(months), scorer, threshold)
        archive.replace_partitions(
            scored, months, recipe=json.dumps(recorded, default=asdict)
        )
    return archive.read()


@dataclass
class _Source:
    """Fingerprint of a month's scoring inputs. A staged ``folder`` is immutable, so its name identifies its rows.

    ``contents`` holds the row count and hash. It is computed only when two folders have to be compared.
    """

    folder: str | None
    settings: str
    contents: str | None = field(default=None, compare=False)

    @classmethod
    def parse(cls, recorded: dict | str) -> "_Source":
        if isinstance(recorded, dict):
            return cls(**recorded)
        # Legacy archives store one string per month, without a folder name.
        n_rows, digest, settings = recorded.split(" ", 2)
        return cls(None, settings, f"{n_rows} {digest}")


def _get_month_fingerprints(
    archive: Table, staged: Table, settings: str
) -> tuple[dict, dict]:
    """Return the recorded and current fingerprints by month. They are equal for months that are up to date."""
    recorded = {
        month: entry and _Source.parse(entry)
        for month, entry in json.loads(archive.recipe() or "{}").items()
    }
    folders = zip(staged.partitions(), sorted(staged.live_folders()), strict=True)
    current = {month: _Source(folder, settings) for month, folder in folders}

    same_settings = [
        month
        for month in current
        if recorded.get(month) and recorded[month].settings == settings
    ]
    restaged = [
        month
        for month in same_settings
        if recorded[month].folder != current[month].folder
    ]
    for month, checksum in _compute_month_checksums(
        archive, [month for month in restaged if not recorded[month].contents]
    ).items():
        recorded[month].contents = checksum
    for month, checksum in _compute_month_checksums(staged, restaged).items():
        current[month].contents = checksum
        if recorded[month].contents == checksum:
            recorded[month] = current[month]
    return recorded, current


def _compute_month_checksums(table: Table, months: Sequence[str]) -> dict[str, str]:
    """Return the row count and hash of the joined comments for each of the given months."""
    if not months:
        return {}
    checksums = (
        table.read(months)
        .groupBy("comment_month")
        .agg(count("*"), bit_xor(xxhash64(*JOINED_COLUMNS)))
    )
    return {
        month: f"{n_rows} {digest}" for month, n_rows, digest in checksums.collect()
    }


def scoring_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Backfill the full archive and summarise the stored rows by section and month.

    The first pass is limited to two months to fail fast on a broken model or path. The second
    pass skips those months and scores the rest.
    """
    output = resolve_output_dir(spark, output)
    backfill(spark, data_dir, output, max_months=2, classifier=classifier)
    archive = backfill(spark, data_dir, output, classifier=classifier)
    n_emotions = size(array_remove("pred_labels", emotions.OTHER))
    return archive.groupBy("section_code", "comment_month").agg(
        count("*").alias("n_comments"),
        count_if(n_emotions == 0).alias("n_other"),
        F.sum(n_emotions).alias("n_emotions"),
        F.min("comment_row").alias("first_row"),
        F.max("comment_row").alias("last_row"),
    )


def checkpoint_rescoring_shift(
    spark: SparkSession, data_dir: str, threshold: float = COMMENT_THRESHOLD
) -> DataFrame:
    """Count label changes by section and emotion when comments are rescored with the latest checkpoint."""
    inputs = Inputs(spark, data_dir)
    crawl = Crawl.read(inputs)
    combined_model = TokenModel.side_by_side(
        [inputs.emotion_model(), inputs.latest_checkpoint()]
    )
    scored = combined_model.with_logits(crawl.comments, "content")
    paired_logits = scored.withColumns(
        {
            "old_logits": slice_logits("logits", 0),
            "new_logits": slice_logits("logits", 1),
        }
    )
    return _count_label_changes(crawl.with_comments(paired_logits), threshold)


def whole_text_rescoring_shift(
    spark: SparkSession, data_dir: str, threshold: float = COMMENT_THRESHOLD
) -> DataFrame:
    """Count label changes by section and emotion when comments are rescored without the 64-token limit."""
    inputs = Inputs(spark, data_dir)
    crawl = Crawl.read(inputs)
    model = TokenModel.from_table(inputs.emotion_model())
    tokenised = crawl.comments.withColumn(
        "tokens", text.tokens("content", max_tokens=None)
    )
    scored_truncated = model.with_token_logits(
        tokenised, F.slice("tokens", 1, text.MAX_TOKENS)
    )
    scored_full = model.with_token_logits(
        scored_truncated.withColumnRenamed("logits", "old_logits")
    )
    return _count_label_changes(
        crawl.with_comments(scored_full.withColumnRenamed("logits", "new_logits")),
        threshold,
    )


def _count_label_changes(crawl: Crawl, threshold: float) -> DataFrame:
    """Count predicted label changes from ``old_logits`` to ``new_logits`` by section and emotion."""
    prob_columns = {
        "old": scores.logits_to_probabilities("old_logits"),
        "new": scores.logits_to_probabilities("new_logits"),
    }
    label_columns = {
        "had": scores.predicted_ids("old", threshold),
        "has": scores.predicted_ids("new", threshold),
    }
    comments = crawl.comments.withColumns(prob_columns).withColumns(label_columns)
    changes = (
        crawl.with_comments(comments)
        .per_article("had", "has")
        .groupBy("section_code", "had", "has")
        .agg(F.sum("n_comments").alias("n_comments"))
    )
    flags = explode_emotions(
        had="array_contains(had, {id})", has="array_contains(has, {id})"
    )
    return (
        changes.select("section_code", "n_comments", flags)
        .groupBy("section_code", "emotion_id")
        .agg(
            expr("sum(IF(had AND has, n_comments, 0)) AS n_both"),
            expr("sum(IF(had AND NOT has, n_comments, 0)) AS n_lost"),
            expr("sum(IF(has AND NOT had, n_comments, 0)) AS n_gained"),
            expr("sum(IF(had OR has, 0, n_comments)) AS n_neither"),
        )
    )


def predicted_emotion_distribution(
    spark: SparkSession,
    data_dir: str,
    threshold: float = COMMENT_THRESHOLD,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compare each section's predicted emotion distribution with that of the labelled dataset.

    ``other_pct`` is the percentage of comments with no predicted emotion.
    """
    inputs = Inputs(spark, data_dir)
    scored = score_crawl(Crawl.read(inputs), classifier.load(inputs))
    section_totals = ratios.roll_up(
        ratios.aggregate_by_article(scored, threshold), "section_code"
    ).withColumns(
        {
            "instances": total(map(col, ratios.COMMENT_COUNT_COLUMNS)),
            "other_pct": percent(expr("n_comments - total_comments"), "n_comments"),
        }
    )
    predicted = ratios.by_emotion(
        section_totals, "section_code", "instances", "other_pct"
    )
    labelled_shares = labelled.compute_emotion_shares(
        labelled.remap_labels(inputs.labelled_texts())
    )
    return predicted.join(broadcast(labelled_shares), "emotion_id").select(
        "section_code",
        "emotion_id",
        col("emotion_comments").alias("n_comments"),
        percent("emotion_comments", "instances").alias("predicted_pct"),
        col("share_pct").alias("labelled_pct"),
        "other_pct",
    )


def monthly_token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of comment tokens in the classifier's vocabulary, by section and month.

    Out-of-vocabulary tokens are ignored when scoring, so falling coverage means the model needs retraining.
    ``n_unread`` counts comments scored by the bias alone: none of their first 64 tokens is in the vocabulary.
    """
    inputs = Inputs(spark, data_dir)
    crawl = Crawl.read(inputs)
    # With every token weight set to 1, the logit equals the number of in-vocabulary tokens.
    unit_weights = (
        inputs.emotion_model()
        .filter(col("token") != BIAS_TOKEN)
        .select("token", lit([1.0]).alias("weights"))
    )
    tokenised = crawl.comments.withColumn(
        "tokens", text.tokens("content", max_tokens=None)
    )
    count_model = TokenModel(unit_weights, width=1)
    truncated_counts = count_model.with_token_logits(
        tokenised, F.slice("tokens", 1, text.MAX_TOKENS)
    ).withColumnRenamed("logits", "read")
    crawl_with_counts = crawl.with_comments(
        count_model.with_token_logits(truncated_counts)
    )
    totals = [
        F.sum(size("tokens")).alias("n_tokens"),
        F.sum(get("logits", 0).cast("bigint")).alias("n_known"),
        count_if(get("read", 0) == 0).alias("n_unread"),
    ]
    return (
        crawl_with_counts.per_article("comment_month", totals=totals)
        .groupBy("section_code", "comment_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_comments", "n_tokens", "n_known", "n_unread")
            )
        )
        .withColumn("known_pct", percent("n_known", "n_tokens"))
    )
