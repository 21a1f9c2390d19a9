"""Evaluation of saved classifiers in DuckDB SQL. Every split that a query uses must be non-empty."""

from moodtide.plans.labelled_set_sql import EMOTION_NAMES, LABELLED_SET_REMAP
from moodtide.plans.scoring_sql import predictions_sql, unpivot_weights_sql


def evaluation_rows_sql(weights_sql: str) -> str:
    """Build SQL for the ground truth, prediction and loss per ``epoch`` in ``weights_sql``, text and emotion."""
    return f"""
    SELECT epoch, split, text_id, emotion_id, probability, list_contains(emotion_ids, emotion_id) AS truth,
           probability >= 0.5 AS predicted, ln(1 + exp(if(truth, -logit, logit))) AS loss
    FROM ({predictions_sql(LABELLED_SET_REMAP, "text_id", "text", weights_sql)})
    """


METRIC_COLUMNS = """
    coalesce(count(*) FILTER (truth AND predicted) / nullif(count(*) FILTER (predicted), 0), 0) AS precision_score,
    coalesce(count(*) FILTER (truth AND predicted) / nullif(count(*) FILTER (truth), 0), 0) AS recall_score,
    coalesce(2 * count(*) FILTER (truth AND predicted)
             / nullif(count(*) FILTER (truth) + count(*) FILTER (predicted), 0), 0) AS f1_score
"""


def classification_report_sql(rows_sql: str) -> str:
    """Build SQL that aggregates evaluation rows into a 12-row classification report per ``epoch``."""
    return f"""
    WITH cells AS ({rows_sql}),
    per_emotion AS (
        SELECT epoch, {EMOTION_NAMES}[emotion_id + 1] AS report_line, {METRIC_COLUMNS}, count(*) FILTER (truth) AS support
        FROM cells GROUP BY epoch, emotion_id
    ), per_text AS (
        SELECT epoch, {METRIC_COLUMNS}, count(*) FILTER (truth) AS support FROM cells GROUP BY epoch, text_id
    )
    SELECT * FROM per_emotion
    UNION ALL SELECT epoch, 'micro avg', {METRIC_COLUMNS}, count(*) FILTER (truth) FROM cells GROUP BY epoch
    UNION ALL SELECT epoch, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
                     sum(support)::BIGINT FROM per_emotion GROUP BY epoch
    UNION ALL SELECT epoch, 'weighted avg', sum(precision_score * support) / sum(support),
                     sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
                     sum(support)::BIGINT FROM per_emotion GROUP BY epoch
    UNION ALL SELECT epoch, 'samples avg', avg(precision_score), avg(recall_score), avg(f1_score),
                     sum(support)::BIGINT FROM per_text GROUP BY epoch
    """


def split_metrics_sql(rows_sql: str) -> str:
    """Build SQL for the loss, Hamming loss and Jaccard index of evaluation rows per ``epoch`` and ``split``."""
    return f"""
    SELECT epoch, split, count(*) AS n_texts, avg(text_loss) AS loss, avg(wrong) AS hamming_loss,
           avg(overlap) AS jaccard
    FROM (
        SELECT epoch, split, avg(loss) AS text_loss, avg((truth != predicted)::INT) AS wrong,
               count(*) FILTER (truth AND predicted) / count(*) FILTER (truth OR predicted) AS overlap
        FROM ({rows_sql}) GROUP BY epoch, split, text_id
    ) GROUP BY epoch, split
    """


def loss_log_sql(weights_sql: str) -> str:
    return f"""
    WITH quality AS ({split_metrics_sql(evaluation_rows_sql(weights_sql))})
    SELECT epoch, t.loss AS train_loss, v.loss AS validation_loss, v.hamming_loss, v.jaccard
    FROM quality t JOIN quality v USING (epoch) WHERE t.split = 'train' AND v.split = 'validation'
    """


MODEL_EVALUATION_ROWS = evaluation_rows_sql(
    unpivot_weights_sql("(SELECT 0 AS epoch, * FROM emotion_model)")
)
CHECKPOINT_EVALUATION_ROWS = evaluation_rows_sql(
    unpivot_weights_sql("model_checkpoints")
)

CLASSIFIER_TEST_REPORT = f"""
SELECT report_line, precision_score, recall_score, f1_score, support, n_texts, hamming_loss, jaccard
FROM ({classification_report_sql(f"{MODEL_EVALUATION_ROWS} WHERE split = 'test'")})
JOIN ({split_metrics_sql(MODEL_EVALUATION_ROWS)}) USING (epoch) WHERE split = 'test'
"""

CHECKPOINT_VALIDATION_LOG = f"""
SELECT *, coalesce(validation_loss < min(validation_loss) OVER earlier, true) AS is_new_best
FROM ({loss_log_sql(unpivot_weights_sql("model_checkpoints"))})
WINDOW earlier AS (ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CHECKPOINT_EMOTION_REPORTS = classification_report_sql(
    f"{CHECKPOINT_EVALUATION_ROWS} WHERE split = 'validation'"
)

THRESHOLD_COMPARISON = f"""
WITH cells AS (
    SELECT threshold_pct, emotion_id, truth, probability >= threshold_pct / 100 AS predicted
    FROM (SELECT *, unnest([50, 70, 80]) AS threshold_pct FROM ({MODEL_EVALUATION_ROWS}) WHERE split = 'validation')
)
SELECT threshold_pct, emotion_id,
       count(*) FILTER (truth AND predicted) AS tp, count(*) FILTER (predicted AND NOT truth) AS fp,
       count(*) FILTER (truth AND NOT predicted) AS fn, count(*) FILTER (NOT truth AND NOT predicted) AS tn,
       {METRIC_COLUMNS}
FROM cells GROUP BY threshold_pct, emotion_id
"""

BEST_CHECKPOINT_PROMOTION = f"""
WITH quality AS ({split_metrics_sql(CHECKPOINT_EVALUATION_ROWS)})
SELECT epoch, v.loss AS validation_loss,
       (SELECT count(*) FROM model_checkpoints c WHERE c.epoch = v.epoch AND token != '<bias>') AS n_tokens,
       t.n_texts AS n_test_texts, t.hamming_loss AS test_hamming_loss, t.jaccard AS test_jaccard
FROM quality v JOIN quality t USING (epoch) WHERE v.split = 'validation' AND t.split = 'test'
ORDER BY validation_loss, epoch LIMIT 1
"""

BEST_EMOTION_THRESHOLDS = f"""
WITH cells AS (
    SELECT threshold_pct, emotion_id, truth, 100 * probability >= threshold_pct AS predicted
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({MODEL_EVALUATION_ROWS}) WHERE split = 'validation')
)
SELECT emotion_id, threshold_pct, {METRIC_COLUMNS}, count(*) FILTER (truth) AS support
FROM cells GROUP BY emotion_id, threshold_pct HAVING bool_or(predicted)
QUALIFY row_number() OVER (PARTITION BY emotion_id ORDER BY f1_score DESC, threshold_pct DESC) = 1
"""

EMOTION_CONFUSIONS = f"""
WITH texts AS (
    SELECT coalesce(list({EMOTION_NAMES}[emotion_id + 1]) FILTER (truth AND NOT predicted), ['none']) AS missed,
           coalesce(list({EMOTION_NAMES}[emotion_id + 1]) FILTER (predicted AND NOT truth), ['none']) AS extra
    FROM ({evaluation_rows_sql(unpivot_weights_sql("(SELECT 0 AS epoch, * FROM emotion_model)"))}) WHERE split = 'test' GROUP BY text_id
)
SELECT missed_emotion, extra_emotion, count(*) AS n_texts, 100 * n_texts / (SELECT count(*) FROM texts) AS share_pct
FROM texts, unnest(missed) AS m(missed_emotion), unnest(extra) AS e(extra_emotion)
WHERE missed_emotion != extra_emotion GROUP BY missed_emotion, extra_emotion
"""
