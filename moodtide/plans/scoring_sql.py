"""DuckDB SQL queries for scoring with saved token weights."""

from moodtide import emotions
from moodtide.plans.ingest_sql import COMMENTS_WITH_ARTICLES
from moodtide.plans.labelled_set_sql import EMOTION_DISTRIBUTION, EMOTION_NAMES, tokens
from moodtide.sources.schemas import WEIGHT_COLUMNS


def unpivot_weights_sql(model: str) -> str:
    """Build a query that unpivots a model table to one row per token and emotion."""
    return f"""
    SELECT * EXCLUDE ({", ".join(WEIGHT_COLUMNS)}), unnest(range(8))::INT AS emotion_id,
           unnest([{", ".join(WEIGHT_COLUMNS)}]) AS weight
    FROM {model}
    """


def predictions_sql(
    texts_sql: str,
    key: str,
    column: str,
    weights_sql: str = unpivot_weights_sql("emotion_model"),
    last: int = 64,
) -> str:
    """Build a query for the logit and probability per text, emotion and any extra column of ``weights_sql``.

    Each text is truncated to its first ``last`` tokens; -1 disables truncation.
    """
    return f"""
    WITH texts AS ({texts_sql}),
    logits AS (
        SELECT * EXCLUDE (token, weight), sum(weight) AS logit
        FROM (SELECT {key}, unnest({tokens(column)}[1:{last}] || ['<bias>']) AS token FROM texts)
        JOIN ({weights_sql}) USING (token) GROUP BY ALL
    )
    SELECT *, 1 / (1 + exp(-logit)) AS probability FROM texts JOIN logits USING ({key})
    """


LATEST_CHECKPOINT = (
    "model_checkpoints WHERE epoch = (SELECT max(epoch) FROM model_checkpoints)"
)

COMMENT_PREDICTIONS = predictions_sql(COMMENTS_WITH_ARTICLES, "comment_row", "content")

SCORED_COMMENTS = f"""
SELECT comment_row, article_id, section_code, comment_week, comment_month,
       coalesce(list({list(emotions.KOREAN_NAMES)}[emotion_id + 1] ORDER BY emotion_id)
                FILTER (probability >= 0.8), ['other']) AS pred_labels,
       list(probability ORDER BY emotion_id) AS pred_probs
FROM ({COMMENT_PREDICTIONS}) GROUP BY comment_row, article_id, section_code, comment_week, comment_month
"""

COMMENT_EMOTION_SCORING = f"""
SELECT comment_row, article_id, comment_week, pred_labels, pred_probs
FROM ({SCORED_COMMENTS}) WHERE section_code = '100'
"""

# Matches characters with the Unicode White_Space property.
WHITESPACE_PATTERN = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STRIPPED_REQUESTS = f"""
SELECT * FROM (
    SELECT DISTINCT request_id, regexp_replace(text, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS text
    FROM text_requests
) WHERE text != ''
"""

TEXT_EMOTION_PREDICTION = f"""
WITH answers AS (
    SELECT request_id, emotion_id, {EMOTION_NAMES}[emotion_id + 1] AS emotion, probability,
           probability >= 0.7 AS is_active, text
    FROM ({predictions_sql(STRIPPED_REQUESTS, "request_id", "text")})
)
SELECT * FROM answers JOIN (
    SELECT request_id, coalesce(list(emotion ORDER BY emotion_id) FILTER (is_active), []) AS active_emotions
    FROM answers GROUP BY request_id
) USING (request_id)
"""

SCORING_BACKFILL = f"""
SELECT section_code, comment_month, count(*) AS n_comments,
       count(*) FILTER (pred_labels = ['other']) AS n_other,
       sum(if(pred_labels = ['other'], 0, len(pred_labels)))::BIGINT AS n_emotions,
       min(comment_row) AS first_row, max(comment_row) AS last_row
FROM ({SCORED_COMMENTS}) GROUP BY section_code, comment_month
"""


def label_changes_sql(new_predictions_sql: str) -> str:
    return f"""
    WITH compared AS (
        SELECT a.section_code, emotion_id, a.probability >= 0.8 AS had, b.probability >= 0.8 AS has
        FROM ({COMMENT_PREDICTIONS}) a JOIN ({new_predictions_sql}) b USING (comment_row, emotion_id)
    )
    SELECT section_code, emotion_id, count(*) FILTER (had AND has) AS n_both,
           count(*) FILTER (had AND NOT has) AS n_lost, count(*) FILTER (has AND NOT had) AS n_gained,
           count(*) FILTER (NOT had AND NOT has) AS n_neither
    FROM compared GROUP BY section_code, emotion_id
    """


CHECKPOINT_RESCORING_SHIFT = label_changes_sql(
    predictions_sql(
        COMMENTS_WITH_ARTICLES,
        "comment_row",
        "content",
        unpivot_weights_sql(LATEST_CHECKPOINT),
    )
)

WHOLE_TEXT_RESCORING_SHIFT = label_changes_sql(
    predictions_sql(COMMENTS_WITH_ARTICLES, "comment_row", "content", last=-1)
)

PREDICTED_EMOTION_DISTRIBUTION = f"""
WITH predicted AS (
    SELECT section_code, emotion_id, count(*) FILTER (probability >= 0.8) AS n_comments
    FROM ({COMMENT_PREDICTIONS}) GROUP BY section_code, emotion_id
), unlabelled AS (
    SELECT section_code, 100.0 * count(*) FILTER (pred_labels = ['other']) / count(*) AS other_pct
    FROM ({SCORED_COMMENTS}) GROUP BY section_code
)
SELECT section_code, emotion_id, n_comments,
       coalesce(100.0 * n_comments / nullif(sum(n_comments) OVER (PARTITION BY section_code), 0), 0)
           AS predicted_pct,
       share_pct AS labelled_pct, other_pct
FROM predicted JOIN unlabelled USING (section_code) JOIN ({EMOTION_DISTRIBUTION}) USING (emotion_id)
"""

MONTHLY_TOKEN_COVERAGE = f"""
WITH comments AS (SELECT *, {tokens("content")} AS tokens FROM ({COMMENTS_WITH_ARTICLES})),
known AS (
    SELECT comment_row, count(*) AS n, min(place) AS first_place
    FROM (SELECT comment_row, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM comments)
    JOIN emotion_model USING (token) GROUP BY comment_row
)
SELECT section_code, comment_month, count(*) AS n_comments, sum(len(tokens))::BIGINT AS n_tokens,
       coalesce(sum(n), 0)::BIGINT AS n_known, count(*) FILTER (n IS NULL OR first_place > 64) AS n_unread,
       coalesce(100 * n_known / nullif(n_tokens, 0), 0) AS known_pct
FROM comments LEFT JOIN known USING (comment_row) GROUP BY section_code, comment_month
"""
