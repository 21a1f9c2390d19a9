"""DuckDB reference queries for the Z-score jobs."""

from moodtide.plans.keywords_sql import TITLE_WORD_OCCURRENCES
from moodtide.plans.ratios_sql import TOTAL_COMMENTS, comment_weights_sql


def z_scan_sql(weights_sql: str) -> str:
    """Build the Z-score query for every section and emotion. Ratios within rounding error are treated as equal."""
    return f"""
    SELECT *, coalesce(abs(z_score) > 1.9599639845400536, false) AS is_z FROM (
        SELECT *, CASE WHEN max(ratio) OVER series - min(ratio) OVER series > 1e-11
                       THEN (ratio - avg(ratio) OVER series) / stddev_samp(ratio) OVER series END AS z_score
        FROM (
            SELECT section_code, emotion_id, comment_week AS week_start, {TOTAL_COMMENTS} AS total_comments,
                   100 * fsum(share) / total_comments AS ratio
            FROM ({weights_sql})
            GROUP BY section_code, emotion_id, comment_week HAVING total_comments >= 50
        ) WINDOW series AS (PARTITION BY section_code, emotion_id)
    )
    """


def disgust_series_sql(weights_sql: str) -> str:
    return f"""
    SELECT week_start, total_comments, ratio, z_score, is_z
    FROM ({z_scan_sql(weights_sql)}) WHERE section_code = '100' AND emotion_id = 7
    """


SECTION_EMOTION_Z_SCAN = z_scan_sql(comment_weights_sql(0.8))

WEEKLY_Z_SCORES = disgust_series_sql(comment_weights_sql(0.8))

ANOMALY_WEEK_ARTICLES = f"""
SELECT week_start, article_id, title, count(*) AS disgust_comments,
       100 * fsum(share) / total_comments AS ratio_points,
       (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, article_id))::INT AS article_rank
FROM ({comment_weights_sql(0.8)}) JOIN ({WEEKLY_Z_SCORES}) ON comment_week = week_start
WHERE is_z AND section_code = '100' AND emotion_id = 7 AND share > 0
GROUP BY week_start, article_id, title, total_comments QUALIFY article_rank <= 10
"""

THRESHOLD_ANOMALY_SENSITIVITY = f"""
SELECT *, (count(*) FILTER (is_z) OVER (PARTITION BY week_start))::INT AS n_flagging FROM (
    SELECT 50 AS threshold_pct, * FROM ({disgust_series_sql(comment_weights_sql(0.5))})
    UNION ALL SELECT 70, * FROM ({disgust_series_sql(comment_weights_sql(0.7))})
    UNION ALL SELECT 80, * FROM ({disgust_series_sql(comment_weights_sql(0.8))})
)
"""

ANOMALY_WEEK_SURGING_WORDS = f"""
SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY word_count - expected_count DESC, word))::INT
              AS word_rank
FROM (
    SELECT comment_week AS week_start, word, count(*) AS word_count,
           sum(count(*)) OVER (PARTITION BY comment_week)
               * (sum(count(*)) OVER (PARTITION BY word) / sum(count(*)) OVER ()) AS expected_count
    FROM ({TITLE_WORD_OCCURRENCES}) GROUP BY comment_week, word
)
WHERE word_count - expected_count >= 1 AND week_start IN (SELECT week_start FROM ({WEEKLY_Z_SCORES}) WHERE is_z)
QUALIFY word_rank <= 10
"""

VIRAL_ARTICLE_SENSITIVITY = f"""
WITH weights AS (SELECT * FROM ({comment_weights_sql(0.8)}) WHERE section_code = '100'),
leaders AS (
    SELECT comment_week, article_id, title, count(DISTINCT comment_row) AS article_comments,
           100 * article_comments / sum(article_comments) OVER (PARTITION BY comment_week) AS article_share_pct
    FROM weights GROUP BY comment_week, article_id, title
    QUALIFY row_number() OVER (PARTITION BY comment_week ORDER BY article_comments DESC, article_id) = 1
)
SELECT week_start, article_id, title, article_share_pct,
       whole.ratio, whole.z_score, whole.is_z, rest.ratio AS rest_ratio, rest.z_score AS rest_z_score,
       coalesce(rest.is_z, false) AS rest_is_z
FROM ({disgust_series_sql("FROM weights")}) whole
LEFT JOIN ({disgust_series_sql("FROM weights ANTI JOIN leaders USING (comment_week, article_id)")}) rest USING (week_start)
JOIN leaders ON comment_week = week_start
"""
