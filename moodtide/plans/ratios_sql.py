"""DuckDB SQL queries for emotion counts and ratios."""

from moodtide import emotions
from moodtide.plans.keywords_sql import words
from moodtide.plans.scoring_sql import COMMENT_PREDICTIONS


def comment_weights_sql(threshold: float) -> str:
    """Build a query with one row per comment and emotion, adding ``n_emotions`` and the emotion's weight as ``share``."""
    return f"""
    SELECT *, count(*) FILTER (probability >= {threshold}) OVER (PARTITION BY comment_row) AS n_emotions,
           if(probability >= {threshold}, 1 / n_emotions, 0) AS share
    FROM ({COMMENT_PREDICTIONS})
    """


TOTAL_COMMENTS = "count(DISTINCT comment_row) FILTER (n_emotions > 0)"

COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (emotion_id = {i} AND share > 0) AS {name}"
    for i, name in enumerate(emotions.COLUMNS)
)

RATIO_COLUMNS = ", ".join(
    f"100 * fsum(share) FILTER (emotion_id = {i}) / nullif({TOTAL_COMMENTS}, 0) AS {name}"
    for i, name in enumerate(emotions.COLUMNS)
)

WEEKLY_EMOTION_COUNTS = f"""
SELECT comment_week AS week_start, {TOTAL_COMMENTS} AS total_comments, {COUNT_COLUMNS}
FROM ({comment_weights_sql(0.8)}) WHERE section_code = '100' GROUP BY comment_week HAVING total_comments >= 50
"""

WEEKLY_EMOTION_RATIOS = f"""
SELECT comment_week AS week_start, {TOTAL_COMMENTS} AS total_comments, {RATIO_COLUMNS}
FROM ({comment_weights_sql(0.8)}) WHERE section_code = '100' GROUP BY comment_week HAVING total_comments >= 50
"""

ARTICLE_EMOTION_RATIOS = f"""
SELECT article_id, section_code, count(DISTINCT comment_row) AS n_comments,
       {TOTAL_COMMENTS} AS total_comments, {RATIO_COLUMNS}
FROM ({comment_weights_sql(0.8)}) GROUP BY article_id, section_code
"""

KEYWORD_EMOTION_RATIOS = f"""
SELECT word, count(DISTINCT article_id) AS n_articles, {TOTAL_COMMENTS} AS total_comments, {RATIO_COLUMNS}
FROM (
    SELECT *, unnest(list_distinct({words("title")})) AS word
    FROM ({comment_weights_sql(0.8)}) WHERE section_code = '100' AND n_emotions > 0
) GROUP BY word HAVING total_comments >= 50
"""
