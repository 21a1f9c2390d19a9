"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from moodtide.plans.anomalies_sql import SECTION_EMOTION_Z_SCAN
from moodtide.plans.ingest_sql import CLEAN_ARTICLES, COMMENTS_WITH_ARTICLES

FIRST_CRAWLS = f"""
SELECT article_id, article_row, title, pub_datetime, section_code
FROM ({CLEAN_ARTICLES}) WHERE article_id IS NOT NULL
"""

JOINED_COMMENTS = f"""
SELECT comment_row, article_id, comment_date, pub_datetime, title, section_code, comment_week
FROM ({COMMENTS_WITH_ARTICLES})
"""

OPEN_ALERTS = f"SELECT * EXCLUDE (is_z) FROM ({SECTION_EMOTION_Z_SCAN}) WHERE is_z"
