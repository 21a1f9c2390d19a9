"""DuckDB SQL for the expected contents of the incremental stores after all batches have been applied."""

from moodtide.plans.ingest_sql import COMPLETE_CRAWLS
from moodtide.plans.ratios_sql import TOTAL_COMMENTS, comment_weights_sql

MERGED_ARTICLES = f"""
SELECT article_id, article_row, title, pub_datetime, section_code,
       count(*) OVER (PARTITION BY article_id) AS n_crawls
FROM ({COMPLETE_CRAWLS}) WHERE article_id IS NOT NULL
QUALIFY article_row = min(article_row) OVER (PARTITION BY article_id)
"""

SECTION_WEEK_RATIOS = f"""
SELECT section_code, comment_week AS week_start, emotion_id, {TOTAL_COMMENTS} AS total_comments,
       count(*) FILTER (share > 0) AS emotion_comments, 100 * fsum(share) / total_comments AS ratio
FROM ({comment_weights_sql(0.8)}) GROUP BY section_code, comment_week, emotion_id HAVING total_comments >= 50
"""
