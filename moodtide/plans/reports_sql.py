"""DuckDB SQL queries for the Z-score anomaly report."""

from moodtide.plans.anomalies_sql import WEEKLY_Z_SCORES
from moodtide.plans.keywords_sql import WEEKLY_KEYWORDS

WEEKLY_KEYWORD_LINES = f"""
SELECT week_start, string_agg(word, ', ' ORDER BY word_rank) AS line
FROM ({WEEKLY_KEYWORDS}) GROUP BY week_start
"""

Z_ANOMALY_REPORT = f"""
SELECT week_start, total_comments, ratio, z_score, printf('%.1f%%', round(ratio, 1)) AS ratio_text,
       coalesce(line, '') AS top_keywords
FROM ({WEEKLY_Z_SCORES}) LEFT JOIN ({WEEKLY_KEYWORD_LINES}) USING (week_start) WHERE is_z
"""
