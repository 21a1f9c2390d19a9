"""DuckDB SQL for word frequencies and monthly trends."""

from moodtide.plans.ingest_sql import COMMENTS_WITH_ARTICLES
from moodtide.plans.keywords_sql import words

WORD_FREQUENCY = f"""
SELECT word, count(*) AS word_count, count(DISTINCT comment_row) AS n_comments,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT comment_row, unnest({words("content")}) AS word FROM ({COMMENTS_WITH_ARTICLES}))
GROUP BY word
"""

MONTHLY_COMMENT_TREND = f"""
SELECT section_code, comment_month, count(*) AS n_comments, count(DISTINCT article_id) AS n_articles,
       sum(len({words("content")}))::BIGINT AS n_words,
       sum(recommend_count)::BIGINT AS recommends, sum(unrecommend_count)::BIGINT AS unrecommends
FROM ({COMMENTS_WITH_ARTICLES}) GROUP BY section_code, comment_month
"""

MONTHLY_WORD_TRENDS = f"""
WITH joined AS ({COMMENTS_WITH_ARTICLES}),
occurrences AS (
    SELECT 'comment' AS source, comment_month, unnest({words("content")}) AS word FROM joined
    UNION ALL
    SELECT 'title', comment_month, unnest({words("title")}) FROM joined
), leaders AS (
    SELECT source, word, count(*) AS total_count FROM occurrences GROUP BY source, word
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, word) <= 20
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT comment_month) FROM joined)) AS comment_month FROM leaders
), counts AS (
    SELECT source, word, comment_month, count(*) AS n FROM occurrences GROUP BY ALL
), months AS (
    SELECT source, comment_month, count(*) AS month_words FROM occurrences GROUP BY ALL
)
SELECT source, word, comment_month, coalesce(n, 0) AS word_count,
       coalesce(100.0 * n / month_words, 0) AS share_pct, total_count
FROM grid LEFT JOIN counts USING (source, word, comment_month) LEFT JOIN months USING (source, comment_month)
"""
