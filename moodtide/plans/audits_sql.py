"""DuckDB reference queries for the crawl's data quality audits."""

from moodtide.plans.ingest_sql import (
    CLEAN_ARTICLES,
    COMMENT_IS_COMPLETE,
    COMMENTS_WITH_ARTICLES,
    COMPLETE_CRAWLS,
    MISSING_MARKER_LITERALS,
    VOTES_ARE_INTEGERS,
    all_present_sql,
    parse_timestamp_sql,
)

MISSING_VALUE_AUDIT = f"""
WITH cells AS (
    SELECT 'news_articles' AS table_name, article_row AS row_no, column_name, cell
    FROM news_articles
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (url, title, pub_datetime, section_code))
    UNION ALL
    SELECT 'news_comments', comment_row, column_name, cell
    FROM news_comments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        article_id, content, comment_date, recommend_count, unrecommend_count, section_code))
), judged AS (
    SELECT *, NOT {all_present_sql("cell")} AS is_missing,
           count(*) FILTER (NOT {all_present_sql("cell")}) OVER (PARTITION BY table_name, row_no) AS n_missing
    FROM cells
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell IN ({MISSING_MARKER_LITERALS})) AS n_marker,
       count(*) FILTER (is_missing AND n_missing = 1) AS n_only_cause
FROM judged GROUP BY ALL
"""

COMMENT_DROP_REASONS = f"""
WITH checked AS (
    SELECT article_id, {COMMENT_IS_COMPLETE} AS is_complete, {VOTES_ARE_INTEGERS} AS has_votes,
           {parse_timestamp_sql("comment_date")} AS written
    FROM news_comments
), judged AS (
    SELECT CASE WHEN NOT is_complete THEN 'missing_field'
                WHEN NOT has_votes THEN 'bad_count'
                WHEN article_row IS NULL THEN 'no_article'
                WHEN written IS NULL THEN 'bad_comment_date'
                WHEN pub_datetime IS NULL THEN 'bad_pub_datetime'
                ELSE 'kept' END AS outcome
    FROM checked LEFT JOIN ({CLEAN_ARTICLES}) USING (article_id)
), outcomes AS (
    SELECT unnest(['missing_field', 'bad_count', 'no_article', 'bad_comment_date', 'bad_pub_datetime', 'kept'])
        AS outcome
)
SELECT outcome, count(judged.outcome) AS n_comments,
       coalesce(100.0 * n_comments / nullif((SELECT count(*) FROM news_comments), 0), 0) AS share_pct
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

REPEATED_ARTICLE_IDS = f"""
SELECT article_id, count(*) AS n_crawls, min(article_row) AS kept_row,
       count(DISTINCT title) AS n_titles, count(DISTINCT section_code) AS n_sections,
       arg_min(pub_datetime IS NULL, article_row) AND count(pub_datetime) > 0 AS loses_valid_time
FROM ({COMPLETE_CRAWLS}) WHERE article_id IS NOT NULL
GROUP BY article_id HAVING count(*) > 1
"""

SECTION_COUNTS = f"""
SELECT section_code, count(DISTINCT article_id) AS n_articles, count(*) AS n_comments
FROM ({COMMENTS_WITH_ARTICLES}) GROUP BY section_code
"""
