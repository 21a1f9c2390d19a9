"""DuckDB SQL for cleaning and joining the crawled articles and comments."""

from moodtide.functions.cleaning import MISSING_MARKERS

MISSING_MARKER_LITERALS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def all_present_sql(*columns: str) -> str:
    return " AND ".join(
        f"coalesce({column}, '') NOT IN ('', {MISSING_MARKER_LITERALS})"
        for column in columns
    )


def parse_timestamp_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} AND year({parsed}) > 0 THEN {parsed} END"


COMMENT_IS_COMPLETE = all_present_sql(
    "article_id",
    "content",
    "comment_date",
    "recommend_count",
    "unrecommend_count",
    "section_code",
)

VOTES_ARE_INTEGERS = """
    regexp_full_match(trim(recommend_count, ' '), '[-+]?[0-9]{1,18}')
    AND regexp_full_match(trim(unrecommend_count, ' '), '[-+]?[0-9]{1,18}')
"""

COMPLETE_CRAWLS = f"""
SELECT article_row, string_split(string_split(url, '/article/')[2], '?')[1] AS article_id, url, title,
       {parse_timestamp_sql("pub_datetime")} AS pub_datetime, section_code
FROM (SELECT * FROM news_articles WHERE {all_present_sql("url", "title", "pub_datetime", "section_code")})
"""

CLEAN_ARTICLES = f"""
SELECT * FROM ({COMPLETE_CRAWLS})
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY article_row) = 1
"""

CLEAN_COMMENTS = f"""
SELECT comment_row, article_id, content, {parse_timestamp_sql("comment_date")} AS comment_date,
       try_cast(trim(recommend_count) AS BIGINT) AS recommend_count,
       try_cast(trim(unrecommend_count) AS BIGINT) AS unrecommend_count
FROM (SELECT * FROM news_comments WHERE {COMMENT_IS_COMPLETE} AND {VOTES_ARE_INTEGERS})
"""

QUARANTINED_COMMENTS = f"SELECT * FROM news_comments WHERE {COMMENT_IS_COMPLETE} AND NOT ({VOTES_ARE_INTEGERS})"

COMMENTS_WITH_ARTICLES = f"""
SELECT c.*, a.title, a.pub_datetime, a.section_code,
       comment_date::DATE AS comment_day,
       date_trunc('week', comment_date)::DATE AS comment_week,
       strftime(comment_date, '%Y-%m') AS comment_month
FROM ({CLEAN_COMMENTS}) c JOIN ({CLEAN_ARTICLES}) a USING (article_id)
WHERE c.comment_date IS NOT NULL AND a.pub_datetime IS NOT NULL
"""
