"""The keyword jobs in DuckDB SQL."""

from moodtide.functions.text import STOP_WORDS
from moodtide.plans.ingest_sql import CLEAN_ARTICLES, COMMENTS_WITH_ARTICLES
from moodtide.plans.keywords import CUSTOM_STOP_WORDS


def words(column: str, stop_words: tuple[str, ...] = STOP_WORDS) -> str:
    is_keyword = f"length(w) > 1 AND NOT list_contains({list(stop_words)}, w)"
    return (
        f"list_filter(regexp_extract_all({column}, '[가-힣]+'), lambda w: {is_keyword})"
    )


def daily_top_words_sql(occurrences_sql: str) -> str:
    return f"""
    SELECT comment_day, word, count(*) AS word_count,
           (row_number() OVER (PARTITION BY comment_day ORDER BY count(*) DESC, word))::INT AS word_rank
    FROM ({occurrences_sql}) GROUP BY comment_day, word QUALIFY word_rank <= 20
    """


def weekly_top_words_sql(daily_counts_sql: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY word_count DESC, word))::INT AS word_rank
    FROM (
        SELECT date_trunc('week', comment_day)::DATE AS week_start, word,
               sum(word_count)::BIGINT AS word_count, count(*)::INT AS n_days
        FROM ({daily_counts_sql}) GROUP BY ALL
    ) QUALIFY word_rank <= 10
    """


TITLE_WORDS = f"""
SELECT article_row, article_id, trim(regexp_replace(title, '[^가-힣]+', ' ', 'g')) AS clean_title,
       {words("title")} AS words
FROM ({CLEAN_ARTICLES})
"""

TITLE_WORD_OCCURRENCES = (
    f"SELECT *, unnest({words('title')}) AS word FROM ({COMMENTS_WITH_ARTICLES})"
)

DAILY_KEYWORDS = daily_top_words_sql(TITLE_WORD_OCCURRENCES)

DAILY_KEYWORD_LINES = f"""
WITH days AS (
    SELECT comment_day, count(*) AS n_comments FROM ({COMMENTS_WITH_ARTICLES}) GROUP BY comment_day
), lists AS (
    SELECT comment_day, list(word ORDER BY word_rank) AS words,
           string_agg(word || '(' || word_count || ')', ', ' ORDER BY word_rank) AS line
    FROM ({DAILY_KEYWORDS}) GROUP BY comment_day
)
SELECT comment_day, n_comments, coalesce(words, []) AS keywords, coalesce(line, '') AS keyword_line
FROM days LEFT JOIN lists USING (comment_day)
"""

WEEKLY_KEYWORDS = weekly_top_words_sql(DAILY_KEYWORDS)

CUSTOM_FILTERED_WORD_OCCURRENCES = f"""
SELECT comment_day, unnest({words("title", CUSTOM_STOP_WORDS)}) AS word FROM ({COMMENTS_WITH_ARTICLES})
"""

OWN_STOP_WORD_KEYWORDS = f"""
WITH own AS ({weekly_top_words_sql(daily_top_words_sql(CUSTOM_FILTERED_WORD_OCCURRENCES))}), usual AS ({WEEKLY_KEYWORDS})
SELECT week_start, word, own.word_count, own.word_rank,
       usual.word_count AS default_count, usual.word_rank AS default_rank
FROM own FULL JOIN usual USING (week_start, word)
"""

SECTION_WEEKLY_KEYWORDS = f"""
SELECT section_code, comment_week AS week_start, word, count(*) AS word_count,
       count(DISTINCT article_id) AS n_articles,
       (row_number() OVER (PARTITION BY section_code, comment_week ORDER BY count(*) DESC, word))::INT
           AS word_rank
FROM ({TITLE_WORD_OCCURRENCES}) GROUP BY section_code, comment_week, word QUALIFY word_rank <= 10
"""
