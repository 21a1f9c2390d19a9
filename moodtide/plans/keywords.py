"""Daily and weekly keywords from article titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, concat_ws, count_if, lit

from moodtide.functions import text
from moodtide.functions.text import STOP_WORDS
from moodtide.operators import keywords
from moodtide.operators.crawl import Crawl
from moodtide.operators.keywords import DAILY_TOP_K, WEEKLY_TOP_K
from moodtide.operators.ranking import collect_in_rank_order
from moodtide.session import materialize, resolve_output_dir
from moodtide.sources.inputs import Inputs
from moodtide.sources.records import clean_articles
from moodtide.sources.tables import publish

# For tracking breaking news: keep the "breaking" and "exclusive" tags, but drop filler words and inflected stop words.
CUSTOM_STOP_WORDS = (
    *(word for word in STOP_WORDS if word not in ("속보", "단독")),
    "진짜",
    "정말",
    "그냥",
    "너무",
    "이제",
    "결국",
    "현장",
    "오늘은",
    "기자가",
    "뉴스를",
)


def title_words(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each article's Hangul-only title and the words that the keyword jobs extract from it."""
    return clean_articles(Inputs(spark, data_dir).news_articles()).select(
        "article_row",
        "article_id",
        text.hangul_only("title").alias("clean_title"),
        text.words("title", stop_words).alias("words"),
    )


def daily_keywords(
    spark: SparkSession,
    data_dir: str,
    section: str | None = None,
    k: int = DAILY_TOP_K,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top title words per day, weighted by each article's comment count on that day."""
    crawl = Crawl.read(Inputs(spark, data_dir)).in_section(section)
    return keywords.get_daily_top_words(crawl.per_article("comment_day"), k, stop_words)


def daily_keyword_lines(
    spark: SparkSession,
    data_dir: str,
    k: int = DAILY_TOP_K,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Format each day's keywords as one line, such as ``정치(5), 경제(1)``. Days without keywords are kept."""
    article_days = materialize(
        Crawl.read(Inputs(spark, data_dir)).per_article("comment_day")
    )
    daily_totals = article_days.groupBy("comment_day").agg(
        F.sum("n_comments").alias("n_comments")
    )
    entry = concat("word", lit("("), "word_count", lit(")"))
    keyword_lists = (
        keywords.get_daily_top_words(article_days, k, stop_words)
        .groupBy("comment_day")
        .agg(
            collect_in_rank_order("word", "word_rank").alias("words"),
            collect_in_rank_order(entry, "word_rank").alias("entries"),
        )
    )
    return daily_totals.join(keyword_lists, "comment_day", "left").select(
        "comment_day",
        "n_comments",
        coalesce("words", array()).alias("keywords"),
        concat_ws(", ", "entries").alias("keyword_line"),
    )


def weekly_keywords(
    spark: SparkSession,
    data_dir: str,
    k: int = WEEKLY_TOP_K,
    daily_k: int = DAILY_TOP_K,
    exact: bool = False,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top words per week, counting a word only on days when it ranks in the top ``daily_k``.

    If ``exact`` is set, counts from all days are included.
    """
    article_days = Crawl.read(Inputs(spark, data_dir)).per_article("comment_day")
    if exact:
        return keywords.get_weekly_top_words(
            keywords.count_title_words(
                article_days, "comment_day", stop_words=stop_words
            ),
            k,
        )
    return keywords.get_weekly_top_words(
        keywords.get_daily_top_words(article_days, daily_k, stop_words), k
    )


def section_weekly_keywords(
    spark: SparkSession,
    data_dir: str,
    k: int = WEEKLY_TOP_K,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top words per section and week, since the largest section would dominate a global ranking.

    All occurrences are counted, and ``n_articles`` distinguishes a broad topic from a single headline.
    """
    article_weeks = Crawl.read(Inputs(spark, data_dir)).per_article(
        col("comment_week").alias("week_start")
    )
    occurrences = keywords.explode_words_with_first_flag(
        article_weeks,
        "title",
        "section_code",
        "week_start",
        "n_comments",
        stop_words=stop_words,
    )
    counts = occurrences.groupBy("section_code", "week_start", "word").agg(
        F.sum("n_comments").alias("word_count"),
        count_if("is_first").alias("n_articles"),
    )
    return keywords.get_top_words(counts, k, "section_code", "week_start")


def own_stop_word_keywords(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: Sequence[str] = CUSTOM_STOP_WORDS,
) -> DataFrame:
    """Compare each week's top words under the custom ``stop_words`` and the default stop words.

    Writes ``own_daily_keywords`` and ``own_weekly_keywords``. A word's count and rank are null for the ranking
    it is missing from. ``default_count`` and ``default_rank`` are computed with the default stop words.
    """
    output = resolve_output_dir(spark, output)
    article_days = Crawl.read(Inputs(spark, data_dir)).per_article("comment_day")
    counts = materialize(
        keywords.count_title_words(article_days, "comment_day", stop_words=())
    )

    def rank_daily_words(excluded: Sequence[str]) -> DataFrame:
        return keywords.get_top_words(
            counts.filter(text.is_keyword(col("word"), excluded)),
            DAILY_TOP_K,
            "comment_day",
        )

    custom_daily = publish(rank_daily_words(stop_words), f"{output}/own_daily_keywords")
    custom_weekly = publish(
        keywords.get_weekly_top_words(custom_daily), f"{output}/own_weekly_keywords"
    )
    default_weekly = keywords.get_weekly_top_words(rank_daily_words(STOP_WORDS))
    baseline = default_weekly.selectExpr(
        "week_start", "word", "word_count AS default_count", "word_rank AS default_rank"
    )
    return custom_weekly.drop("n_days").join(baseline, ["week_start", "word"], "full")
