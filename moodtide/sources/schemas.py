"""Explicit schemas for the input tables. Schema inference is never used."""

from moodtide import emotions

# The crawler writes every field as a string.
ARTICLE_FIELDS = ("url", "title", "pub_datetime", "section_code")
VOTE_FIELDS = ("recommend_count", "unrecommend_count")
REQUIRED_COMMENT_FIELDS = ("article_id", "content", "comment_date", *VOTE_FIELDS)
COMMENT_FIELDS = (*REQUIRED_COMMENT_FIELDS, "section_code")

SPLITS = ("train", "validation", "test")

WEIGHT_COLUMNS = tuple(f"w_{name}" for name in emotions.COLUMNS)

NEWS_ARTICLES = "article_row bigint, " + ", ".join(
    f"{name} string" for name in ARTICLE_FIELDS
)
NEWS_COMMENTS = "comment_row bigint, " + ", ".join(
    f"{name} string" for name in COMMENT_FIELDS
)
COMMENT_FILES = "file_name string, body string"
LABELLED_TEXTS = "text_id string, split string, text string, labels array<int>"
TEXT_REQUESTS = "request_id bigint, text string"
SOURCE_LABELS = "label_id bigint, label_name string"
EMOTION_MODEL = "token string, " + ", ".join(
    f"{name} double" for name in WEIGHT_COLUMNS
)
MODEL_CHECKPOINTS = f"epoch int, {EMOTION_MODEL}"

# Columns that downstream analyses require from a stored table of scored comments.
SCORED_COMMENTS = "section_code string, comment_week date, pred_probs array<double>"
