"""Text tokenization: words for keyword counts and tokens for the classifier."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
)

# Words that carry no topic information in headlines. Single-syllable words are filtered out by length.
STOP_WORDS = (
    "있다",
    "하다",
    "되다",
    "때문",
    "해서",
    "입니다",
    "제목",
    "관련",
    "오늘",
    "내일",
    "이번",
    "보도",
    "기자",
    "뉴스",
    "위해",
    "같은",
    "동영상",
    "속보",
    "단독",
    "종합",
    "보여",
    "동영상기사",
    "없어",
    "없다",
)
# Additional stop words for counts that include single-syllable stems.
SHORT_STOP_WORDS = (
    "그",
    "이",
    "저",
    "등",
    "및",
    "의",
    "를",
    "은",
    "는",
    "에",
    "가",
    "과",
    "로",
    "것",
    "말",
    "더",
    "속",
    "왜",
    "또",
    "중",
    "개",
)

HANGUL_PATTERN = "[가-힣]+"
WORD_PATTERN = "[가-힣]{2,}"
TOKEN_CHARACTERS = "가-힣A-Za-z0-9"
TOKEN_PATTERN = f"[{TOKEN_CHARACTERS}]+"
TOKEN_SEPARATOR_PATTERN = f"[^{TOKEN_CHARACTERS}]+"

# Maximum sequence length of the classifiers, for both training and inference.
MAX_TOKENS = 64


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def hangul_runs(text: Column | str) -> Column:
    """Extract all sequences of Hangul syllables in order, including single syllables."""
    return _extract_matches(text, HANGUL_PATTERN)


def hangul_only(text: Column | str) -> Column:
    """Return the text's sequences of Hangul syllables, joined by single spaces."""
    return array_join(hangul_runs(text), " ")


def word_candidates(text: Column | str) -> Column:
    """Extract sequences of two or more Hangul syllables in order, including stop words."""
    return _extract_matches(text, WORD_PATTERN)


def is_keyword(word: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    return word.isNotNull() & ~word.isin(list(stop_words))


def words(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Extract sequences of two or more Hangul syllables, excluding stop words. Preserves order and duplicates."""
    return F.filter(word_candidates(text), lambda word: is_keyword(word, stop_words))


def tokens(text: Column | str, max_tokens: int | None = MAX_TOKENS) -> Column:
    """Extract up to ``max_tokens`` sequences of Hangul syllables, ASCII letters and digits. None means no limit."""
    all_tokens = _extract_matches(text, TOKEN_PATTERN)
    return all_tokens if max_tokens is None else F.slice(all_tokens, 1, max_tokens)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)
