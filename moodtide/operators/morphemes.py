"""Corpus-based segmentation of Korean words into stems and endings, without an external dictionary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    decode,
    explode,
    inline,
    length,
    lit,
    overlay,
    pmod,
    right,
    sequence,
    struct,
    unhex,
    when,
)

from moodtide.functions.text import SHORT_STOP_WORDS
from moodtide.session import create_small_dataframe

# Hangul final consonants in Unicode order. The leading dash represents a syllable that ends in a vowel.
FINAL_CONSONANTS = "-ㄱㄲㄳㄴㄵㄶㄷㄹㄺㄻㄼㄽㄾㄿㅀㅁㅂㅄㅅㅆㅇㅈㅊㅋㅌㅍㅎ"
VOWEL = FINAL_CONSONANTS[0]
CONSONANT = FINAL_CONSONANTS[1:]

NOUN, VERB = "noun", "verb"

# Each rule is (part of speech, allowed stem-final sounds, endings). Noun endings are particles, the copula
# and contracted forms of 하다 and 되다. A standalone consonant attaches to the stem's last syllable.
ENDINGS = (
    (
        NOUN,
        CONSONANT,
        "이 은 을 과 이랑 이나 이라도 이라고 이라는 이냐 이네 이에요 이었다",
    ),
    (NOUN, VOWEL, "가 는 를 와 랑 나 라도 라고 라는 다 냐 네 예요 였다"),
    (NOUN, CONSONANT.replace("ㄹ", ""), "으로 으로는 으로도"),
    (NOUN, VOWEL + "ㄹ", "로 로는 로도"),
    (
        NOUN,
        FINAL_CONSONANTS,
        "의 에 에서 에게 한테 께서 도 만 까지 부터 보다 처럼 마다 조차 밖에 에는 에도 에서는 에서도 이다 입니다",
    ),
    (NOUN, FINAL_CONSONANTS, "들 들이 들은 들을 들의 들도 들과 들에게"),
    (NOUN, FINAL_CONSONANTS, "했다 했는데 했습니다 해서 해야 해요 됐다 돼야"),
    (
        VERB,
        CONSONANT,
        "는다 습니다 으면 으니 으며 은 을 어 아 어서 아서 어요 아요 어야 아야 어도 아도",
    ),
    (
        VERB,
        FINAL_CONSONANTS,
        "다 고 지 게 기 는 던 지만 는데 네 네요 냐 죠 구나 겠다 겠습니다 었다 았다 었습니다 았습니다 었는데 았는데",
    ),
    (VERB, VOWEL + "ㄹ", "면 며 면서"),
    (VERB, VOWEL, "니까 세요 ㄴ다 ㅂ니다 ㅆ다 ㅆ습니다 ㅆ는데 ㅆ어요"),
)

# Endings that are also the last syllable of many uninflected words, e.g. 전문가, 경기도 and 어린이.
AMBIGUOUS_ENDINGS = (
    "이",
    "가",
    "의",
    "도",
    "만",
    "과",
    "와",
    "로",
    "랑",
    "나",
    "다",
    "네",
)
# Case particles that follow a noun but not another particle.
NOUN_MARKERS = ("이", "가", "을", "를", "에", "에서", "에게", "들", "들이", "들은")
# Particles that can be split from a stop word even if the corpus contains no other form of it.
CORE_PARTICLES = ("이", "가", "은", "는", "을", "를", "의", "에")

# Minimum frequency of supporting forms relative to the word itself, so a typo cannot determine a split.
MIN_EVIDENCE = 0.05


def segment_words(vocabulary: DataFrame) -> DataFrame:
    """Add ``stem`` and ``ending`` to each distinct ``word`` and its ``word_count``; verb stems end in 다.

    An ending must be valid after the stem's final sound, and the stem must also occur in the corpus with
    another ending, or uninflected if the ending is unambiguous. Single-syllable stems need two other forms.
    A word that takes case particles itself is left unsplit, with an empty ending. Among multiple candidates,
    the one with the most forms is selected. A stem has at most one row per ending, so group sizes are
    bounded regardless of corpus size.
    """
    stem = col("stem")
    ending = col("ending")
    count = col("word_count")
    is_uninflected = ending == ""
    stem_window = Window.partitionBy("stem", "kind")
    candidates = _generate_candidate_segmentations(vocabulary).withColumns(
        {
            "n_forms": F.count("*").over(stem_window),
            "n_inflected": count_if(~is_uninflected).over(stem_window),
            "all_count": F.sum(count).over(stem_window),
            "inflected_count": F.sum(when(~is_uninflected, count)).over(stem_window),
            "marked_count": F.sum(
                when(ending.isin(*NOUN_MARKERS), count).otherwise(0)
            ).over(stem_window),
        }
    )
    evidence = (
        when(ending.isin(*AMBIGUOUS_ENDINGS), col("inflected_count")).otherwise(
            col("all_count")
        )
        - count
    )
    is_attested = (evidence >= MIN_EVIDENCE * count) & (
        (length(stem) > 1) | (col("n_forms") > 2)
    )
    is_stop_word = (
        (col("kind") == NOUN)
        & stem.isin(*SHORT_STOP_WORDS)
        & ending.isin(*CORE_PARTICLES)
    )
    is_standalone_noun = (
        is_uninflected
        & ~stem.endswith("들")
        & (col("marked_count") >= MIN_EVIDENCE * count)
    )

    lemma = (
        when(col("kind") == VERB, concat(stem, lit("다"))).otherwise(stem).alias("stem")
    )
    best = F.max(
        struct(
            is_standalone_noun,
            ~is_uninflected,
            "n_inflected",
            length(ending),
            lemma,
            ending,
        )
    )
    valid_candidates = candidates.filter(is_uninflected | is_attested | is_stop_word)
    return valid_candidates.groupBy("word", "word_count").agg(
        best["stem"].alias("stem"), best["ending"].alias("ending")
    )


def _generate_candidate_segmentations(vocabulary: DataFrame) -> DataFrame:
    """Return each word as an uninflected noun and as every phonologically valid ``stem``, ``ending`` and ``kind``."""
    rules = [
        (ending, kind, allowed_finals)
        for kind, allowed_finals, endings in ENDINGS
        for ending in endings.split()
    ]
    rules.append(("", NOUN, FINAL_CONSONANTS))
    max_ending_len = max(len(ending) for ending, _, _ in rules)
    splits = vocabulary.withColumn(
        "n", explode(sequence(lit(0), lit(max_ending_len)))
    ).filter("n < length(word)")
    stem = F.expr("left(word, length(word) - n)")
    ending = F.expr("right(word, n)")

    # The second variant moves the stem's final consonant to the ending, e.g. 간다 splits into 가 and ㄴ다.
    open_syllable = decode(
        unhex(F.hex(_last_code_point(stem) - _final_consonant_index(stem))), "UTF-16BE"
    )
    variants = array(
        struct(stem.alias("stem"), ending.alias("ending")),
        struct(
            overlay(stem, open_syllable, length(stem)).alias("stem"),
            concat(_final_consonant(stem), ending).alias("ending"),
        ),
    )
    rules_df = create_small_dataframe(
        vocabulary.sparkSession, rules, "ending string, kind string, after string"
    )
    candidates = splits.select("word", "word_count", inline(variants)).join(
        broadcast(rules_df), "ending"
    )
    valid_candidates = candidates.filter(
        col("after").contains(_final_consonant(col("stem")))
    ).drop("after")

    # Treat a verb derived from a noun plus 하 or 되 as a form of that noun.
    is_derived = (col("kind") == VERB) & col("stem").rlike("..[하되]$")
    noun_exprs = {
        "stem": "left(stem, length(stem) - 1)",
        "ending": "right(stem, 1) || ending",
        "kind": f"'{NOUN}'",
    }
    return valid_candidates.withColumns(
        {
            name: when(is_derived, F.expr(expr)).otherwise(col(name))
            for name, expr in noun_exprs.items()
        }
    )


def _last_code_point(text: Column) -> Column:
    return F.ascii(right(text, lit(1)))


def _final_consonant_index(text: Column) -> Column:
    return pmod(_last_code_point(text) - ord("가"), lit(len(FINAL_CONSONANTS)))


def _final_consonant(text: Column) -> Column:
    return lit(FINAL_CONSONANTS).substr(_final_consonant_index(text) + 1, lit(1))
