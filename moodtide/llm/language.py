"""Language identification that combines a document's text, declared language and URL.

By Bayes' rule, P(language | all) is proportional to

    P(text | language) x P(declared | language) x P(language | host, domain, suffix).

The text model is naive Bayes over byte trigrams. The other two factors are estimated over the whole corpus from
grouped sums of the text model's predicted probabilities (votes). Estimates for hosts with few pages back off to
the domain, then the suffix, then the corpus.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)

from moodtide.llm import arrays
from moodtide.llm.frames import (
    map_texts,
    row_key,
    sum_over_chunks,
    exclude_rows,
    materialize,
)
from moodtide.operators.joins import lookup_join

UNKNOWN_LANGUAGE = "und"
MIN_CONFIDENCE = 0.65
EXAMPLES_PER_LANGUAGE = 5000
MAX_LANGUAGES = 200

BUCKET_BITS = 16
NGRAM_BYTES = 3
# Fraction of a text's trigrams modelled as uniform noise, such as names and codes.
NOISE = 0.1
# Smoothing pseudo-count: beyond this many texts, a group's own votes outweigh the prior from its parent level.
PRIOR_STRENGTH = 5.0
# Prior weight of a declared language or country suffix, before any corpus evidence.
HINT_WEIGHT = 0.8

# Country-code TLDs with one clearly dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Lowercase ASCII letters, map other ASCII bytes to 0, and leave non-ASCII bytes unchanged.
_BYTE_TO_SYMBOL = np.array(
    [b | 0x20 if bytes([b]).isalpha() else b * (b >= 0x80) for b in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log odds per language and trigram bucket, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language score matrix (unknown language last) and a mask of texts containing letters."""
        buckets, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for column, log_odds in enumerate(self.log_odds):
            scores[has_letters, column] = np.add.reduceat(
                log_odds[buckets], offsets[:-1][has_letters]
            )
        # Trigrams overlap, so each byte has been counted three times.
        return scores / NGRAM_BYTES, has_letters


def train_language_model(
    labelled_docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Train a trigram model on a hash-based sample of about ``examples_per_language`` rows per ``lang``.

    Each row's full ``text`` is used. Duplicates are counted once and rows without a language are ignored.
    A model with no languages classifies every text as unknown.
    """
    examples = labelled_docs.select("lang", "text").filter(
        col("lang") != UNKNOWN_LANGUAGE
    )
    language_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    language_index = {language: row for row, language in enumerate(language_counts)}
    n_rows = coalesce(
        *(
            when(col("lang") == language, count)
            for language, count in language_counts.items()
        ),
        lit(1),
    )

    def add_counts(total: np.ndarray, chunk: pa.RecordBatch) -> None:
        buckets, offsets = _hash_trigrams(chunk["text"])
        rows = np.repeat(
            [language_index[language] for language in chunk["lang"].to_pylist()],
            np.diff(offsets),
        )
        np.add.at(total.ravel(), rows << BUCKET_BITS | buckets, 1.0)

    sampled_examples = examples.filter(
        pmod(xxhash64("text"), n_rows) < examples_per_language
    ).distinct()
    counts = sum_over_chunks(
        sampled_examples, add_counts, (len(language_counts), 1 << BUCKET_BITS)
    )
    relative_freqs = counts / np.maximum(
        counts.mean(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return LanguageModel(
        tuple(language_counts),
        np.log(NOISE + (1 - NOISE) * relative_freqs).astype(np.float32),
    )


def declared_language(html: Column | str) -> Column:
    """Extract the ``html`` element's language tag, falling back to the content-language meta tag, then to ``""``."""
    root_lang = regexp_extract(
        html, r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", 1
    )
    meta_lang = regexp_extract(
        html, r"""(?i)content-language["']?\s+content\s*=\s*["']?([\w-]+)""", 1
    )
    return coalesce(nullif(root_lang, lit("")), meta_lang)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_cols: Sequence[Column | str] = ("doc_id",),
    address: str | None = None,
    declared: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Classify each ``text``, returning ``id_cols``, ``language``, ``confidence`` and an ``accepted`` flag.

    ``address`` optionally names a column of URLs, hosts or source names, and ``declared`` a column of language
    tags. Nulls in either are ignored. Texts in none of the model's languages are labelled ``und``. Null texts and
    texts without letters are also ``und``, with confidence 0. ``und`` is never accepted. Ties are broken by the
    model's language order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_odds)
    )
    labels = (*model.languages, UNKNOWN_LANGUAGE)

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        scores, has_letters = LanguageModel(*broadcast_model.value).log_likelihoods(
            texts
        )
        votes = _softmax(scores) * has_letters[:, None]
        offsets = len(labels) * np.arange(len(texts) + 1)
        return [
            arrays.to_list_array(matrix.ravel(), offsets) for matrix in (scores, votes)
        ]

    def extract_lowercase(column: str | None, pattern: str) -> Column:
        return (
            regexp_extract(lower(coalesce(column, lit(""))), pattern, 1)
            if column
            else lit("")
        )

    signals = docs.select(
        struct(*id_cols).alias("ids"),
        extract_lowercase(address, r"^(?:[^/?#]*://)?(?:[^/?#]*@)?([^/?#:]*)").alias(
            "host"
        ),
        extract_lowercase(declared, r"^\s*([a-z]*)").alias("declared"),
        "text",
    )
    scored = materialize(
        map_texts(
            signals, score_texts, "log_likelihoods array<double>, votes array<double>"
        )
    )
    vote_sums = array(
        *(coalesce(F.sum(col("votes")[i]), lit(0.0)) for i in range(len(labels)))
    )
    declared_votes = materialize(
        scored.groupBy("declared").agg(vote_sums.alias("votes"))
    )
    corpus_votes = np.array(declared_votes.agg(vote_sums).first()[0]) + 1

    joined = lookup_join(
        scored, _aggregate_host_votes(scored, vote_sums), "host", spread_by="ids"
    )
    joined = lookup_join(
        joined,
        declared_votes.toDF("declared", "declared_votes"),
        "declared",
        "ids",
        key_source=scored,
    )
    schema = signals.select(
        "ids", lit("").alias("language"), lit(0.0).alias("confidence")
    ).schema
    predictions = joined.mapInArrow(
        lambda batches: _fuse_language_signals(
            batches, labels, corpus_votes / corpus_votes.sum()
        ),
        schema.toNullable(),
    )
    is_accepted = (col("language") != UNKNOWN_LANGUAGE) & (
        col("confidence") >= min_confidence
    )
    return predictions.select(
        "ids.*", "language", "confidence", is_accepted.alias("accepted")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    address: str | None = "source",
) -> DataFrame:
    """Keep documents with an accepted language in ``wanted`` (any language if ``None``), preserving all columns."""
    predictions = identify_languages(docs, model, [row_key()], address)
    is_target_language = lit(True) if wanted is None else col("language").isin(*wanted)
    return exclude_rows(
        docs, predictions.filter(~(col("accepted") & is_target_language))
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte, returning bucket indices and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    symbols = _BYTE_TO_SYMBOL[np.insert(data, offsets, 0)]
    trigrams = symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]
    letter_positions = np.flatnonzero(symbols[1:-1])
    buckets = (
        trigrams[letter_positions] * np.uint32(arrays.HASH_MULTIPLIER >> np.uint64(32))
        >> 32 - BUCKET_BITS
    )
    return buckets.astype(np.int64), np.searchsorted(
        letter_positions, offsets + np.arange(len(offsets))
    )


def _aggregate_host_votes(scored: DataFrame, vote_sums: Column) -> DataFrame:
    """Return one row per ``host`` with its ``suffix`` and the vote totals at host, domain and suffix level."""
    levels = {
        "domain": substring_index("host", ".", -2),
        "suffix": regexp_extract("host", r"\.([^.]*)$", 1),
    }
    hosts = result = materialize(
        scored.groupBy("host").agg(vote_sums.alias("votes")).withColumns(levels)
    )
    for level in levels:
        totals = hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        result = lookup_join(result, totals, level, "host", key_source=hosts)
    return materialize(result.withColumnRenamed("votes", "host_votes").drop("domain"))


def _fuse_language_signals(
    batches: Iterator[pa.RecordBatch], labels: Sequence[str], corpus_prior: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def build_hint_prior(hints: list[str | None]) -> np.ndarray:
        is_hint = np.array(hints, object)[:, None] == np.array(labels, object)
        return (
            HINT_WEIGHT * is_hint
            + (1 - HINT_WEIGHT * is_hint.any(axis=1, keepdims=True)) * corpus_prior
        )

    def smooth_votes(votes: np.ndarray, prior: np.ndarray) -> np.ndarray:
        votes = np.maximum(votes, 0) + PRIOR_STRENGTH * prior
        return votes / votes.sum(axis=1, keepdims=True)

    for batch in batches:
        scores, text_votes, host_votes, domain_votes, suffix_votes, declared_votes = (
            arrays.flatten_lists(batch[name])[0].reshape(-1, len(labels))
            for name in (
                "log_likelihoods",
                "votes",
                "host_votes",
                "domain_votes",
                "suffix_votes",
                "declared_votes",
            )
        )
        # Each level excludes the level below it, so no text is double counted or contributes to its own prior.
        address_probs = build_hint_prior(
            [SUFFIX_LANGUAGES.get(suffix) for suffix in batch["suffix"].to_pylist()]
        )
        for votes in (
            suffix_votes - domain_votes,
            domain_votes - host_votes,
            host_votes - text_votes,
        ):
            address_probs = smooth_votes(votes, address_probs)
        declared_probs = smooth_votes(
            declared_votes - text_votes, build_hint_prior(batch["declared"].to_pylist())
        )

        scores = scores + np.log(corpus_prior)
        for column, probs in (("host", address_probs), ("declared", declared_probs)):
            scores += (
                np.log(probs / corpus_prior)
                * (np.asarray(batch[column]) != "")[:, None]
            )
        posterior = _softmax(scores)
        has_letters = text_votes.any(axis=1)
        language = np.array(labels)[np.where(has_letters, posterior.argmax(axis=1), -1)]
        confidence = posterior.max(axis=1) * has_letters
        yield pa.record_batch(
            {"ids": batch["ids"], "language": language, "confidence": confidence}
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
