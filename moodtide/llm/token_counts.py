"""Token counts cached by text digest, so that no text is encoded twice by the same tokenizer."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, octet_length, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodtide.llm import arrays
from moodtide.llm.frames import text_or_empty, materialize
from moodtide.operators.joins import lookup_join, build_key_prefilter
from moodtide.session import create_small_dataframe
from moodtide.sources.tables import Table

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
LIBRARY_CHUNK_BYTES = 1 << 16

_COUNTS_SCHEMA = "digest binary, n_tokens long"

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        file = Path(path)
        if file.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file must end in {' or '.join(LIBRARY_BY_EXTENSION)}: {path}"
            )
        return cls(LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    def digest(self) -> str:
        """Return a cache key based on the file contents and library version, since either can affect counts."""
        return f"{self.library}-{hashlib.sha256(version(self.library).encode() + self.content).hexdigest()}"

    def counter(self) -> TokenCounter:
        """Return a function that counts tokens per text, with no added special tokens, padding or truncation."""
        if self.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self.content)
            return _make_chunked_counter(
                lambda texts: model.encode(texts, num_threads=1)
            )
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_counter = _make_chunked_counter(
            lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
        return (
            _make_per_word_counter(token_counter)
            if _splits_at_word_boundaries(json.loads(self.content))
            else token_counter
        )


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each ``text``, caching the counts of unseen texts.

    The cache is a table of counts keyed by tokenizer digest and SHA-256 of the normalised text. Normalisation
    replaces null with an empty string (zero tokens), then applies ``normalise`` if given. Both counts refer to
    the normalised text. New counts are appended in one commit, so an interrupted run leaves the cache unchanged.
    """
    spark = docs_df.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    content = normalise(text_or_empty()) if normalise else text_or_empty()
    texts_df = docs_df.select(
        "doc_id", unhex(sha2(content, 256)).alias("digest"), content.alias("text")
    )
    keys_df = materialize(
        texts_df.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )
    cache = Table(spark, cache_path, partition_by="tokenizer")

    def read_cached_counts() -> DataFrame:
        return (
            cache.read([tokenizer.digest()]).drop("tokenizer")
            if cache.exists()
            else create_small_dataframe(spark, [], _COUNTS_SCHEMA)
        )

    cache_lookup_df = materialize(
        keys_df.groupBy("digest").count().join(read_cached_counts(), "digest", "left")
    )
    if not cache_lookup_df.filter("n_tokens IS NULL").isEmpty():
        counts_df = _compute_token_counts(
            _deduplicate_cache_misses(texts_df.drop("doc_id"), cache_lookup_df),
            tokenizer,
        )
        cache.append(counts_df.withColumn("tokenizer", lit(tokenizer.digest())))
    return lookup_join(
        keys_df, read_cached_counts(), "digest", spread_by="doc_id"
    ).select("doc_id", "n_bytes", "n_tokens")


def _deduplicate_cache_misses(
    texts_df: DataFrame, cache_lookup_df: DataFrame
) -> DataFrame:
    """Return one row per distinct uncached text. Most texts that occur only once bypass the shuffle."""
    misses_df = cache_lookup_df.filter("n_tokens IS NULL").select("digest")
    maybe_cached_or_duplicate = build_key_prefilter(
        cache_lookup_df.filter("n_tokens IS NOT NULL OR count > 1"), "digest"
    )
    candidates_df = texts_df.filter(
        maybe_cached_or_duplicate & build_key_prefilter(misses_df, "digest")
    ).dropDuplicates(["digest"])
    return texts_df.filter(~maybe_cached_or_duplicate).unionByName(
        candidates_df.join(misses_df, "digest", "left_semi")
    )


def _compute_token_counts(texts_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    tokenizer_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (tokenizer.library, tokenizer.content)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_counter = None
        for batch in batches:
            token_counter = (
                token_counter or TokenizerFile(*tokenizer_broadcast.value).counter()
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": token_counter(batch["text"])}
            )

    return texts_df.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)


def _make_chunked_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    def count_in_chunks(texts: pa.Array) -> np.ndarray:
        chunks = arrays.iter_chunks(
            [pa.record_batch({"text": texts})], LIBRARY_CHUNK_BYTES
        )
        return np.fromiter(
            (
                len(tokens)
                for chunk in chunks
                for tokens in encode(chunk["text"].to_pylist())
            ),
            np.int64,
        )

    return count_in_chunks


def _splits_at_word_boundaries(settings: dict) -> bool:
    """Return whether a space after a visible ASCII character always starts a new pre-token, as in GPT-2."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    added_tokens_span_words = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in settings.get("added_tokens", [])
    )
    uses_gpt2_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and uses_gpt2_split
        and not settings.get("normalizer")
        and not added_tokens_span_words
    )


def _make_per_word_counter(token_counter: TokenCounter) -> TokenCounter:
    """Return a counter that tokenizes each distinct word in a batch once and sums the token counts per text."""

    def count_by_word(texts: pa.Array) -> np.ndarray:
        words, text_offsets = zip(
            *(
                _split_words(c["text"])
                for c in arrays.iter_chunks([pa.record_batch({"text": texts})])
            )
        )
        dict_encoded = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
        tokens_per_word = token_counter(
            dict_encoded.dictionary.cast(pa.string())
        ).astype(np.int32)[dict_encoded.indices.to_numpy()]
        counts_by_chunk = np.split(
            tokens_per_word, np.cumsum(list(map(len, words)))[:-1]
        )
        return np.concatenate(
            [
                np.diff(arrays.lengths_to_offsets(counts)[offsets])
                for counts, offsets in zip(counts_by_chunk, text_offsets)
            ]
        )

    return count_by_word


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return arrays.to_binary_array(data, starts), np.searchsorted(starts, offsets)
