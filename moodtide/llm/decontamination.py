"""Detect verbatim or paraphrased benchmark items in a corpus.

An item has leaked if the window around a document passage contains enough of its words in order, fewer of
them together with the item's answer, or a long exact n-gram. An inverted index of the documents' words
prunes only the passages that cannot meet any of these criteria; all others are verified.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from moodtide.llm import arrays, pretokens
from moodtide.llm.frames import keyed_texts, row_key, exclude_rows, materialize
from moodtide.llm.latent_space import (
    PASSAGE_WORDS,
    UNSPACED_SCRIPTS,
    Passages,
    Words,
    compute_passage_idf,
)
from moodtide.llm.word_index import WordIndex, any_between, hash_ngrams
from moodtide.operators.joins import sparse_join

# Without an answer column, this many trailing words of an item are treated as its answer.
CLOSING_WORDS = 4


@dataclass(frozen=True)
class DecontaminationSettings:
    """A leak matches ``min_share`` of an item's words in order, or ``min_share_with_answer`` of them plus its answer.

    Both cases require ``min_words`` matching words, since shorter phrases recur by chance. An exact n-gram of
    ``quoted_words`` words is a leak regardless of item length. ``answer`` optionally names the benchmark's answer column.
    A Chinese or Japanese character counts as one word, but as half in such an n-gram, to avoid flagging common phrases.

    An item shorter than ``min_words`` must match exactly and in full: anywhere in a text if the item has at least
    ``min_characters`` letters and digits, and otherwise only in a text that has no other words.

    The benchmark is searched in blocks of about ``block_bytes``, which bounds the broadcast size.
    """

    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_words: int = 6
    quoted_words: int = 13
    answer: str | None = None
    block_bytes: int = 1 << 20
    min_characters: int = 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each ``doc_id`` with the ``leaks`` of items (``item_id``, ``text``) in its ``text``, highest share first.

    Each leak holds the ``share`` of the item's words that matched, the ``item_id``, a ``has_answer`` flag, and
    the TF-IDF ``cosine`` of its passage. Documents and items that are null or have no words never match, and
    an empty benchmark yields empty lists. Items with identical texts are all reported.
    """
    sorted_leaks = sort_array(
        collect_set(struct("share", "item_id", "has_answer", "cosine")), asc=False
    )
    leaks_by_doc = materialize(
        _find_leak_pairs(docs, benchmark, settings)
        .groupBy("row")
        .agg(sorted_leaks.alias("leaks"))
    )
    leaks = coalesce("leaks", array().cast(leaks_by_doc.schema["leaks"].dataType))
    return sparse_join(docs.select(row_key()), leaks_by_doc, "row", "left").select(
        "row.doc_id", leaks.alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the documents that contain no leaks, preserving all columns."""
    return exclude_rows(docs, _find_leak_pairs(docs, benchmark, settings))


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence length, using one bit per element of ``left`` (Hyyrö, 2004)."""
    position_masks: dict = {}
    for position, element in enumerate(left):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for element in right:
        matched = unmatched & position_masks.get(element, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _find_leak_pairs(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return one record per document key (``row``) and leaked item."""
    texts = keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    answer = col(settings.answer) if settings.answer else lit(None)
    items = benchmark.select(
        "item_id",
        make_valid_utf8("text").alias("text"),
        answer.cast("string").alias("answer"),
    )
    items = materialize(items.distinct())
    n_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 0
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)

    id_type = items.schema["item_id"].dataType
    fields = {
        "item_id": id_type,
        "share": "double",
        "has_answer": "boolean",
        "cosine": "double",
    }
    leak_dfs = [
        texts.select(
            "row",
            *(lit(None).cast(dtype).alias(name) for name, dtype in fields.items()),
        ).limit(0)
    ]
    char_classes = pretokens.character_classes()
    idf, n_passages = compute_passage_idf(texts, char_classes)
    for block_id in range(n_blocks):
        block = items.where(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id
        ).toArrow()
        search = _Search.of(block, idf, char_classes, settings)
        if len(search.items.hashes):
            leak_dfs.append(materialize(search.over(texts, leak_dfs[0])))
    return functools.reduce(DataFrame.union, leak_dfs)


@dataclass(frozen=True)
class _Search:
    """Searches documents for one preprocessed block of benchmark items.

    For each item, ``quotes`` maps n-gram length to the hashes of the n-grams that count as a verbatim match.
    """

    item_ids: list
    items: Words
    answers: Words
    quotes: list[dict[int, set[int]]]
    n_characters: list[int]
    idf: np.ndarray
    classes: np.ndarray
    settings: DecontaminationSettings

    @classmethod
    def of(
        cls,
        block: pa.Table,
        idf: np.ndarray,
        char_classes: np.ndarray,
        settings: DecontaminationSettings,
    ) -> "_Search":
        texts = block["text"].combine_chunks().fill_null("")
        items = Words.of(texts, char_classes)
        answers = Words.of(block["answer"].combine_chunks(), char_classes)
        unspaced = Words.of(
            pc.replace_substring_regex(texts, f"[^{UNSPACED_SCRIPTS}]+", ""),
            char_classes,
        )
        weights = np.split(
            np.where(np.isin(items.hashes, unspaced.hashes), 0.5, 1),
            items.offsets[1:-1],
        )
        quotes = [
            _hash_min_weight_ngrams(
                items.text(item), weights[item], settings.quoted_words
            )
            for item in range(len(block))
        ]
        n_characters = pc.utf8_length(
            pc.replace_substring_regex(texts, r"[^\pL\pM\pN]+", "")
        ).to_pylist()
        return cls(
            block["item_id"].to_pylist(),
            items,
            answers,
            quotes,
            n_characters,
            idf,
            char_classes,
            settings,
        )

    def over(self, texts: DataFrame, template_df: DataFrame) -> DataFrame:
        schema = to_arrow_schema(template_df.schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_chunks(batches):
                leaks = self._in_texts(Words.of(chunk["text"], self.classes))
                records = [
                    {"row": chunk["row"][doc_idx].as_py()} | leak
                    for doc_idx, leak in leaks
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

        return texts.mapInArrow(search_partition, template_df.schema)

    @functools.cached_property
    def _item_runs(self) -> list[np.ndarray]:
        return [
            hash_ngrams(self.items.text(item), self.settings.quoted_words)
            for item in range(len(self.item_ids))
        ]

    def _in_texts(self, words: Words) -> Iterator[tuple[int, dict]]:
        word_index = WordIndex(words.hashes)
        ngram_index = WordIndex(hash_ngrams(words.hashes, self.settings.quoted_words))
        for item, item_id in enumerate(self.item_ids):
            candidates = self._suspects(word_index, ngram_index, item)
            if not len(candidates):
                continue
            doc_indices = words.offsets.searchsorted(candidates, "right") - 1
            for start, end in pairwise(
                [*arrays.run_starts(doc_indices), len(doc_indices)]
            ):
                doc_idx = int(doc_indices[start])
                if leak := self._best(
                    words.text(doc_idx),
                    item,
                    candidates[start:end] - words.offsets[doc_idx],
                ):
                    yield doc_idx, dict(
                        zip(("share", "has_answer", "cosine"), leak), item_id=item_id
                    )

    def _suspects(
        self, word_index: WordIndex, ngram_index: WordIndex, item: int
    ) -> np.ndarray:
        """Return sorted candidate positions. Every window that :meth:`_evidence` would accept contains at least one."""
        item_words = self.items.text(item)
        settings = self.settings
        width = sum(self._reach(item))

        def find_clusters(share: float) -> np.ndarray:
            return word_index.clusters(
                item_words,
                max(math.ceil(share * len(item_words) - 1e-6), settings.min_words, 1),
                width,
            )

        candidates = [
            find_clusters(settings.min_share),
            ngram_index.places(self._item_runs[item]),
        ]
        if len(item_words) < settings.min_words:
            candidates.append(word_index.phrases(item_words))
        elif len(answer_positions := word_index.phrases(self._answer(item))):
            weak_matches = find_clusters(settings.min_share_with_answer)
            candidates.append(
                weak_matches[
                    any_between(
                        answer_positions, weak_matches - width, weak_matches + width
                    )
                ]
            )
        return np.sort(np.concatenate(candidates))

    def _best(self, doc_words: np.ndarray, item: int, candidates: np.ndarray) -> tuple:
        """Return the best ``(share, has_answer, cosine)`` over all alignments of item and document passages, or ``()``."""
        before, after = self._reach(item)
        match_window = functools.cache(
            functools.partial(self._evidence, doc_words, item)
        )
        width = before + after
        # If a window has no leak, neither does any subwindow, so one check prunes most candidate groups.
        groups = np.split(candidates, 1 + np.flatnonzero(np.diff(candidates) > width))
        groups = [
            group
            for group in groups
            if match_window(group[0] - width, group[-1] + width)
        ]
        if not groups:
            return ()
        item_words = self.items.text(item)
        candidates = np.concatenate(groups)
        pairs_by_score = defaultdict(list)
        doc_starts = _passage_starts(len(doc_words), PASSAGE_WORDS // 2)
        for item_start in _passage_starts(len(item_words), PASSAGE_WORDS):
            starts = doc_starts - item_start - before
            ends = doc_starts - item_start + after
            for idx in np.flatnonzero(any_between(candidates, starts, ends)):
                if score := match_window(starts[idx], ends[idx]):
                    pairs_by_score[score] += (
                        doc_words[doc_starts[idx] :][:PASSAGE_WORDS],
                        item_words[item_start:][:PASSAGE_WORDS],
                    )
        return (
            (*max(pairs_by_score), self._cosine(pairs_by_score[max(pairs_by_score)]))
            if pairs_by_score
            else ()
        )

    def _cosine(self, paired_passages: list[np.ndarray]) -> float:
        """Return the highest TF-IDF cosine similarity among passage pairs, each given as two consecutive elements."""
        passages = Passages.of(
            Words(
                np.concatenate(paired_passages),
                arrays.lengths_to_offsets([len(p) for p in paired_passages]),
            )
        )
        terms = passages.terms
        weights = passages.weights(self.idf)
        same_term = terms[0::2, :, None] == terms[1::2, None, :]
        return round(
            float((weights[0::2, None, :] @ same_term @ weights[1::2, :, None]).max()),
            4,
        )

    def _answer(self, item: int) -> np.ndarray:
        answer = self.answers.text(item)
        return answer if len(answer) else self.items.text(item)[-CLOSING_WORDS:]

    def _reach(self, item: int) -> tuple[int, int]:
        """Return how many words the match window extends before and after the item's aligned start position."""
        n_words = len(self.items.text(item))
        margin = PASSAGE_WORDS + n_words // 2
        return margin, n_words + len(self._answer(item)) + margin

    def _evidence(
        self, doc_words: np.ndarray, item: int, start: int, end: int
    ) -> tuple[float, bool] | None:
        """Return ``(share, has_answer)`` if the item leaked into the given window of ``doc_words``, otherwise None."""
        item_words = self.items.text(item)
        window = doc_words[max(start, 0) : end]
        n_common = lcs_length(item_words.tolist(), window.tolist())
        has_answer = self._answer(item).tobytes() in window.tobytes()
        min_share = (
            self.settings.min_share_with_answer
            if has_answer
            else self.settings.min_share
        )
        is_paraphrased = (
            n_common >= self.settings.min_words
            and n_common / len(item_words) >= min_share
        )
        has_ngram_match = any(
            n_common >= n_words
            and not ngram_hashes.isdisjoint(hash_ngrams(window, n_words).tolist())
            for n_words, ngram_hashes in self.quotes[item].items()
        )
        allow_exact_match = self.n_characters[
            item
        ] >= self.settings.min_characters or len(doc_words) == len(item_words)
        if (
            is_paraphrased
            or has_ngram_match
            or (allow_exact_match and item_words.tobytes() in window.tobytes())
        ):
            return n_common / len(item_words), has_answer
        return None


def _hash_min_weight_ngrams(
    words: np.ndarray, weights: np.ndarray, min_weight: int
) -> dict[int, set[int]]:
    """Hash the shortest n-gram at each start position whose total weight reaches ``min_weight``, grouped by length."""
    prefix_sums = np.append(0, weights.cumsum())
    ends = prefix_sums.searchsorted(prefix_sums + min_weight)
    starts = np.flatnonzero(ends <= len(words))
    lengths = ends[starts] - starts
    return {
        n: set(hash_ngrams(words, n)[starts[lengths == n]].tolist())
        for n in set(lengths.tolist())
    }


def _passage_starts(n_words: int, stride: int) -> np.ndarray:
    last_start = max(n_words - PASSAGE_WORDS, 0)
    return np.append(np.arange(0, last_start, stride), last_start)
