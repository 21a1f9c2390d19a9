"""TF-IDF vectors for short passages, and a latent space fitted with distributed randomised SVD.

The passage matrix is never materialised. Each pass recomputes its rows from the texts, multiplies them by a
thin broadcast matrix and sums the products (Halko, Martinsson and Tropp, SIAM Review 2011).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from moodtide.llm import arrays, pretokens
from moodtide.llm.frames import sum_over_chunks

PASSAGE_WORDS = 32

# Number of hash buckets for words. One extra zero-weight term pads short passages.
N_TERMS = 1 << 18
PADDING = N_TERMS

# Chinese and Japanese do not separate words with spaces.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}ー"

OVERSAMPLING = 8
ROWS_PER_STEP = 64


class Words(NamedTuple):
    """Flattened word hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_classes: np.ndarray) -> "Words":
        """Split texts into runs of letters and digits and hash them, ignoring case, punctuation and whitespace.

        Each Chinese or Japanese character is treated as a separate word.
        """
        data, offsets = arrays.flatten_bytes(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), f"[{UNSPACED_SCRIPTS}]", r" \0 "
            )
        )
        byte_classes = pretokens.byte_classes(data, char_classes)
        return cls(
            *arrays.hash_words(
                data,
                offsets,
                (byte_classes == pretokens.LETTER) | (byte_classes == pretokens.NUMBER),
            )
        )

    def text(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


class Passages(NamedTuple):
    """A batch of passages, each with its source text index, starting word offset, sorted ``terms`` and ``counts``.

    Each term's count is stored at the position of its first occurrence in ``terms``.
    """

    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words, stride: int = PASSAGE_WORDS) -> "Passages":
        """Build a passage every ``stride`` words, aligning the last with the end of the text to cover every word."""
        lengths = np.diff(words.offsets)
        last_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
        n_passages = (lengths > 0) - (-last_starts // stride)
        text_indices = np.repeat(np.arange(len(lengths)), n_passages)
        starts = np.minimum(
            stride * arrays.concat_ranges(0, n_passages), last_starts[text_indices]
        )

        term_ids = np.append(
            words.hashes.astype(np.int32) & N_TERMS - 1,
            np.zeros(PASSAGE_WORDS, np.int32),
        )
        terms = sliding_window_view(term_ids, PASSAGE_WORDS)[
            words.offsets[text_indices] + starts
        ]
        terms[np.arange(PASSAGE_WORDS) >= lengths[text_indices, None]] = PADDING
        terms.sort(axis=1)
        is_first = np.ones(terms.shape, bool)
        is_first[:, 1:] = terms[:, 1:] != terms[:, :-1]
        counts = np.zeros(terms.shape, np.float32)
        counts[is_first] = np.diff(np.flatnonzero(is_first), append=terms.size)
        return cls(text_indices, starts, terms, counts)

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return the TF-IDF weight of each entry in ``terms``, L2-normalised per passage."""
        weights = np.sqrt(self.counts) * idf[self.terms]
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)


@dataclass(frozen=True)
class LatentSpace:
    """Low-rank projection of TF-IDF vectors.

    ``columns`` maps each term to its row in ``basis``. Out-of-vocabulary terms map to row 0, which is all zeros.
    """

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def project(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        columns = self.columns[terms]
        embeddings = np.empty((len(terms), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(terms), ROWS_PER_STEP):
            batch = slice(start, start + ROWS_PER_STEP)
            np.matmul(
                weights[batch, None, :],
                self.basis.take(columns[batch], axis=0),
                out=embeddings[batch],
            )
        return embeddings[:, 0]

    def add_gram_product(self, total: np.ndarray, passages: Passages) -> None:
        """Add Aᵀ A x ``basis`` to ``total``, where A holds the passages' TF-IDF vectors."""
        weights = passages.weights(self.idf)
        embeddings = self.project(passages.terms, weights)
        columns = self.columns[passages.terms].ravel()
        nonzero_indices = np.flatnonzero((columns > 0) & (weights.ravel() > 0))
        nonzero_indices = nonzero_indices[np.argsort(columns[nonzero_indices])]
        rows = nonzero_indices // PASSAGE_WORDS
        values = weights.ravel()[nonzero_indices]
        run_starts = arrays.run_starts(columns[nonzero_indices])
        sums = [
            np.add.reduceat(coordinate[rows] * values, run_starts)
            for coordinate in embeddings.T.copy()
        ]
        total[columns[nonzero_indices[run_starts]]] += np.transpose(sums)


def compute_passage_idf(
    texts: DataFrame, char_classes: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages in the ``text`` column, and the number of passages."""
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(char_classes)

    def add_counts(total: np.ndarray, chunk: pa.RecordBatch) -> None:
        passages = Passages.of(Words.of(chunk["text"], broadcast_classes.value))
        np.add.at(total, passages.terms[passages.counts > 0], 1.0)
        total[-1] += len(passages.terms)

    *counts, n_passages = sum_over_chunks(
        texts.select("text"), add_counts, (N_TERMS + 2,)
    )
    idf = 1 + np.log((1 + n_passages) / (1 + np.array(counts)))
    idf[PADDING] = 0
    return idf.astype(np.float32), int(n_passages)


def fit_latent_space(
    texts: DataFrame,
    n_passages: int,
    queries: Passages,
    idf: np.ndarray,
    char_classes: np.ndarray,
    rank: int,
    n_passes: int,
) -> LatentSpace:
    """Compute the top ``rank`` right singular vectors of the stacked passage matrices of ``texts`` and ``queries``.

    The space is intended for matching the queries, so it is limited to their vocabulary and the corpus is scaled to
    the same total weight. A random initial basis is refined on the queries, then in ``n_passes`` over the corpus.
    """
    sc = texts.sparkSession.sparkContext
    vocabulary = np.setdiff1d(queries.terms, [PADDING])
    columns = np.zeros(N_TERMS + 1, np.int32)
    columns[vocabulary] = 1 + np.arange(len(vocabulary))

    def build_space(vectors: np.ndarray) -> LatentSpace:
        return LatentSpace(
            idf, columns, np.insert(vectors, 0, 0, axis=0).astype(np.float32, order="C")
        )

    def compute_query_product(space: LatentSpace) -> np.ndarray:
        total = np.zeros(space.basis.shape)
        space.add_gram_product(total, queries)
        return total[1:]

    def compute_corpus_product(space: LatentSpace) -> np.ndarray:
        broadcast_state = sc.broadcast(
            (char_classes, space.idf, space.columns, space.basis)
        )

        def add_products(total: np.ndarray, chunk: pa.RecordBatch) -> None:
            class_table, *space_fields = broadcast_state.value
            LatentSpace(*space_fields).add_gram_product(
                total, Passages.of(Words.of(chunk["text"], class_table))
            )

        return sum_over_chunks(texts.select("text"), add_products, space.basis.shape)[
            1:
        ]

    gram_product = compute_query_product(
        build_space(
            np.random.default_rng(0).standard_normal(
                (len(vocabulary), rank + OVERSAMPLING)
            )
        )
    )
    for _ in range(n_passes):
        basis = np.linalg.qr(gram_product)[0]
        gram_product = compute_query_product(
            build_space(basis)
        ) + compute_corpus_product(build_space(basis)) * len(queries.terms) / max(
            n_passages, 1
        )

    # The Nyström step recovers singular vectors from the last product without another pass over the corpus.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    singular_vectors = np.linalg.svd(
        gram_product
        @ (eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])),
        full_matrices=False,
    )[0]
    return build_space(singular_vectors[:, :rank])
