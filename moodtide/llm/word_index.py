"""An inverted index over a sequence of word hashes, for finding candidate phrase matches with no false negatives."""

import numpy as np

from moodtide.llm import arrays

EMPTY_POSITIONS = np.zeros(0, np.int64)


class WordIndex:
    """Maps each value in ``hashes`` to its positions."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def places(self, query: np.ndarray) -> np.ndarray:
        """Return the positions of any hash in ``query``, in ascending order."""
        posting_ranges = set(zip(*(part.tolist() for part in self._lists(query))))
        return np.sort(
            np.concatenate(
                [
                    EMPTY_POSITIONS,
                    *(
                        self._order[start : start + n]
                        for start, n in posting_ranges
                        if n
                    ),
                ]
            )
        )

    def phrases(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of the exact phrase ``query``. An empty phrase has no matches."""
        if not len(query):
            return EMPTY_POSITIONS
        rarest_offset = self._lists(query)[1].argmin()
        starts = self.places(query[rarest_offset : rarest_offset + 1]) - rarest_offset
        starts = starts[(starts >= 0) & (starts + len(query) <= len(self.hashes))]
        for offset, word_hash in enumerate(query):
            if len(starts):
                starts = starts[self.hashes[starts + offset] == word_hash]
        return starts

    def clusters(
        self, query: np.ndarray, min_matches: int, window_size: int
    ) -> np.ndarray:
        """Return a candidate position in each window of up to ``window_size`` words with ``min_matches`` query words.

        Such a window still has ``min_matches - k`` matches when any ``k`` query words are dropped, so the most
        frequent words, which have the longest posting lists and are the least selective, can be skipped.
        """
        n_rare = min_matches - 4 * min_matches // 5
        rarest_first = query[np.argsort(self._lists(query)[1])]
        hits = self.places(
            rarest_first[
                : len(query) - min_matches + n_rare if min_matches <= len(query) else 0
            ]
        )
        last_hits = hits[n_rare - 1 :]
        first_hits = hits[: len(last_hits)]
        return first_hits[last_hits - first_hits < window_size]

    def _lists(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._sorted.searchsorted(query)
        return starts, self._sorted.searchsorted(query, "right") - starts


def hash_ngrams(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a hash for each complete n-gram of ``n_words`` words, ordered by start position."""
    ngram_hashes = np.zeros(max(len(hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        ngram_hashes *= arrays.HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def any_between(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each ``[start, end)`` range contains any of ``positions``, which must be sorted."""
    return positions.searchsorted(starts) < positions.searchsorted(ends)
