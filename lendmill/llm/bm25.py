"""BM25 inverted index used for packing and decontamination.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from lendmill.llm.arrays import unique_counts, segment_ids, concat_ranges

# Standard defaults for term frequency saturation and length normalization.
K1 = 1.2
B = 0.75

# Weights of terms found in more than this fraction of entries are faster to sum as dense rows.
_DENSE_SHARE = 1 / 8


def count_term_frequencies(
    terms: np.ndarray, lengths: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term, entry, count) arrays for concatenated sequences, sorted by term then entry."""
    shift = len(lengths).bit_length()
    dtype = np.int32 if vocab_size << shift < 2**31 else np.int64
    entries = np.repeat(np.arange(len(lengths), dtype=dtype), lengths)
    pairs, counts = unique_counts(terms.astype(dtype) << shift | entries)
    return pairs >> shift, pairs & (1 << shift) - 1, counts


@dataclass(frozen=True)
class CollectionStatistics:
    """Collection-wide BM25 statistics that keep scores consistent across shards."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, doc_freqs: np.ndarray, entries: int, total_length: int) -> Self:
        idf = np.log1p((entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf, total_length / max(entries, 1))


@dataclass(frozen=True)
class InvertedIndex:
    """A BM25 index with term ``t``'s postings at ``offsets[t]:offsets[t + 1]``, sorted by ``entry``."""

    entries: int
    offsets: np.ndarray
    entry: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, lengths: np.ndarray, statistics: CollectionStatistics
    ) -> Self:
        """Build an index from concatenated term sequences."""
        term, entry, term_freq = count_term_frequencies(
            terms, lengths, len(statistics.idf)
        )
        length_norm = K1 * (1 - B + B * lengths / statistics.mean_length)
        weight = (
            statistics.idf[term]
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm[entry])
        )
        offsets = np.searchsorted(
            term, np.arange(len(statistics.idf) + 1, dtype=term.dtype)
        )
        return cls(len(lengths), offsets, entry, weight)

    @classmethod
    def of_collection(
        cls, terms: np.ndarray, lengths: np.ndarray, vocab_size: int
    ) -> Self:
        """Index a complete collection, computing the statistics from its sequences."""
        doc_freqs = np.bincount(
            count_term_frequencies(terms, lengths, vocab_size)[0], minlength=vocab_size
        )
        return cls.build(
            terms, lengths, CollectionStatistics.of(doc_freqs, len(lengths), len(terms))
        )

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every entry for a query of distinct terms."""
        term_to_row, dense_weights = self._dense
        query_rows = term_to_row[query]
        sparse_terms = query[query_rows < 0]
        postings = concat_ranges(
            self.offsets[sparse_terms],
            self.offsets[sparse_terms + 1] - self.offsets[sparse_terms],
        )
        entry_scores = np.bincount(
            self.entry[postings], self.weight[postings], self.entries
        ).astype(float)
        for row in query_rows[query_rows >= 0].tolist():
            entry_scores += dense_weights[row]
        return entry_scores

    @cached_property
    def _dense(self) -> tuple[np.ndarray, np.ndarray]:
        """A term-to-row mapping (-1 if sparse) and the dense weight matrix of frequent terms."""
        doc_freqs = np.diff(self.offsets)
        dense_terms = np.flatnonzero(doc_freqs > _DENSE_SHARE * self.entries)
        term_to_row = np.full(len(doc_freqs), -1)
        dense_weights = np.zeros((len(dense_terms), self.entries))
        term_to_row[dense_terms] = np.arange(len(dense_terms))
        postings = concat_ranges(self.offsets[dense_terms], doc_freqs[dense_terms])
        dense_weights[segment_ids(doc_freqs[dense_terms]), self.entry[postings]] = (
            self.weight[postings]
        )
        return term_to_row, dense_weights
