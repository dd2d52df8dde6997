"""Block-max WAND for batches of queries, retrieving all entries that reach a fixed score threshold.

Index entries are divided into blocks, and each posting list stores its maximum weight per block. A
block is pruned without being read if the maxima of the query's terms sum to less than the
threshold. In the remaining *live* blocks, WAND advances the query's cursors from pivot to pivot.
See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), and Dimopoulos,
Nepomnyachiy and Suel, "A Candidate Filtering Mechanism for Fast Top-k Query Processing on Modern
CPUs" (2013).
"""

from collections.abc import Iterator

import numpy as np

from lendmill.llm.arrays import find, segment_ids, concat_ranges, find_run_starts
from lendmill.llm.bm25 import InvertedIndex

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_DENSE_TERMS = 128
_BOUNDS_AT_ONCE = 1 << 20
# Allow for floating-point error, since upper bounds and scores are summed in different orders.
_TOLERANCE = 1e-6


class BlockMaxIndex:
    """An inverted index with block maxima. A *segment* is one term's postings in one block."""

    def __init__(self, index: InvertedIndex, block_size: int = 4):
        self._index = index
        self._blocks = index.entries // block_size + 1
        term = segment_ids(np.diff(index.offsets))
        self._posting_keys = term * index.entries + index.entry

        keys = term * self._blocks + index.entry // block_size
        starts = find_run_starts(keys)
        self._segment_keys = keys[starts]
        self._segment_offsets = np.append(starts, len(keys))
        self._segment_block = self._segment_keys % self._blocks
        self._segment_max = np.maximum.reduceat(index.weight, starts)
        self._first_segment = np.searchsorted(starts, index.offsets)

        # For the terms that occur in the most blocks, store maxima in dense rows, which sum faster.
        self._sparse_segments = np.diff(self._first_segment)
        dense = np.argsort(-self._sparse_segments)[:_DENSE_TERMS]
        self._sparse_segments[dense] = 0
        self._dense_row = np.full(len(self._sparse_segments), -1)
        self._dense_row[dense] = np.arange(len(dense))
        segment = find(
            self._segment_keys, dense[:, None] * self._blocks + np.arange(self._blocks)
        )
        self._dense_max = np.append(self._segment_max, 0)[segment]

    def retrieve(self, query: np.ndarray, term: np.ndarray, threshold: float) -> Hits:
        """Return the query, entry and score of every pair that scores at least ``threshold``.

        Queries are given as distinct (``query``, ``term``) pairs, sorted by ascending query id.
        ``threshold`` must be positive.
        """
        hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        batch_size = _BOUNDS_AT_ONCE // (self._blocks + _DENSE_TERMS) + 1
        for start in range(0, int(query.max(initial=-1)) + 1, batch_size):
            batch = slice(*np.searchsorted(query, [start, start + batch_size]))
            live = (
                self._block_bounds(query[batch] - start, term[batch])
                >= threshold - _TOLERANCE
            )
            live_queries, block = np.nonzero(live)
            hits.extend(self._wand(query, term, live_queries + start, block, threshold))
        return tuple(map(np.concatenate, zip(*hits)))

    def _block_bounds(self, query: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each block."""
        num_queries = int(query.max(initial=-1)) + 1
        term_mask = np.zeros((num_queries, len(self._dense_max) + 1))
        term_mask[query, self._dense_row[term]] = 1
        counts = self._sparse_segments[term]
        segment = concat_ranges(self._first_segment[term], counts)
        flat_idx = (query * self._blocks).repeat(counts) + self._segment_block[segment]
        sparse = np.bincount(
            flat_idx, self._segment_max[segment], num_queries * self._blocks
        )
        return term_mask[:, :-1] @ self._dense_max + sparse.reshape(
            num_queries, self._blocks
        )

    def _wand(
        self,
        query: np.ndarray,
        term: np.ndarray,
        live_queries: np.ndarray,
        block: np.ndarray,
        threshold: float,
    ) -> Iterator[Hits]:
        """Run a vectorized WAND search for each query in ``live_queries`` over its ``block``."""
        starts = np.searchsorted(query, live_queries)
        counts = np.searchsorted(query, live_queries, "right") - starts
        search_ids = segment_ids(counts)
        term = term[concat_ranges(starts, counts)].astype(np.int64)
        segment = find(self._segment_keys, term * self._blocks + block[search_ids])
        cursors = np.stack((search_ids, term, segment, self._segment_offsets[segment]))[
            :, segment >= 0
        ]

        num_entries = self._index.entries
        while cursors.size:
            cursors = cursors[
                :, np.argsort(cursors[0] * num_entries + self._index.entry[cursors[3]])
            ]
            search_ids, term, segment, pos = cursors
            pivots = self._pivots(
                search_ids, segment, pos, len(live_queries), threshold
            )

            pivot_keys = term * num_entries + pivots[search_ids]
            pos[:] = np.maximum(pos, np.searchsorted(self._posting_keys, pivot_keys))
            end = self._segment_offsets[segment + 1]
            on_pivot = (pos < end) & (
                self._posting_keys[np.minimum(pos, end - 1)] == pivot_keys
            )
            scores = np.bincount(
                search_ids[on_pivot], self._index.weight[pos[on_pivot]]
            )
            hit_idx = np.flatnonzero(scores >= threshold)
            yield live_queries[hit_idx], pivots[hit_idx], scores[hit_idx]

            pos += on_pivot
            cursors = cursors[:, pos < end]

    def _pivots(
        self,
        search_ids: np.ndarray,
        segment: np.ndarray,
        pos: np.ndarray,
        size: int,
        threshold: float,
    ) -> np.ndarray:
        """Return, per search, the first entry whose cumulative upper bound reaches the threshold.

        A search with no such pivot gets the end of the index, which exhausts its cursors.
        """
        maxima = self._segment_max[segment]
        starts = find_run_starts(search_ids)
        bounds = np.cumsum(maxima)
        bounds -= (bounds - maxima)[starts].repeat(
            np.diff(starts, append=len(search_ids))
        )
        is_candidate = bounds >= threshold - _TOLERANCE
        pivots = np.full(size, self._index.entries)
        np.minimum.at(
            pivots,
            search_ids[is_candidate],
            self._index.entry[pos[is_candidate]].astype(pivots.dtype),
        )
        return pivots
