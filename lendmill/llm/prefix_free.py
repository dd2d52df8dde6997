"""Sort the suffixes of repetitive texts using prefix-free parsing.

Texts are split at trigger strings into phrases that overlap by one trigger. The distinct phrases
form the dictionary, and the texts are encoded as a parse: a sequence of phrase ids. No phrase suffix
that ends in its first trigger is a prefix of another, so text suffixes can be ordered by their
phrase suffixes, with ties broken by the parse suffixes that follow. Repeated phrases are sorted
only once. See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from lendmill.llm.text import Texts

_HASHED_BYTES = 5
# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Triggers:
    """A set of trigger strings such that every window of ``match_bytes`` bytes contains one.

    A string of ``width`` bytes is a trigger if its minimum rolling hash is at the first or last
    position. This test depends only on the string itself, as prefix-free parsing requires, and
    unlike the usual modulo test it bounds the gap between triggers. See Edgar, "Syncmers are more
    sensitive than minimizers" (2021), on closed syncmers.
    """

    match_bytes: int

    def __post_init__(self):
        if self.max_gap < 1:
            raise ValueError(f"Matches must have {_HASHED_BYTES + 2} bytes at least.")

    @property
    def max_gap(self) -> int:
        return (self.match_bytes + 1 - _HASHED_BYTES) // 2

    @property
    def width(self) -> int:
        return self.max_gap + _HASHED_BYTES

    def find(self, texts: Texts) -> np.ndarray:
        """Return the positions in ``texts.data`` of all triggers that do not cross a text boundary."""
        if len(texts.data) < self.width:
            return np.zeros(0, np.int64)
        hashes = _rolling_hashes(texts.data)
        window_mins = _sliding_minimum(hashes, self.max_gap)
        is_min_at_start = hashes[: -self.max_gap] <= window_mins[1:]
        is_min_at_end = hashes[self.max_gap :] < window_mins[:-1]
        positions = np.flatnonzero(is_min_at_start | is_min_at_end)
        return positions[
            positions + self.width <= texts.offsets[texts.owner_of(positions) + 1]
        ]


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**32, of each window of ``_HASHED_BYTES`` bytes."""
    hashes = np.zeros(len(data) - _HASHED_BYTES + 1, np.uint32)
    for shift in range(_HASHED_BYTES):
        hashes += data[shift : shift + len(hashes)]
        hashes *= _HASH_BASE
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class PrefixFreeParse:
    """The phrase ``dictionary`` and ``parse`` of a batch of texts, which must all be non-empty.

    A text's first phrase extends to the end of its first trigger. Its last phrase extends from its
    last trigger to the end of the text.
    """

    def __init__(self, texts: Texts, triggers: Triggers):
        self._texts = texts
        self._cuts = triggers.find(texts)
        self._starts = np.sort(np.concatenate((texts.offsets[:-1], self._cuts)))
        ends = np.sort(np.concatenate((self._cuts + triggers.width, texts.offsets[1:])))
        phrases = texts.substrings(self._starts, ends).to_arrow().dictionary_encode()
        self.dictionary = Texts.of(phrases.dictionary)
        self.parse = phrases.indices.to_numpy()

    def sort_suffixes(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort positions lexicographically by suffix. Each suffix must contain a trigger.

        Suffixes stop at the end of their text. Also returns the phrase suffix ranks: suffixes with
        different ranks differ before the end of their first trigger.
        """
        phrase_indices = np.searchsorted(self._cuts, positions) + self._texts.owner_of(
            positions
        )
        dict_positions = (
            self.dictionary.offsets[self.parse[phrase_indices]]
            + positions
            - self._starts[phrase_indices]
        )
        dict_ranks = self._rank_dictionary_suffixes(dict_positions)
        parse_ranks = self._rank_parse_suffixes(
            dict_ranks[self.dictionary.offsets[:-1]]
        )

        primary_ranks = dict_ranks[dict_positions]
        secondary_ranks = parse_ranks[phrase_indices + 1]
        order = np.argsort(primary_ranks * (len(self.parse) + 1) + secondary_ranks)
        return positions[order], primary_ranks[order]

    def _rank_dictionary_suffixes(self, positions: np.ndarray) -> np.ndarray:
        """Compute the dictionary's inverse suffix array at ``positions`` and phrase starts only."""
        ranks = np.zeros(len(self.dictionary.data), np.int64)
        ranks[positions] = ranks[self.dictionary.offsets[:-1]] = 1
        starts = np.flatnonzero(ranks)
        ends = self.dictionary.offsets[self.dictionary.owner_of(starts) + 1]
        ranks[starts] = _lexicographic_ranks(self.dictionary.substrings(starts, ends))
        return ranks

    def _rank_parse_suffixes(self, phrase_ranks: np.ndarray) -> np.ndarray:
        """Compute the parse's inverse suffix array. Big-endian bytes preserve numeric sort order."""
        symbols = phrase_ranks[self.parse].astype(">u4")
        text_indices = self._texts.owner_of(self._starts)
        starts = np.arange(len(symbols))
        ends = np.searchsorted(text_indices, text_indices, "right")
        parse_bytes = Texts(symbols.view(np.uint8), np.array([0, symbols.nbytes]))
        return _lexicographic_ranks(
            parse_bytes.substrings(starts * symbols.itemsize, ends * symbols.itemsize)
        )


def _lexicographic_ranks(strings: Texts) -> np.ndarray:
    """Return 1-based dense lexicographic ranks, so equal strings share a rank."""
    return pc.rank(strings.to_arrow(), tiebreaker="dense").to_numpy().astype(np.int64)
