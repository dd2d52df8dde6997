"""Text batches stored as flat byte arrays, with whitespace tokenization."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lendmill.llm.arrays import lengths_to_offsets

ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Words as ids into a binary ``vocabulary``. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translate(self, table: bytes) -> Self:
        """Map every byte through a 256-entry translation table."""
        data = np.frombuffer(self.data.tobytes().translate(table), np.uint8)
        return type(self)(data, self.offsets)

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Copy short, possibly overlapping ranges of ``data`` into a new batch."""
        lengths = (ends - starts).astype(np.int32)
        width = int(lengths.max(initial=1))
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)[starts]
        in_range = np.arange(width, dtype=np.int32) < lengths[:, None]
        return type(self)(windows[in_range], lengths_to_offsets(lengths))

    def words(self) -> Words:
        """Split each text into words on ASCII whitespace, dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(self.to_arrow().view(pa.large_string()))
        tokens = token_lists.flatten().view(pa.large_binary())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
        return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
