"""Sentence-level deduplication of repeated passages.

Runs of consecutive sentences are hashed and grouped in a single shuffle, and every occurrence but
the first is removed. See Raffel et al., "Exploring the Limits of Transfer Learning with a Unified
Text-to-Text Transformer" (JMLR 2020), section 2.2.
"""

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lendmill.llm.arrays import unique_counts, lengths_to_offsets
from lendmill.llm.corpus import identity_columns, text_bytes
from lendmill.llm.runtime import Columns, map_texts
from lendmill.llm.spans import (
    compare_in_batch,
    comparison_schema,
    mark_duplicates,
    ranges_to_spans,
    with_removed_spans,
)
from lendmill.llm.text import Texts

# Terminators end a sentence when followed by whitespace, optionally after closing quotes or
# brackets. Hard breaks always end a sentence.
_SENTENCE_TERMINATORS = (r"\.", "!", r"\?")
_HARD_BREAKS = ("\n", "。", "！", "？")
_SENTENCE_END = re.compile(
    "|".join(
        [
            *(rf"""{stop}["')\]]*\s+""" for stop in _SENTENCE_TERMINATORS),
            *(rf"{mark}\s*" for mark in _HARD_BREAKS),
        ]
    ).encode()
)
_WORD = re.compile(rb"\S+")
_CLAUSE_WINDOW_RADIUS = 2
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class SpanThreshold:
    """Minimum size at which a repeated run of sentences is a duplicate, not a chance match.

    A run needs at least ``sentences`` sentences and ``least_bytes`` bytes, so short runs such as
    "Yes. No. Why?" may repeat. A run of ``ample_bytes`` bytes qualifies with fewer sentences, and
    the text just before or after them can count toward that length, since copied passages often
    start and end mid-sentence. As a result, every complete sentence is removed from a duplicate
    passage twice that long. Whitespace between sentences is not counted.

    A sentence of more than ``longest_words`` words is treated as run-on text, such as a transcript,
    which rarely repeats in full. It is split into short clauses that each count as a sentence.
    """

    sentences: int = 3
    least_bytes: int = 100
    ample_bytes: int = 150
    longest_words: int = 50


def find_repeated_sentences(
    docs: DataFrame, threshold: SpanThreshold = SpanThreshold()
) -> DataFrame:
    """Add ``removed_spans``: sentences in runs that meet ``threshold`` and also occur earlier.

    Occurrences are ordered by ``doc_id``, then by position in the document. Sentences end at a
    period, question mark, exclamation mark or line break. They are matched exactly, ignoring
    surrounding whitespace, and are removed with their trailing whitespace. Spans are UTF-8 byte
    ranges; use ``spans.kept_text`` to get the text without them.

    All rows and other columns are preserved. Null and empty texts get no spans, long texts are not
    truncated, and empty input gives empty output. Duplicate rows count as one document and get the
    same spans. Null ids sort last, and texts that share an id are ordered by their hash.
    """

    def compare_runs(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        starts, ends, hashes = _hash_sentence_runs(texts, threshold)
        return compare_in_batch(ranges_to_spans(batch, texts, starts, ends), hashes)

    runs = map_texts(
        docs.select(*identity_columns(), text_bytes()),
        compare_runs,
        comparison_schema("binary"),
    )
    return with_removed_spans(docs, mark_duplicates(runs).filter("later"))


def _split_sentences(
    texts: Texts, max_words: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the start offset, end offset and stripped content of every sentence in a batch."""
    data = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    boundaries = [0]
    for start, end in zip(offsets, offsets[1:]):
        boundaries.extend(map(re.Match.end, _SENTENCE_END.finditer(data, start, end)))
        boundaries.append(end)
    # Prefilter by length: a word and its trailing whitespace take at least two bytes.
    for i in np.flatnonzero(np.diff(boundaries) > 2 * max_words).tolist():
        start, end = boundaries[i : i + 2]
        boundaries += [
            start + offset for offset in _find_clause_starts(data[start:end], max_words)
        ]
    boundaries.sort()
    sentences = [
        data[start:end].strip() for start, end in zip(boundaries, boundaries[1:])
    ]
    nonempty_idx = np.flatnonzero(
        np.fromiter(map(bool, sentences), bool, len(sentences))
    )
    boundaries = np.array(boundaries)
    return (
        boundaries[nonempty_idx],
        boundaries[nonempty_idx + 1],
        list(filter(None, sentences)),
    )


def _find_clause_starts(sentence: bytes, max_words: int) -> list[int]:
    """Return split offsets for a run-on sentence, before each word whose hash is a local minimum.

    This is content-defined chunking: each boundary depends on only a few words, so a passage is
    split the same way regardless of the surrounding text.
    """
    words = sentence.split()
    if len(words) <= max_words:
        return []
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    windows = sliding_window_view(
        np.pad(hashes, _CLAUSE_WINDOW_RADIUS), 2 * _CLAUSE_WINDOW_RADIUS + 1
    )
    starts = map(re.Match.start, _WORD.finditer(sentence))
    return list(compress(starts, hashes == windows.min(axis=1)))


def _hash_sentence_runs(
    texts: Texts, threshold: SpanThreshold
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the start and end of each run's complete sentences, and the hash of the entire run."""
    starts, ends, sentences = _split_sentences(texts, threshold.longest_words)
    lengths = np.fromiter(map(len, sentences), np.int64, len(sentences))
    run_starts, run_ends = _find_shortest_runs(
        lengths, texts.owner_of(starts), threshold
    )
    offsets = lengths_to_offsets(lengths)
    start_idx = offsets.searchsorted(run_starts)
    stop_idx = offsets.searchsorted(run_ends, "right") - 1

    # Delimit each sentence with newlines on both sides. A run includes any adjacent delimiters.
    delimited = b"\n".join([b"", *sentences, b""])
    bounds = zip((run_starts + start_idx).tolist(), (run_ends + stop_idx + 1).tolist())
    hashes = pa.array(
        [xxh3_128_digest(delimited[start:end]) for start, end in bounds], pa.binary()
    )
    return starts[start_idx], ends[stop_idx - 1], hashes


def _find_shortest_runs(
    lengths: np.ndarray, doc_idx: np.ndarray, threshold: SpanThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest qualifying run starting at each sentence, and the shortest ending at it.

    Together these cover every longer run. Runs are byte ranges in the concatenated sentences.
    """
    total_bytes = lengths.sum()
    backward_runs = (
        total_bytes - _find_forward_runs(lengths[::-1], -doc_idx[::-1], threshold)[::-1]
    )
    starts, ends = np.hstack(
        (_find_forward_runs(lengths, doc_idx, threshold), backward_runs)
    )
    unique_keys, _ = unique_counts(starts * (total_bytes + 1) + ends)
    return np.divmod(unique_keys, total_bytes + 1)


def _find_forward_runs(
    lengths: np.ndarray, doc_idx: np.ndarray, threshold: SpanThreshold
) -> np.ndarray:
    """Return the byte range of the run starting at each sentence, if it fits in its document."""
    offsets = np.append(lengths_to_offsets(lengths), np.iinfo(np.int64).max)
    start_idx = np.arange(len(lengths))
    starts = offsets[:-2]
    stop_idx = np.maximum(
        start_idx + threshold.sentences,
        offsets.searchsorted(starts + threshold.least_bytes),
    )
    max_ends = starts + np.maximum(lengths, threshold.ample_bytes)
    ends = np.minimum(offsets.take(stop_idx, mode="clip"), max_ends)
    return np.stack((starts, ends))[
        :, ends <= offsets[doc_idx.searchsorted(doc_idx, "right")]
    ]
