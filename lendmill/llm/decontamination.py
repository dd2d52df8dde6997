"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index. Every passage of every document queries it with
block-max WAND, and each item that scores above a threshold is then verified by exact n-gram overlap
with the document.
"""

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    left,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from lendmill.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from lendmill.llm.bm25 import (
    InvertedIndex,
    CollectionStatistics,
    count_term_frequencies,
)
from lendmill.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    nest_extra_columns,
    identity_columns,
    unnested_columns,
    join_findings,
)
from lendmill.llm.runtime import (
    Columns,
    slice_by_bytes,
    map_groups,
    map_partitions,
    num_splits,
    settle,
    work_folder,
)
from lendmill.llm.text import Texts, Words
from lendmill.llm.wand import BlockMaxIndex
from lendmill.session import checkpoint_with_metrics
from lendmill.sources.storage import Storage

_ITEM_COLUMNS = ["item_id", "question", "answer"]
_TERM_COUNTS_SCHEMA = (
    "shard long, number long, term string, parts long, words long, first_in long"
)
_LEAK_FIELDS = {
    "item_id": "long",
    "bm25_share": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
# Allow for rounding error when a score equals its threshold but is summed in a different order.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    Retrieval: a passage must score at least ``bm25_share`` of the item text's self-score. Items are
    indexed in parts of up to ``part_words`` words with 50% overlap. Passages are twice as long and
    also overlap by 50%, so any part that appears in a document is fully contained in a passage. A
    part's threshold is lowered if a leaking quotation could score below it, so none are missed.

    Verification: an item word is covered if it is in an n-gram of ``run_words`` words that also
    occurs in the document. The item has leaked if at least an ``overlap`` fraction of its question
    and answer is covered, or if ``ample_words`` consecutive words are, as when a question is quoted
    without its long answer.
    """

    bm25_share: float = 0.4
    overlap: float = 0.5
    part_words: int = 32
    run_words: int = 5
    ample_words: int = 25

    def is_met(self, covered: np.ndarray) -> bool:
        """Return whether an item has leaked, given a mask of its covered words."""
        gaps = np.flatnonzero(~np.pad(covered, 1))
        return covered.mean() >= self.overlap or np.diff(gaps).max() > self.ample_words

    @property
    def part_step(self) -> int:
        """The maximum stride between consecutive parts, in words."""
        return -(-self.part_words // 2)

    def quoted_in_one_part(self, lengths: np.ndarray) -> np.ndarray:
        """Return, per item length, how many words of any leaking quotation must fall in one part."""
        min_quote_length = np.minimum(
            np.floor(self.overlap * lengths).astype(int), self.ample_words
        )
        min_quote_length = np.maximum(min_quote_length, self.run_words)
        boundary_overlap = (
            min_quote_length + self.part_words - self.part_step + 1
        ) // 2
        return np.minimum.reduce(
            [min_quote_length, boundary_overlap, np.minimum(lengths, self.part_words)]
        )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the items each document leaks, by ascending ``item_id``.

    ``items_df`` has an integer ``item_id``, a ``question`` and an ``answer``. Each leak holds the id,
    the highest ``bm25_share`` of any passage, and the coverage ratios ``question_overlap`` and
    ``answer_overlap`` (null for a field without words). Case and punctuation are ignored. Tasks load
    an entire index into memory, so items are sharded into indexes of about ``index_bytes`` of items,
    each requiring a pass over ``docs_df``. All shards use benchmark-wide statistics, so the shard
    count does not affect the result. Tasks read and write them in the shared folder using Arrow.

    All rows and other columns are preserved. Each row is evaluated only on its full text, so ids may
    be null or duplicated. Null or empty texts, items shorter than ``rule.run_words`` and an empty
    benchmark produce no leaks. Duplicate items are listed once. Empty input produces empty output.
    """
    texts_df = docs_df.select(
        *identity_columns(), make_valid_utf8("text").alias("text")
    )
    schema = ", ".join([IDENTITY_SCHEMA, *map(" ".join, _LEAK_FIELDS.items())])
    spark = docs_df.sparkSession
    with work_folder(spark, "benchmark-indexes") as folder:
        index_uris = _write_indexes(
            items_df, rule, index_bytes, Storage(spark, folder).uri(folder)
        )
        shard_results = [
            map_partitions(texts_df, partial(_search_index, uri), schema)
            for uri in index_uris
        ]
        leaks_df = reduce(
            DataFrame.union, shard_results or [spark.createDataFrame([], schema)]
        )
        sorted_leaks = sort_array(collect_set(struct(*_LEAK_FIELDS))).alias("leaks")
        leaks_df = settle(leaks_df.groupBy(*IDENTITY_COLUMNS).agg(sorted_leaks))
    return join_findings(docs_df, leaks_df, "leaks")


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of ``docs_df`` flagged by ``find_leaks``, preserving all columns."""
    return (
        find_leaks(nest_extra_columns(docs_df), items_df, rule)
        .filter("size(leaks) = 0")
        .select(*unnested_columns(docs_df))
    )


def split_items(items_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer`` (the last sentence).

    A single-sentence item is treated as a question with an empty answer.
    """
    answer = regexp_extract("text", r"(?s)\A.*(?:[.!?]\s|\n)\s*(\S.*)\z", 1)
    question = left("text", length("text") - length(answer))
    return items_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class BenchmarkIndex:
    """Tokenized benchmark items with a block-max index over their parts."""

    def __init__(
        self, items: pa.Table, rule: LeakRule, statistics: CollectionStatistics
    ):
        self._fields = _fields(items)
        self._ids = items["item_id"].to_pylist()
        self._rule = rule

        lengths = np.diff(self._fields.offsets[::2])
        self._item_of_part, terms, part_lengths = _split_into_parts(self._fields, rule)
        index = InvertedIndex.build(terms, part_lengths, statistics)
        self_scores = np.bincount(index.entry, index.weight)
        run_lengths = rule.quoted_in_one_part(lengths)[self._item_of_part]
        thresholds = np.minimum(
            rule.bm25_share * self_scores,
            _min_run_scores(index, terms, part_lengths, run_lengths),
        )
        self._needed_share = thresholds / self_scores
        self._index = BlockMaxIndex(
            replace(index, weight=index.weight / thresholds[index.entry])
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield one tuple per leak: the text's index followed by the ``_LEAK_FIELDS`` values."""
        words = _tokenize(texts, self._fields.vocabulary)
        bm25_shares = self._retrieve(words)
        for text_idx, pairs in groupby(sorted(bm25_shares), key=lambda pair: pair[0]):
            doc_ngrams = set(
                self._runs(
                    words.ids[words.offsets[text_idx] : words.offsets[text_idx + 1]]
                )
            )
            for _, item_idx in pairs:
                question_mask, answer_mask = self._covered(item_idx, doc_ngrams)
                if self._rule.is_met(np.concatenate((question_mask, answer_mask))):
                    overlaps = (
                        mask.mean() if len(mask) else None
                        for mask in (question_mask, answer_mask)
                    )
                    yield text_idx, self._ids[item_idx], bm25_shares[
                        text_idx, item_idx
                    ], *overlaps

    def _retrieve(self, words: Words) -> dict[tuple[int, int], float]:
        """Return the best score for each (text, item) pair where a passage meets the threshold."""
        stride = self._rule.part_words
        vocab_size = len(words.vocabulary)
        # Each word is in two passages: the one ending with its stride-sized chunk, and the next.
        chunk_counts = -(-words.counts // stride)
        passage_to_text = segment_ids(chunk_counts + 1)
        in_vocab = words.ids >= 0
        passage = (
            concat_ranges(
                lengths_to_offsets(chunk_counts + 1)[:-1] * stride, words.counts
            )[in_vocab]
            // stride
        )
        pairs = passage * vocab_size + words.ids[in_vocab]
        query, term = np.divmod(
            unique_counts(np.concatenate((pairs, pairs + vocab_size)))[0], vocab_size
        )

        passage, part, score = self._index.retrieve(query, term, 1 - _TOLERANCE)
        score = score * self._needed_share[part]
        hits = zip(score.tolist(), passage_to_text[passage], self._item_of_part[part])
        return {
            (text_idx, item_idx): round(score, 9)
            for score, text_idx, item_idx in sorted(hits)
        }

    def _covered(self, item_idx: int, doc_ngrams: set[tuple]) -> list[np.ndarray]:
        """Return masks of the item's question and answer words covered by ``doc_ngrams``."""
        start, answer_start, end = self._fields.offsets[2 * item_idx : 2 * item_idx + 3]
        covered = np.zeros(end - start, bool)
        for offset, ngram in enumerate(self._runs(self._fields.ids[start:end])):
            if ngram in doc_ngrams:
                covered[offset : offset + len(ngram)] = True
        return np.split(covered, [answer_start - start])

    def _runs(self, terms: np.ndarray) -> Iterator[tuple]:
        terms = terms.tolist()
        return zip(*(terms[offset:] for offset in range(self._rule.run_words)))


def _fields(items: pa.Table) -> Words:
    """Tokenize the items, with each question followed by its answer."""
    fields = pa.concat_arrays(
        [items[name].combine_chunks() for name in ("question", "answer")]
    )
    return _tokenize(fields.take(np.arange(len(fields)).reshape(2, -1).T.ravel()))


def _split_into_parts(
    fields: Words, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into overlapping parts; return their item indices, flattened terms and lengths."""
    starts = fields.offsets[:-1:2]
    lengths = np.diff(fields.offsets[::2])
    max_offsets = np.maximum(lengths - rule.part_words, 0)
    part_counts = -(-max_offsets // rule.part_step) + (lengths > 0)
    part_to_item = segment_ids(part_counts)
    part_starts = starts[part_to_item] + np.minimum(
        concat_ranges(0, part_counts) * rule.part_step, max_offsets[part_to_item]
    )
    part_lengths = (lengths - max_offsets)[part_to_item]
    return (
        part_to_item,
        fields.ids[concat_ranges(part_starts, part_lengths)],
        part_lengths,
    )


def _min_run_scores(
    index: InvertedIndex,
    terms: np.ndarray,
    lengths: np.ndarray,
    run_lengths: np.ndarray,
) -> np.ndarray:
    """Return each part's minimum BM25 score over all runs of ``run_lengths`` consecutive words."""
    part = segment_ids(lengths)
    position = concat_ranges(0, lengths)
    # A stable sort by term groups each posting's occurrences and matches the index's posting order.
    order = np.argsort(terms, kind="stable")
    part, position = part[order], position[order]
    is_duplicate = (np.diff(terms[order], prepend=-1) == 0) & (
        np.diff(part, prepend=-1) == 0
    )
    weight = index.weight[np.cumsum(~is_duplicate) - 1]
    # Count each term once per run, at its first occurrence.
    earliest_start = (
        np.maximum(
            np.where(is_duplicate, np.roll(position, 1), -1),
            position - run_lengths[part],
        )
        + 1
    )

    min_scores = np.full(len(lengths), np.inf)
    last_start = lengths - run_lengths
    for start in range(last_start.max(initial=-1) + 1):
        is_counted = (earliest_start <= start) & (start <= position)
        scores = np.bincount(part[is_counted], weight[is_counted], len(lengths))
        np.minimum(min_scores, scores, out=min_scores, where=start <= last_start)
    return min_scores


def _tokenize(texts: pa.Array, vocabulary: pa.Array | None = None) -> Words:
    """Tokenize texts into lowercase alphanumeric words. Out-of-vocabulary words get id -1."""
    words = Texts.of(texts).words()
    lowered = pc.utf8_lower(words.vocabulary.view(pa.large_string()))
    normalized = pc.replace_substring_regex(lowered, r"[^\pL\pN]+", "")
    if vocabulary is None:
        vocabulary = pc.unique(normalized)
    term_ids = pc.index_in(normalized, value_set=vocabulary).fill_null(-1).to_numpy()
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[words.ids]
    return Words(
        vocabulary,
        term_ids[words.ids[is_nonempty]],
        lengths_to_offsets(is_nonempty)[words.offsets],
    )


def _write_indexes(
    items_df: DataFrame, rule: LeakRule, index_bytes: int, folder: str
) -> list[str]:
    """Index items on the executors in even shards of about ``index_bytes``; return the file URIs."""
    fields = [make_valid_utf8(name).alias(name) for name in ("question", "answer")]
    items_df = items_df.select(col("item_id").cast("long"), *fields).distinct()
    items_df, metrics = checkpoint_with_metrics(
        items_df,
        bytes="coalesce(sum(16L + octet_length(concat_ws(' ', question, answer))), 0)",
    )
    num_shards = num_splits(metrics["bytes"], index_bytes)
    items_df = items_df.withColumn(
        "shard", pmod(xxhash64(*_ITEM_COLUMNS), lit(num_shards))
    )

    term_counts_df, totals = checkpoint_with_metrics(
        map_groups(
            items_df, ["shard"], partial(_count_terms, rule), _TERM_COUNTS_SCHEMA
        ),
        entries="coalesce(sum(first_in), 0)",
        total_length="coalesce(sum(words), 0)",
    )
    # Each term has at most one row per shard, so window partitions stay small.
    global_doc_freq = F.sum("parts").over(Window.partitionBy("term")).alias("parts")
    term_counts_df = term_counts_df.select("shard", "number", global_doc_freq)
    combined_df = items_df.unionByName(term_counts_df, allowMissingColumns=True)
    uris_df = map_groups(
        combined_df,
        ["shard"],
        partial(_write_shard_index, rule, totals, folder),
        "uri string",
    )
    return [row.uri for row in uris_df.collect()]


def _sort_items(items: pa.Table) -> pa.Table:
    """Sort a shard's items deterministically so that every task assigns the same term ids."""
    return items.sort_by([(name, "ascending") for name in _ITEM_COLUMNS])


def _count_terms(rule: LeakRule, shard: pa.Table) -> Columns:
    """Count, per term in a shard, the parts containing it, its occurrences and the parts it starts."""
    fields = _fields(_sort_items(shard))
    _, terms, lengths = _split_into_parts(fields, rule)
    vocab_size = len(fields.vocabulary)
    return {
        "shard": np.full(vocab_size, shard["shard"][0].as_py()),
        "number": np.arange(vocab_size),
        "term": fields.vocabulary,
        "parts": np.bincount(
            count_term_frequencies(terms, lengths, vocab_size)[0], minlength=vocab_size
        ),
        "words": np.bincount(terms, minlength=vocab_size),
        "first_in": np.bincount(
            terms[lengths_to_offsets(lengths)[:-1]], minlength=vocab_size
        ),
    }


def _write_shard_index(
    rule: LeakRule, totals: dict[str, int], folder: str, shard: pa.Table
) -> Columns:
    """Build an index from a shard's item rows and term count rows, and write it to a new file."""
    is_item = pc.field("number").is_null()
    doc_freqs = shard.filter(~is_item).sort_by("number")["parts"].to_numpy()
    statistics = CollectionStatistics.of(doc_freqs, **totals)
    index = BenchmarkIndex(_sort_items(shard.filter(is_item)), rule, statistics)
    # Each task attempt writes to a unique file, so a partially written index is never read.
    uri = f"{folder}/{uuid.uuid4().hex}"
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as stream:
        pickle.dump(index, stream, pickle.HIGHEST_PROTOCOL)
    return {"uri": [uri]}


def _search_index(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as stream:
        index: BenchmarkIndex = pickle.loads(stream.read())
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in slice_by_bytes(input_batch["text"])
    ):
        leaks = list(index.leaks(batch["text"]))
        row_indices = pa.array([leak[0] for leak in leaks], pa.int64())
        fields = {
            name: [leak[position] for leak in leaks]
            for position, name in enumerate(_LEAK_FIELDS, 1)
        }
        yield {
            **{key: batch[key].take(row_indices) for key in IDENTITY_COLUMNS},
            **fields,
        }
