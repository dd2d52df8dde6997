"""Pack documents into training sequences so that related documents share a context window.

See Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training" (ACL
2024), on BM25 chunks, and Staniszewski et al., "Structured Packing in LLM Training" (2023).

Greedy selection of unused neighbors is sequential, so the corpus is partitioned into equal-sized
shards, each with its own index. Documents are assigned to shards by a MinHash of their tokens,
which co-locates similar documents. All indexes use corpus-wide statistics for scoring.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, pmod, xxhash64

from lendmill.llm.arrays import unique_counts, lengths_to_offsets, splitmix64
from lendmill.llm.bm25 import (
    InvertedIndex,
    CollectionStatistics,
    count_term_frequencies,
)
from lendmill.llm.corpus import text_bytes
from lendmill.llm.runtime import (
    Columns,
    slice_by_bytes,
    map_groups,
    map_texts,
    num_splits,
    settle,
    sum_counts,
)
from lendmill.llm.text import Texts
from lendmill.llm.tokenizing import Encoding

_ENCODE_BATCH_BYTES = 8 << 20
_ENCODED_SCHEMA = "doc_id long, ids binary, topic long"
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    window: int = 2048,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Split tokenized documents into segments and pack them into sequences of ``window`` tokens.

    Each sequence starts with a seed document. All of its tokens form the BM25 query, and the
    top-scoring unused documents in the shard fill the window. Any overflow seeds the next sequence,
    so only the last sequence of a shard can be partial. Shards hold about ``shard_tokens`` tokens.

    Returns one row per segment: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset`` within that sequence, and ``token_ids`` as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive. The result is
    independent of input partitioning; ties are broken by the lowest ``doc_id``.

    Null and empty texts produce only the EOS token, and long texts span multiple sequences. Rows
    with null or duplicate ids are still packed. Empty input produces empty output. Other columns
    are ignored.
    """
    vocabulary = encoding.vocabulary
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes())
    encoded_df = settle(
        map_texts(
            texts_df,
            partial(_encode_batch, encoding),
            _ENCODED_SCHEMA,
            _ENCODE_BATCH_BYTES,
        )
    )

    counts = sum_counts(encoded_df, partial(_count, vocabulary), (2, vocabulary))
    doc_frequencies, tokens_per_topic = counts
    num_docs = doc_frequencies[encoding.end_id]
    statistics = CollectionStatistics.of(
        doc_frequencies, num_docs, tokens_per_topic.sum()
    )

    pack_fn = partial(_pack_shard, statistics, window)
    return map_groups(
        _with_shard(encoded_df, tokens_per_topic, shard_tokens),
        ["shard"],
        pack_fn,
        _PACKED_SCHEMA,
    )


def greedy_order(
    lengths: np.ndarray, window: int, score_fn: Callable[[int], np.ndarray]
) -> list[int]:
    """Return document indices in packing order. ``score_fn`` scores all documents against a seed."""
    is_used = np.zeros(len(lengths), bool)
    order = []
    num_packed_tokens = 0
    while len(order) < len(lengths):
        if num_packed_tokens % window:
            scores = score_fn(order[-1])
            target_tokens = num_packed_tokens - num_packed_tokens % window + window
        else:
            scores = np.zeros(len(lengths))
            target_tokens = num_packed_tokens + 1
        scores[is_used] = -np.inf
        while num_packed_tokens < target_tokens and len(order) < len(lengths):
            best_doc = int(scores.argmax())
            scores[best_doc], is_used[best_doc] = -np.inf, True
            order.append(best_doc)
            num_packed_tokens += int(lengths[best_doc])
    return order


def _encode_batch(encoding: Encoding, batch: pa.RecordBatch) -> Columns:
    """Tokenize each document and set ``topic`` to its MinHash (minimum rank in a permuted vocabulary)."""
    token_ids, offsets = encoding.encode(Texts.of(batch["text"]))
    ranks = np.argsort(splitmix64(np.arange(encoding.vocabulary))).astype(
        token_ids.dtype
    )
    ranks[encoding.end_id] = encoding.vocabulary - 1
    return {
        "doc_id": batch["doc_id"],
        "ids": Texts(token_ids.view(np.uint8), offsets * token_ids.itemsize).to_arrow(),
        "topic": np.minimum.reduceat(ranks[token_ids], offsets[:-1]),
    }


def _unpack_token_ids(
    rows: pa.RecordBatch | pa.Table, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    packed_ids = Texts.of(rows["ids"])
    token_ids = packed_ids.data.view(np.min_scalar_type(vocabulary))
    return token_ids, packed_ids.lengths // token_ids.itemsize


def _count(vocabulary: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each token and the token count of each topic."""
    counts = np.zeros((2, vocabulary), np.int64)
    for chunk in slice_by_bytes(batch["ids"]):
        token_ids, lengths = _unpack_token_ids(batch[chunk], vocabulary)
        counts[0] += np.bincount(
            count_term_frequencies(token_ids, lengths, vocabulary)[0],
            minlength=vocabulary,
        )
        np.add.at(counts[1], batch["topic"][chunk].to_numpy(), lengths)
    return counts


def _with_shard(
    encoded_df: DataFrame, tokens_per_topic: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Range-partition documents by topic into equal-sized shards. Large topics span several shards."""
    topic_offsets = lengths_to_offsets(tokens_per_topic)
    topics = np.flatnonzero(tokens_per_topic)
    total_tokens = int(topic_offsets[-1])
    topic_ranges = pa.table(
        {
            "topic": topics,
            "before": topic_offsets[topics],
            "size": tokens_per_topic[topics],
        }
    )
    # Safe to broadcast: the number of topics is bounded by the vocabulary size.
    joined_df = encoded_df.join(
        broadcast(encoded_df.sparkSession.createDataFrame(topic_ranges)), "topic"
    )
    position = col("before") + pmod(xxhash64("doc_id", "ids"), col("size"))
    shard_id = floor(
        position / num_splits(total_tokens, num_splits(total_tokens, shard_tokens))
    )
    return joined_df.select(shard_id.alias("shard"), "doc_id", "ids")


def _pack_shard(
    statistics: CollectionStatistics, window: int, shard: pa.Table
) -> Columns:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    token_ids, lengths = _unpack_token_ids(shard, len(statistics.idf))
    index = InvertedIndex.build(token_ids, lengths, statistics)
    offsets = lengths_to_offsets(lengths)

    def score_against_seed(seed_doc: int) -> np.ndarray:
        query_terms, _ = unique_counts(
            token_ids[offsets[seed_doc] : offsets[seed_doc + 1]].astype(np.int32)
        )
        return index.scores(query_terms)

    return _pieces(
        shard.take(greedy_order(lengths, window, score_against_seed)),
        window,
        len(statistics.idf),
    )


def _pieces(shard: pa.Table, window: int, vocabulary: int) -> Columns:
    """Concatenate a shard's documents in order and split them at document and window boundaries."""
    token_ids, lengths = _unpack_token_ids(shard, vocabulary)
    offsets = lengths_to_offsets(lengths)
    token_ids_u32 = token_ids.astype("<u4")
    boundaries, _ = unique_counts(
        np.concatenate((offsets, np.arange(0, len(token_ids), window)))
    )
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "doc_id": shard["doc_id"].take(doc_indices),
        "start": starts - offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": (shard["shard"][0].as_py() << 32) + starts // window,
        "offset": starts % window,
        "token_ids": Texts(
            token_ids_u32.view(np.uint8), boundaries * token_ids_u32.itemsize
        ).to_arrow(),
    }
