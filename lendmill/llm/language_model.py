"""Score documents with an n-gram language model trained on the same corpus.

The model is unpruned, so it grows with the corpus and does not fit on a single machine. However, a
block of documents needs only the states and arcs of its own n-grams:

1. The corpus is split into blocks of a few megabytes, stored as token ids.
2. Each block hash-partitions its distinct n-grams and their training counts across shards. Each
   shard sums the counts and returns the totals to the requesting blocks. A block sends each n-gram
   once, regardless of its frequency.
3. Each block builds its part of the automaton from the totals and traverses it.

Shards identify an n-gram by its hash alone, like the probing hash tables in Heafield, "KenLM:
Faster and Smaller Language Model Queries" (2011).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from lendmill.llm.arrays import (
    lengths_to_offsets,
    pack_varints,
    find_run_starts,
    splitmix64,
    unpack_varints,
)
from lendmill.llm.backoff_automaton import BackoffAutomaton, NGrams, Smoothing
from lendmill.llm.corpus import text_bytes
from lendmill.llm.runtime import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    num_splits,
    settle,
    materialize,
    work_folder,
)
from lendmill.llm.text import ASCII_LOWER, Texts

EOS_TOKEN_ID = 0
_BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, tokens binary, word_hashes binary,"
    " n_tokens long, train_tokens long"
)
_REQUEST_SCHEMA = "shard int, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard int, totals binary, known long"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 << 20,
    shard_grams: int = 1 << 20,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the ``is_training`` rows and score all rows.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an EOS token.
    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (corpus-wide total), ``score`` (the text's log10 probability)
    and ``base_score`` (the same under a unigram model with add-one smoothing). ``block_bytes`` and
    ``shard_grams`` control per-task memory usage and do not affect the result.

    Null and blank texts produce only the EOS token, and long texts are not truncated. A null
    ``is_training`` is treated as false; with no training rows, every token has probability 1. Rows
    with null or duplicate ids are still counted and returned. Empty input produces empty output.
    Other columns are ignored.
    """
    if order < 2:
        raise ValueError("The order must be 2 or more.")
    training_flag = coalesce(is_training, lit(False)).alias("training")
    texts_df = docs.select(col("doc_id").cast("long"), training_flag, text_bytes())
    blocks_df = map_texts(texts_df, _encode_block, _BLOCK_SCHEMA, block_bytes)

    with work_folder(docs.sparkSession, "language-model") as work_dir:
        indexed_blocks_df = blocks_df.withColumn("block", monotonically_increasing_id())
        blocks_df = materialize(indexed_blocks_df, f"{work_dir}/blocks")
        total_tokens, train_tokens = _sum_columns(blocks_df, "n_tokens", "train_tokens")
        num_shards = num_splits(total_tokens, shard_grams)
        # Materialize one n-gram order at a time so only that order's requests are on disk.
        response_dfs = [
            materialize(
                _count_corpus_ngrams(blocks_df, ngram_size, num_shards),
                f"{work_dir}/counts-{ngram_size}",
            )
            for ngram_size in range(1, order + 1)
        ]
        (vocabulary,) = _sum_columns(response_dfs[0], "known")

        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            response_dfs,
            blocks_df,
        )
        score_fn = partial(_score_block, order, smoothing, train_tokens, vocabulary)
        return settle(map_groups(combined_df, ["block"], score_fn, _SCORE_SCHEMA))


def _sum_columns(df: DataFrame, *column_names: str) -> tuple[int, ...]:
    return tuple(df.agg(*[zeroifnull(F.sum(name)) for name in column_names]).first())


def _encode_block(batch: pa.RecordBatch) -> Columns:
    """Encode a batch as token ids, ranked by frequency so that common words take a single byte."""
    words = Texts.of(batch["text"]).translate(ASCII_LOWER).words()
    ids_by_frequency = np.argsort(-np.bincount(words.ids))
    tokens = np.insert(
        (np.argsort(ids_by_frequency) + 1)[words.ids], words.offsets[1:], EOS_TOKEN_ID
    )
    vocab_words = [
        b"",
        *words.vocabulary.take(ids_by_frequency).to_numpy(zero_copy_only=False),
    ]
    is_training = batch["training"].to_pylist()
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "training": [is_training],
        "tokens": [pack_varints(tokens)[0].tobytes()],
        "word_hashes": [
            np.fromiter(map(xxh3_64_intdigest, vocab_words), np.uint64).tobytes()
        ],
        "n_tokens": [len(tokens)],
        "train_tokens": [(words.counts + 1)[is_training].sum()],
    }


class _Block:
    """A deserialized block of tokenized documents."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.tokens = unpack_varints(Texts.of(row["tokens"]).data).astype(np.int32)
        self.word_hashes = np.frombuffer(row["word_hashes"][0].as_py(), np.uint64)
        self.lengths = np.diff(np.flatnonzero(self.tokens == EOS_TOKEN_ID), prepend=-1)

    def gram_keys(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding texts with EOS. The low bit is cleared."""
        keys = np.zeros(len(self.tokens), np.uint64)
        token_ids = self.tokens
        is_doc_start = np.roll(self.tokens, 1) == EOS_TOKEN_ID
        for _ in range(ngram_size):
            keys = splitmix64(keys + self.word_hashes[token_ids])
            token_ids = np.where(is_doc_start, EOS_TOKEN_ID, np.roll(token_ids, 1))
        return keys & ~np.uint64(1)


def _count_corpus_ngrams(
    blocks_df: DataFrame, ngram_size: int, num_shards: int
) -> DataFrame:
    """Return corpus-wide counts of each block's n-grams in key order, one row per (block, shard).

    The ``known`` column sums to the number of distinct n-grams in the training texts.
    """

    def generate_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _build_count_requests(
                    batch.slice(row_index, 1), ngram_size, num_shards
                )

    responses_df = map_groups(
        map_partitions(blocks_df, generate_requests, _REQUEST_SCHEMA),
        ["shard"],
        _build_count_responses,
        _RESPONSE_SCHEMA,
    )
    return responses_df.withColumn("length", lit(ngram_size))


def _build_count_requests(
    row: pa.RecordBatch, ngram_size: int, num_shards: int
) -> Columns:
    block = _Block(row)
    # Pack the training flag into the unused low bit so a single sort handles both keys and flags.
    flagged_keys = np.sort(
        block.gram_keys(ngram_size) | block.training.repeat(block.lengths)
    )
    run_starts = find_run_starts(flagged_keys >> 1)
    keys = flagged_keys[run_starts] & ~np.uint64(1)
    counts, count_offsets = pack_varints(np.add.reduceat(flagged_keys & 1, run_starts))

    shard_ids = (keys >> 32) * num_shards >> 32
    shard_offsets = np.append(find_run_starts(shard_ids), len(keys))
    return {
        "shard": shard_ids[shard_offsets[:-1]],
        "block": np.full(len(shard_offsets) - 1, row["block"][0].as_py()),
        "keys": Texts(keys.view(np.uint8), shard_offsets * keys.itemsize).to_arrow(),
        "counts": Texts(counts, count_offsets[shard_offsets]).to_arrow(),
    }


def _build_count_responses(requests: pa.Table) -> Columns:
    packed_keys = Texts.of(requests["keys"])
    keys = packed_keys.data.view(np.uint64)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        ngram_ids, unpack_varints(Texts.of(requests["counts"]).data)
    ).astype(np.int64)
    packed_totals, offsets = pack_varints(totals[ngram_ids])
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "totals": Texts(
            packed_totals, offsets[packed_keys.offsets // keys.itemsize]
        ).to_arrow(),
        "known": np.pad([np.count_nonzero(totals)], (0, len(requests) - 1)),
    }


def _score_block(
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocabulary: int,
    parts: pa.Table,
) -> Columns:
    """Score one block. ``parts`` holds the block row (null ``length``) and the shard responses."""
    parts = parts.sort_by([("length", "ascending"), ("shard", "ascending")])
    block = _Block(parts[-1:])
    token_ids, ngram_tables = _build_ngrams(
        block, order, unpack_varints(Texts.of(parts["totals"]).data)
    )
    unigram_denominator = train_tokens + vocabulary + 1
    automaton = BackoffAutomaton.build(
        ngram_tables, token_ids[-1], unigram_denominator, smoothing
    )

    unigram_counts = ngram_tables[0].count[token_ids]
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    return {
        "doc_id": block.doc_ids,
        "held_out": ~block.training,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_starts), train_tokens),
        "base_score": np.add.reduceat(
            np.log10((unigram_counts + 1) / unigram_denominator), doc_starts
        ),
        "score": np.add.reduceat(automaton.traverse(token_ids), doc_starts),
    }


def _build_ngrams(
    block: _Block, order: int, totals: np.ndarray
) -> tuple[np.ndarray, list[NGrams]]:
    """Return a block's token ids and n-gram tables, indexed in key order to match ``totals``."""
    is_doc_start = np.roll(block.tokens, 1) == EOS_TOKEN_ID
    lower_order_ids = np.zeros(len(block.tokens), np.int32)
    ngram_tables = []
    # True where the n-gram starts before the EOS token that precedes its document.
    crosses_boundary = np.zeros(len(block.tokens), bool)
    for ngram_size in range(1, order + 1):
        keys, ngram_ids = np.unique(block.gram_keys(ngram_size), return_inverse=True)
        ngram_ids = ngram_ids.astype(np.int32)
        if ngram_size == 1:
            token_ids = ngram_ids
        elif ngram_size > 2:
            crosses_boundary = is_doc_start | np.roll(crosses_boundary, 1)
        pos = np.empty(len(keys), np.int32)
        pos[ngram_ids] = np.arange(len(ngram_ids))
        counts, totals = np.split(totals, [len(keys)])
        ngram_tables.append(
            NGrams(
                counts * ~crosses_boundary[pos],
                token_ids[pos],
                lower_order_ids[pos - 1],
                lower_order_ids[pos],
            )
        )
        lower_order_ids = ngram_ids
    return token_ids, ngram_tables
