"""Exact substring deduplication using a suffix array.

Equal substrings are adjacent in the corpus's suffix array (Lee et al., "Deduplicating Training Data
Makes Language Models Better", 2022). The array is built from a prefix-free parse, in independent
shards: suffixes that share a full-length match have the same first trigger, so they can be sharded
by trigger.

1. Parse the texts. An *excerpt* is a phrase plus the trailing text needed to complete the matches
   that start in it. As usual when building a phrase dictionary, excerpts are deduplicated by hash:
   the suffixes of a duplicate repeat those of the first occurrence.
2. Skip triggers with only one distinct excerpt, whose suffixes all differ and need no sorting.
   Extract the remaining excerpts and shard them by trigger.
3. Sort each shard's suffixes using the suffix arrays of the dictionary and the parse. In each run
   of matching suffixes, mark all but the earliest occurrence for removal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, pmod, struct

from lendmill.llm.arrays import (
    bounded_slices,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from lendmill.llm.corpus import IDENTITY_COLUMNS, identity_columns, text_bytes
from lendmill.llm.prefix_free import PrefixFreeParse, Triggers
from lendmill.llm.runtime import (
    BATCH_BYTES,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    num_splits,
    materialize,
    work_folder,
)
from lendmill.llm.spans import (
    POSITION_COLUMNS,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    compare_in_batch,
    comparison_schema,
    mark_duplicates,
    ranges_to_spans,
    with_removed_spans,
)
from lendmill.llm.text import Texts
from lendmill.operators.joins import Lookup
from lendmill.operators.partitioning import estimate_task_count

# Bytes of input text per excerpt comparison task. Affects performance only, not the result.
BUCKET_TEXT_BYTES = 16 << 20
_EXCERPTS_PER_SORT_TASK = 100_000
# Ranges hashed per batch, kept small enough to fit in the CPU cache.
_HASH_BATCH_SIZE = 768

_HASHED_EXCERPT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("route", "content", *IDENTITY_COLUMNS)]
    + [("start", "<i4"), ("end", "<i4"), ("later", "?"), ("varied", "?")]
)


def find_repeated_bytes(
    docs: DataFrame, match_bytes: int = 100, shard_excerpts: int = 10_000
) -> DataFrame:
    """Add ``removed_spans``, covering every substring of ``match_bytes`` that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Matches are exact and may overlap, but never cross documents. The spans are maximal ranges of
    UTF-8 bytes; ``spans.kept_text`` returns the text without them. ``shard_excerpts`` sets how many
    excerpts a task sorts at a time and does not affect the result.

    All input rows and other columns are preserved. Null and empty texts get no spans, long texts
    are not truncated, and empty input gives empty output. Duplicate rows count as one document and
    get the same spans. Null ids sort last, and texts that share an id are ordered by their hash.
    """
    triggers = Triggers(match_bytes)
    texts = docs.select(*identity_columns(), text_bytes())
    with work_folder(docs.sparkSession, "suffix-dedup") as work_dir:
        parsed = materialize(_parse_corpus(texts, triggers), f"{work_dir}/parse")
        excerpts = materialize(
            _extract_excerpts(texts, parsed.filter("NOT later"), triggers),
            f"{work_dir}/excerpts",
        )
        excerpts, hot_matches = _split_hot_triggers(
            excerpts, match_bytes, shard_excerpts
        )

        num_excerpts = excerpts.count()
        shard = pmod("key", lit(num_splits(num_excerpts, shard_excerpts)))
        sharded = excerpts.select(shard.alias("shard"), *POSITION_COLUMNS, "content")
        sharded = sharded.repartition(
            estimate_task_count(sharded, num_excerpts, _EXCERPTS_PER_SORT_TASK), "shard"
        )
        spans = map_groups(
            sharded, ["shard"], partial(_find_repeated_matches, triggers), SPAN_SCHEMA
        )
        for flagged in (parsed, *hot_matches):
            spans = spans.union(flagged.filter("later").select(*SPAN_COLUMNS))
        return with_removed_spans(docs, spans)


def _parse_corpus(texts: DataFrame, triggers: Triggers) -> DataFrame:
    """Return the spans of excerpts that are duplicates (flagged ``later``) or need sorting.

    There is roughly one excerpt per twenty bytes, too many to shuffle and sort as individual rows.
    Each batch packs them into one row per ``route`` bucket. The bucket count scales with the corpus.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = estimate_task_count(texts, total_bytes, BUCKET_TEXT_BYTES)

    def parse_and_pack(batch: pa.RecordBatch) -> Columns:
        return _pack_buckets(_parse_batch(triggers, batch), num_buckets)

    bucketed = map_texts(
        texts, parse_and_pack, "bucket int, excerpts binary"
    ).repartitionById(num_buckets, "bucket")
    return map_groups(
        bucketed, ["bucket"], _compare_bucket, f"{SPAN_SCHEMA}, later boolean"
    )


def _parse_batch(triggers: Triggers, batch: pa.RecordBatch) -> Columns:
    """Hash a batch's excerpts and assign each a shuffle key, ``route``.

    One excerpt per trigger is keyed by the trigger hash alone, and its ``varied`` flag says whether
    the batch has others. The others are salted with their content hash, so even a trigger in every
    document causes no skew. In both cases, excerpts are deduplicated across batches only if both
    hashes match: a single 64-bit hash would collide among the trillions in a large corpus.
    """
    texts = Texts.of(batch["text"])
    positions = triggers.find(texts)
    row = texts.owner_of(positions)
    starts = np.maximum(np.concatenate(([0], positions + 1))[:-1], texts.offsets[row])
    ends = np.minimum(positions + triggers.match_bytes, texts.offsets[row + 1])
    positions, starts, ends = np.stack((positions, starts, ends))[
        :, ends - starts >= triggers.match_bytes
    ]

    route = _hash_ranges(texts, positions, positions + triggers.width)
    spans = {**ranges_to_spans(batch, texts, starts, ends), "route": route}
    spans = compare_in_batch(spans, pa.array(_hash_ranges(texts, starts, ends)))

    distinct = pc.indices_nonzero(spans["content"].is_valid()).to_numpy()
    trigger_hashes, first_idx, counts = np.unique(
        spans["route"][distinct], return_index=True, return_counts=True
    )
    route = spans["doc_key"] ^ spans["text_key"]
    varied = np.ones(len(spans["route"]), bool)
    route[distinct] = spans["route"][distinct] ^ spans["content"].drop_null().to_numpy()
    route[distinct[first_idx]], varied[distinct[first_idx]] = trigger_hashes, counts > 1
    is_duplicate = spans["content"].is_null()
    content = spans["content"].fill_null(0)
    return {
        **spans,
        "route": route,
        "content": content,
        "later": is_duplicate,
        "varied": varied,
    }


def _pack_buckets(parsed: Columns, num_buckets: int) -> Columns:
    """Return one row per ``bucket``, with ``excerpts`` packed as ``_HASHED_EXCERPT_DTYPE``."""
    excerpts = np.empty(len(parsed["route"]), _HASHED_EXCERPT_DTYPE)
    for name in _HASHED_EXCERPT_DTYPE.names:
        excerpts[name] = np.asarray(parsed[name])
    bucket = (parsed["route"] % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    starts = find_run_starts(bucket[order])
    offsets = np.append(starts, len(order)) * _HASHED_EXCERPT_DTYPE.itemsize
    packed = Texts(excerpts.take(order).view(np.uint8), offsets)
    return {"bucket": bucket[order[starts]], "excerpts": packed.to_arrow()}


def _compare_bucket(bucket: pa.Table) -> Columns:
    """Return the spans of duplicate excerpts and those whose trigger has several distinct ones."""
    excerpts = Texts.of(bucket["excerpts"]).data.view(_HASHED_EXCERPT_DTYPE)
    order = np.argsort(excerpts["route"])
    sizes = np.diff(find_run_starts(excerpts["route"][order]), append=len(order))
    excerpts = excerpts.take(
        order[np.repeat(sizes > 1, sizes) | excerpts["varied"][order]]
    )
    excerpts = excerpts.take(
        np.lexsort([excerpts[n] for n in ("route", "content", *SPAN_COLUMNS)[::-1]])
    )

    def equals_previous(*names: str) -> np.ndarray:
        is_equal = np.ones(len(excerpts), bool)
        for name in names:
            is_equal[find_run_starts(excerpts[name])] = False
        return is_equal

    same_route = equals_previous("route")
    same_content = equals_previous("route", "content")
    group_ids = np.cumsum(~same_route)
    needs_sort = np.isin(
        group_ids, group_ids[excerpts["varied"] | (same_route & ~same_content)]
    )
    is_duplicate = excerpts["later"] | same_content
    same_span = same_content & equals_previous(*SPAN_COLUMNS)
    mask = (is_duplicate | needs_sort) & ~same_span
    return {
        **{name: excerpts[name][mask] for name in SPAN_COLUMNS},
        "later": is_duplicate[mask],
    }


def _extract_excerpts(
    texts: DataFrame, spans: DataFrame, triggers: Triggers
) -> DataFrame:
    """Extract the excerpt at each span as ``content``, with its trigger hash as ``key``."""

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts, flat_spans = Texts.of(batch["text"]), batch["spans"].flatten()
            doc_offsets = texts.offsets[
                pc.list_parent_indices(batch["spans"]).to_numpy()
            ]
            starts, ends = (
                doc_offsets + flat_spans.field(name).to_numpy()
                for name in ("start", "end")
            )
            for chunk in bounded_slices(ends - starts, BATCH_BYTES):
                excerpts = texts.substrings(starts[chunk], ends[chunk])
                positions = triggers.find(excerpts)
                first_trigger = positions[positions.searchsorted(excerpts.offsets[:-1])]
                yield {
                    **ranges_to_spans(batch, texts, starts[chunk], ends[chunk]),
                    "content": excerpts.to_arrow(),
                    "key": _hash_ranges(
                        excerpts, first_trigger, first_trigger + triggers.width
                    ),
                }

    doc_spans = spans.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    schema = f"{comparison_schema('binary')}, key long"
    return map_partitions(
        texts.join(doc_spans, list(IDENTITY_COLUMNS)), extract_partition, schema
    )


def _split_hot_triggers(
    excerpts: DataFrame, match_bytes: int, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Handle skew from triggers with over ``limit`` distinct excerpts, e.g. in a common footer.

    Their candidate matches are compared by full content, so they need no suffix sorting. Returns
    the remaining excerpts and a list that, if there are hot triggers, holds one DataFrame of their
    candidate matches with duplicates flagged ``later``.
    """
    key_counts = excerpts.groupBy("key").count()
    hot_keys = Lookup(
        key_counts.filter(col("count") > limit), ["key"], triggers="count(*)"
    )
    if not hot_keys.measured["triggers"]:
        return excerpts, []

    def explode_matches(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        starts = _match_starts(texts, match_bytes)
        content = texts.substrings(starts, starts + match_bytes).to_arrow()
        return compare_in_batch(
            _to_document_spans(batch, texts, starts, starts + match_bytes), content
        )

    hot_excerpts = hot_keys.attach_to(excerpts, "left_semi").selectExpr(
        *POSITION_COLUMNS, "content AS text"
    )
    candidates = map_texts(
        hot_excerpts, explode_matches, comparison_schema("binary"), BATCH_BYTES // 8
    )
    return hot_keys.attach_to(excerpts, "left_anti"), [mark_duplicates(candidates)]


def _find_repeated_matches(triggers: Triggers, shard: pa.Table) -> Columns:
    """Return the document spans covering a shard's matches that have an earlier occurrence."""
    distinct = shard.group_by(shard.column_names, use_threads=False).aggregate([])
    # Sort so that positions in the shard follow corpus order.
    shard = distinct.sort_by([(key, "ascending") for key in POSITION_COLUMNS])
    texts = Texts.of(shard["content"])
    match_bytes = triggers.match_bytes
    suffixes, heads = PrefixFreeParse(texts, triggers).sort_suffixes(
        _match_starts(texts, match_bytes)
    )

    prefixes = sliding_window_view(texts.data, match_bytes)
    ties = np.flatnonzero(heads[1:] == heads[:-1]) + 1
    is_run_start = np.ones(len(suffixes), bool)
    is_run_start[ties] = (prefixes[suffixes[ties]] != prefixes[suffixes[ties - 1]]).any(
        axis=1
    )

    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[suffixes] = True
    is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))] = False
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    return _to_document_spans(shard, texts, starts, stops - 1 + match_bytes)


def _hash_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash short ranges to 64 bits by mixing each 8-byte word with its position and summing."""
    lengths = ends - starts
    width = -(-int(lengths.max(initial=1)) // 8) * 8
    windows = sliding_window_view(np.pad(texts.data, (0, width)), width)
    masks = (np.tri(width + 1, width, -1, np.uint8) * np.uint8(0xFF)).view("<u8")
    position_salts = splitmix64(np.arange(1, width // 8 + 1))
    sums = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _HASH_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _HASH_BATCH_SIZE)
        words = windows[starts[chunk]].view("<u8") & masks[lengths[chunk]]
        sums[chunk] = splitmix64(words ^ position_salts).sum(axis=1)
    # Cancel out the zero padding, so a hash does not depend on the longest range in the input.
    return splitmix64(
        sums - splitmix64(position_salts).sum() + splitmix64(~lengths)
    ).view(np.int64)


def _match_starts(excerpts: Texts, match_bytes: int) -> np.ndarray:
    return concat_ranges(excerpts.offsets[:-1], excerpts.lengths - match_bytes + 1)


def _to_document_spans(
    excerpts: pa.RecordBatch | pa.Table,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Convert ranges in the concatenated excerpts to spans in their source documents."""
    spans = ranges_to_spans(excerpts, texts, starts, ends)
    excerpt_start = excerpts["start"].to_numpy()[texts.owner_of(starts)]
    return {
        **spans,
        "start": excerpt_start + spans["start"],
        "end": excerpt_start + spans["end"],
    }
