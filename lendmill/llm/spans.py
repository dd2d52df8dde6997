"""Helpers for finding duplicate text spans across a corpus and removing spans from documents.

A span is a row with a document's identity columns and a byte range from ``start`` to ``end``. For
comparison it also has ``content``: its bytes, or their hash. ``compare_in_batch`` deduplicates
content before the shuffle to limit skew, so even content that makes up a third of the corpus sends
only one row per batch to its task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    rank,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendmill.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA, join_findings
from lendmill.llm.runtime import Columns, settle, make_text_udf
from lendmill.llm.text import Texts

POSITION_COLUMNS = (*IDENTITY_COLUMNS, "start")
SPAN_COLUMNS = (*POSITION_COLUMNS, "end")
SPAN_SCHEMA = f"{IDENTITY_SCHEMA}, start int, end int"


def comparison_schema(content_type: str) -> str:
    """Return the output schema of ``compare_in_batch``."""
    return f"{SPAN_SCHEMA}, content {content_type}"


def ranges_to_spans(
    batch: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert byte ranges in a batch's concatenated ``texts`` to document-relative spans."""
    rows = texts.owner_of(starts)
    keys = {key: batch[key].to_numpy()[rows] for key in IDENTITY_COLUMNS}
    return {
        **keys,
        "start": starts - texts.offsets[rows],
        "end": ends - texts.offsets[rows],
    }


def compare_in_batch(spans: Columns, content: pa.Array) -> Columns:
    """Keep ``content`` on its first occurrence in the batch and set it to null on duplicates.

    Overlapping duplicates are merged, so a copy of an entire document becomes a single row.
    """
    encoded = content.dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    order = np.lexsort([spans[key] for key in reversed(POSITION_COLUMNS)])
    min_rank = np.full(len(encoded.dictionary), len(order))
    np.minimum.at(min_rank, content_ids[order], np.arange(len(order)))
    first_rows = order[min_rank][content_ids]

    is_duplicate = np.logical_or.reduce(
        [spans[key] != spans[key][first_rows] for key in POSITION_COLUMNS]
    )
    merged_rows, merged_ends = _merge_overlapping_spans(
        spans, order[is_duplicate[order]]
    )
    # Extra spans at the same position as a first occurrence come from duplicate rows; drop them.
    output_rows = np.concatenate((order[min_rank], merged_rows))
    result = {name: values[output_rows] for name, values in spans.items()}
    result["end"][len(min_rank) :] = merged_ends
    contents = pa.concat_arrays(
        [encoded.dictionary, pa.nulls(len(merged_rows), content.type)]
    )
    return {**result, "content": contents}


def _merge_overlapping_spans(
    spans: Columns, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return each merged span's first row and end offset.

    ``rows`` holds the indices of the spans to merge and must be sorted by position.
    """
    key_changes = [
        np.diff(spans[key][rows], prepend=0) != 0 for key in IDENTITY_COLUMNS
    ]
    doc_offsets = np.cumsum(np.logical_or(*key_changes)) << 32
    starts = spans["start"][rows]
    ends = spans["end"][rows]
    running_max_end = np.maximum.accumulate(np.concatenate(([-1], doc_offsets + ends)))
    start_idx = np.flatnonzero(doc_offsets + starts > running_max_end[:-1])
    return rows[start_idx], np.maximum.reduceat(ends, start_idx)


def mark_duplicates(spans: DataFrame) -> DataFrame:
    """Add a ``later`` flag to ``compare_in_batch`` output, false for each content's first span."""
    salt = when(col("content").isNull(), xxhash64(*IDENTITY_COLUMNS))
    return mark_duplicates_within(spans, Window.partitionBy("content", salt))


def mark_duplicates_within(spans: DataFrame, window: WindowSpec) -> DataFrame:
    """Like ``mark_duplicates``, but compare spans only within each partition of ``window``."""
    ordered_window = window.orderBy("content", *SPAN_COLUMNS)
    matches_previous = lag("content").over(ordered_window).eqNullSafe(col("content"))
    marked = spans.withColumns(
        {
            "later": col("content").isNull() | matches_previous,
            "repeated_row": rank().over(ordered_window)
            != row_number().over(ordered_window),
        }
    )
    return marked.filter("NOT repeated_row").drop("repeated_row")


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans``: the merged byte ranges covered by ``spans``, in ascending order."""
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    sorted_spans = sort_array(collect_list("span")).alias("removed_spans")
    spans_by_doc = merged_spans.groupBy(*IDENTITY_COLUMNS).agg(sorted_spans)
    return join_findings(docs, settle(spans_by_doc), "removed_spans")


def removed_bytes() -> Column:
    """Return the number of bytes covered by ``removed_spans``."""
    return expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )


def kept_bytes() -> Column:
    """Return the bytes of ``text`` outside ``removed_spans``, preserving nulls."""
    return make_text_udf(_remove_spans, "binary")(
        col("text").cast("binary"), "removed_spans"
    )


def kept_text() -> Column:
    """Return ``kept_bytes`` as a string, dropping partial UTF-8 characters at span boundaries."""

    def remove_and_decode(texts: pa.Array, spans: pa.Array) -> list[str | None]:
        cleaned = _remove_spans(texts, spans)
        return [
            None if text is None else text.decode(errors="ignore") for text in cleaned
        ]

    return make_text_udf(remove_and_decode, "string")(
        col("text").cast("binary"), "removed_spans"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[bytes | None]:
    cleaned = texts.to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            starts = [0, *(span["end"] for span in row_spans)]
            ends = [*(span["start"] for span in row_spans), None]
            cleaned[row] = b"".join(
                cleaned[row][start:end] for start, end in zip(starts, ends)
            )
    return cleaned
