"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed partition only when both sides come directly from a
shuffle, which is not the case when one side was just aggregated on the join key. These joins
therefore salt hot keys explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from lendmill.operators.partitioning import (
    coalesce_for_sketching,
    get_shuffle_partitions,
)
from lendmill.session import run_concurrently, checkpoint_with_metrics

MAX_SKETCH_SIZE = 1_000_000
SPLITS_PER_PARTITION = 4
SMALLEST_PIECE_ROWS = 5_000
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns, keeping one copy of each. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(keys), how)
    renames = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(renamed)) for key, renamed in renames.items()]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would skew a shuffle to the number of splits it needs.

    Makes one pass with a frequent-items sketch whose size scales with the shuffle partition count,
    not the data. A split is a quarter of an average partition, which bounds the number of hot keys.
    """
    max_hot_keys = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    sketch_size = min(64 * max_hot_keys, MAX_SKETCH_SIZE)
    top_k_sql = (
        f"approx_top_k(key_hash, {min(max_hot_keys, sketch_size)}, {sketch_size})"
    )
    key_hashes = coalesce_for_sketching(df.select(xxhash64(*keys).alias("key_hash")))
    total_rows, top_keys = key_hashes.agg(F.count("*"), expr(top_k_sql)).first()
    split_size = _rows_per_split(df, total_rows)
    return {
        key: math.ceil(count / split_size)
        for key, count in top_keys or []
        if count > split_size
    }


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], total_rows: int
) -> dict[int, int]:
    """Like ``find_hot_keys``, but use a precomputed ``count`` per key and ``total_rows``."""
    split_size = _rows_per_split(key_counts, total_rows)
    hot_keys = key_counts.filter(col("count") > split_size)
    return dict(
        hot_keys.select(xxhash64(*keys), ceil(col("count") / split_size)).collect()
    )


def _rows_per_split(df: DataFrame, total_rows: int) -> float:
    return max(
        total_rows / (SPLITS_PER_PARTITION * get_shuffle_partitions(df)),
        SMALLEST_PIECE_ROWS,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the left side's hot keys across tasks.

    Unless ``hot`` is provided, detecting hot keys takes an extra pass over the left side's keys.
    """
    hot = find_hot_keys(left, keys) if hot is None else hot
    left, right, salt_cols = salt_hot_keys(left, right, keys, hot, "_salt")
    return equi_join(left, right, [*keys, *salt_cols], how, null_safe).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner join, salting the hot keys of both sides. The key types must match."""
    hot_left, hot_right = run_concurrently(
        left.sparkSession,
        lambda: find_hot_keys(left, keys),
        lambda: find_hot_keys(right, keys),
    )
    left, right, left_salt = salt_hot_keys(left, right, keys, hot_left, "_left_salt")
    right, left, right_salt = salt_hot_keys(right, left, keys, hot_right, "_right_salt")
    return left.join(right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``skewed_df`` and replicate their ``other_df`` rows per salt value.

    Returns both sides and the additional join columns. The salt is a hash of the row and its
    partition id, so duplicate rows are spread out too, and a task retried after an executor loss
    assigns the same salts.
    """
    if not hot:
        return skewed_df, other_df, []
    map_entries = ", ".join(
        f"CAST('{key}' AS BIGINT), {num_splits}" for key, num_splits in hot.items()
    )
    dtypes = dict(skewed_df.dtypes)
    key_hash = xxhash64(*[col(key).cast(dtypes[key]) for key in keys])
    num_splits = coalesce(try_element_at(expr(f"map({map_entries})"), key_hash), lit(1))
    return (
        skewed_df.withColumn(
            salt_col, pmod(F.hash(*skewed_df.columns, spark_partition_id()), num_splits)
        ),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_splits - 1))),
        [salt_col],
    )


class Lookup:
    """A flat, usually small lookup table that is checkpointed and sized before it is joined.

    Tables up to ``BROADCAST_LIMIT_BYTES`` are broadcast to avoid shuffling the other side.
    Larger tables use a salted shuffle join. ``metrics`` are additional SQL aggregates computed
    during the checkpoint; their values are available in ``measured``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        null_safe: bool = False,
        **metrics: str,
    ):
        string_sizes = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_sizes])
        self.rows, self.measured = checkpoint_with_metrics(
            df, bytes=f"coalesce(sum({row_bytes}), 0)", **metrics
        )
        self.keys = keys
        self.null_safe = null_safe

    @property
    def is_small(self) -> bool:
        return self.measured["bytes"] <= BROADCAST_LIMIT_BYTES

    def attach_to(self, left: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return equi_join(left, broadcast(self.rows), self.keys, how, self.null_safe)
        return salted_join(left, self.rows, self.keys, how, self.null_safe)
