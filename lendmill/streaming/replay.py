"""Backfill a live table by replaying historical rows through its streaming query."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros

from lendmill.streaming.live import LiveTable
from lendmill.warehouse import Warehouse


def replay(
    warehouse: Warehouse,
    build_live_table: Callable[..., LiveTable],
    history_dfs: Sequence[DataFrame],
    batch_filters: Sequence[Column],
) -> DataFrame:
    """Feed ``history_dfs`` to ``build_live_table(warehouse, *streams)`` and return the final table.

    Each of ``batch_filters`` selects the rows of one batch. They are written to inbox directories,
    then the query resumes from its checkpoint, processes them and stops.
    """
    inbox_dirs = [f"{warehouse.root}/inbox/{i}" for i in range(len(history_dfs))]
    for batch_filter in batch_filters:
        streams = []
        for history_df, inbox_dir in zip(history_dfs, inbox_dirs):
            history_df.filter(batch_filter).write.mode("append").parquet(inbox_dir)
            streams.append(
                warehouse.spark.readStream.schema(history_df.schema).parquet(inbox_dir)
            )
        live_table = build_live_table(warehouse, *streams)
        live_table.catch_up()
    return live_table.table.read()


def build_time_range_filters(
    history_df: DataFrame, time_column: str, count: int = 3
) -> list[Column]:
    """Return filters for ascending ranges that cover all timestamps, with similar row counts."""
    micros = unix_micros(time_column)
    quantiles = [i / count for i in range(1, count)]
    boundaries = sorted(
        set(history_df.agg(percentile_approx(micros, quantiles, 100)).first()[0] or [0])
    )
    inner_ranges = [
        (micros > low) & (micros <= high) for low, high in pairwise(boundaries)
    ]
    return [micros <= boundaries[0], *inner_ranges, micros > boundaries[-1]]
