"""SQL ``MERGE`` upserts (update when matched, insert otherwise) for plain DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.operators.joins import Lookup


class AmbiguousMerge(Exception):
    """Raised when multiple source rows match a target key. ``keys`` holds the conflicting keys."""

    def __init__(self, keys: DataFrame, count: int):
        super().__init__(
            f"Merge refused: several source rows match each of {count} stored keys"
        )
        self.keys = keys


class Merge:
    """The result of upserting ``source`` into ``target`` on ``keys``.

    * A matched key with one source row: that row overwrites all its target rows, nulls included.
    * A key missing from the target: all its source rows are inserted. Keys with nulls never match.
    * A matched key with multiple source rows is ambiguous: the target rows are left unchanged and
      the source rows are rejected.
    * All other target rows are preserved, including duplicates.

    Both sides are counted by key before the join, so duplicate keys never cause fan-out.
    ``source`` is read several times; checkpoint it first if it is expensive to compute.
    """

    def __init__(self, target: DataFrame, source: DataFrame, keys: Sequence[str]):
        self._stored = target
        self._source = source
        self._keys = list(keys)
        source_counts = source.groupBy(*keys).agg(F.count("*").alias("source_rows"))
        target_counts = target.groupBy(*keys).agg(F.count("*").alias("stored_rows"))
        self._matched = Lookup(
            source_counts.join(target_counts, self._keys),
            keys,
            source_rows="coalesce(sum(source_rows), 0)",
            overwritten_rows="coalesce(sum(IF(source_rows = 1, stored_rows, 0)), 0)",
            ambiguous_keys="count_if(source_rows > 1)",
        )

    def rows(self) -> DataFrame:
        """Return the target table after the merge."""
        joined = self._matched.attach_to(self._stored, "left")
        unchanged = joined.filter("source_rows IS DISTINCT FROM 1").select(
            *self._stored.columns
        )
        return unchanged.union(self.overwritten()).union(self.inserted())

    def overwritten(self) -> DataFrame:
        """Return the updated target rows with their new values."""
        unique_matches = self._matched.attach_to(self._source).filter("source_rows = 1")
        updates = Lookup(unique_matches.select(*self._stored.columns), self._keys)
        return updates.attach_to(self._stored.select(*self._keys)).select(
            *self._stored.columns
        )

    def inserted(self) -> DataFrame:
        """Return the source rows whose key is not in the target."""
        return self._matched.attach_to(self._source, "left_anti").select(
            *self._stored.columns
        )

    @property
    def overwrites(self) -> bool:
        return self._matched.measured["overwritten_rows"] > 0

    @property
    def is_ambiguous(self) -> bool:
        return self._matched.measured["ambiguous_keys"] > 0

    def ambiguous_keys(self) -> DataFrame:
        """Return the ambiguous keys with their source and target row counts."""
        ambiguous = self._matched.rows.filter("source_rows > 1")
        return ambiguous.select(*self._keys, "source_rows", "stored_rows")

    def set_aside(self) -> DataFrame:
        """Return the source rows rejected as ambiguous, including any source-only columns."""
        matched = self._matched.attach_to(self._source)
        return matched.filter("source_rows > 1").select(*self._source.columns)

    def refuse_if_ambiguous(self) -> None:
        """Raise ``AmbiguousMerge`` if any key is ambiguous, as a strict ``MERGE`` does."""
        if count := self._matched.measured["ambiguous_keys"]:
            raise AmbiguousMerge(self.ambiguous_keys(), count)

    def rows_written(self, source_rows: int) -> int:
        """Return the number of rows inserted or updated, given the source row count."""
        metrics = self._matched.measured
        return source_rows - metrics["source_rows"] + metrics["overwritten_rows"]
