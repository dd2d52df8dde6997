import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lendmill.operators.components import connected_components
from lendmill.operators.dedup import earliest_per_key, latest_per_key
from lendmill.operators.joins import (
    Lookup,
    equi_join,
    find_hot_keys,
    many_to_many_join,
    salted_join,
)
from lendmill.operators.markov import project_state_counts
from lendmill.operators.merge import AmbiguousMerge, Merge
from lendmill.operators.running import with_running_max, with_running_total
from tests.samples import create_dataframe
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value string"


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = create_dataframe(
        spark, "key string, at int, value string", [("a", 1, "x"), ("a", 2, None)]
    )
    assert_same_rows(latest_per_key(df, ["key"], ["at"]), [("a", 2, None)])
    assert_same_rows(earliest_per_key(df, ["key"], ["at"]), [("a", 1, "x")])


class TestMerge:
    STORED = [
        ("nulled", "1"),
        ("kept", "2"),
        ("twice", "3"),
        ("twice", "4"),
        ("torn", "5"),
    ]
    SOURCE = [("nulled", None), ("twice", "6"), ("new", "7"), ("new", "7")]
    TORN = [("torn", "8"), ("torn", "9")]

    @pytest.fixture(params=["small", "large"])
    def merge(self, request, spark):
        if request.param == "large":
            request.getfixturevalue("as_if_large")
        target_df = create_dataframe(
            spark, KEY_VALUE_SCHEMA, [*self.STORED, (None, "old")]
        )
        return Merge(
            target_df,
            create_dataframe(
                spark, KEY_VALUE_SCHEMA, [*self.SOURCE, *self.TORN, (None, "new")]
            ),
            ["key"],
        )

    def test_handles_updates_inserts_conflicts_and_null_keys(self, merge):
        assert_same_rows(
            merge.rows(),
            [
                ("nulled", None),
                ("kept", "2"),
                *[("twice", "6")] * 2,
                *[("new", "7")] * 2,
                ("torn", "5"),
                (None, "old"),
                (None, "new"),
            ],
        )
        assert_same_rows(merge.set_aside(), self.TORN)
        assert merge.rows_written(source_rows=7) == 6

    def test_strict_merge_reports_ambiguous_keys(self, merge):
        with pytest.raises(AmbiguousMerge) as exc_info:
            merge.refuse_if_ambiguous()
        assert_same_rows(exc_info.value.keys, [("torn", 2, 1)])

    def test_merge_is_idempotent_for_unique_source_keys(self, spark):
        source_df = create_dataframe(
            spark, KEY_VALUE_SCHEMA, [("twice", "6"), ("new", None)]
        )
        merged_df = Merge(
            create_dataframe(spark, KEY_VALUE_SCHEMA, self.STORED), source_df, ["key"]
        ).rows()
        assert_same_rows(
            Merge(merged_df, source_df, ["key"]).rows(), collect_sorted_rows(merged_df)
        )


class TestJoins:
    @pytest.fixture
    def skewed(self, spark):
        """Return a DataFrame where a third of the keys are 0, a sixth null and the rest unique."""
        key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
        return spark.range(3000).selectExpr("id", key_expr)

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_equi_join(
        self, spark, as_if_large, skewed, how, null_safe
    ):
        right = create_dataframe(
            spark, "key int, tag string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
        )
        assert_same_rows(
            salted_join(skewed, right, ["key"], how, null_safe),
            collect_sorted_rows(equi_join(skewed, right, ["key"], how, null_safe)),
        )

    def test_many_to_many_join_handles_skew_on_either_or_both_sides(
        self, spark, as_if_large
    ):
        left = spark.range(300).selectExpr(
            "array(-1, -2, id)[id % 3] AS key", "id AS a"
        )
        right = spark.range(300).selectExpr(
            "array(-1, 5, id - 4)[id % 3] AS key", "id AS b"
        )
        joined_df = many_to_many_join(left, right, ["key"])
        assert_same_rows(joined_df, collect_sorted_rows(left.join(right, "key")))
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
        assert all(
            len({partition for key, partition in key_partitions if key == hot_key}) > 2
            for hot_key in (-1, -2, 5)
        )

    def test_only_hot_keys_are_salted(self, as_if_large, skewed):
        assert sorted(find_hot_keys(skewed, ["key"]).values()) == [6, 11]
        assert find_hot_keys(skewed.filter("false"), ["key"]) == {}

    def test_hot_key_is_spread_across_partitions(self, spark, as_if_large, skewed):
        joined_df = salted_join(skewed, spark.range(3000).toDF("key"), ["key"])
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
        assert (
            max(
                Counter(
                    partition for key, partition in key_partitions if key == 0
                ).values()
            )
            < 500
        )

    def test_lookup_is_broadcast_only_below_size_threshold(
        self, request, spark, skewed
    ):
        lookup = Lookup(
            create_dataframe(spark, "key bigint, tag string", [(0, "x" * 1000)]),
            ["key"],
        )
        assert lookup.measured["bytes"] > 1000
        assert "BroadcastHashJoin" in get_physical_plan(lookup.attach_to(skewed))
        request.getfixturevalue("as_if_large")
        assert "Broadcast" not in get_physical_plan(lookup.attach_to(skewed))


def test_running_aggregates_carry_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    group_sizes = {"hot": 600, None: 200, "a": 3, "z": 1}
    values = {
        key: [rng.randint(-50, 99) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, position, value)
        for key in values
        for position, value in enumerate(values[key])
    ]
    unordered_df = create_dataframe(
        spark, "key string, place int, value int", rng.sample(rows, len(rows))
    )

    totals_df = with_running_total(
        unordered_df, ["key"], ["place"], col("value"), "sum"
    )
    result_df = with_running_max(totals_df, ["key"], ["place"], col("value"), "peak")

    assert_same_rows(
        result_df,
        [
            (key, position, value, running_total, sum(series), running_max)
            for key, series in values.items()
            for position, (value, running_total, running_max) in enumerate(
                zip(series, accumulate(series), accumulate(series, max))
            )
        ],
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(2)
    chain_nodes = rng.sample(range(100, 160), 60)
    star_edges = [(500, leaf) for leaf in range(400, 440)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    assert_same_rows(
        connected_components(create_dataframe(spark, "a int, b int", edges)),
        [
            *[(node, 100) for node in range(101, 160)],
            *[(node, 400) for node in (*range(401, 440), 500)],
            (2, 1),
            (3, 1),
        ],
    )


def test_markov_projection(spark):
    initial_counts = create_dataframe(
        spark, "state string, members bigint", [("a", 8), ("b", 0), ("gone", 4)]
    )
    transitions = create_dataframe(
        spark,
        "state string, next_state string, moves bigint",
        [("a", "a", 3), ("a", "b", 1), ("gone", "a", 5)],
    )
    assert_same_rows(
        project_state_counts(initial_counts, transitions, 2),
        [
            *[(0, "a", 8.0), (0, "b", 0.0), (0, "gone", 4.0)],
            *[(1, "a", 10.0), (1, "b", 2.0), (1, "gone", 0.0)],
            *[(2, "a", 7.5), (2, "b", 4.5), (2, "gone", 0.0)],
        ],
    )


def test_ninety_step_markov_projection_matches_iterative_reference(spark):
    counts = np.random.default_rng(0).poisson(0.4, (12, 12)) + 200 * np.eye(
        12, dtype=int
    )
    initial_counts = create_dataframe(
        spark, "state string, members bigint", [(str(n), n) for n in range(12)]
    )
    transitions = [(str(a), str(b), counts[a, b]) for a, b in zip(*np.nonzero(counts))]
    transitions = create_dataframe(
        spark, "state string, next_state string, moves bigint", transitions
    )
    state_counts, expected = np.arange(12.0), []
    for step in range(91):
        expected += [
            (step, str(state), float(count)) for state, count in enumerate(state_counts)
        ]
        state_counts = state_counts @ (counts / counts.sum(axis=1, keepdims=True))
    assert_same_rows(project_state_counts(initial_counts, transitions, 90), expected)


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark, as_if_large):
    left = spark.range(4000, numPartitions=40).selectExpr("id * 0 AS key")
    joined_df = salted_join(left, spark.range(1).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000
