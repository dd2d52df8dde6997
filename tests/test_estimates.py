"""Compare sketch estimates with exact counts on inputs that exceed the sketches' capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lendmill.queries import estimates as queries
from lendmill.queries.sandbox import read_dated_loans
from lendmill.reports import estimates
from lendmill.sources.extract import read_extract
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


@pytest.fixture(scope="module", params=["rough", "many borrowers"])
def loans(request, spark, rough_extract):
    if request.param == "rough":
        loans_df = read_dated_loans(spark, rough_extract)
        return loans_df.select("evaluation_chan", "date", "customer_id")
    return spark.range(150_000).selectExpr(
        "array('WEB', 'APP', NULL)[id % 3] AS evaluation_chan",
        "date_add(DATE '2024-01-01', int(id % 4) * 3) AS date",
        "string(CASE WHEN id % 97 = 0 THEN -1 WHEN id % 131 = 0 THEN -2 ELSE id % 70001 END)"
        " AS customer_id",
    )


@pytest.fixture(scope="module")
def loan_rows(loans):
    return [row for row in collect_sorted_rows(loans) if row[2] is not None]


def is_within_tolerance(estimate: int, exact: int, of: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * of, 2)


def test_distinct_borrowers(loans, loan_rows):
    daily_borrowers = defaultdict(list)
    for channel, date, customer_id in loan_rows:
        if date:
            daily_borrowers[channel, date].append(customer_id)
    result = collect_sorted_rows(estimates.distinct_borrowers(loans))
    assert {row[:3] for row in result} == {
        (*key, len(ids)) for key, ids in daily_borrowers.items()
    }
    for channel, date, _, *approx_counts in result:
        ids_by_lag = {
            (date - d).days: ids
            for (c, d), ids in daily_borrowers.items()
            if c == channel
        }
        for estimate, window_days in zip(approx_counts, (1, 7, 10**7)):
            ids_in_window = [
                ids for lag, ids in ids_by_lag.items() if 0 <= lag < window_days
            ]
            exact = len(set().union(*ids_in_window))
            assert is_within_tolerance(estimate, exact, of=exact)


def test_channel_overlap(loans, loan_rows):
    borrowers = defaultdict(set)
    for channel, _, customer_id in loan_rows:
        if channel is not None:
            borrowers[channel].add(customer_id)
    result = collect_sorted_rows(estimates.channel_overlap(loans))
    assert [row[:2] for row in result] == list(combinations(sorted(borrowers), 2))
    for a, b, union_count, intersection_count in result:
        exact = len(borrowers[a] | borrowers[b])
        assert is_within_tolerance(
            union_count, exact, of=exact
        ) and is_within_tolerance(
            intersection_count, len(borrowers[a] & borrowers[b]), of=exact
        )
        assert 0 <= intersection_count <= union_count


def test_duplicate_rows_do_not_change_distinct_estimates(loans):
    duplicated_df = loans.union(loans).repartition(5)
    assert_same_rows(
        estimates.channel_overlap(duplicated_df),
        collect_sorted_rows(estimates.channel_overlap(loans)),
    )
    assert_same_rows(
        estimates.distinct_borrowers(duplicated_df).drop("loans"),
        collect_sorted_rows(estimates.distinct_borrowers(loans).drop("loans")),
    )


def test_heavy_borrowers(loans, loan_rows):
    exact_counts = Counter(
        (channel, customer_id) for channel, _, customer_id in loan_rows
    )
    totals = Counter(channel for channel, _, _ in loan_rows)
    result = collect_sorted_rows(estimates.heavy_borrowers(loans))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for channel, customer_id, estimate, total in result:
        assert total == totals[channel]
        assert exact_counts[channel, customer_id] >= 0.008 * total
        assert abs(estimate - exact_counts[channel, customer_id]) <= 0.002 * total


def test_amount_quantiles(spark):
    data_dir = get_data_dir("sf0.1")
    features_df = read_extract(spark, data_dir, "stored_features").filter(
        "loan_amount IS NOT NULL"
    )
    amounts_by_group = defaultdict(list)
    columns = ["currency_type", "evaluation_chan", "category", "loan_amount"]
    for *group_key, amount in collect_sorted_rows(features_df.select(*columns)):
        amounts_by_group[tuple(group_key)].append(amount)

    result = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))

    assert {row[:4] for row in result} == {
        (*key, len(v)) for key, v in amounts_by_group.items()
    }
    for row in result:
        amounts = sorted(amounts_by_group[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(amounts, estimate)
            max_rank = bisect_right(amounts, estimate)
            assert min_rank < max_rank
            assert (
                min_rank / len(amounts) - 0.002
                <= quantile
                <= max_rank / len(amounts) + 0.002
            )
