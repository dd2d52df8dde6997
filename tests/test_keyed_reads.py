from lendmill.operators import joins
from tests.support import assert_same_rows


def test_unrevised_rows_skip_shuffle_when_revisions_exceed_broadcast_limit(
    spark, warehouse, as_if_large, monkeypatch
):
    def make_df(count: int, value: str):
        columns = (
            "DATE '2024-01-01' AS date",
            "nullif(id, 0) AS key",
            f"'{value}' AS value",
        )
        return spark.range(count).selectExpr(*columns)

    original_salted_join = joins.salted_join
    shuffled_row_counts = []

    def salted_join_spy(left, *args):
        shuffled_row_counts.append(left.count())
        return original_salted_join(left, *args)

    table = warehouse.by_day(
        "t", {"date": "date", "key": "bigint", "value": "string"}, ("key",)
    )
    table.upsert(make_df(1000, "old"))
    table.upsert(make_df(3, "new"), removed=make_df(5, "gone"))
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)

    assert_same_rows(table.read().groupBy("value").count(), [("new", 3), ("old", 995)])
    assert shuffled_row_counts == [13]
