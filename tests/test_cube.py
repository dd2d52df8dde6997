from lendmill.reports import lending
from lendmill.sources.tables import schema_to_ddl
from lendmill.warehouse.layout import LOAN_WITH_SNAPSHOT_SCHEMA
from tests.samples import day, create_dataframe
from tests.support import assert_same_rows, get_physical_plan


def test_partitions_scale_with_loan_count_and_borrower_counts_stay_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(lending, "CUBE_LOANS_PER_TASK", 2, raising=False)
    loans = [(day(1), f"C{n % 7}", 12 + n % 2, 10.0, "USD") for n in range(193)]
    loans.append((day(1), None, 13, 10.0, "USD"))
    loans = [(*loan, *[None] * 6) for loan in loans]
    cube_df = lending.kpi_cube(
        create_dataframe(spark, schema_to_ddl(LOAN_WITH_SNAPSHOT_SCHEMA), loans)
    )

    assert ", 97), REPARTITION_BY_NUM" in get_physical_plan(cube_df)
    assert_same_rows(
        cube_df.filter("rolled_up IN (11, 15)").select(
            "payment_period", "loans", "borrowers"
        ),
        [(12, 97, 7), (13, 97, 7), (None, 194, 7)],
    )
