from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from lendmill.functions.annuity import present_value
from lendmill.functions.dates import (
    day_first_date,
    iso_date,
    millis_between,
    utc,
    utc_day,
)
from lendmill.functions.numbers import cents, plain_decimal, whole_number
from lendmill.functions.predicates import is_one_of
from lendmill.functions.text import folded, is_active
from lendmill.plans.cleaning import flag_high_risk, flag_risky
from tests.samples import day, create_dataframe
from tests.support import assert_same_rows

CASES = {
    day_first_date: {
        "29/02/2024": date(2024, 2, 29),
        "31/02/2024": None,
        "5/3/2024": None,
        "2024-03-05": None,
        "05/03/2024 09:30": None,
        "05/03/2024\n": None,
        None: None,
    },
    iso_date: {
        "2024-03-05": date(2024, 3, 5),
        "2024-3-5": None,
        "2023-02-29": None,
        "2024": None,
    },
    whole_number: {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        " 1": None,
    },
    plain_decimal: {
        "1.": 1.0,
        "-.5": -0.5,
        "1e3": None,
        "NaN": None,
        "7.5%": None,
        ".": None,
    },
    folded: {" TELÉFONO ": "telÉfono", "\tWeb": "\tweb", None: None},
    is_active: {
        " TRUE": True,
        "Y": True,
        "1": True,
        "yes": False,
        "": False,
        None: False,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_string_parsing_is_strict(spark, function):
    text_df = create_dataframe(
        spark, "text string", [(text,) for text in CASES[function]]
    )
    assert_same_rows(
        text_df.withColumn("v", function(col("text"))), list(CASES[function].items())
    )


def test_risk_flags_at_threshold_boundaries(spark):
    scores_df = create_dataframe(
        spark, "health_score int", [(39,), (40,), (99,), (100,), (None,)]
    )
    assert_same_rows(
        flag_high_risk(flag_risky(scores_df)),
        [
            (39, True, True),
            (40, True, False),
            (99, True, False),
            (100, False, False),
            (None, False, False),
        ],
    )


def test_cents_rounds_half_away_from_zero(spark):
    amounts_df = create_dataframe(
        spark, "amount double", [(0.125,), (-0.125,), (0.004,), (float("inf"),)]
    )
    assert_same_rows(
        amounts_df.select(cents(col("amount"))), [(13,), (-13,), (0,), (None,)]
    )


def test_dates_and_durations_are_floored_regardless_of_session_time_zone(
    spark, setting
):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    start = utc("1969-12-31 23:59:59.5")
    delta = timedelta(microseconds=1500)
    intervals_df = create_dataframe(
        spark,
        "a timestamp, b timestamp",
        [(start, start + delta), (start, start - delta)],
    )
    assert_same_rows(
        intervals_df.select(utc_day("a"), millis_between("a", "b")),
        [(date(1969, 12, 31), 1), (date(1969, 12, 31), -2)],
    )


def test_is_one_of_is_null_safe(spark):
    dates_df = create_dataframe(spark, "date date", [(day(1),), (day(2),), (None,)])
    assert_same_rows(
        dates_df.filter(is_one_of("date", {day(1), None})), [(day(1),), (None,)]
    )
    assert_same_rows(dates_df.filter(is_one_of("date", set())), [])


def test_present_value_is_numerically_stable_near_zero_rate(spark):
    rates_df = create_dataframe(spark, "rate double", [(0.0,), (1e-18,), (0.01,)])
    assert_same_rows(
        rates_df.select(present_value(col("rate"), lit(12))),
        [(12.0,), (12.0,), (sum(1.01**-month for month in range(1, 13)),)],
    )
