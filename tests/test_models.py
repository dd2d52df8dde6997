"""Tests for model holdout accuracy, target leakage and edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from lendmill.models import early_warning, forecast, pricing, salary, segments, uptake
from lendmill.plans.cleaning import parse_loan_dates
from lendmill.queries import predictions
from lendmill.queries.predictions import HOLDOUT_START_DATE, SCORING_DATE
from lendmill.queries.sandbox import read_dated_loans
from lendmill.sources.extract import read_extract
from lendmill.sources.feeds import LOANS, SNAPSHOTS
from tests.samples import day, create_dataframe, history
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def mean_squared_error(actual, predicted) -> float:
    return ((actual.astype(float) - predicted) ** 2).mean()


class TestHeldOutAccuracy:
    @pytest.fixture
    def run(self, spark):
        return lambda query: query(spark, get_data_dir("sf0.01")).toArrow().to_pandas()

    @pytest.fixture
    def earlier(self):
        features = pd.read_parquet(f"{get_data_dir('sf0.01')}/stored_features.parquet")
        return features.dropna(subset="date").loc[
            lambda pdf: pdf.date < HOLDOUT_START_DATE
        ]

    def test_interest_rate(self, run, earlier):
        pdf = run(predictions.predict_interest_rate)
        assert np.isfinite(pdf.predicted_rate).all()
        baseline = mean_squared_error(pdf.interest_rate, earlier.interest_rate.mean())
        assert (
            mean_squared_error(pdf.interest_rate, pdf.predicted_rate)
            <= 0.62**2 * baseline
        )

    def test_risk_next_week(self, run):
        pdf = run(predictions.predict_risk_next_week)
        assert pdf.risk_probability.between(0, 1).all()
        labeled_pdf = pdf.dropna(subset="risky_next_week")
        labels = labeled_pdf.risky_next_week.astype(bool)
        assert area_under_roc(labels, labeled_pdf.risk_probability) >= 0.9
        baseline = mean_squared_error(labels, labeled_pdf.risky_now)
        assert mean_squared_error(labels, labeled_pdf.risk_probability) < baseline

    def test_loan_uptake(self, run):
        pdf = run(predictions.predict_loan_uptake)
        assert pdf.uptake_probability.between(0, 1).all()
        assert area_under_roc(pdf.borrowed, pdf.uptake_probability) >= 0.8
        baseline = mean_squared_error(pdf.borrowed, pdf.borrowed.mean())
        assert (
            mean_squared_error(pdf.borrowed, pdf.uptake_probability) <= 0.75 * baseline
        )

    def test_salary(self, run):
        pdf = run(predictions.estimate_missing_salary)
        assert pdf.estimated_salary.between(0, 1e10).all()
        holdout_pdf = pdf[pdf.held_out]
        train_median = pdf[~pdf.held_out].reported_salary.median()
        baseline = (holdout_pdf.reported_salary - train_median).abs().mean()
        mae = (holdout_pdf.reported_salary - holdout_pdf.estimated_salary).abs().mean()
        assert mae <= 0.85 * baseline

    def test_forecast(self, run, earlier):
        pdf = run(predictions.forecast_daily_loans).fillna({"evaluation_chan": "none"})
        channels = earlier.evaluation_chan.fillna("none")
        assert len(pdf) == 14 * channels.nunique() and (pdf.forecast_loans >= 0).all()
        daily_mean = channels[earlier.date >= date(2024, 1, 4)].value_counts() / 28
        baseline = (
            (pdf.actual_loans - pdf.evaluation_chan.map(daily_mean).fillna(0))
            .abs()
            .sum()
        )
        assert (pdf.actual_loans - pdf.forecast_loans).abs().sum() <= 0.8 * baseline

    def test_segments(self, run):
        pdf = run(predictions.customer_segments)
        points = np.column_stack(
            [
                np.log1p(pdf.monthly_salary.clip(0)),
                pdf.health_score.clip(0, 300),
                np.log1p(pdf.current_debt.clip(0)),
            ]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(pdf.segment) == set(range(5))
        centroids = np.array(
            [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
        assert ((points - centroids[pdf.segment]) ** 2).sum() <= 0.42 * (
            points**2
        ).sum()


class TestOutcomesDoNotLeak:
    """Masking or removing holdout labels must not change the predictions."""

    @pytest.fixture
    def features(self, spark, rough_extract):
        return read_extract(spark, rough_extract, "stored_features")

    @pytest.fixture
    def delivered(self, spark, rough_extract):
        return read_extract(spark, rough_extract, "bronze_drivers")

    @staticmethod
    def assert_same_estimates(full_df, masked_df, column):
        values = [
            [v for (v,) in collect_sorted_rows(result.select(column))]
            for result in (full_df, masked_df)
        ]
        assert np.isfinite(values).all() and values[0] == pytest.approx(
            values[1], rel=1e-5
        )

    def test_interest_rate(self, features):
        before_holdout = col("date") < HOLDOUT_START_DATE
        masked_df = features.withColumn(
            "interest_rate", when(before_holdout, col("interest_rate"))
        )
        results = [
            pricing.expected_rates(df, HOLDOUT_START_DATE)
            for df in (features, masked_df)
        ]
        self.assert_same_estimates(*results, "predicted_rate")

    def test_forecast(self, features):
        masked_df = features.where(col("date") < HOLDOUT_START_DATE)
        results = [
            forecast.daily_loan_forecast(df, HOLDOUT_START_DATE)
            for df in (features, masked_df)
        ]
        self.assert_same_estimates(*results, "forecast_loans")

    def test_risk_next_week(self, delivered):
        masked_df = delivered.where(col("date") <= SCORING_DATE)
        results = [
            early_warning.risk_outlook(df, SCORING_DATE)
            for df in (delivered, masked_df)
        ]
        self.assert_same_estimates(*results, "risk_probability")

    def test_loan_uptake(self, spark, rough_extract, delivered):
        loans = read_dated_loans(spark, rough_extract)
        is_historical = col("date") <= SCORING_DATE
        self.assert_same_estimates(
            uptake.uptake_outlook(loans, delivered, SCORING_DATE),
            uptake.uptake_outlook(
                loans.where(is_historical), delivered.where(is_historical), SCORING_DATE
            ),
            "uptake_probability",
        )

    def test_salary(self, delivered):
        masked_salary = when(~col("customer_id").rlike("[01]$"), col("monthly_salary"))
        masked_df = delivered.withColumn("monthly_salary", masked_salary)
        results = [salary.salary_estimates(df) for df in (delivered, masked_df)]
        self.assert_same_estimates(*results, "estimated_salary")


def test_older_history_contributes_to_predictions(spark):
    days = [day(1) - timedelta(days=days_ago) for days_ago in range(1, 141)]
    loans = [(d, "C1", "WEB") for d in days] + [(d, "C2", "BRANCH") for d in days[100:]]
    loans = create_dataframe(
        spark, "date date, customer_id string, evaluation_chan string", loans
    )
    snapshots = history(
        spark, SNAPSHOTS, {1: [(d, c) for d in days for c in ("C1", "C2", "C3")]}
    )

    by_channel = forecast.daily_loan_forecast(loans, day(1)).groupBy("evaluation_chan")
    (_, branch_total), (_, web_total) = collect_sorted_rows(
        by_channel.sum("forecast_loans")
    )
    assert (
        0 < branch_total < web_total / 3
        and branch_total + web_total == pytest.approx(14, rel=0.35)
    )
    scores = uptake.uptake_outlook(loans, snapshots, day(1))
    active_score, lapsed_score, non_borrower_score = (
        row[2] for row in collect_sorted_rows(scores)
    )
    assert active_score > lapsed_score > non_borrower_score


def test_models_score_all_customers_without_training_data(spark):
    snapshots = history(spark, SNAPSHOTS, {2: [(day(1), "C2"), (day(1), "C3")]})
    loans = parse_loan_dates(history(spark, LOANS, {}))
    customer_ids = ("C2", "C3")
    assert_same_rows(
        early_warning.risk_outlook(snapshots, day(1)),
        [(c, False, None, 0.0) for c in customer_ids],
    )
    assert_same_rows(
        uptake.uptake_outlook(loans, snapshots, day(1)),
        [(c, False, 0.0) for c in customer_ids],
    )
    assert_same_rows(
        salary.salary_estimates(snapshots),
        [(c, None, False, 0.0) for c in customer_ids],
    )
    assert_same_rows(
        segments.customer_segments(snapshots),
        [(c, 1500, 100, 0.0, 0) for c in customer_ids],
    )
