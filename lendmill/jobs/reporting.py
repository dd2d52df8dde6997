"""Run reports and models by name against warehouse tables."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from lendmill.functions.dates import utc
from lendmill.models import early_warning, forecast, pricing, salary, segments, uptake
from lendmill.plans.customers import changes_since, customer_versions, customers_at
from lendmill.plans.features import as_of_features
from lendmill.plans.kpis import same_day_kpis
from lendmill.reports import (
    customers,
    estimates,
    identity,
    landing,
    lending,
    operations,
    quality,
    repayments,
    risk,
)
from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS
from lendmill.sources.landing import read_lines
from lendmill.warehouse import Warehouse

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        customers_at,
        changes_since,
        customer_versions,
        as_of_features,
        same_day_kpis,
        customers.overview,
        customers.marketing_audience,
        customers.lending_by_status,
        identity.identity_clusters,
        identity.double_entries,
        landing.file_checks,
        landing.copied_files,
        quality.column_profile,
        quality.backlog,
        quality.arrival_lags,
        quality.loan_outcomes,
        quality.resent_deliveries,
        quality.snapshot_corrections,
        quality.merge_conflicts,
        quality.restated_totals,
        quality.amount_outliers,
        operations.job_health,
        operations.outages,
        operations.failure_causes,
        operations.volume_anomalies,
        operations.table_freshness,
        risk.daily_summary,
        risk.risk_spells,
        risk.category_migration,
        risk.score_drift,
        risk.category_projection,
        lending.kpi_cube,
        lending.channel_mix,
        lending.rolling_volume,
        lending.top_borrowers,
        lending.exposure_concentration,
        lending.rates_by_score_band,
        lending.borrower_cohorts,
        repayments.cash_flow,
        repayments.pool_yields,
        repayments.repayment_burden,
        estimates.distinct_borrowers,
        estimates.channel_overlap,
        estimates.amount_quantiles,
        estimates.heavy_borrowers,
        early_warning.risk_outlook,
        forecast.daily_loan_forecast,
        pricing.expected_rates,
        salary.salary_estimates,
        segments.customer_segments,
        uptake.uptake_outlook,
    )
}

# Keyed by the parameter names that all reports use for their inputs.
INPUT_LOADERS: dict[str, Callable[[Warehouse], object]] = {
    "records": lambda warehouse: warehouse.history(CUSTOMERS),
    "delivered": lambda warehouse: warehouse.history(SNAPSHOTS),
    "loans": lambda warehouse: warehouse.history(LOANS),
    "features": lambda warehouse: warehouse.features.read(),
    "conflicts": lambda warehouse: warehouse.conflicts.read(),
    "audit": lambda warehouse: warehouse.log.audit.read(),
    "errors": lambda warehouse: warehouse.log.errors.read(),
    "marks": lambda warehouse: warehouse.marks.read(),
    "histories": lambda warehouse: {feed: warehouse.history(feed) for feed in FEEDS},
}


def _rates(text: str) -> dict[str, float]:
    """Parse exchange rates in the format ``EUR:1.08,GBP:1.27``."""
    return {
        currency: float(rate)
        for currency, rate in (entry.split(":") for entry in text.split(","))
    }


OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: utc,
    int: int,
    float: float,
    Mapping[str, float] | None: _rates,
}


def get_required_options(name: str) -> list[str]:
    """Return the names of the report's options that have no default."""
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    return [
        p.name
        for p in parameters
        if p.annotation in OPTION_PARSERS and p.default is p.empty
    ]


def run_report(
    warehouse: Warehouse, name: str, landing_folder: str | None = None, **options: str
) -> DataFrame:
    """Run a report, loading its input tables and parsing ``options`` from strings."""
    parameters = inspect.signature(REPORTS[name]).parameters
    if missing := [
        option for option in get_required_options(name) if option not in options
    ]:
        raise ValueError(f"The report {name} needs the options {missing}")
    parsers = {key: OPTION_PARSERS.get(p.annotation) for key, p in parameters.items()}
    if unknown := [option for option in options if not parsers.get(option)]:
        raise ValueError(f"The report {name} has no options {unknown}")

    arguments = {key: parsers[key](text) for key, text in options.items()}
    arguments |= {
        key: loader(warehouse)
        for key, loader in INPUT_LOADERS.items()
        if key in parameters
    }
    if "lines" in parameters:
        if landing_folder is None:
            raise ValueError(f"The report {name} needs the landing folder")
        arguments["lines"] = read_lines(warehouse.spark, landing_folder)
    return REPORTS[name](**arguments)
