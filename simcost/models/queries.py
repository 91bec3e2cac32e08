"""Queries that fit models on the input tables. Each takes a Spark session and a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from simcost.analytics.costs import owner_monthly_totals
from simcost.config import DEFAULT_CALENDAR, Calendar
from simcost.models import forecasts, misuse, supplier_guess, tariffs, usage
from simcost.plans.costing import Costing
from simcost.session import stage
from simcost.sources.tables import Tables

# Train/test cutoffs, set early enough to compare predictions with actuals.
MONTHS_AFTER_FORECAST_ORIGIN = 5
FIRST_DORMANCY_MONTH = date(2015, 5, 1)


def fleet_state_projection(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Project the fleet's state distribution over the next two years."""
    return forecasts.project_fleet_states(
        Costing(Tables(spark, data_dir), calendar).snapshot, calendar
    )


def owner_cost_forecast(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return a three-month cost forecast per owner, alongside the actual billed costs."""
    itemised = Costing(Tables(spark, data_dir), calendar, with_states=False).itemised
    origin = max(
        calendar.months[:-MONTHS_AFTER_FORECAST_ORIGIN], default=calendar.first
    )
    return forecasts.forecast_owner_costs(
        owner_monthly_totals(itemised, calendar), origin
    )


def guess_sim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely SIM supplier for each device."""
    tables = Tables(spark, data_dir)
    return supplier_guess.predict_sim_supplier(
        tables["products"], Costing(tables).sim_parts
    )


def tariff_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effective base fee and unit prices of each WL and Intelligent tariff."""
    tables = Tables(spark, data_dir)
    return tariffs.fit_tariff_prices(tables["wl_lines"], Costing(tables).tariffs)


def _load_sim_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.prepare_sim_usage(Costing(Tables(spark, data_dir)).usage)


def tariff_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tariff's fee, allowance and unit prices by month, showing when prices rose."""
    return tariffs.estimate_price_list(_load_sim_usage(spark, data_dir))


def pooled_tariff_optimisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tariff and pool for each SIM that would have minimised each month's bill."""
    monthly_usage = stage(_load_sim_usage(spark, data_dir))
    return tariffs.optimise_pooled_tariffs(
        monthly_usage, tariffs.estimate_price_list(monthly_usage)
    )


def tariff_offer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best tariff and pool for each SIM, including the suppliers' quoted offers."""
    monthly_usage = stage(_load_sim_usage(spark, data_dir))
    offers = tariffs.clean_offers(Tables(spark, data_dir)["tariff_offers"])
    return tariffs.optimise_pooled_tariffs(
        monthly_usage, tariffs.estimate_price_list(monthly_usage), offers
    )


def sim_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster WL and Intelligent SIMs into four usage segments."""
    return usage.cluster_sims_by_usage(Tables(spark, data_dir)["wl_lines"])


def sim_dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SIM's predicted risk of dormancy next month, alongside the actual outcome."""
    risks = usage.predict_dormancy_risk(
        Tables(spark, data_dir)["wl_lines"], FIRST_DORMANCY_MONTH
    )
    return risks.where("went_idle IS NOT NULL")


def sim_misuse_scores(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Score how anomalous each SIM's monthly traffic is relative to similar devices."""
    return misuse.score_sim_misuse(Costing(Tables(spark, data_dir), calendar).itemised)
