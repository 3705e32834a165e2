"""Date-dependent jobs, pinned to the first half of 2025 for reproducible results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.retail.jobs import daily_revenue_report, demand_forecast
from tallyhouse.retail.queries import reorder_list, stock_ageing
from tallyhouse.survey.jobs import stress_early_warning


def holiday_eve_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sales report for 7 March 2025, the day before a public holiday."""
    return daily_revenue_report(spark, data_dir, out_dir, day="2025-03-07")


def midyear_reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products to reorder as of close of business on 30 June 2025."""
    return reorder_list(spark, data_dir, day="2025-06-30")


def midyear_stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List on-hand stock lots with their age as of 30 June 2025."""
    return stock_ageing(spark, data_dir, day="2025-06-30")


def june_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast demand for the last four weeks of June 2025 and compare it with actual sales."""
    return demand_forecast(spark, data_dir, out_dir, cutoff="2025-06-03")


def june_early_warning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the early-warning model on data through May 2025 and evaluate it on attempts from June onwards."""
    return stress_early_warning(spark, data_dir, out_dir, cutoff="2025-06-01")
