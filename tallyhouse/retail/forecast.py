"""Forecast demand as each product's recent share of shop-wide sales volume times the projected volume.

Volume is measured in sale lines per day and extrapolated with a linear trend. A product's share is its quantity per
shop-wide sale line, exponentially weighted towards recent days; closed days and weekly seasonality cancel out of this
ratio. The half-life is selected by backtesting: each candidate predicts the shares for a holdout window just before the
cutoff, and the one with the lowest absolute error is used.

Both steps need a history of twice the horizon: one training window and one holdout window. With fewer trading days, the
projected volume falls back to the simple mean. With fewer calendar days, the first candidate half-life is used.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.plans.staging import checkpoint
from tallyhouse.retail.sales import (
    dated_receipts,
    product_sales,
    estimate_sales_partitions,
)
from tallyhouse.retail.tables import QUANTITY_SUM

# Candidate half-lives in days. The first is the default when the history is too short to backtest.
HALF_LIVES = (21, 7, 14, 28, 42, 84, 365)
# Days above this multiple of the median line count are spikes: they are scaled to the median and left out of the trend.
SPIKE_FACTOR = 2
# The trend is fitted over the full history, with weights halving every six months.
TREND_HALF_LIFE = 182


class Forecast(NamedTuple):
    """Per-product forecasts and a one-row summary comparing their total absolute error with the baseline's."""

    products: DataFrame
    errors: DataFrame


def forecast_demand(
    sale_items: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon: int = 28,
) -> Forecast:
    """Forecast each product's quantity for the ``horizon`` days starting at ``cutoff``, using only earlier sales.

    The output includes ``forecast_qty``, ``baseline_qty`` (from the mean daily rate) and ``actual_qty`` (as far as data
    is available). Products with no sales before the cutoff are excluded.
    """
    receipt_dates = dated_receipts(receipts, last=cutoff + timedelta(horizon - 1))
    # ``age`` is 1 on the day before the cutoff.
    daily_sales = checkpoint(
        product_sales(
            sale_items,
            receipt_dates,
            tasks=estimate_sales_partitions(sale_items, receipts, products),
        )
        .join(products.select("id_product"), "id_product")
        .selectExpr(
            "id_product",
            f"datediff(date '{cutoff}', sale_day) AS age",
            "line_count",
            "quantity",
        )
    )
    trading_days = _trading_days(daily_sales)
    totals = trading_days.selectExpr(
        "coalesce(max(age), 1) AS history_days",
        f"{_expected_lines_sql(horizon)} AS coming",
        *_smoothed_aggregates("lines", horizon),
    ).first()
    product_stats = checkpoint(
        daily_sales.join(
            F.broadcast(trading_days), "age", "left"
        )  # At most one row per calendar day
        .selectExpr("*", "double(quantity) * damping AS demand")
        .groupBy("id_product")
        .agg(
            F.expr("sum(if(age > 0, quantity, NULL)) AS history_qty"),
            F.expr("coalesce(sum(if(age > 0, NULL, quantity)), 0) AS actual_qty"),
            *map(F.expr, _smoothed_aggregates("demand", horizon)),
        )
        .filter("history_qty IS NOT NULL")
    )

    half_life = HALF_LIVES[0]
    if totals.history_days >= 2 * horizon:
        predictions = [
            f"{_quantity_per_line_sql(totals, f'earlier_{candidate}')} * {totals.latest}D"
            for candidate in HALF_LIVES
        ]
        errors = product_stats.selectExpr(
            *(f"float(sum(abs({pred} - latest)))" for pred in predictions)
        ).first()
        half_life = HALF_LIVES[errors.index(min(errors))]

    forecasts = product_stats.selectExpr(
        "id_product",
        f"{_quantity_per_line_sql(totals, f'recent_{half_life}')} * {totals.coming}D AS forecast_qty",
        f"double(history_qty * {horizon}) / {totals.history_days} AS baseline_qty",
        f"cast(actual_qty AS {QUANTITY_SUM}) AS actual_qty",
    )
    return Forecast(
        forecasts,
        forecasts.selectExpr(
            f"{half_life} AS half_life",
            "count(*) AS products",
            "sum(abs(forecast_qty - actual_qty)) AS forecast_error",
            "sum(abs(baseline_qty - actual_qty)) AS baseline_error",
        ),
    )


def _trading_days(daily_sales: DataFrame) -> DataFrame:
    """Return each day with sales before the cutoff, with its spike ``damping`` factor and damped ``lines`` count."""
    daily_totals = (
        daily_sales.filter("age > 0")
        .groupBy("age")
        .agg(F.expr("sum(line_count) AS all_lines"))
    )
    return checkpoint(
        daily_totals.withColumn(
            "usual", daily_totals.selectExpr("median(all_lines)").scalar()
        )
        .selectExpr(
            "*",
            f"if(all_lines > {SPIKE_FACTOR} * usual, usual / all_lines, 1) AS damping",
        )
        .selectExpr("age", "damping", "all_lines * damping AS lines")
    )


def _expected_lines_sql(horizon: int) -> str:
    """Build a SQL aggregate over trading days that projects the line count for the horizon.

    Assumes the shop stays open on the same fraction of days as in the past.
    """
    weight = f"if(damping = 1, pow(0.5D, age / {TREND_HALF_LIFE}), 0)"
    mean_age, mean_lines, mean_age_sq, mean_age_lines = (
        f"try_divide(sum({weight} * {term}), sum({weight}))"
        for term in ("age", "lines", "age * age", "age * lines")
    )
    slope = f"try_divide({mean_age_lines} - {mean_age} * {mean_lines}, {mean_age_sq} - {mean_age} * {mean_age})"
    trend_estimate = f"{mean_lines} - {slope} * ({mean_age} + {(horizon - 1) / 2})"
    per_trading_day = f"coalesce(if(count_if(damping = 1) >= {2 * horizon}, {trend_estimate}, NULL), avg(lines))"
    return f"greatest({per_trading_day} * count(*) / max(age) * {horizon}, 0)"


def _smoothed_aggregates(value_col: str, horizon: int) -> list[str]:
    """Build SQL aggregates of ``value_col``: its unweighted sum over the holdout window (``latest``) and, for each
    half-life, its exponentially weighted sums up to the cutoff (``recent``) and up to the holdout start (``earlier``).
    """
    exprs = [f"sum(if(age BETWEEN 1 AND {horizon}, {value_col}, 0)) AS latest"]
    for name, offset in (("recent", 0), ("earlier", horizon)):
        exprs += [
            f"sum(if(age > {offset}, {value_col} * pow(0.5D, (age - {offset}) / {half_life}), 0)) AS {name}_{half_life}"
            for half_life in HALF_LIVES
        ]
    return exprs


def _quantity_per_line_sql(totals: Row, smoothed_col: str) -> str:
    """Build a SQL expression for a product's quantity per shop-wide sale line, which is never negative or null.

    ``smoothed_col`` names one of the sums from ``_smoothed_aggregates``.
    """
    return f"greatest(try_divide({smoothed_col}, {totals[smoothed_col] or 0}D), 0)"
