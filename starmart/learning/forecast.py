"""Forecast next year's monthly sales for each market.

Monthly sales in a single market are noisy, so trend and seasonality are estimated across all markets. A forecast is
the projected annual total times the month's share times the market's share. Outlier months, such as those with a bulk
order or many duplicate order lines, are excluded from training.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import from_cents
from starmart.reports.sales import monthly_sales
from starmart.scratch import materialize

# Market shares drift over time, so each year is weighted by this factor relative to the following year.
YEARLY_DECAY = 0.5

# A month is an outlier if its sales exceed this multiple of the expected value for its year and season.
OUTLIER_FACTOR = 3


def forecast_sales(
    order_lines: DataFrame, first_year: int, forecast_year: int
) -> DataFrame:
    """Forecast each month of ``forecast_year`` per market, training on ``first_year`` through the preceding year.

    Each row has ``forecast_sales`` along with that month's ``actual_sales`` and ``prior_year_sales``.
    """
    if first_year >= forecast_year:
        raise ValueError("a forecast needs at least one earlier year to learn from")
    in_date_range = F.col("order_date").between(
        date(first_year, 1, 1), date(forecast_year, 12, 31)
    )
    monthly = materialize(
        monthly_sales(order_lines.filter(F.isnotnull("market") & in_date_range))
    )
    month_idx = (
        (F.floor(F.col("order_month") / 100) - first_year) * 12
        + F.col("order_month") % 100
        - 1
    ).cast("int")
    sales = from_cents(F.greatest("sales_cents", F.lit(0)))

    history = np.zeros((forecast_year - first_year, 12))
    for idx, total in (
        monthly.filter(month_idx < history.size)
        .groupBy(month_idx)
        .agg(F.sum(sales))
        .collect()
    ):
        history.flat[idx] = total
    cleaned = _replace_outliers(history)

    # Forecast-year months have a null weight, so a market with no earlier history gets a null share and is dropped.
    weight = F.get(F.lit(_share_weights(history, cleaned).ravel().tolist()), month_idx)
    markets = monthly.groupBy("market").agg(
        F.sum(sales * weight).alias("share"),
        F.map_from_entries(
            F.collect_list(F.struct("order_month", "sales_cents"))
        ).alias("cents_by_month"),
    )

    def get_month_sales(month: Column) -> Column:
        return from_cents(F.zeroifnull(F.try_element_at("cents_by_month", month)))

    target_month = F.col("month_index") + (forecast_year * 100 + 1)
    return (
        markets.dropna(subset="share")
        .select(
            "*",
            F.posexplode(F.lit(_forecast_next_year(cleaned).tolist())).alias(
                "month_index", "all_markets"
            ),
        )
        .select(
            "market",
            target_month.alias("order_month"),
            get_month_sales(target_month).alias("actual_sales"),
            get_month_sales(target_month - 100).alias("prior_year_sales"),
            (F.col("share") * F.col("all_markets")).alias("forecast_sales"),
        )
    )


def _replace_outliers(history: np.ndarray) -> np.ndarray:
    """Replace outliers in the year-by-month sales matrix with the year's median times the median seasonal index."""
    levels = np.median(history, axis=1)
    is_active_year = levels > 0
    if not is_active_year.any():
        return history
    expected = np.outer(
        levels,
        np.median(history[is_active_year] / levels[is_active_year, None], axis=0),
    )
    return np.where(
        (expected > 0) & (history > OUTLIER_FACTOR * expected), expected, history
    )


def _share_weights(history: np.ndarray, cleaned: np.ndarray) -> np.ndarray:
    """Return time-decayed sales weights by year and month, zero for outliers and scaled so market shares sum to 1."""
    ages = np.arange(len(history))[::-1, None]
    weights = YEARLY_DECAY**ages * (history == cleaned)
    return weights / ((weights * history).sum() or 1)


def _forecast_next_year(history: np.ndarray) -> np.ndarray:
    """Forecast the next twelve months, assuming a constant annual growth rate and constant monthly shares."""
    totals = history.sum(axis=1)
    (years,) = totals.nonzero()
    if not years.size:
        return np.zeros(12)
    log_trend = np.polyfit(years, np.log(totals[years]), deg=min(1, years.size - 1))
    return (
        np.exp(np.polyval(log_trend, len(history))) * history.sum(axis=0) / totals.sum()
    )
