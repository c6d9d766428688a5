"""One-year forecast of monthly revenue per category.

A few large order lines make monthly revenue noisy, while the line count closely follows seasonality
and trend. The forecast therefore projects the total monthly line count across all categories and
multiplies it by the historical ratio of each category's revenue to the total line count.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.sales.trends import category_monthly_totals
from tillroll.sources.scratch import materialize

_MONTHS_PER_YEAR = 12
_FIT_ITERATIONS = 20
_EPSILON = 1e-12


def forecast_monthly_sales(
    lines: DataFrame, year: int = 2018, min_months: int = 24, yearly_decay: float = 0.9
) -> DataFrame:
    """Return forecast, baseline and actual revenue per category for each month of `year`.

    Includes categories with order lines in at least `min_months` earlier months. The baseline is
    the category's previous-year revenue divided by 12. The model is fitted on all months before
    `year`, with each year weighted `yearly_decay` times as much as the following year.
    """
    month = F.col("month")
    monthly = materialize(
        category_monthly_totals(lines).withColumn(
            "month", month_index("order_month") - year * _MONTHS_PER_YEAR
        )
    )
    # At most one row per calendar month is collected to the driver.
    line_counts = dict(
        monthly.filter(month < 0).groupBy("month").agg(F.sum("lines")).collect()
    )
    volumes = _forecast_volumes(line_counts, yearly_decay)
    age = max(line_counts, default=0) // _MONTHS_PER_YEAR - F.floor(
        month / _MONTHS_PER_YEAR
    )
    weighted_sales = F.sum(
        F.when(month < 0, F.col("sales") * F.pow(F.lit(yearly_decay), age))
    )

    def sum_sales(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.col("sales"))).cast("double"), F.lit(0.0)
        )

    horizon = F.col("ahead")
    return (
        monthly.select("*", F.posexplode(F.lit(volumes)).alias("ahead", "volume"))
        .groupBy(
            "category",
            F.format_string(f"{year:04d}-%02d", horizon + 1).alias("order_month"),
        )
        .agg(
            F.count_if(month < 0).alias("earlier_months"),
            sum_sales(month == horizon).alias("actual_sales"),
            (sum_sales(month.between(-_MONTHS_PER_YEAR, -1)) / _MONTHS_PER_YEAR).alias(
                "baseline_sales"
            ),
            F.greatest(weighted_sales * F.max("volume"), F.lit(0.0)).alias(
                "forecast_sales"
            ),
        )
        .filter(F.col("earlier_months") >= min_months)
        .drop("earlier_months")
    )


def _forecast_volumes(line_counts: dict[int, int], yearly_decay: float) -> list[float]:
    """Forecast each month's line count as a fraction of the decay-weighted historical total.

    `line_counts` is keyed by month offset, where -1 is the month before the forecast. Yearly levels
    are extrapolated linearly and distributed over the months by seasonality. Years are also
    weighted by line count, so an outlier date is not mistaken for a year with almost no sales.
    """
    if not line_counts:
        return [0.0] * _MONTHS_PER_YEAR
    years = np.unique(np.array(list(line_counts)) // _MONTHS_PER_YEAR)
    months = years[:, None] * _MONTHS_PER_YEAR + np.arange(_MONTHS_PER_YEAR)
    history = np.array(
        [[line_counts.get(month, 0) for month in year] for year in months]
    )
    decay = yearly_decay ** (years[-1] - years)
    # Mask the months before sales began, which would otherwise inflate the growth trend.
    is_active = np.isin(years - 1, years)[:, None] | (history.cumsum(axis=1) > 0)
    seasonality = np.full(_MONTHS_PER_YEAR, 1 / _MONTHS_PER_YEAR)
    for _ in range(_FIT_ITERATIONS):
        levels = history.sum(axis=1) / np.maximum(is_active @ seasonality, _EPSILON)
        seasonality = (
            decay @ history / np.maximum((decay * levels) @ is_active, _EPSILON)
        )

    weights = decay * history.sum(axis=1)
    mean_year, mean_level = np.average([years, levels], axis=1, weights=weights)
    offsets = years - mean_year
    slope = (
        weights
        @ (offsets * (levels - mean_level))
        / max(weights @ offsets**2, _EPSILON)
    )
    return (
        max(mean_level - slope * mean_year, 0.0) * seasonality / weights.sum()
    ).tolist()
