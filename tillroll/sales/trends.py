"""Sales over time and across dimensions."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, order_day, order_month
from tillroll.functions.money import safe_divide, round_to_cents
from tillroll.sales.reports import sales_and_profit

# Maps each cube dimension to the flag column that marks it as rolled up.
_CUBE_FLAGS = {
    "region": "all_regions",
    "category": "all_categories",
    "order_year": "all_years",
}


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with MoM and YoY growth.

    Growth is null when the comparison month is missing or has no positive revenue.
    """
    monthly = category_monthly_totals(lines).withColumn(
        "month_no", month_index("order_month")
    )
    category_window = Window.partitionBy("category").orderBy("month_no")
    ytd_window = Window.partitionBy(
        "category", F.substring("order_month", 1, 4)
    ).orderBy("month_no")

    def compute_growth(months: int) -> Column:
        prior_sales = F.max("sales").over(
            category_window.rangeBetween(-months, -months)
        )
        return F.when(
            prior_sales > 0, safe_divide(F.col("sales") - prior_sales, prior_sales)
        )

    return monthly.select(
        "category",
        "order_month",
        round_to_cents("sales").alias("total_sales"),
        round_to_cents(F.sum("sales").over(ytd_window)).alias("ytd_sales"),
        compute_growth(1).alias("mom_growth"),
        compute_growth(12).alias("yoy_growth"),
    )


def category_monthly_totals(lines: DataFrame) -> DataFrame:
    """Count `lines` and sum unrounded `sales` per category and month, excluding undated lines."""
    return (
        lines.groupBy("category", order_month().alias("order_month"))
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        .filter(F.col("order_month").isNotNull())
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Compute totals and exact distinct orders by region, category and year, with all subtotals.

    A plain cube with a distinct count shuffles every order eight times, once per grouping set.
    Here, sums are rolled up from the base cells, and each order is shuffled once to collect the
    set of cells it appears in. That set is bounded by the cube size, regardless of the order's
    line count. Orders with the same set are then counted together.
    """
    cell = F.struct("region", "category", F.year(order_day()).alias("order_year"))
    totals = (
        lines.groupBy(cell.alias("cell"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
        .withColumns({"cells": F.array("cell"), "orders": F.lit(0)})
    )
    order_counts = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("orders"))
    )
    groups = F.array_distinct(F.flatten(F.transform("cells", _cube_groups)))
    return (
        totals.unionByName(order_counts, allowMissingColumns=True)
        .select("lines", "sales", "profit", "orders", F.inline(groups))
        .groupBy(*_CUBE_FLAGS, *_CUBE_FLAGS.values())
        .agg(
            F.sum("lines").alias("order_line_count"),
            *sales_and_profit(),
            F.sum("orders").alias("unique_orders"),
        )
    )


def _cube_groups(cell: Column) -> Column:
    """Expand a base cell into its eight cube groups, one per grouping set."""
    groups = []
    for rollup_mask in product((False, True), repeat=len(_CUBE_FLAGS)):
        dims = list(zip(_CUBE_FLAGS, rollup_mask))
        values = (
            F.when(F.lit(not rolled_up), cell[name]).alias(name)
            for name, rolled_up in dims
        )
        flags = (F.lit(rolled_up).alias(_CUBE_FLAGS[name]) for name, rolled_up in dims)
        groups.append(F.struct(*values, *flags))
    return F.array(*groups)
