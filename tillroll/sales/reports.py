"""Standard sales reports over order lines.

Input is not cleaned: duplicates are counted, strings match exactly and null keys form a group.
Sums ignore nulls and are null if there are no values. Column names do not depend on parameters.
Rankings sort by the rounded total and break ties by the grouping keys, so they are deterministic.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import order_date_between, order_month
from tillroll.functions.money import sum_money, rounded_ratio, sum_units
from tillroll.operators.joins import join_on

DEFAULT_REGION = "West"
DEFAULT_CATEGORY = "Technology"
DEFAULT_START = "2017-01-01"
DEFAULT_END = "2017-12-31"
HIGH_VALUE_TOTALS_ABOVE = 1000
HIGH_VALUE_LINES_ABOVE = 500

PRODUCT_KEYS = ("product_id", "product_name", "category")
CUSTOMER_KEYS = ("customer_id", "customer_name", "segment")
SUBCATEGORY_KEYS = ("sub_category", "category")


def rollup(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines by region, category and sub-category so reports can share one scan.

    The result can replace the raw lines in any report with a `lines_or_rollup` parameter.
    """
    additive_columns = (
        "sales",
        "profit",
        "discount",
        "_lines",
        "_profits",
        "_discounts",
    )
    return (
        _with_counts(lines)
        .groupBy("region", "category", "sub_category")
        .agg(
            F.sum(F.col("quantity").cast("decimal(20,0)")).alias("quantity"),
            *(F.sum(name).alias(name) for name in additive_columns),
        )
    )


def record_count(lines_or_rollup: DataFrame) -> DataFrame:
    """Count the order lines."""
    return _with_counts(lines_or_rollup).agg(_line_count().alias("total_records"))


def sample_rows(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return `k` arbitrary lines as a preview. There is no sort, so very little data is read."""
    columns = (
        "row_id",
        "order_id",
        "order_date",
        "customer_name",
        "category",
        "sales",
        "profit",
    )
    return lines.select(*columns).limit(k)


# Maps each output column of the cardinality reports to the dimension column it counts.
DIMENSIONS = {
    "unique_categories": "category",
    "unique_sub_categories": "sub_category",
    "unique_regions": "region",
    "unique_customers": "customer_id",
    "unique_products": "product_id",
}


def dimension_cardinalities(lines: DataFrame) -> DataFrame:
    """Compute the exact number of distinct non-null values in each dimension."""
    return lines.agg(
        *(F.count_distinct(column).alias(name) for name, column in DIMENSIONS.items())
    )


def region_totals(
    lines_or_rollup: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Compute line count and revenue for one region."""
    return (
        _with_counts(lines_or_rollup)
        .filter(F.col("region") == region)
        .agg(
            _line_count().alias("west_region_count"),
            sum_money("sales").alias("west_region_sales"),
        )
    )


def category_totals(
    lines_or_rollup: DataFrame, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Compute line count, revenue and mean profit per line for one category."""
    return (
        _with_counts(lines_or_rollup)
        .filter(F.col("category") == category)
        .agg(
            _line_count().alias("tech_count"),
            sum_money("sales").alias("tech_sales"),
            rounded_ratio(F.sum("profit"), F.sum("_profits")).alias("tech_avg_profit"),
        )
    )


def period_totals(
    lines: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Compute line count and revenue from `start` to `end`, including both days in full."""
    return lines.filter(
        order_date_between(date.fromisoformat(start), date.fromisoformat(end))
    ).agg(
        F.count("*").alias("sales_count_2017"),
        sum_money("sales").alias("total_sales_2017"),
    )


def high_value_totals(
    lines: DataFrame, above: float = HIGH_VALUE_TOTALS_ABOVE
) -> DataFrame:
    """Compute count and revenue for lines with sales strictly above a threshold."""
    return lines.filter(_sales_above(above)).agg(
        F.count("*").alias("high_value_count"),
        sum_money("sales").alias("high_value_sales_total"),
    )


def select_high_value(
    lines: DataFrame,
    region: str = DEFAULT_REGION,
    category: str = DEFAULT_CATEGORY,
    above: float = HIGH_VALUE_LINES_ABOVE,
) -> DataFrame:
    """Return the rows of `high_value_lines` unsorted. Supports streaming input."""
    predicate = (
        (F.col("region") == region)
        & (F.col("category") == category)
        & _sales_above(above)
    )
    return lines.filter(predicate).select(
        "row_id", "order_id", "customer_name", "sales", "profit"
    )


def high_value_lines(
    lines: DataFrame,
    region: str = DEFAULT_REGION,
    category: str = DEFAULT_CATEGORY,
    above: float = HIGH_VALUE_LINES_ABOVE,
) -> DataFrame:
    """Return lines in one region and category with sales above a threshold, highest first."""
    return select_high_value(lines, region, category, above).orderBy(
        F.desc("sales"), "row_id"
    )


def category_summary(lines_or_rollup: DataFrame) -> DataFrame:
    """Rank categories by revenue, with their volume, profit and unweighted mean discount."""
    mean_discount = rounded_ratio(F.sum("discount"), F.sum("_discounts"), percent=True)
    return (
        _with_counts(lines_or_rollup)
        .groupBy("category")
        .agg(
            _line_count().alias("order_line_count"),
            sum_units("quantity").alias("total_quantity_sold"),
            *sales_and_profit(),
            mean_discount.alias("avg_discount_percentage"),
        )
        .orderBy(F.desc("total_sales"), "category")
    )


def region_margin(lines_or_rollup: DataFrame) -> DataFrame:
    """Rank regions by revenue, with their profit and margin. The margin uses unrounded sums."""
    margin = rounded_ratio(F.sum("profit"), F.sum("sales"), percent=True)
    return (
        _with_counts(lines_or_rollup)
        .groupBy("region")
        .agg(
            _line_count().alias("order_line_count"),
            *sales_and_profit(),
            margin.alias("profit_margin_percentage"),
        )
        .orderBy(F.desc("total_sales"), "region")
    )


def subcategory_summary(lines_or_rollup: DataFrame) -> DataFrame:
    """Compute revenue, profit and units per sub-category, sorted by category and then revenue."""
    return (
        lines_or_rollup.groupBy("category", "sub_category")
        .agg(*sales_and_profit(), sum_units("quantity").alias("total_quantity_sold"))
        .orderBy("category", F.desc("total_sales"), "sub_category")
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Compute revenue and units per product. An id with two names counts as two products."""
    return lines.groupBy(*PRODUCT_KEYS).agg(
        sum_money("sales").alias("total_sales"),
        sum_units("quantity").alias("total_quantity"),
    )


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows of `product_totals` by revenue."""
    return product_totals(lines).orderBy(F.desc("total_sales"), *PRODUCT_KEYS).limit(k)


def top_subcategories(lines_or_rollup: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most profitable sub-categories."""
    return _rank_subcategories(lines_or_rollup, F.desc("total_profit"), k)


def bottom_subcategories(lines_or_rollup: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` least profitable sub-categories, loss-making or not. Nulls sort first."""
    return _rank_subcategories(lines_or_rollup, F.asc("total_profit"), k)


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Return the rows of `monthly_trend` unsorted."""
    return lines.groupBy(order_month().alias("order_month")).agg(
        *sales_and_profit(), F.count_distinct("order_id").alias("unique_orders")
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue, profit and distinct orders per month. Undated lines get a null month."""
    return monthly_totals(lines).orderBy("order_month")


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by spend, with their profit and order count.

    Counting distinct orders for every customer would shuffle all orders twice. Instead, the top
    `k` customers are broadcast and only their orders are counted.
    """
    sort_keys = (F.desc("total_spend"), *CUSTOMER_KEYS)
    top_k = (
        lines.groupBy(*CUSTOMER_KEYS)
        .agg(
            sum_money("sales").alias("total_spend"),
            sum_money("profit").alias("total_profit"),
        )
        .orderBy(*sort_keys)
        .limit(k)
    )
    return (
        join_on(
            lines.select(*CUSTOMER_KEYS, "order_id"),
            F.broadcast(top_k),
            CUSTOMER_KEYS,
            "inner",
        )
        .groupBy(*top_k.columns)
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy(*sort_keys)
        .limit(k)
    )


def sales_and_profit() -> list[Column]:
    """Return the `total_sales` and `total_profit` aggregate expressions used by most reports."""
    return [
        sum_money("sales").alias("total_sales"),
        sum_money("profit").alias("total_profit"),
    ]


def _rank_subcategories(
    lines_or_rollup: DataFrame, sort_key: Column, k: int
) -> DataFrame:
    return (
        lines_or_rollup.groupBy(*SUBCATEGORY_KEYS)
        .agg(sum_money("profit").alias("total_profit"))
        .orderBy(sort_key, *SUBCATEGORY_KEYS)
        .limit(k)
    )


def _with_counts(lines_or_rollup: DataFrame) -> DataFrame:
    """Add per-row counts of lines, non-null profits and non-null discounts, if not yet present."""
    if "_lines" in lines_or_rollup.columns:
        return lines_or_rollup
    return lines_or_rollup.withColumns(
        {
            "_lines": F.lit(1),
            "_profits": F.col("profit").isNotNull().cast("int"),
            "_discounts": F.col("discount").isNotNull().cast("int"),
        }
    )


def _line_count() -> Column:
    return F.coalesce(F.sum("_lines"), F.lit(0))


def _sales_above(threshold: float) -> Column:
    # A float literal would cast the column to double, losing precision and predicate pushdown.
    return F.col("sales") > Decimal(str(threshold))
