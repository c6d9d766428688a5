"""Aggregations of order lines by order, customer and cohort. Blank ids are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_not_blank, blank_to_null
from tillroll.functions.dates import month_index, order_day, order_month
from tillroll.functions.money import sum_money, sum_units
from tillroll.operators.ranking import rank_descending
from tillroll.sales.reports import sales_and_profit


def order_totals(lines: DataFrame) -> DataFrame:
    """Return one row per order with its earliest date, line and product counts, and totals."""
    by_order = lines.filter(is_not_blank("order_id")).groupBy("order_id")
    totals = by_order.agg(
        F.min(order_day()).alias("first_date"),
        F.count("*").alias("order_line_count"),
        sum_units("quantity").alias("total_quantity"),
        *sales_and_profit(),
    )
    # Compute the distinct count separately to keep the other aggregates out of its two shuffles.
    # Both sides end up partitioned by order_id, so the join needs no extra shuffle.
    product_counts = by_order.agg(
        F.count_distinct(blank_to_null("product_id")).alias("unique_products")
    )
    return totals.join(product_counts, "order_id").select(
        "order_id",
        "first_date",
        "order_line_count",
        "unique_products",
        "total_quantity",
        "total_sales",
        "total_profit",
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Return one row per customer id with spend, profit, order count, dates and rank by spend.

    `recency_days` is the number of days from the customer's last order to the table's latest date.
    """
    # Keep lines without a customer id as one unranked group, as they may contain the latest date.
    has_customer_id = F.col("customer_id").isNotNull()
    totals = (
        lines.withColumns(
            {"customer_id": blank_to_null("customer_id"), "day": order_day()}
        )
        .groupBy("customer_id")
        .agg(
            F.when(has_customer_id, sum_money("sales")).alias("total_spend"),
            sum_money("profit").alias("total_profit"),
            F.count_distinct(blank_to_null("order_id")).alias("total_orders"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    ranked = rank_descending(totals, "total_spend", "customer_id", "spend_rank")
    max_order_date = ranked.select(F.max("last_date")).scalar()
    return ranked.filter(has_customer_id).select(
        *totals.columns,
        F.datediff(max_order_date, "last_date").alias("recency_days"),
        "spend_rank",
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Return active customers, retention and revenue by first purchase month and months elapsed."""
    # The windows run over pre-aggregated data: at most one row per month per customer or cohort.
    customer_months = (
        lines.filter(is_not_blank("customer_id"))
        .groupBy("customer_id", order_month().alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .filter(F.col("month").isNotNull())
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_metrics = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"), sum_money("sales").alias("total_sales")
    )
    # Every customer is active in month 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )
