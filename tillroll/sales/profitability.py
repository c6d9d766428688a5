"""Profitability analysis of discounts and loss-making products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.joins import join_on
from tillroll.sales.reports import (
    SUBCATEGORY_KEYS,
    bottom_subcategories,
    sales_and_profit,
)
from tillroll.sources.scratch import materialize

# A fitted slope above this is too flat to give a meaningful break-even discount.
_FLAT_SLOPE_THRESHOLD = -1e-6


def discount_profitability(lines: DataFrame) -> DataFrame:
    """Compute line and loss counts, revenue, profit and margin per category and discount level."""
    return lines.groupBy("category", "discount").agg(
        F.count("*").alias("order_line_count"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        *sales_and_profit(),
        safe_divide(F.sum("profit"), F.sum("sales")).alias("profit_margin"),
    )


def discount_margin_fit(lines: DataFrame) -> DataFrame:
    """Regress margin on discount per sub-category and compute the break-even discount.

    Uses lines with positive sales, non-null profit and a discount from 0 to 1. The least-squares
    coefficients are null for groups with fewer than two distinct discounts.
    """
    is_valid = (
        (F.col("sales") > 0)
        & F.col("profit").isNotNull()
        & F.col("discount").between(0, 1)
    )
    margin = safe_divide(F.col("profit"), F.col("sales"))
    discount = F.col("discount").cast("double")
    observations = lines.filter(is_valid).withColumns(
        {"margin": margin, "discount": discount}
    )
    discount_varies = F.min("discount") < F.max("discount")
    fits = observations.groupBy("category", "sub_category").agg(
        F.count("*").alias("line_count"),
        F.when(discount_varies, F.regr_slope("margin", "discount")).alias("slope"),
        F.when(discount_varies, F.regr_intercept("margin", "discount")).alias(
            "intercept"
        ),
    )
    break_even = F.when(
        F.col("slope") < _FLAT_SLOPE_THRESHOLD,
        safe_divide(-F.col("intercept"), F.col("slope")),
    )
    return fits.withColumn("break_even_discount", break_even)


def loss_making_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return all loss-making products in the `k` least profitable sub-categories.

    `loss_share` is the product's share of the total loss of its sub-category's listed products.
    """
    # Both broadcast sides have at most k rows.
    bottom_k = bottom_subcategories(lines, k).select(*SUBCATEGORY_KEYS)
    product_losses = materialize(
        join_on(lines, F.broadcast(bottom_k), SUBCATEGORY_KEYS, "left_semi")
        .groupBy(*SUBCATEGORY_KEYS, "product_id")
        .agg(
            F.count("*").alias("order_line_count"),
            *sales_and_profit(),
            safe_divide(F.sum("discount"), F.count("discount")).alias("avg_discount"),
            F.sum("profit").alias("loss"),
        )
        .filter(F.col("loss") < 0)
    )
    loss_totals = product_losses.groupBy(*SUBCATEGORY_KEYS).agg(
        F.sum("loss").alias("whole_loss")
    )
    return (
        join_on(product_losses, F.broadcast(loss_totals), SUBCATEGORY_KEYS, "inner")
        .withColumn("loss_share", safe_divide(F.col("loss"), F.col("whole_loss")))
        .drop("loss", "whole_loss")
    )
