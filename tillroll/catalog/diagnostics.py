"""What cleaning removes from a catalogue and why, and what other thresholds would do."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.catalog.cleaning import (
    CleaningRules,
    handle_missing_values,
    impute,
    is_premium,
)
from tillroll.functions.columns import nan_to_null
from tillroll.operators.joins import lookup_join
from tillroll.schemas import PRODUCT_COLUMNS
from tillroll.sources.scratch import materialize


def cleaning_funnel(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Compute the output shape and rows removed for all four cleaning stages in one pass."""
    flagged = _with_reject_reason(listings, rules)
    reason = F.col("reason")
    counts = flagged.agg(
        F.count("*").alias("loaded"),
        (F.count("*") - F.count_if(reason.startswith("missing_"))).alias(
            "nulls_handled"
        ),
        F.count_if(reason.isNull()).alias("filtered"),
        # Wrap the id in a struct so that null counts as one distinct value.
        F.count_distinct(F.when(reason.isNull(), F.struct("product_id"))).alias(
            "deduplicated"
        ),
    )
    names = counts.columns
    col_counts = 2 * [len(listings.columns)] + 2 * [len(PRODUCT_COLUMNS)]
    stages = [
        F.struct(
            F.lit(i).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.col(name).alias("n_rows"),
            F.lit(n_cols).alias("n_cols"),
            (F.col(previous) - F.col(name)).alias("rows_removed"),
        )
        for i, (name, previous, n_cols) in enumerate(
            zip(names, names[:1] + names, col_counts), 1
        )
    ]
    return counts.select(F.inline(F.array(*stages)))


def cleaning_rejects(
    listings: DataFrame, order_col: str, rules: CleaningRules
) -> DataFrame:
    """Return rejected listings with a `reason`. Duplicates also reference the retained listing."""
    kept_order_col = f"kept_{order_col}"
    flagged = _with_reject_reason(listings, rules).select(
        order_col, "product_id", "reason"
    )
    valid = flagged.filter(F.col("reason").isNull())
    duplicate_keys = materialize(
        valid.groupBy("product_id")
        .agg(F.min(order_col).alias(kept_order_col), F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
        .drop("listings")
    )
    duplicates = (
        lookup_join(valid, duplicate_keys, ["product_id"], "inner")
        .filter(F.col(order_col) > F.col(kept_order_col))
        .withColumn("reason", F.lit("duplicate"))
    )
    invalid = flagged.filter(F.col("reason").isNotNull())
    return invalid.unionByName(duplicates, allowMissingColumns=True)


def duplicate_conflicts(listings: DataFrame, order_col: str) -> DataFrame:
    """Summarise conflicting values per duplicated product to show what deduplication discards."""
    version = F.struct(*(name for name in PRODUCT_COLUMNS if name != "product_id"))
    return (
        listings.withColumn("rating", nan_to_null(listings, "rating"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("listings"),
            F.min(order_col).alias(f"first_{order_col}"),
            F.count_distinct(version).alias("distinct_versions"),
            F.min("initial_price").alias("min_price"),
            F.max("initial_price").alias("max_price"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter(F.col("listings") > 1)
    )


def premium_threshold_sweep(
    listings: DataFrame,
    order_col: str,
    rules: CleaningRules,
    min_ratings: Sequence[float] = (3.5, 4.0, 4.5),
    price_thresholds: Sequence[int] = (500, 1000, 2000, 5000),
) -> DataFrame:
    """Compute the catalogue size and mean price for each pair of rating and price thresholds.

    A product's first qualifying listing depends on the thresholds. All pairs are evaluated as
    columns of a single aggregation to avoid a separate shuffle per pair.
    """
    imputed = handle_missing_values(listings, rules)
    threshold_pairs = list(product(min_ratings, price_thresholds))
    product_aggs, summary_aggs = [], []
    for i, (min_rating, price_above) in enumerate(threshold_pairs):
        qualifies = is_premium(imputed, min_rating, price_above)
        product_aggs += [
            F.count_if(qualifies).alias(f"rows_{i}"),
            F.min_by("initial_price", F.when(qualifies, F.col(order_col))).alias(
                f"price_{i}"
            ),
        ]
        summary_aggs.append(
            F.struct(
                F.lit(Decimal(str(min_rating))).alias("min_rating"),
                F.lit(price_above).cast("long").alias("price_above"),
                F.coalesce(F.sum(f"rows_{i}"), F.lit(0)).alias("passing_rows"),
                F.count(f"price_{i}").alias("products"),
                F.avg(f"price_{i}").alias("avg_price"),
            )
        )
    return (
        imputed.filter(is_premium(imputed, min(min_ratings), min(price_thresholds)))
        .groupBy("product_id")
        .agg(*product_aggs)
        .agg(F.array(*summary_aggs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _with_reject_reason(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Impute missing values and add `reason`: the first failed row-level check, or null."""
    imputed = impute(listings, rules)

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    reason = (
        F.when(F.col("title").isNull(), "missing_title")
        .when(nan_to_null(imputed, "initial_price").isNull(), "missing_price")
        .when(is_false_or_null(F.col("rating") >= rules.min_rating), "low_rating")
        .when(is_false_or_null(F.col("initial_price") > rules.price_above), "low_price")
    )
    return imputed.withColumn("reason", reason)
