"""Summaries of a cleaned catalogue, in which `title` is the brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_units
from tillroll.operators.joins import join_on
from tillroll.operators.quantiles import group_medians
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize


def premium_category_summary(catalog: DataFrame) -> DataFrame:
    """Summarise products, brands, ratings and prices per category. The median price is exact."""
    catalog = materialize(
        catalog.select("category", "title", "rating", "ratings_count", "initial_price")
    )
    totals = catalog.groupBy("category").agg(
        *_product_rating_aggregates(),
        F.count_distinct("title").alias("brands"),
        F.min("initial_price").alias("min_price"),
        F.max("initial_price").alias("max_price"),
    )
    medians = group_medians(catalog, ["category"], "initial_price", "median_price")
    return join_on(totals, medians, ["category"], "inner").select(
        "category",
        "products",
        "brands",
        "avg_rating",
        "total_ratings",
        "min_price",
        "median_price",
        "max_price",
    )


def top_brands_per_category(catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return each category's top `k` brands by product count, breaking ties by rating count."""
    brand_stats = catalog.groupBy("category", "title").agg(
        *_product_rating_aggregates()
    )
    order_by = [F.desc("products"), F.desc("total_ratings"), "title"]
    return top_per_group(brand_stats, ["category"], order_by, k).select(
        "category", "position", "title", "products", "total_ratings", "avg_rating"
    )


def brand_summary(catalog: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Aggregate products and ratings by canonical brand, as mapped by `match_brand_spellings`."""
    n_products = F.col("products")
    return (
        catalog.groupBy("title")
        .agg(*_product_rating_aggregates())
        .join(brand_mapping.select("title", "brand"), "title", "left")
        .groupBy("brand")
        .agg(
            F.count("title").alias("spellings"),
            F.sum(n_products).alias("products"),
            sum_units("total_ratings").alias("total_ratings"),
            (F.sum(n_products * F.col("avg_rating")) / F.sum(n_products)).alias(
                "avg_rating"
            ),
        )
    )


def _product_rating_aggregates() -> list[Column]:
    return [
        F.count("*").alias("products"),
        sum_units("ratings_count").alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
    ]
