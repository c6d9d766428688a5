"""Profiling and cleaning queries over a data folder's `product_listings`, with default settings.

Queries that can be expressed in SQL are tested against a reference in `sql/<name>.sql`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import brands, cleaning, diagnostics, drift, summaries
from tillroll.catalog.cleaning import CleaningRules
from tillroll.operators import dedup, derive, missing, profiling
from tillroll.schemas import PRODUCT_COLUMNS
from tillroll.sources.tables import product_listings, read_table

_ORDER_COLUMN = "src_order"


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the listings, excluding the `src_order` sort key."""
    return profiling.shape(product_listings(spark, data_dir).drop(_ORDER_COLUMN))


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five products of the cleaned catalogue, in source order."""
    return profiling.head(_load_premium_catalog(spark, data_dir), [_ORDER_COLUMN])


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw listings, in source order."""
    return profiling.head(product_listings(spark, data_dir), [_ORDER_COLUMN])


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing count of each column."""
    return profiling.schema_profile(
        product_listings(spark, data_dir).drop(_ORDER_COLUMN)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, including columns with none."""
    return profiling.null_counts(product_listings(spark, data_dir))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, omitting columns with none."""
    return profiling.columns_with_nulls(product_listings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate listings by `product_id`, excluding each first occurrence."""
    return dedup.duplicate_count(product_listings(spark, data_dir), ["product_id"])


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's rating, imputing missing values with the median."""
    return missing.fill_median(
        product_listings(spark, data_dir).select(_ORDER_COLUMN, "rating"), "rating"
    )


def fill_median_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's rating, imputing missing values with the category median."""
    ratings = product_listings(spark, data_dir).select(
        _ORDER_COLUMN, "category", "rating"
    )
    return missing.fill_median_by_group(ratings, "rating", ["category"])


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's `ratings_count`, filling missing values with 0."""
    counts = product_listings(spark, data_dir).select(_ORDER_COLUMN, "ratings_count")
    return missing.fill_constant(counts, "ratings_count", 0)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings with a missing title or price."""
    return missing.drop_missing(
        select_columns(spark, data_dir), cleaning.REQUIRED_COLUMNS
    )


def handle_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ratings and rating counts, and drop listings with a missing title or price."""
    listings = select_columns(spark, data_dir)
    return cleaning.handle_missing_values(listings, CleaningRules.fit(listings))


def premium_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings rated at least 4.0 and priced above 1000."""
    return cleaning.premium_filter(select_columns(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select `src_order` and the six product columns from the listings."""
    return derive.select_columns(
        product_listings(spark, data_dir), [_ORDER_COLUMN, *PRODUCT_COLUMNS]
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by `product_id`, keeping the first row in source order."""
    return dedup.dedup_keep_first(
        product_listings(spark, data_dir), ["product_id"], [_ORDER_COLUMN]
    )


def copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each listing's `initial_price` to a new `price` column."""
    return derive.copy_column(_read_prices(spark, data_dir), "initial_price", "price")


def seeded_randint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random quantity from 1 to 10 for each listing."""
    listings = product_listings(spark, data_dir).select(_ORDER_COLUMN, "product_id")
    return derive.seeded_randint(listings, "quantity", [_ORDER_COLUMN])


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, quantity and total amount of each product in the cleaned catalogue."""
    catalog = cleaning.clean_products(
        product_listings(spark, data_dir), [_ORDER_COLUMN]
    )
    return catalog.select("product_id", "title", "price", "quantity", "total_amount")


def derive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the price, a random quantity and the total amount for each raw listing."""
    return cleaning.derive_amounts(_read_prices(spark, data_dir), [_ORDER_COLUMN])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's row and column counts after each cleaning stage."""
    listings = product_listings(spark, data_dir).drop(_ORDER_COLUMN)
    return diagnostics.cleaning_funnel(listings, CleaningRules.fit(listings))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings rejected during cleaning, each with its reason."""
    listings = product_listings(spark, data_dir)
    return diagnostics.cleaning_rejects(
        listings, _ORDER_COLUMN, CleaningRules.fit(listings)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise conflicting values among each product's duplicate listings."""
    return diagnostics.duplicate_conflicts(
        product_listings(spark, data_dir), _ORDER_COLUMN
    )


def premium_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the cleaned catalogue for twelve pairs of thresholds."""
    listings = product_listings(spark, data_dir)
    return diagnostics.premium_threshold_sweep(
        listings, _ORDER_COLUMN, CleaningRules.fit(listings)
    )


def premium_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise products, brands, ratings and prices per category of the cleaned catalogue."""
    return summaries.premium_category_summary(_load_premium_catalog(spark, data_dir))


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five brands with the most premium products in each category."""
    return summaries.top_brands_per_category(_load_premium_catalog(spark, data_dir))


def match_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its canonical brand."""
    return brands.match_brand_spellings(product_listings(spark, data_dir))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned catalogue by canonical brand, merging spelling variants."""
    brand_mapping = match_brand_spellings(spark, data_dir)
    return summaries.brand_summary(
        _load_premium_catalog(spark, data_dir), brand_mapping
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in missing-value rates and distributions between listings and updates."""
    updates = read_table(spark, data_dir, "product_updates")
    return drift.catalog_drift(product_listings(spark, data_dir), updates)


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_listings(spark, data_dir).select(
        _ORDER_COLUMN, "product_id", "initial_price"
    )


def _load_premium_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = product_listings(spark, data_dir)
    return cleaning.build_premium_catalog(
        listings, [_ORDER_COLUMN], CleaningRules.fit(listings)
    )
