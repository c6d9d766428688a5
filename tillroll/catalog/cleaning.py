"""Clean raw listings to build the premium catalogue.

The result depends on the order of the steps:

1. Impute missing ratings with the median of all known ratings, and missing rating counts with 0.
2. Drop listings with a missing title or price. Their ratings still count towards the median.
3. Filter to highly rated, high-priced listings.
4. Deduplicate by product id, keeping the first listing. Null ids are treated as a single product.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillroll.functions.columns import nan_to_null
from tillroll.operators.dedup import dedup_keep_first
from tillroll.operators.derive import (
    copy_column,
    line_total,
    seeded_randint,
    select_columns,
)
from tillroll.operators.missing import drop_missing, fill_constant
from tillroll.operators.quantiles import exact_median
from tillroll.schemas import PRODUCT_COLUMNS, require_columns

# Lower bounds for premium listings: inclusive for rating, exclusive for price.
MIN_RATING = 4.0
PRICE_THRESHOLD = 1000
SEED = 42

REQUIRED_COLUMNS = ("title", "initial_price")


@dataclass(frozen=True)
class CleaningRules:
    """Parameters for row-level cleaning, reused so later batches are cleaned consistently."""

    median_rating: float | None
    min_rating: float = MIN_RATING
    price_above: int = PRICE_THRESHOLD

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        min_rating: float = MIN_RATING,
        price_above: int = PRICE_THRESHOLD,
    ) -> "CleaningRules":
        """Validate that `listings` has the six product columns and compute its median rating."""
        require_columns(listings.columns, PRODUCT_COLUMNS)
        median = exact_median(listings, "rating")
        return cls(None if median is None else float(median), min_rating, price_above)


def impute(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Fill missing ratings with the median and missing rating counts with 0."""
    imputed = fill_constant(listings, "rating", rules.median_rating)
    return fill_constant(imputed, "ratings_count", 0)


def handle_missing_values(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Impute, then drop listings with a missing title or price. Empty-string titles are kept."""
    return drop_missing(impute(listings, rules), REQUIRED_COLUMNS)


def is_premium(listings: DataFrame, min_rating: float, price_above: int) -> Column:
    """Return a predicate for `rating >= min_rating` and `initial_price > price_above`."""
    meets_min_rating = nan_to_null(listings, "rating") >= min_rating
    return meets_min_rating & (nan_to_null(listings, "initial_price") > price_above)


def premium_filter(
    listings: DataFrame,
    min_rating: float = MIN_RATING,
    price_above: int = PRICE_THRESHOLD,
) -> DataFrame:
    """Filter to premium listings without imputing. Rows missing a rating or price are dropped."""
    return listings.filter(is_premium(listings, min_rating, price_above))


def select_premium_listings(
    listings: DataFrame, order_by: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Handle missing values and filter to premium listings (steps 1-3).

    Returns the `order_by` columns and the six product columns.
    """
    return (
        select_columns(listings, [*order_by, *PRODUCT_COLUMNS])
        .transform(handle_missing_values, rules)
        .transform(premium_filter, rules.min_rating, rules.price_above)
    )


def build_premium_catalog(
    listings: DataFrame, order_by: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Select premium listings and deduplicate them by `product_id` (steps 1-4).

    Returns the `order_by` columns and the six product columns. Also supports streaming DataFrames.
    """
    return dedup_keep_first(
        select_premium_listings(listings, order_by, rules), ["product_id"], order_by
    )


def derive_amounts(
    listings: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add `price`, a pseudorandom `quantity` (1-10, from `seed` and `keys`) and `total_amount`."""
    return (
        copy_column(listings, "initial_price", "price")
        .transform(seeded_randint, "quantity", keys, seed=seed)
        .transform(line_total, "price", "quantity")
    )


def clean_products(
    listings: DataFrame,
    order_by: Sequence[str],
    min_rating: float = MIN_RATING,
    price_above: int = PRICE_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Build the nine-column premium catalogue from raw listings.

    Deduplication keeps the first premium listing per product, ordered by `order_by`.
    """
    rules = CleaningRules.fit(listings, min_rating, price_above)
    catalog = build_premium_catalog(listings, order_by, rules).drop(*order_by)
    return derive_amounts(catalog, ["product_id"], seed)
