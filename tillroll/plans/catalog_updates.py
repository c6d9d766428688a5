"""Jobs that incrementally update stored catalogues from batches of product observations.

The two catalogues resolve conflicts differently. The *premium catalogue* is insert-only and keeps
each product's first listing. The *current catalogue* upserts each product's latest observation.
"""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.catalog.cleaning import (
    MIN_RATING,
    PRICE_THRESHOLD,
    CleaningRules,
    build_premium_catalog,
)
from tillroll.functions.columns import nan_to_null
from tillroll.operators.dedup import dedup_keep_first, dedup_keep_last
from tillroll.schemas import PRODUCT_COLUMNS
from tillroll.sources.clustered import ClusteredTable
from tillroll.sources.tables import small_table
from tillroll.sources.versioned import VersionedTable

_KEY = "product_id"
VALUE_COLUMNS = [name for name in PRODUCT_COLUMNS if name != _KEY]
OBSERVATION_ORDER = ("scraped_at", "update_id")
_RULES_SCHEMA = "median_rating double, min_rating double, price_above bigint"


def store_rules(spark: SparkSession, folder: str, rules: CleaningRules) -> None:
    """Save the cleaning rules (median and thresholds) alongside the catalogue in `folder`."""
    VersionedTable(spark, f"{folder}/rules").replace(
        small_table(spark, [astuple(rules)], _RULES_SCHEMA)
    )


def load_rules(spark: SparkSession, folder: str) -> CleaningRules | None:
    """Load the rules saved by `store_rules`, or return None if there are none."""
    table = VersionedTable(spark, f"{folder}/rules")
    return CleaningRules(*table.read().first()) if table.exists() else None


def premium_table(spark: SparkSession, folder: str) -> ClusteredTable:
    return ClusteredTable(spark, f"{folder}/products", _KEY)


def store_premium_catalog(
    listings: DataFrame,
    folder: str,
    min_rating: float = MIN_RATING,
    price_threshold: int = PRICE_THRESHOLD,
) -> None:
    """Initialise the premium catalogue in `folder` from raw listings."""
    spark = listings.sparkSession
    rules = CleaningRules.fit(listings, min_rating, price_threshold)
    store_rules(spark, folder, rules)
    catalog = build_premium_catalog(listings, ["src_order"], rules)
    initial_products = catalog.select(*PRODUCT_COLUMNS, F.lit(False).alias("added"))
    premium_table(spark, folder).replace(initial_products)


def append_new_products(updates: DataFrame, folder: str) -> DataFrame:
    """Clean a batch of updates with the stored rules and insert products not yet in the catalogue.

    Returns the merged catalogue, with `added` true for products inserted from updates. Existing
    rows are never modified, so reprocessing a batch is idempotent.
    """
    spark = updates.sparkSession
    table = premium_table(spark, folder)
    stored_ids = table.read().select(F.col(_KEY).alias("stored_id"))
    cleaned_updates = build_premium_catalog(
        updates, ["update_id"], load_rules(spark, folder)
    )
    new_products = cleaned_updates.join(
        stored_ids, F.col(_KEY).eqNullSafe(F.col("stored_id")), "left_anti"
    )
    table.upsert(new_products.select(*PRODUCT_COLUMNS, F.lit(True).alias("added")))
    return table.read()


def current_table(spark: SparkSession, folder: str) -> ClusteredTable:
    return ClusteredTable(spark, folder, _KEY)


def get_first_listings(listings: DataFrame) -> DataFrame:
    """Return each product's first listing as a baseline observation that sorts before any update."""
    first_listings = dedup_keep_first(
        select_products_with_id(listings, "src_order"), [_KEY], ["src_order"]
    )
    order_types = {"scraped_at": "timestamp_ntz", "update_id": "bigint"}
    return first_listings.select(
        *PRODUCT_COLUMNS,
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in order_types.items()),
    )


def store_current_catalog(listings: DataFrame, folder: str) -> None:
    """Initialise the current catalogue in `folder` from the first listing of each product."""
    current_table(listings.sparkSession, folder).replace(get_first_listings(listings))


def upsert_catalog(updates: DataFrame, folder: str) -> DataFrame:
    """Upsert each product's latest observation, ordered by `scraped_at` and then `update_id`.

    Both ordering columns are stored with each row, so duplicate or stale updates are ignored.
    Returns all products, with `change` ('inserted', 'updated' or 'unchanged') and
    `previous_price`.
    """
    table = current_table(updates.sparkSession, folder)
    existing = table.read()
    latest = dedup_keep_last(
        select_products_with_id(updates, *OBSERVATION_ORDER), [_KEY], OBSERVATION_ORDER
    )
    stored_versions = existing.filter(F.col("update_id").isNotNull()).select(
        _KEY, F.struct(*OBSERVATION_ORDER).alias("seen")
    )
    newer_updates = latest.join(stored_versions, _KEY, "left").filter(
        F.col("seen").isNull() | (F.struct(*OBSERVATION_ORDER) > F.col("seen"))
    )
    upserted = table.upsert(newer_updates.select(*PRODUCT_COLUMNS, *OBSERVATION_ORDER))
    return _describe_changes(existing, upserted)


def select_products_with_id(df: DataFrame, *order_columns: str) -> DataFrame:
    """Select the product and ordering columns, dropping null ids and converting NaN ratings to null."""
    products = df.filter(F.col(_KEY).isNotNull()).select(
        *PRODUCT_COLUMNS, *order_columns
    )
    return products.withColumn("rating", nan_to_null(products, "rating"))


def _describe_changes(existing: DataFrame, upserted: DataFrame) -> DataFrame:
    def select_value_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(_KEY, F.struct(*VALUE_COLUMNS).alias(alias))

    old, new = F.col("old"), F.coalesce("new", "old")
    change_type: Column = (
        F.when(old.isNull(), "inserted")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    return (
        select_value_struct(existing, "old")
        .join(select_value_struct(upserted, "new"), _KEY, "full")
        .select(
            _KEY,
            *(new[name].alias(name) for name in VALUE_COLUMNS),
            change_type.alias("change"),
            old["initial_price"].alias("previous_price"),
        )
    )
