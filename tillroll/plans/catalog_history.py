"""Batch job that maintains product history as a slowly changing dimension (SCD Type 2).

All observations are stored alongside the versions. An observation that changed nothing on arrival
may still start a version if a late-arriving one falls between it and its predecessor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedup import dedup_keep_last
from tillroll.operators.ranking import with_lag_and_lead
from tillroll.plans.catalog_updates import (
    OBSERVATION_ORDER,
    VALUE_COLUMNS,
    get_first_listings,
    select_products_with_id,
)
from tillroll.sources.clustered import ClusteredTable
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import VersionedTable


def history_table(spark: SparkSession, base_path: str) -> ClusteredTable:
    """Return the table of product versions.

    `valid_from` is null for the initial listing, and `valid_to` is null for the current version.
    """
    return ClusteredTable(spark, f"{base_path}/versions", "product_id")


def rejects_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the table of updates rejected for a null product ID or timestamp, across all batches."""
    return VersionedTable(spark, f"{base_path}/set_aside", ["update_id"])


def store_history(listings: DataFrame, base_path: str) -> None:
    """Initialise the history under `base_path` with the first listing of each product."""
    observations = _observations_table(listings.sparkSession, base_path)
    observations.replace(get_first_listings(listings))
    versions = observations.read().select(
        "product_id",
        F.lit(1).cast("long").alias("version_no"),
        *VALUE_COLUMNS,
        *(F.col("scraped_at").alias(name) for name in ("valid_from", "valid_to")),
    )
    history_table(listings.sparkSession, base_path).replace(versions)


def merge_into_history(updates: DataFrame, base_path: str) -> DataFrame:
    """Rebuild the versions of the products in a batch of `updates`, and return all versions.

    Observations are deduplicated by product and timestamp, keeping the highest `update_id`. The
    merge is idempotent and independent of batch order, so recover by rerunning the failed batch.
    """
    spark = updates.sparkSession
    history = history_table(spark, base_path)
    observations = _observations_table(spark, base_path)
    is_valid = F.col("product_id").isNotNull() & F.col("scraped_at").isNotNull()
    incoming = select_products_with_id(updates.filter(is_valid), *OBSERVATION_ORDER)
    existing = observations.read(
        among=materialize(incoming.select("product_id").distinct())
    )
    merged = dedup_keep_last(
        existing.unionByName(incoming), ["product_id", "scraped_at"], ["update_id"]
    )
    rejects_table(spark, base_path).upsert(updates.filter(~is_valid))
    history.upsert(build_product_versions(observations.upsert(merged)))
    return history.read()


def build_product_versions(observations: DataFrame) -> DataFrame:
    """Build a version for each observation whose values differ from the product's previous one.

    `observations` must have one row per product and timestamp.
    """
    snapshots = observations.select(
        "product_id", "scraped_at", F.struct(*VALUE_COLUMNS).alias("values")
    )
    changes = (
        with_lag_and_lead(snapshots, "product_id", "scraped_at", "values")
        .filter(~F.col("values").eqNullSafe(F.col("previous")))
        .select(snapshots.columns)
    )
    return with_lag_and_lead(changes, "product_id", "scraped_at", "scraped_at").select(
        "product_id",
        F.col("position").alias("version_no"),
        "values.*",
        F.col("scraped_at").alias("valid_from"),
        F.col("following").alias("valid_to"),
    )


def _observations_table(spark: SparkSession, base_path: str) -> ClusteredTable:
    return ClusteredTable(spark, f"{base_path}/sightings", "product_id")
