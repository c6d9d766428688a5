"""Streaming job that maintains the premium catalog from product updates."""

from pyspark.sql import DataFrame

from tillroll.catalog.cleaning import (
    MIN_RATING,
    PRICE_THRESHOLD,
    CleaningRules,
    build_premium_catalog,
)
from tillroll.plans.catalog_updates import store_rules, load_rules
from tillroll.streaming.runtime import StreamJob, upsert_aggregate


def stream_clean_products(
    updates: DataFrame,
    listings: DataFrame,
    output: str,
    every: str | None = None,
    min_rating: float = MIN_RATING,
    price_above: int = PRICE_THRESHOLD,
) -> StreamJob:
    """Clean the `updates` stream, keeping each product's valid row with the lowest `update_id`.

    The lowest `update_id` takes precedence even if it arrives out of order. The static `listings`
    are used only to compute the median rating. The cleaning rules are persisted on the first run
    and reused on restart.
    """
    spark = updates.sparkSession
    rules = load_rules(spark, output)
    if rules is None:
        rules = CleaningRules.fit(listings, min_rating, price_above)
        store_rules(spark, output, rules)
    elif (rules.min_rating, rules.price_above) != (min_rating, price_above):
        raise ValueError(f"{output} was started with other thresholds: {rules}")
    catalog = build_premium_catalog(updates, ["update_id"], rules)
    return upsert_aggregate(catalog, ["product_id"], output, every)
