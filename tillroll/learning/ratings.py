"""Impute ratings from brand, category, price and popularity.

A linear regression models the rating from category, price and popularity. It is fitted on, and
applied to, listings grouped by these three features. Its residuals are averaged per brand and shrunk
towards zero, so a brand with few listings has little effect. Brand cardinality grows with the
catalogue, so brand effects are joined from a table instead of held in memory as coefficients.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import nan_to_null
from tillroll.learning.evaluation import ScoringResult
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import exact_median
from tillroll.sources.scratch import materialize, stage

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

_GROUP_COLUMNS = ["_category", "_price", "_popularity"]
_NUM_HASHED_FEATURES = 4096
# Shrinkage strength: a brand with this many rated listings has its effect halved.
_BRAND_PRIOR = 3


def learn_missing_ratings(
    listings: DataFrame, held_out_from: date = date(2018, 7, 1)
) -> ScoringResult:
    """Add `held_out`, `predicted_rating` and `filled_rating` to every listing.

    The model is trained on ratings from 1 to 5. Listings dated `held_out_from` or later are held
    out to compare its mean absolute error with a baseline that predicts the training median.
    """
    rating = F.col("rating")
    held_out = F.col("held_out")
    has_valid_rating = rating.between(LOWEST_RATING, HIGHEST_RATING)
    examples = (
        listings.withColumns(_feature_columns())
        .withColumn(
            "held_out", F.coalesce(F.col("listed_on") >= held_out_from, F.lit(False))
        )
        .withColumn("_label", F.when(has_valid_rating & ~held_out, rating))
    )
    # Training takes several passes, so stage a narrow projection to avoid rescanning the listings.
    training = stage(
        examples.select("_brand", *_GROUP_COLUMNS, "_label"), "rating-features"
    )
    median = exact_median(training, "_label")
    if median is None:
        predicted = examples.withColumn("predicted_rating", F.lit(None).cast("double"))
    else:
        predicted = _predict(training, examples)

    metrics = predicted.filter(has_valid_rating & held_out).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(rating - F.col("predicted_rating"))).alias("model_mae"),
        F.avg(F.abs(rating - F.lit(median))).alias("median_mae"),
    )
    imputed = F.coalesce(nan_to_null(listings, "rating"), "predicted_rating").alias(
        "filled_rating"
    )
    predictions = predicted.select(
        *listings.columns, "held_out", "predicted_rating", imputed
    )
    return ScoringResult(predictions, metrics)


def _feature_columns() -> dict[str, Column]:
    def log2_bucket(name: str) -> Column:
        # Use categorical buckets so an outlier price gets its own bucket and cannot skew the fit.
        return F.coalesce(F.floor(F.log2(name)), F.lit(-1))

    return {
        "_brand": F.lower(F.trim("title")),
        "_category": F.lower(F.trim("category")),
        "_price": log2_bucket("initial_price"),
        "_popularity": log2_bucket("ratings_count"),
    }


def _predict(training: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit on the `training` rows with a `_label`, and add `predicted_rating` to `examples`."""
    group_means = _predict_group_means(training)
    scored_training, scored_examples = (
        lookup_join(df, group_means, _GROUP_COLUMNS) for df in (training, examples)
    )
    residual = F.col("_label") - F.col("_expected")
    shrunk_mean = F.sum(residual) / (F.count(residual) + _BRAND_PRIOR)
    effects = materialize(
        scored_training.groupBy("_brand").agg(shrunk_mean.alias("_effect"))
    )
    rating = F.col("_expected") + F.coalesce("_effect", F.lit(0.0))
    clamped = F.least(F.greatest(rating, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))
    return lookup_join(scored_examples, effects, ["_brand"]).withColumn(
        "predicted_rating", clamped
    )


def _predict_group_means(examples: DataFrame) -> DataFrame:
    """Predict the mean rating of each feature group.

    Least squares on group means, weighted by count, is equivalent to least squares on the rows.
    """
    groups = materialize(
        examples.groupBy(*_GROUP_COLUMNS).agg(
            F.avg("_label").alias("label"), F.count("_label").alias("rated")
        )
    )
    hasher = FeatureHasher(
        inputCols=_GROUP_COLUMNS,
        categoricalCols=_GROUP_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(
        weightCol="rated", solver="l-bfgs", regParam=1e-3, tol=1e-4
    )
    model = Pipeline(stages=[hasher, regression]).fit(groups.filter(F.col("rated") > 0))
    scored = model.transform(groups)
    return materialize(
        scored.select(*_GROUP_COLUMNS, F.col("prediction").alias("_expected"))
    )
