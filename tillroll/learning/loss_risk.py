"""Predict which order lines will be unprofitable, using features known at order time.

The model is a logistic regression over hashed features. Lines with identical features are first
aggregated into groups weighted by row count. Training, scoring and evaluation all run on the groups,
so the lines are scanned only twice: once to aggregate, and once to join the probabilities back.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import order_date_between, order_day
from tillroll.learning.evaluation import ScoringResult
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

_NUM_HASHED_FEATURES = 4096
# Cap discounts at this value to keep log(1 - discount) finite.
_MAX_DISCOUNT = 0.95


def learn_loss_risk(
    lines: DataFrame, scored_from: date = date(2018, 1, 1)
) -> ScoringResult:
    """Add `is_loss` and `loss_probability` to the lines dated `scored_from` or later.

    The model is trained on earlier lines with a known profit. The metrics are the mean squared
    errors of the model and of a baseline that always predicts the training loss rate.
    """
    features = _feature_columns()
    feature_names = list(features)
    labelled = lines.withColumns({"is_loss": F.col("profit") < 0, **features})
    groups = materialize(
        labelled.groupBy(
            *feature_names,
            (order_day() >= scored_from).alias("is_later"),
            F.col("is_loss").cast("double").alias("label"),
        ).agg(F.count("*").alias("lines"))
    )
    label = F.col("label")
    is_later = F.col("is_later")
    training = groups.filter(~is_later & label.isNotNull())
    loss_rate = training.select(_line_weighted_mean(label)).first()[0]
    to_score = groups.filter(is_later).select(*feature_names).distinct()
    scores = materialize(_score(to_score, training, loss_rate))

    metrics = lookup_join(
        groups.filter(is_later & label.isNotNull()), scores, feature_names
    ).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("scored_lines"),
        _line_weighted_mean((label - F.col("loss_probability")) ** 2).alias(
            "model_mse"
        ),
        _line_weighted_mean((label - F.lit(loss_rate)) ** 2).alias("constant_mse"),
    )
    scored = lookup_join(
        labelled.filter(order_date_between(scored_from)), scores, feature_names
    )
    return ScoringResult(
        scored.select(*lines.columns, "is_loss", "loss_probability"), metrics
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features. The hasher one-hot encodes strings, keeps numbers and skips nulls."""
    is_valid = F.col("discount").between(0, 1)
    discount = F.when(
        is_valid, F.least(F.col("discount").cast("double"), F.lit(_MAX_DISCOUNT))
    )
    categorical = {
        f"_{name}": F.col(name)
        for name in ("region", "segment", "category", "sub_category")
    }
    return categorical | {
        # The cost-to-revenue ratio scales with 1 / (1 - discount); the log makes it additive.
        "_markdown": -F.log1p(-F.rint(discount * 100) / 100),
        "_discount_unknown": discount.isNull(),
        "_no_revenue": F.col("sales") <= 0,
        "_no_units": F.col("quantity") <= 0,
    }


def _line_weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("lines")) / F.sum("lines")


def _score(
    groups: DataFrame, training: DataFrame, loss_rate: float | None
) -> DataFrame:
    """Add `loss_probability` to each group, using `loss_rate` if `training` lacks either class."""
    if loss_rate in (None, 0, 1):
        return groups.withColumn("loss_probability", F.lit(loss_rate).cast("double"))
    hasher = FeatureHasher(
        inputCols=groups.columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="lines", regParam=1e-4, maxIter=25, tol=1e-3
    )
    model = Pipeline(stages=[hasher, regression]).fit(training)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(groups).select(
        *groups.columns, probability.alias("loss_probability")
    )
