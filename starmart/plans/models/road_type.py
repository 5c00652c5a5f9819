"""Classify roads as major or minor using only a survey day's traffic."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import SURVEY_HOURS
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize

_MAJOR, _MINOR = "Major", "Minor"
_FEATURE_CLASSES = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
)
_FEATURES = ("volume", *_FEATURE_CLASSES)

# Round coefficients to this many decimals so that floating-point summation order cannot change a prediction.
_DECIMALS = 6


def build_survey_day_features(counts: DataFrame) -> DataFrame:
    """Compute each survey day's ``stated_type`` label, log hourly volume and log vehicle class shares."""
    flow = F.col("flow")

    def log_share(name: str) -> Column:
        # Additive smoothing (0.5 vehicles in an extra 10) keeps the log finite for an absent or unparseable class.
        total_flow = F.zeroifnull(F.sum(F.when(F.col(name).isNotNull(), flow)))
        return F.log((F.zeroifnull(F.sum(name)) + 0.5) / (total_flow + 10)).alias(name)

    has_major, has_minor = (
        F.count_if(F.col("road_type") == name) > 0 for name in (_MAJOR, _MINOR)
    )
    stated_type = F.when(has_major & ~has_minor, _MAJOR).when(
        has_minor & ~has_major, _MINOR
    )
    daytime_mean = F.avg(
        F.when(F.col("hour").between(SURVEY_HOURS[0], SURVEY_HOURS[-1]), flow)
    )
    volume = F.log1p(F.coalesce(daytime_mean, F.avg(flow)))
    group_keys = ("count_point_id", "survey_date")
    return (
        parse_valid_counts(
            counts,
            *group_keys,
            "hour",
            "flow",
            optional=["road_type", *_FEATURE_CLASSES],
        )
        .groupBy(*group_keys)
        .agg(
            stated_type.alias("stated_type"),
            volume.alias("volume"),
            *map(log_share, _FEATURE_CLASSES),
        )
    )


def classify_survey_days(counts: DataFrame, learn_before: date) -> DataFrame:
    """Return a ``predicted_type`` for unlabelled survey days and for all days from ``learn_before`` onward."""
    survey_days = materialize(build_survey_day_features(counts), "survey-days")
    is_training = (F.col("survey_date") < learn_before) & F.col(
        "stated_type"
    ).isNotNull()
    predicted = _learn(survey_days.filter(is_training)).alias("predicted_type")
    return survey_days.filter(~is_training).select(
        "count_point_id", "survey_date", "stated_type", predicted
    )


def _learn(training_days: DataFrame) -> Column:
    """Fit a logistic regression with balanced class weights and return its prediction as a column expression."""
    class_counts = dict(training_days.groupBy("stated_type").count().collect())
    if len(class_counts) < 2:
        return F.lit(next(iter(class_counts), None)).cast("string")
    is_major = F.col("stated_type") == _MAJOR
    class_weight = F.when(
        is_major, class_counts[_MINOR] / class_counts[_MAJOR]
    ).otherwise(1.0)
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(
        training_days.withColumns(
            {"label": is_major.cast("double"), "weight": class_weight}
        )
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(examples)
    terms = [
        F.col(name) * round(float(coefficient), _DECIMALS)
        for name, coefficient in zip(_FEATURES, model.coefficients)
    ]
    return F.when(sum(terms) + round(model.intercept, _DECIMALS) > 0, _MAJOR).otherwise(
        _MINOR
    )
