"""Impute missing unit types and heated areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.model.entities import UNIT_TYPES
from estatemirror.operators.frames import run_concurrently
from estatemirror.operators.joins import skew_safe_join
from estatemirror.sources.dataset import Dataset

# Feature expressions for predicting the unit type, each an array of tokens. Nulls are informative too.
_AREA_BUCKET_FEATURE = "array(concat_ws(':', 'area', floor(wohnflache__c / 10)))"
_ALL_FEATURES = (
    "array(concat_ws(':', 'size', floor(ln(wohnflache__c + 1) * 8), heizflache__c IS NULL))",
    "array(concat_ws(':', 'built', bauart__c))",
    r"transform(regexp_extract_all(name, r'\p{L}+', 0), word -> 'name:' || word)",
    "array(concat_ws(':', 'described', description__c))",
)
_NUM_HASH_FEATURES = 2**14


def predict_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for each unit without a valid one, since those are excluded from the roll-ups.

    Labelled units whose creation second is a multiple of five are held out and also scored, so accuracy
    can be measured from the result. The rest train a naive Bayes model, which needs a single pass and
    is deterministic. Its features are name, description, construction type and areas, or the floor
    area alone if that scores higher on a validation split of the training set.
    """
    units = Dataset(spark, data_dir)["units"]
    raw_type = F.col("type_of_unit__c")
    units = units.withColumn(
        "actual_type", F.when(raw_type.isin(*UNIT_TYPES), raw_type)
    )
    subset_sql = """CASE WHEN actual_type IS NULL THEN 'unlabelled'
        WHEN second(created_date) % 5 = 0 THEN 'held_out' ELSE 'training' END"""
    units = units.withColumn("subset", F.expr(subset_sql))
    training_df = units.where("subset = 'training'")
    scoring_df = units.where("subset != 'training'")

    labels = sorted(training_df.agg(F.collect_set("actual_type")).first()[0])
    if len(labels) < 2:
        predicted_type = F.lit(labels[0] if labels else None).cast("string")
    else:
        training_df = training_df.withColumn(
            "label", F.array_position(F.lit(labels), F.col("actual_type")) - 1
        )
        feature_exprs = _select_best_features(training_df)
        scoring_df = _fit_naive_bayes(training_df, feature_exprs).transform(
            _with_features(scoring_df, feature_exprs)
        )
        predicted_type = F.lit(labels)[F.col("prediction").cast("int")]
    return scoring_df.select(
        "id", "subset", "actual_type", predicted_type.alias("predicted_type")
    )


def estimate_heated_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing heated areas by linear regression on floor area, fitted per unit type.

    A type whose training rows have fewer than two distinct floor areas gets null coefficients and estimates.
    """
    units = (
        Dataset(spark, data_dir)["units"]
        .where("type_of_unit__c IS NOT NULL AND wohnflache__c > 0")
        .selectExpr(
            "id",
            "type_of_unit__c",
            "double(wohnflache__c) AS floor",
            "double(heizflache__c) AS heated",
        )
    )
    has_variance = F.min("floor") < F.max("floor")
    coefficients = (
        units.where("heated IS NOT NULL")
        .groupBy("type_of_unit__c")
        .agg(
            F.count("*").alias("training_rows"),
            F.when(has_variance, F.regr_slope("heated", "floor")).alias("slope"),
            F.when(has_variance, F.regr_intercept("heated", "floor")).alias(
                "intercept"
            ),
        )
    )
    return skew_safe_join(
        units.where("heated IS NULL"), coefficients, "type_of_unit__c"
    ).selectExpr(
        "id",
        "type_of_unit__c",
        "coalesce(training_rows, 0) AS training_rows",
        "slope",
        "intercept",
        "intercept + slope * floor AS estimated_area",
    )


def _select_best_features(training_df: DataFrame) -> Sequence[str]:
    is_validation = F.expr("second(created_date) % 5 = 1")

    def count_correct_predictions(feature_exprs: Sequence[str]) -> int:
        # Keep validation rows with a near-zero weight so that every label retains its index in the model.
        model = _fit_naive_bayes(
            training_df,
            feature_exprs,
            weight=F.when(is_validation, 2.0**-30).otherwise(1.0),
        )
        return (
            model.transform(
                _with_features(training_df.where(is_validation), feature_exprs)
            )
            .where("prediction = label")
            .count()
        )

    candidates = [_ALL_FEATURES, (_AREA_BUCKET_FEATURE,)]
    scores = run_concurrently(count_correct_predictions, candidates)
    return candidates[scores.index(max(scores))]


def _fit_naive_bayes(
    training_df: DataFrame, feature_exprs: Sequence[str], weight: Column | float = 1.0
) -> NaiveBayesModel:
    weighted_df = _with_features(training_df, feature_exprs).withColumn(
        "weight", F.lit(weight)
    )
    return NaiveBayes(
        smoothing=0.01, weightCol="weight", probabilityCol="", rawPredictionCol=""
    ).fit(weighted_df)


def _with_features(units: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(
        units.withColumn("clues", F.expr(f"concat({', '.join(feature_exprs)})"))
    )
