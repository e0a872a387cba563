"""Build the yearly destination report. Predictions are read from files, so it can be rerun without a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.ml.base import Classifier
from destirank.ml.boosting import BoostingClassifier
from destirank.operators.report import (
    build_destination_report,
    build_forecast_report,
    build_map_frames,
)
from destirank.plans.features import SelectedMatrix, build_feature_matrix
from destirank.plans.prediction import rank
from destirank.runtime.scratch import materialize
from destirank.sources.country_list import read_country_list
from destirank.sources.prediction_files import read_predictions, write_predictions
from destirank.sources.tables import Inputs, MissingInputError, write_table


def write_forecast(
    inputs: Inputs, predictions_path: str, classifier: Classifier | None = None
) -> None:
    """Fit a classifier (boosted trees by default) on all training users and write each test user's top destination."""
    selected = SelectedMatrix.fit(build_feature_matrix(inputs))
    features = materialize(selected.rows())
    preprocessor = selected.matrix.preparation
    model = (classifier or BoostingClassifier()).fit(features)
    ranked = rank(model, features.filter(F.col("cohort") == "test"), preprocessor)
    write_predictions(
        ranked.filter(F.col("rank") == 1), predictions_path, [model.classifier.name]
    )


def write_report(
    inputs: Inputs,
    predictions_path: str,
    model_name: str,
    country_list_path: str,
    output: str,
    itemised: bool = False,
) -> DataFrame:
    """Write `report`: the training users' destinations plus the model's predictions, by year and country code.

    If `itemised` is set, report actual and predicted users separately and include combinations with no users.
    """
    spark = inputs.spark
    all_predictions = read_predictions(spark, predictions_path)
    predictions = all_predictions.filter(F.col("model") == model_name)
    if predictions.isEmpty() and not all_predictions.isEmpty():
        raise MissingInputError(
            f"{predictions_path} holds no predictions of the model {model_name}."
        )
    build_report = build_forecast_report if itemised else build_destination_report
    report = build_report(
        inputs["train_users"], predictions, read_country_list(spark, country_list_path)
    )
    return write_table(report, f"{output}/report")


def write_map_frames(report: DataFrame, output: str) -> DataFrame:
    """Write `frames` partitioned by year, so that a map can load a single year."""
    return write_table(build_map_frames(report), f"{output}/frames", "account_year")
