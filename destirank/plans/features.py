"""Jobs that build the feature matrix and apply feature selection."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.functions.sampling import in_validation_sample
from destirank.ml.preparation import FeatureMatrix
from destirank.ml.selection import L1SelectorModel, L1Selector
from destirank.operators.columns import union_all
from destirank.operators.encoding import encode_label, build_label_dictionary
from destirank.operators.joins import decode_label
from destirank.runtime import files
from destirank.runtime.session import run_concurrently
from destirank.schema import DESTINATION
from destirank.sources.tables import Inputs, write_table, write_tables

log = logging.getLogger(__name__)


def build_feature_matrix(inputs: Inputs) -> FeatureMatrix:
    """Build the feature matrix for training and test users."""
    return FeatureMatrix.fit(
        inputs["train_users"], inputs["sessions"], inputs["test_users"]
    )


def build_training_matrix(inputs: Inputs) -> FeatureMatrix:
    """Build the same features as `build_feature_matrix` for training users only."""
    return FeatureMatrix.fit(inputs["train_users"], inputs["sessions"])


@dataclass(frozen=True)
class SelectedMatrix:
    """A feature matrix and the feature selector fitted on its validation sample."""

    matrix: FeatureMatrix
    selection: L1SelectorModel

    @classmethod
    def fit(cls, matrix: FeatureMatrix) -> Self:
        return cls(matrix, L1Selector().fit(matrix.validation_sample()))

    @property
    def positions(self) -> list[int]:
        return self.selection.kept(self.matrix.width)

    def rows(self) -> DataFrame:
        return self.matrix.rows(self.positions)

    def validation_sample(self) -> DataFrame:
        return self.matrix.validation_sample(self.positions)

    def write_report(self, spark: SparkSession, path: str) -> None:
        """Write a JSON report of the selected features and each cohort's matrix shape before and after selection."""
        cohort_sizes = dict(self.matrix.encoded.groupBy("cohort").count().collect())
        widths = {"before": self.matrix.width, "after": len(self.positions)}
        shapes = {
            stage: {cohort: [n, width] for cohort, n in cohort_sizes.items()}
            for stage, width in widths.items()
        }
        log.info("Feature selection: %s, keeping positions %s", shapes, self.positions)
        feature_names = [
            self.matrix.preparation.features[position].name
            for position in self.positions
        ]
        files.write_json(
            spark, path, {**shapes, "positions": self.positions, "names": feature_names}
        )


def _split_by_cohort(df: DataFrame) -> dict[str, DataFrame]:
    return {
        cohort: df.filter(F.col("cohort") == cohort) for cohort in ("train", "test")
    }


def write_features(inputs: Inputs, output: str) -> DataFrame:
    """Write the scaled `train` and `test` tables, and `preparation` (feature names, scaling statistics and labels)."""
    matrix = build_feature_matrix(inputs)
    written_tables, _ = run_concurrently(
        inputs.spark,
        lambda: write_tables(output, **_split_by_cohort(matrix.rows())),
        lambda: matrix.preparation.save(inputs.spark, f"{output}/preparation"),
    )
    return union_all(*written_tables.values())


def write_selection(inputs: Inputs, output: str) -> DataFrame:
    """Write the selected feature positions and names to `selected`, and return the weights for each destination."""
    spark = inputs.spark
    selected = SelectedMatrix.fit(build_training_matrix(inputs))
    preparation = selected.matrix.preparation
    write_table(
        preparation.catalogue(spark, selected.selection.selected).coalesce(1),
        f"{output}/selected",
    )
    weights = selected.selection.weights(spark)
    return weights.select(preparation.country_of("class_code"), *weights.columns[1:])


def write_selected_features(inputs: Inputs, output: str) -> DataFrame:
    """Write the `train`, `validation` and `test` tables with only the selected features, plus `selection.json`."""
    selected = SelectedMatrix.fit(build_feature_matrix(inputs))
    splits = {
        **_split_by_cohort(selected.rows()),
        "validation": selected.validation_sample(),
    }
    written_tables, _ = run_concurrently(
        inputs.spark,
        lambda: write_tables(output, **splits),
        lambda: selected.write_report(inputs.spark, f"{output}/selection.json"),
    )
    return union_all(written_tables["train"], written_tables["test"]).select(
        "cohort",
        "id",
        ((F.col("cohort") == "train") & in_validation_sample()).alias("in_sample"),
        array_literal(selected.positions, "int").alias("positions"),
        "features",
    )


def write_label_dictionary(inputs: Inputs, output: str) -> DataFrame:
    """Write the `labels` dictionary, and use it to return each training user's encoded and decoded label."""
    train = inputs["train_users"].select("id", DESTINATION)
    dictionary = write_table(
        build_label_dictionary(train, DESTINATION), f"{output}/labels"
    )
    decoded = decode_label(
        encode_label(train, DESTINATION, dictionary),
        "label",
        dictionary,
        output="decoded",
    )
    return decoded.select("id", "label", "decoded")
