"""Feature selection using L1-regularised one-vs-rest linear classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession

from destirank.ml.base import (
    ALL_ROWS_FOLD,
    ConfigurableEstimator,
    TrainingSet,
    features_as_array,
    param,
)
from destirank.ml.newton import BinaryProblem, fit_one_vs_rest
from destirank.operators.columns import slice_features
from destirank.runtime.bounded import create_small_table

# A feature is selected if the sum of its absolute weights across all classes reaches this threshold.
MIN_TOTAL_WEIGHT = 1e-5


@dataclass(frozen=True)
class SparseSquaredHinge:
    """L1-regularised squared hinge objective: sum|w| + cost * sum(max(0, slack)^2)."""

    cost: float
    l1: float = 1.0
    l2: float = 0.0
    last_stage: int = 0
    tolerance: float = 1e-11

    def loss(self, slack: np.ndarray, stage: int) -> np.ndarray:
        return self.cost * np.maximum(slack, 0) ** 2

    def slope_and_curvature(
        self, slack: np.ndarray, stage: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return 2 * self.cost * np.maximum(slack, 0), 2 * self.cost * (slack > 0)


class L1SelectorModel(Model):
    """Slices `features` to the selected positions. Keeps all features if none were selected."""

    def __init__(self, solutions: list[BinaryProblem], num_features: int):
        super().__init__()
        self._solutions = solutions
        total_weight = sum(
            (np.abs(solution.point[:-1]) for solution in solutions),
            np.zeros(num_features),
        )
        self.selected: list[int] = np.flatnonzero(
            total_weight >= MIN_TOTAL_WEIGHT
        ).tolist()

    def kept(self, num_features: int) -> list[int]:
        """Return the selected positions, or all `num_features` positions if none were selected."""
        return self.selected or list(range(num_features))

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return one row per class and position, including zero weights, with the class's final objective value."""
        selected = set(self.selected)
        rows = [
            (
                solution.label,
                position,
                weight,
                solution.point[-1],
                solution.value,
                position in selected,
            )
            for solution in self._solutions
            for position, weight in enumerate(solution.point[:-1])
        ]
        schema = "class_code int, position int, weight double, intercept double, objective double, selected boolean"
        return create_small_table(spark, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumn("features", features_as_array(dataset))
        return slice_features(df, self.selected) if self.selected else df


class L1Selector(ConfigurableEstimator):
    """L1 feature selector. The loss is summed over rows, so more rows select more features; very few may select none."""

    cost = param(
        "cost", "weight of the loss against the L1 penalty", TypeConverters.toFloat
    )
    max_passes = param("max_passes", "most passes over the data")
    defaults = {"cost": 0.01, "max_passes": 5_000}

    def _fit(self, dataset: DataFrame) -> L1SelectorModel:
        training_set = TrainingSet.of(dataset, [ALL_ROWS_FOLD])
        if not training_set.size:
            return L1SelectorModel([], 0)
        solutions = fit_one_vs_rest(
            training_set, SparseSquaredHinge(self["cost"]), self["max_passes"]
        )
        return L1SelectorModel(solutions, training_set.width)
