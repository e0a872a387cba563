"""Common interface for all classifiers.

A classifier is a `pyspark.ml` estimator over rows with a unique `id`, an array or vector of `features` and
an integer `label`. Its model adds `probability`, with one entry per class, and `prediction`.

Holdout scoring, refitting and cross-validation all need several models trained on overlapping rows. `fit_folds`
requests them together, so that an algorithm can train all of them in the same passes over the data.
"""

import io
from abc import abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.functions.ranking import top_label
from destirank.operators.aggregates import pair_counts
from destirank.operators.columns import union_all
from destirank.runtime.arrays import chunks, iter_group_indices, to_lists, to_matrix
from destirank.runtime.bounded import collect_model_rows, create_small_table
from destirank.runtime.session import map_concurrently, run_concurrently
from destirank.sources.tables import write_table

# Sentinel folds: ALWAYS_TRAIN_FOLD is never held out. ALL_ROWS_FOLD is empty, so its model trains on all rows.
ALWAYS_TRAIN_FOLD = -1
ALL_ROWS_FOLD = -2

# Prediction makes several copies of the feature matrix, so wide rows are scored in small batches.
_SCORING_BATCH_VALUES = 2**20

Settings = Mapping[str, object]
Arrays = dict[str, np.ndarray]


def param(name: str, doc: str, converter: Callable = TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def features_as_array(df: DataFrame) -> Column:
    """Return the `features` column as `array<double>`, whether it holds arrays or vectors."""
    is_vector = dict(df.dtypes)["features"] == "vector"
    return (
        vector_to_array("features")
        if is_vector
        else F.col("features").cast("array<double>")
    ).alias("features")


def softmax(scores: np.ndarray) -> np.ndarray:
    # NumPy reduces much faster over a few long rows than over many short ones.
    class_scores = np.ascontiguousarray(scores.T)
    exp_scores = np.exp(class_scores - class_scores.max(axis=0))
    return (exp_scores / exp_scores.sum(axis=0)).T


@dataclass(frozen=True)
class TrainingSet:
    """Labelled (id, fold, label, features) rows, with the training class counts for each held-out fold."""

    rows: DataFrame
    size: int
    width: int
    classes: int
    class_counts: dict[int, np.ndarray]

    @classmethod
    def of(cls, dataset: DataFrame, folds: Iterable[int], n_classes: int = 0) -> Self:
        """Build a training set from the labelled rows, dropping folds that leave no training data when held out."""
        folds = list(folds)
        fold = (
            F.lit(ALWAYS_TRAIN_FOLD)
            if folds == [ALL_ROWS_FOLD]
            else F.col("fold").cast("int")
        )
        df = dataset.filter(F.col("label").isNotNull()).select(
            F.col("id").cast("string"),
            fold.alias("fold"),
            F.col("label").cast("int"),
            features_as_array(dataset),
        )
        count_rows, first_row = run_concurrently(
            df.sparkSession,
            lambda: collect_model_rows(
                pair_counts(df, "fold", "label"), "pairs of fold and class"
            ),
            df.select("features").first,
        )
        n_classes = max([n_classes, *(row.label + 1 for row in count_rows)])
        counts = {}
        for held_out in folds:
            if train_counts := [row for row in count_rows if row.fold != held_out]:
                counts[held_out] = np.bincount(
                    [row.label for row in train_counts],
                    [row.num for row in train_counts],
                    n_classes,
                )
        return cls(
            df,
            sum(row.num for row in count_rows),
            len(first_row.features) if count_rows else 0,
            n_classes,
            counts,
        )

    @property
    def folds(self) -> list[int]:
        return list(self.class_counts)

    @property
    def scored_rows(self) -> DataFrame:
        """The rows that belong to a held-out fold."""
        return self.rows.filter(F.col("fold").isin(self.folds))

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism


class FoldModels(Protocol):
    """An algorithm's fitted models, one per fold."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability`, applying the model for the fold in `_fit` to the features in `_point`."""

    def save(self, spark: SparkSession, path: str) -> None: ...


def predict_by_fold[T](
    predict: Callable[[T, np.ndarray], np.ndarray],
    models: Mapping[int, T],
    return_type: str = "array<double>",
    columns: tuple[Column | str, str] = ("_fit", "_point"),
) -> Column:
    """Return `predict(model, features)` as an array column, scoring each row with its fold's model in one pass."""

    @F.arrow_udf(return_type)
    def predict_udf(folds: pa.Array, features: pa.Array) -> pa.Array:
        feature_matrix = to_matrix(features)
        batches = [
            (fold, indices[chunk])
            for fold, indices in iter_group_indices(folds.to_numpy())
            for chunk in chunks(
                len(indices), _SCORING_BATCH_VALUES // max(1, feature_matrix.shape[1])
            )
        ]
        predictions = np.concatenate(
            [
                predict(models[fold], feature_matrix[indices])
                for fold, indices in batches
            ]
        )
        return to_lists(
            predictions[np.argsort(np.concatenate([indices for _, indices in batches]))]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return predict_udf.asNondeterministic()(*columns)


def attach_scores(
    df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join scores from table-backed models onto `df`. `score_fn` maps (fold, id, features) to (fold, id, array)."""
    keyed_df = df.withColumn("_id", F.col("id").cast("string"))
    scores_df = score_fn(
        keyed_df.select("_fit", "_id", "_point").toDF("fold", "id", "features")
    )
    return keyed_df.join(
        scores_df.toDF("_fit", "_id", "probability"), ["_fit", "_id"]
    ).drop("_id")


@dataclass(frozen=True)
class ArrayFoldModels:
    """Per-fold models that can be shipped with tasks, as their size depends only on the settings and feature count."""

    parameters: dict[int, Arrays]
    probabilities: ClassVar[Callable[[Arrays, np.ndarray], np.ndarray]]

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability", predict_by_fold(self.probabilities, self.parameters)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        records = []
        for fold, arrays in self.parameters.items():
            np.savez(buffer := io.BytesIO(), **arrays)
            records.append((fold, buffer.getvalue()))
        write_table(create_small_table(spark, records, "fold int, arrays binary"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            {
                fold: dict(np.load(io.BytesIO(content)))
                for fold, content in spark.read.parquet(path).collect()
            }
        )


class ClassifierModel(Model):
    """Scores each row with the model that held out its `fold`. Rows in folds without a model are dropped.

    A model from a plain `fit` scores every row and needs no `fold` column.
    """

    def __init__(
        self,
        classifier: "Classifier",
        folds: Sequence[int],
        fits: FoldModels | None,
        by_fold: bool = False,
    ):
        super().__init__()
        self.classifier = classifier
        self.folds = list(folds)
        self.fits = fits
        self.by_fold = by_fold

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fold = F.col("fold").cast("int") if self.by_fold else F.lit(ALL_ROWS_FOLD)
        df = dataset.filter(fold.isin(self.folds)).withColumns(
            {"_fit": fold, "_point": features_as_array(dataset)}
        )
        ranking_col = self.classifier.ranked_by
        if self.fits is None:
            scored_df = df.withColumns(
                dict.fromkeys(
                    ["probability", ranking_col], F.array().cast("array<double>")
                )
            )
        else:
            scored_df = self.fits.score(df)
        return scored_df.drop("_fit", "_point").withColumn(
            "prediction", top_label(ranking_col)
        )


@dataclass(frozen=True)
class GridFit:
    """Out-of-fold (fold, label, candidate, prediction) rows, and a callback that refits one candidate on all rows."""

    predictions: DataFrame
    refit: Callable[[Settings], ClassifierModel]

    @classmethod
    def from_lists(
        cls, df: DataFrame, refit: Callable[[Settings], ClassifierModel]
    ) -> Self:
        """Build a `GridFit` by exploding the `predictions` array, which must be in candidate order."""
        return cls(
            df.select(
                "fold",
                "label",
                F.posexplode("predictions").alias("candidate", "prediction"),
            ),
            refit,
        )


class ConfigurableEstimator(Estimator):
    """An estimator configured through keyword arguments, falling back to `defaults`."""

    defaults: ClassVar[Settings] = {}

    def __init__(self, **settings: object):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)

    def using(self, **settings: object) -> Self:
        """Return a copy with the given parameters overridden."""
        return self.copy(
            {self.getParam(name): value for name, value in settings.items()}
        )

    def settings(self) -> dict[str, object]:
        return {
            parameter.name: value for parameter, value in self.extractParamMap().items()
        }


class Classifier(ConfigurableEstimator):
    name: ClassVar[str]
    fits_type: ClassVar[type]
    ranked_by: ClassVar[str] = "probability"

    classes = param(
        "classes",
        "least length of a probability list, for classes that the training rows lack",
    )

    def __init__(self, **settings: object):
        super().__init__(**settings)
        self._setDefault(classes=0)

    @abstractmethod
    def _learn(self, training: TrainingSet) -> FoldModels:
        """Fit one model for each fold of `training`."""

    def fit_folds(self, dataset: DataFrame, folds: Sequence[int]) -> ClassifierModel:
        """Hold out each of `folds` and fit a model on the remaining labelled rows."""
        training = TrainingSet.of(dataset, folds, self["classes"])
        models = self._learn(training) if training.folds else None
        return ClassifierModel(
            self, training.folds, models, by_fold=list(folds) != [ALL_ROWS_FOLD]
        )

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        return self.fit_folds(dataset, [ALL_ROWS_FOLD])

    def fit_grid(
        self, training: TrainingSet, candidates: Sequence[Settings]
    ) -> GridFit:
        """Cross-validate the candidate settings. Algorithms that can share work across candidates override this."""

        def predict_out_of_fold(index: int) -> DataFrame:
            model = self.using(**candidates[index]).fit_folds(
                training.rows, training.folds
            )
            scored_df = model.transform(training.rows)
            return scored_df.select(
                "fold", "label", F.lit(index).alias("candidate"), "prediction"
            )

        predictions = map_concurrently(
            training.spark, predict_out_of_fold, range(len(candidates))
        )
        return GridFit(union_all(*predictions), self._refitter(training))

    def _refitter(self, training: TrainingSet) -> Callable[[Settings], ClassifierModel]:
        return lambda settings: self.using(**settings).fit(training.rows)

    @staticmethod
    def _varies_only(candidates: Sequence[Settings], *names: str) -> bool:
        return all(name in names for candidate in candidates for name in candidate)
