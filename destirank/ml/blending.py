"""Blend the stored scores of several models into one ranking, using the weights that minimise log loss."""

import logging
import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.runtime.bounded import collect_model_rows
from destirank.runtime.scratch import materialize

log = logging.getLogger(__name__)

_PROBABILITY_FLOOR = 1e-6
_TOLERANCE = 1e-4
_MAX_PASSES = 100


def _weighted_sum(arrays: Column, weights: Column) -> Column:
    scaled = F.zip_with(
        arrays,
        weights,
        lambda scores, weight: F.transform(scores, lambda score: score * weight),
    )
    zeros = F.array_repeat(F.lit(0.0), F.size(arrays[0]))
    return F.aggregate(
        scaled, zeros, lambda acc, scores: F.zip_with(acc, scores, lambda a, b: a + b)
    )


def _collect_scores_by_id(scores_df: DataFrame, models: list[str]) -> DataFrame:
    """Return (id, label, lists) with one score array per model, imputing missing arrays with the mean of the rest."""
    clipped = F.transform("probability", lambda score: F.greatest(score, F.lit(0.0)))
    valid_label = F.when(
        F.col("label").between(0, F.size("probability") - 1), F.col("label")
    )
    scores_by_model = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("model", clipped)))
    )
    grouped_df = scores_df.groupBy("id").agg(
        F.min(valid_label).alias("label"), scores_by_model.alias("own")
    )
    mean = _weighted_sum(
        F.map_values("own"), F.array_repeat(1 / F.size("own"), F.size("own"))
    )
    score_arrays = F.transform(
        array_literal(models, "string"),
        lambda model: F.coalesce(F.col("own")[model], mean),
    )
    return grouped_df.select("id", "label", score_arrays.alias("lists"))


def _compute_loss_and_derivatives(
    likelihoods_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian in a single pass."""
    terms = F.zip_with(
        "chances",
        array_literal(weights.tolist(), "double"),
        lambda prob, weight: prob * weight,
    )
    mixture_df = likelihoods_df.withColumn(
        "mixed", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    )
    ratios_df = mixture_df.withColumn(
        "ratios", F.transform("chances", lambda prob: prob / F.col("mixed"))
    )
    products = F.flatten(
        F.transform("ratios", lambda a: F.transform("ratios", lambda b: a * b))
    )
    means_df = ratios_df.select(
        Summarizer.mean(
            array_to_vector(F.concat(F.array(-F.log("mixed")), "ratios", products))
        )
    )
    loss, neg_gradient, hessian = np.split(
        means_df.first()[0].toArray(), [1, 1 + len(weights)]
    )
    return float(loss[0]), -neg_gradient, hessian.reshape(len(weights), -1)


def _solve_newton_subproblem(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the quadratic model on the simplex, using pairwise coordinate descent."""
    solution = weights.copy()
    for _ in range(100 * len(solution)):
        quad_gradient = gradient + hessian @ (solution - weights)
        target = quad_gradient.argmin()
        source = np.where(solution > 0, quad_gradient, -np.inf).argmax()
        curvature = (
            hessian[target, target]
            + hessian[source, source]
            - 2 * hessian[target, source]
        )
        delta = min(
            solution[source],
            (quad_gradient[source] - quad_gradient[target]) / max(curvature, 1e-12),
        )
        solution[source] -= delta
        solution[target] += delta
    return solution


def _fit_weights(
    likelihoods_df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the blend weights with damped Newton steps. `log(-min(gradient))` bounds the optimality gap."""
    (loss, gradient, hessian), step_size = (
        _compute_loss_and_derivatives(likelihoods_df, weights),
        0.99,
    )
    for _ in range(_MAX_PASSES):
        if math.log(-gradient.min()) <= _TOLERANCE:
            break
        trial_weights = weights + step_size * (
            _solve_newton_subproblem(weights, gradient, hessian) - weights
        )
        if (
            trial_result := _compute_loss_and_derivatives(likelihoods_df, trial_weights)
        )[0] <= loss:
            weights, (loss, gradient, hessian), step_size = (
                trial_weights,
                trial_result,
                0.99,
            )
        else:
            step_size /= 2
    else:
        log.warning(
            "The blend's loss may still be %.5f above its least.",
            math.log(-gradient.min()),
        )
    return weights, loss


def blend(scores_df: DataFrame) -> DataFrame:
    """Blend (id, model, label, probability) rows into one (id, score, labelled, weights, loss) row per id.

    `weights`, ordered by model name, are non-negative, sum to 1 and minimise `loss`, the mean log loss over labelled
    ids. Negative scores are clipped to 0. If no id is labelled, the weights are uniform and the loss is null.
    """
    models = [
        row.model
        for row in collect_model_rows(scores_df.select("model").distinct(), "models")
    ]
    grouped_df = materialize(_collect_scores_by_id(scores_df, models))
    likelihoods = F.transform(
        "lists", lambda scores: F.get(scores, F.col("label")) + _PROBABILITY_FLOOR
    )
    likelihoods_df = materialize(
        grouped_df.filter("label IS NOT NULL").select(likelihoods.alias("chances"))
    )
    uniform = np.ones(len(models)) / max(len(models), 1)
    weights, loss = (
        (uniform, None)
        if likelihoods_df.isEmpty()
        else _fit_weights(likelihoods_df, uniform)
    )
    weights_literal = array_literal(weights.tolist(), "double")
    return grouped_df.select(
        "id",
        _weighted_sum(F.col("lists"), weights_literal).alias("score"),
        F.col("label").isNotNull().alias("labelled"),
        weights_literal.alias("weights"),
        F.lit(loss).cast("double").alias("loss"),
    )
