"""One-vs-rest linear classifiers trained with a proximal Newton method.

Spark ML's `LinearSVC` fits one binary problem per run and has no L1 penalty. Here all classes and folds
share each pass over the data, and second-order steps need only a few dozen passes. The Hessian is computed
only for a working set of features, which bounds its size regardless of the feature count.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from destirank.ml.base import TrainingSet
from destirank.ml.shards import EmitFn, Key, Shards, shard_count
from destirank.runtime.arrays import to_matrix

_MIN_SHARD_ROWS = 2_048
_MAX_WORKING_SET = 768

# Packing and evaluating a shard each hold several copies in memory, so shards are small and a task processes many.
_WORKING_COPIES = 8
_SHARDS_PER_TASK = 64

# A feature enters the working set once its gradient magnitude reaches this fraction of the L1 penalty.
_WORKING_SET_THRESHOLD = 0.7

# Each quadratic subproblem is solved only until its steps have shrunk by this factor; the next pass refines it.
_INNER_REDUCTION = 1e-4
_MAX_INNER_STEPS = 5_000

# Line search step sizes at which each pass evaluates the loss: 0, 1, 1/2, 1/4, ...
_LINE_SEARCH_STEPS = np.array([0.0, *0.5 ** np.arange(14)])


class Objective(Protocol):
    """Regularized objective: l1 * sum|w| + l2 / 2 * sum(w^2) + sum(loss(slack)), where slack = 1 - y(w.x + b).

    A non-smooth loss is optimized through a sequence of smooth approximations, numbered up to `last_stage`.
    """

    l1: float
    l2: float
    last_stage: int
    tolerance: float

    def loss(self, slack: np.ndarray, stage: int) -> np.ndarray: ...

    def slope_and_curvature(
        self, slack: np.ndarray, stage: int
    ) -> tuple[np.ndarray, np.ndarray]: ...


@dataclass
class BinaryProblem:
    """Solver state for a one-vs-rest problem with one fold held out. The intercept is the last entry of `point`."""

    fold: int
    label: int
    point: np.ndarray
    step: np.ndarray
    working: np.ndarray
    value: float = np.inf
    stage: int = 0
    next_stage: int = 0
    solved: bool = False


def _make_loss_evaluator(problems: list[BinaryProblem], objective: Objective) -> EmitFn:
    """Build a function that emits each problem's line search losses, and its gradient and Hessian at the full step."""

    def emit(_: int, records: np.ndarray) -> Iterator[tuple[Key, np.ndarray]]:
        for fold in {problem.fold for problem in problems}:
            train_rows = records[records["fold"] != fold]
            features = np.column_stack([train_rows["point"], np.ones(len(train_rows))])
            for problem in (p for p in problems if p.fold == fold):
                sign = np.where(train_rows["label"] == problem.label, 1.0, -1.0)
                slack = 1 - sign * (features @ problem.point)
                slack_delta = -sign * (features @ problem.step)
                losses = objective.loss(
                    slack + _LINE_SEARCH_STEPS[:, None] * slack_delta, problem.stage
                ).sum(axis=1)
                slope, curvature = objective.slope_and_curvature(
                    slack + slack_delta, problem.next_stage
                )
                active_rows = np.flatnonzero(curvature)
                weighted = features[active_rows].take(
                    problem.working, axis=1
                ) * np.sqrt(curvature[active_rows, None])
                partial_sums = (
                    losses,
                    -(sign * slope) @ features,
                    (weighted.T @ weighted).ravel(),
                )
                yield (fold, problem.label), np.concatenate(partial_sums)

    return emit


def _solve_lasso(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic model around `start` plus an L1 term, using accelerated proximal gradient with restarts."""
    scale = np.sqrt(hessian.diagonal())
    # Diagonal dominance guarantees that these step sizes cannot overshoot.
    step_size = 1 / (scale * (np.abs(hessian) @ (1 / scale)))
    point = start
    lookahead = start
    momentum = 0
    tolerance = 0.0
    for _ in range(_MAX_INNER_STEPS):
        prox_input = lookahead - step_size * (gradient + hessian @ (lookahead - start))
        next_point = prox_input - np.clip(prox_input, -step_size * l1, step_size * l1)
        max_change = np.abs(next_point - lookahead).max()
        tolerance = tolerance or max(_INNER_REDUCTION * max_change, 1e-11)
        if max_change < tolerance:
            return next_point
        momentum = (
            0
            if (lookahead - next_point) / step_size @ (next_point - point) > 0
            else momentum + 1
        )
        point, lookahead = next_point, next_point + momentum / (momentum + 3) * (
            next_point - point
        )
    return point


def _advance_solver(
    problem: BinaryProblem, sums: np.ndarray, objective: Objective, max_working_set: int
) -> None:
    """Accept the step just evaluated and compute the next one, or backtrack to a shorter step for the next pass."""
    n_params = len(problem.point)
    working_set = problem.working
    losses, gradient, hessian = np.split(
        sums, [len(_LINE_SEARCH_STEPS), len(_LINE_SEARCH_STEPS) + n_params]
    )
    is_weight = np.arange(n_params) < n_params - 1
    l1 = objective.l1 * is_weight
    l2 = objective.l2 * is_weight

    trial_points = problem.point + _LINE_SEARCH_STEPS[:, None] * problem.step
    trial_values = losses + np.abs(trial_points) @ l1 + trial_points**2 @ l2 / 2
    if trial_values[1] > (trial_values[0] + trial_values.min()) / 2 * (1 + 1e-12):
        problem.step *= _LINE_SEARCH_STEPS[2 + trial_values[2:].argmin()]
        problem.next_stage = problem.stage
        return
    point = problem.point = trial_points[1]
    problem.value, problem.stage = float(trial_values[1]), problem.next_stage
    problem.next_stage = min(problem.stage + 1, objective.last_stage)

    gradient = gradient + l2 * point
    hessian = hessian.reshape(len(working_set), -1) + np.diag(l2[working_set] + 1e-10)
    if objective.l1:
        step = (
            _solve_lasso(
                hessian, gradient[working_set], point[working_set], l1[working_set]
            )
            - point[working_set]
        )
    else:
        step = -np.linalg.solve(hessian, gradient[working_set])
    problem.step = np.zeros(n_params)
    problem.step[working_set] = step

    predicted_decrease = -step @ (gradient[working_set] + hessian @ step / 2) - l1 @ (
        np.abs(point + problem.step) - np.abs(point)
    )
    kkt_violation = np.where(
        point != 0, np.abs(gradient + l1 * np.sign(point)), np.abs(gradient) - l1
    )
    inactive_violation = np.delete(kkt_violation, working_set).clip(0)
    predicted_decrease += (
        inactive_violation @ inactive_violation / hessian.diagonal().max()
    )
    problem.solved = (
        problem.stage == objective.last_stage
        and predicted_decrease <= objective.tolerance * (1 + problem.value)
    )

    candidates = np.flatnonzero(
        (point != 0)
        | (problem.step != 0)
        | (np.abs(gradient) >= _WORKING_SET_THRESHOLD * l1)
    )
    priority = np.where(is_weight, kkt_violation, np.inf)[candidates]
    problem.working = np.sort(candidates[np.argsort(-priority)[:max_working_set]])


def fit_one_vs_rest(
    training: TrainingSet,
    objective: Objective,
    max_passes: int,
    max_working_set: int = _MAX_WORKING_SET,
) -> list[BinaryProblem]:
    """Minimise `objective` for each fold of `training` and each class present in that fold's training rows."""
    n_params = training.width + 1
    problems = [
        BinaryProblem(
            fold,
            int(label),
            np.zeros(n_params),
            np.zeros(n_params),
            working=np.array([n_params - 1]),
        )
        for fold, counts in training.class_counts.items()
        for label in np.flatnonzero(counts)
    ]

    def pack(table: pa.Table) -> dict[str, np.ndarray]:
        return {
            "point": to_matrix(table["features"]),
            "label": table["label"],
            "fold": table["fold"],
        }

    record_dtype = np.dtype(
        [("point", "f8", (training.width,)), ("label", "i4"), ("fold", "i4")]
    )
    n_shards = shard_count(
        training.size,
        _WORKING_COPIES * record_dtype.itemsize,
        _MIN_SHARD_ROWS,
        training.cores,
    )
    sharded_df = training.rows.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    )
    with Shards(
        sharded_df, n_shards, record_dtype, pack, per_task=_SHARDS_PER_TASK
    ) as shards:
        for _ in range(max_passes):
            unsolved = [problem for problem in problems if not problem.solved]
            if not unsolved:
                break
            sums = shards.sum(_make_loss_evaluator(unsolved, objective))
            for problem in unsolved:
                _advance_solver(
                    problem,
                    sums[problem.fold, problem.label],
                    objective,
                    max_working_set,
                )
    if unsolved := [
        (problem.fold, problem.label) for problem in problems if not problem.solved
    ]:
        message = f"After {max_passes} passes the fits for these (fold, class) pairs have not converged: {unsolved}"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return problems
