"""Per-row ranks and ranking metrics over an array of scores.

Higher scores always rank first, with ties broken by the lower array index.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TOP_K = 5

# Sentinel score for a class unknown to the model. Such a class has no rank.
UNRANKED = -math.inf


def top_label(scores: Column | str) -> Column:
    """Return the zero-based index of the highest score."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_labels(scores: Column | str, k: int = TOP_K) -> Column:
    """Return the indices of the top `k` scores, highest score first."""
    entries = F.transform(
        scores,
        lambda score, index: F.struct((-score).alias("order"), index.alias("place")),
    )
    return F.slice(F.sort_array(entries), 1, k)["place"]


def rank_of(label: Column, scores: Column | str) -> Column:
    """Return the one-based rank of the score at index `label`, or null if it is out of bounds or unranked."""
    label_score = F.get(scores, label)
    ranked_above = F.filter(
        scores,
        lambda score, i: (score > label_score) | ((score == label_score) & (i < label)),
    )
    return F.when(label_score > UNRANKED, F.size(ranked_above) + 1)


def ndcg_at_rank(rank: Column, k: Column | int = TOP_K) -> Column:
    """Return NDCG@k for a single relevant item at `rank`, or 0 if it is unranked or outside the top `k`."""
    return F.when(rank.between(1, k), 1 / F.log2(rank + 1)).otherwise(0.0)


def is_hit(rank: Column, k: Column | int = 1) -> Column:
    """Return 1 if `rank` is in the top `k`, else 0. The mean at k = 1 equals accuracy."""
    return F.when(rank.between(1, k), 1).otherwise(0)


def _discounted_sum(grades: Column) -> Column:
    gains = F.transform(
        grades, lambda grade, index: (F.pow(2.0, grade) - 1) / F.log2(index + 2)
    )
    return F.aggregate(gains, F.lit(0.0), lambda total, gain: total + gain)


def dcg(relevance: Column | str, scores: Column | str, k: int = TOP_K) -> Column:
    """Compute the discounted cumulative gain of the top `k` items, using graded relevance."""
    return _discounted_sum(
        F.transform(top_labels(scores, k), lambda index: F.get(relevance, index))
    )


def ideal_dcg(relevance: Column | str, k: int = TOP_K) -> Column:
    """Compute the DCG@k of a perfect ranking."""
    return _discounted_sum(F.slice(F.sort_array(relevance, asc=False), 1, k))
