"""Similarity measures and the registry that jobs use to look them up."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from kinscope.kernels.matrices import Overlap
from kinscope.kernels.scoring import ScoreFunction
from kinscope.operators.registry import Registry


@dataclass(frozen=True)
class Measure:
    """A vector similarity measure; higher scores mean more similar.

    ``score(dot, sq_norm_a, sq_norm_b)`` computes NumPy arrays of scores from dot products and
    squared norms. It must be symmetric. NaN and infinite scores never match.

    ``slack(threshold, sq_norm)``, also vectorized, returns the maximum squared weight that a vector
    with squared norm ``sq_norm`` can have in unshared dimensions while the pair still meets the
    threshold. The join uses it to prune candidate pairs; without it, every pair is scored.

    ``reweigh(weight)`` transforms the non-zero weights before vectors are built.

    ``overlap(a, b)`` replaces the multiplication of weights in both dot products and squared norms.
    This supports any measure that can be expressed as a sum over dimensions.
    """

    score: ScoreFunction
    slack: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    reweigh: Callable[[Column], Column] | None = None
    overlap: Overlap = np.multiply


@dataclass(frozen=True)
class ColumnMeasure:
    """A custom measure whose ``score(a, b)`` is a symmetric Column expression over two dimension-to-weight maps.

    It is evaluated for each pair that meets the threshold under ``at_most``, a ``Measure`` that gives
    an upper bound on the score. By default, all pairs are evaluated. Null and non-finite scores never match.
    """

    score: Callable[[Column, Column], Column]
    at_most: Measure = Measure(
        score=lambda dot, sq_norm_a, sq_norm_b: np.full_like(dot, np.finfo(float).max)
    )
    reweigh: Callable[[Column], Column] | None = None


COSINE = Measure(
    score=lambda dot, sq_norm_a, sq_norm_b: dot
    / (np.sqrt(sq_norm_a) * np.sqrt(sq_norm_b)),
    slack=lambda threshold, sq_norm: sq_norm * (1 - np.maximum(threshold, 0) ** 2),
)

# Negative Euclidean distance: a threshold of -15 keeps pairs within a distance of 15.
NEGATIVE_DISTANCE = Measure(
    score=lambda dot, sq_norm_a, sq_norm_b: -np.sqrt(
        np.maximum(sq_norm_a + sq_norm_b - 2 * dot, 0)
    ),
    slack=lambda threshold, sq_norm: -threshold * np.abs(threshold),
)

# Sum of element-wise minima divided by sum of element-wise maxima. Requires positive weights.
WEIGHTED_JACCARD = Measure(
    score=lambda intersection, total_a, total_b: intersection
    / (total_a + total_b - intersection),
    slack=lambda threshold, total: (1 - threshold) * total,
    overlap=np.minimum,
)

MEASURES: Registry[Measure | ColumnMeasure] = Registry(
    "measure",
    cosine=COSINE,
    negative_distance=NEGATIVE_DISTANCE,
    weighted_jaccard=WEIGHTED_JACCARD,
)
