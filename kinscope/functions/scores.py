"""Score comparison at nine decimal places, so floating-point noise does not affect ties or thresholds."""

import math
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9
SCORE_SCALE = 10**SCORE_DECIMALS


def min_score_for_threshold(threshold: float) -> float:
    """Return the lowest score that meets ``threshold`` when rounded to nine decimal places."""
    if not math.isfinite(threshold):
        return threshold
    scaled_threshold = (Decimal(str(threshold)) * SCORE_SCALE).to_integral_value(
        ROUND_CEILING
    )
    return float((scaled_threshold - Decimal("0.5")) / SCORE_SCALE)


def quantize_score(score_col: str = "score") -> Column:
    """Round the score to an integer number of billionths. Scores with the same quantized value are tied."""
    return F.expr(f"floor({score_col} * {SCORE_SCALE}D + 0.5D)")


def ranking_order(*tie_breakers: str) -> list[Column]:
    """Return the sort keys used by all rankings: quantized score descending, then ``tie_breakers``."""
    return [F.negative(quantize_score()), *map(F.col, tie_breakers)]
