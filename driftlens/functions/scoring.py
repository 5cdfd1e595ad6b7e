"""Change scores of a version pair, as column expressions.

Inputs are the two cleaned texts' lengths and line counts, the unrounded shingle distance, the
number of ``+``/``-`` diff lines (headers included), the number of added or removed content lines
(headers excluded) and the sum of absolute keyword deltas.  Every score lies in [0, 1].
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftlens.functions.text import round4

# Category lower bounds on the unrounded magnitude, highest first.
CATEGORY_BOUNDS = [(0.8, "Major"), (0.6, "Substantial"), (0.4, "Moderate"), (0.2, "Minor")]
LOWEST_CATEGORY = "Minimal"


@dataclass(frozen=True)
class MagnitudeWeights:
    """Weights of the five scores in the magnitude; similarity counts, so an unchanged page scores 0.3."""

    similarity: float = 0.3
    char_change_ratio: float = 0.2
    diff_density: float = 0.25
    keyword_intensity: float = 0.15
    structural: float = 0.1


def similarity(distance: Column) -> Column:
    return 1.0 - distance


def char_change_ratio(len_a: Column, len_b: Column) -> Column:
    """``|len_b - len_a|`` over the mean length, capped at 1; 0 when both texts are empty."""
    total = len_a + len_b
    mean = F.when(total > 0, total / 2.0).otherwise(F.lit(1.0))
    return F.least(F.abs(len_b - len_a) / mean, F.lit(1.0))


def diff_density(signed_lines: Column, lines_a: Column, lines_b: Column) -> Column:
    return F.least(signed_lines / F.greatest(lines_a + lines_b, F.lit(1)), F.lit(1.0))


def keyword_intensity(abs_delta_sum: Column) -> Column:
    return F.least(abs_delta_sum / (abs_delta_sum + 10.0), F.lit(1.0))


def structural_score(changed_lines: Column, lines_a: Column, lines_b: Column) -> Column:
    return F.least(changed_lines / F.greatest(lines_a, lines_b, F.lit(1)), F.lit(1.0))


def magnitude(
    sim: Column, ratio: Column, density: Column, intensity: Column, structural: Column,
    weights: MagnitudeWeights = MagnitudeWeights(),
) -> Column:
    """Weighted sum, added left to right in a fixed order."""
    return (
        sim * weights.similarity
        + ratio * weights.char_change_ratio
        + density * weights.diff_density
        + intensity * weights.keyword_intensity
        + structural * weights.structural
    )


def change_category(unrounded_magnitude: Column) -> Column:
    """``Major`` from 0.8, ``Substantial`` from 0.6, ``Moderate`` from 0.4, ``Minor`` from 0.2, else ``Minimal``."""
    expr = None
    for bound, name in CATEGORY_BOUNDS:
        cond = unrounded_magnitude >= bound
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_CATEGORY))


def score_columns(
    distance: Column, len_a: Column, len_b: Column, lines_a: Column, lines_b: Column,
    signed_lines: Column, changed_lines: Column, abs_delta_sum: Column,
    weights: MagnitudeWeights = MagnitudeWeights(),
) -> dict[str, Column]:
    """The five rounded scores, the rounded magnitude and the category of the unrounded magnitude."""
    sim = similarity(distance)
    ratio = char_change_ratio(len_a, len_b)
    dens = diff_density(signed_lines, lines_a, lines_b)
    inten = keyword_intensity(abs_delta_sum)
    struct = structural_score(changed_lines, lines_a, lines_b)
    mag = magnitude(sim, ratio, dens, inten, struct, weights)
    return {
        "similarity_score": round4(sim),
        "char_change_ratio": round4(ratio),
        "diff_density": round4(dens),
        "keyword_intensity": round4(inten),
        "structural_score": round4(struct),
        "magnitude_score": round4(mag),
        "change_category": change_category(mag),
    }
