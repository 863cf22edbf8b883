"""Normalization of measures with different units into comparable scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

# A measure whose range within its group is below this threshold is treated as constant.
_MIN_SPAN = 1e-6


@dataclass(frozen=True)
class ScoreComponent:
    """A weighted measure in a composite score. If ``inverted``, lower values score higher."""

    column: str
    weight: float = 1.0
    inverted: bool = False


def compute_component_ranges(
    df: DataFrame, group_cols: Sequence[str], components: Sequence[ScoreComponent]
) -> DataFrame:
    """Compute the minimum and range (max - min) of each component per group."""
    return df.groupBy(*group_cols).agg(
        *(expr(f"min({c.column}) AS least_{c.column}") for c in components),
        *(
            expr(f"max({c.column}) - min({c.column}) AS span_{c.column}")
            for c in components
        ),
    )


def blend_score_components(components: Sequence[ScoreComponent]) -> dict[str, Column]:
    """Build the ``pillars_used`` (non-null component count) and ``score`` (0 to 100) columns.

    Expects rows joined to the output of :func:`compute_component_ranges`. Each component is
    min-max scaled within its group, and a constant component scales to 0.5. Null components are
    excluded from the weighted mean rather than given the lowest score.
    """
    weighted_terms, weights = [], []
    for component in components:
        name = component.column
        scaled = (
            f"if(span_{name} < {_MIN_SPAN}, 0.5, ({name} - least_{name}) / span_{name})"
        )
        component_score = f"1 - {scaled}" if component.inverted else scaled
        weighted_terms.append(
            f"if({name} IS NULL, 0, {float(component.weight)}D * ({component_score}))"
        )
        weights.append(f"if({name} IS NULL, 0, {float(component.weight)}D)")
    return {
        "pillars_used": expr(
            " + ".join(f"int({c.column} IS NOT NULL)" for c in components)
        ),
        "score": expr(
            f"100 * try_divide({' + '.join(weighted_terms)}, {' + '.join(weights)})"
        ),
    }


@dataclass(frozen=True)
class ToleranceRange:
    """A crop's absolute tolerance limits and the optimal range within them."""

    least: float
    best_from: float
    best_to: float
    greatest: float

    def suitability(self, value_col: str) -> Column:
        """Return 1 in the optimal range, falling linearly to 0 at the limits; null stays null."""
        rising = (col(value_col) - self.least) / (self.best_from - self.least)
        falling = (self.greatest - col(value_col)) / (self.greatest - self.best_to)
        clamped = F.greatest(F.least(rising, falling, lit(1.0)), lit(0.0))
        return when(isnotnull(value_col), clamped)
