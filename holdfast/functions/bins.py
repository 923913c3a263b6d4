"""Binning of numeric values."""

from collections.abc import Sequence

from holdfast.functions.sql import case_when, literal

# Age bin edges and labels. Bins are left-closed, so 18 falls in "19-25".
AGE_EDGES = (0, 18, 25, 35, 50, 101)
AGE_GROUPS = ("0-18", "19-25", "26-35", "36-50", "51-100")

# Padding that extends equal-width bins beyond the data, as a fraction of its range.
EDGE_MARGIN = 0.001


def age_group(age: str) -> str:
    conditions = (
        f"{age} >= {low} AND {age} < {high}"
        for low, high in zip(AGE_EDGES, AGE_EDGES[1:])
    )
    return case_when(zip(conditions, AGE_GROUPS), "Unknown")


def cut(
    value: str, inner_edges: Sequence[float], labels: Sequence[object] | None = None
) -> str:
    """Map a value to its zero-based bin index, or to its label if labels are given. Nulls are preserved.

    Bins are right-closed, and the first and last bins are unbounded.
    """
    labels = range(len(inner_edges) + 1) if labels is None else labels
    conditions = [f"{value} <= {literal(edge)}" for edge in inner_edges]
    return case_when(zip([*conditions, f"{value} IS NOT NULL"], labels, strict=True))


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Compute edges for right-closed, equal-width bins, padded so that ``low`` is included."""
    if low == high:
        margin = EDGE_MARGIN * (abs(low) or 1)
        low, high = low - margin, high + margin
        first_edge = low
    else:
        first_edge = low - EDGE_MARGIN * (high - low)
    width = (high - low) / num_bins
    return [first_edge, *(low + i * width for i in range(1, num_bins)), high]
