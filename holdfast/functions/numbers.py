"""Numeric expressions that tolerate null and invalid values."""

from holdfast.functions.sql import literal

# Added to every denominator so that 0 / 0 evaluates to 0 and ratios stay finite.
EPSILON = 1e-6


def ratio(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, {denominator} + {literal(EPSILON)})"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower_bound = literal(low)
    upper_bound = literal(high)
    return (
        f"CASE WHEN {value} < {lower_bound} THEN {lower_bound} "
        f"WHEN {value} > {upper_bound} THEN {upper_bound} ELSE {value} END"
    )


def to_number(value: str, default: float | None = None) -> str:
    """Cast a value to double, using ``default`` if it is null, NaN or non-numeric."""
    number = f"nanvl(try_cast({value} AS double), NULL)"
    return (
        number if default is None else f"coalesce({number}, {literal(float(default))})"
    )
