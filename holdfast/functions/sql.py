"""Render identifiers and Python values as Spark SQL strings."""

import math
from collections.abc import Iterable, Mapping
from datetime import date

from holdfast.schemas import Schema

# Also escape the dollar sign, since Spark applies ${...} variable substitution inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in schema.items())


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Floats, sequences and mappings become doubles, arrays and maps."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for item in value.items() for part in item)})"
    if isinstance(value, Iterable):
        return array(map(literal, value))
    raise TypeError(f"No SQL literal for {value!r}")


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def case_when(cases: Iterable[tuple[str, object]], otherwise: object = None) -> str:
    """Build a CASE expression that returns the value for the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )
