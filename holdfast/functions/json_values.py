"""Strict parsing of JSON objects.

Spark's typed JSON reader coerces numbers to strings and cannot distinguish a missing field from
a null one. Fields are therefore parsed as variants first, then validated individually.
"""

from holdfast.functions.sql import to_ddl, literal
from holdfast.schemas import Schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_text"
_FRACTION = r"\.0*+[1-9]\d*+\z"
_QUOTED_NUMBER = r'\A"([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"\z'


def sentinel_for(text: str) -> str:
    """Build a sentinel from the input's cryptographic hash, so that the input cannot contain it."""
    return f"sha2({text}, 256)"


def parse_with_sentinel(text: str, sentinel: str, fields: Schema) -> str:
    """Parse a JSON string for :func:`extract_single_object`.

    Spark stops parsing after the first value and ignores trailing content. To detect this, a
    sentinel is appended, which the parser reaches only if there is no trailing content.
    """
    wrapped_json = (
        f"""concat('[', {text}, ',{{"{_END_MARKER}":"', {sentinel}, '"}}]')"""
    )
    schema = f"array<struct<{to_ddl({**fields, _END_MARKER: 'string'})}>>"
    return (
        f"from_json({wrapped_json}, {literal(schema)}, {literal(_STRICT_JSON_OPTIONS)})"
    )


def extract_single_object(parsed: str, sentinel: str) -> str:
    """Extract the struct parsed by :func:`parse_with_sentinel`, or null if the input was not exactly one object."""
    is_single_object = (
        f"array_size({parsed}) = 2 AND get({parsed}, 1).{_END_MARKER} = {sentinel}"
    )
    return f"IF({is_single_object}, get({parsed}, 0), NULL)"


def keys_if_nested(text: str) -> str:
    """Return an object's keys if it may contain a nested object, else an empty array to avoid reparsing.

    A nested object with duplicate keys cannot be parsed as a variant, so the key list is the only
    way to distinguish it from a missing field.
    """
    return f"coalesce(IF(locate('{{', {text}, instr({text}, '{{') + 1) > 0, json_object_keys({text}), NULL), array())"


def text_value(variant: str) -> str:
    """Return the variant's value if it is a JSON string, else null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def unquote_number(token: str) -> str:
    """Strip the quotes from a JSON token that is a quoted number."""
    unquoted = f"regexp_extract({token}, {literal(_QUOTED_NUMBER)}, 1)"
    return f"""IF(startswith({token}, '"'), {unquoted}, {token})"""


def finite_number(token: str) -> str:
    """Cast a JSON token to double if it is a finite number, else null."""
    number = f"try_cast({token} AS double)"
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def whole_number(token: str) -> str:
    """Cast a JSON token to bigint if it is a 64-bit integer (including 5.0 and 5e0), else null."""
    as_decimal = "try_cast(token AS decimal(38, 18))"
    is_integer = f"{as_decimal} % 1 = 0 AND try_cast(token AS double) % 1 = 0 AND NOT token RLIKE {literal(_FRACTION)}"
    # Spark interprets lambdas, so wrapping this rare case in one keeps it out of the generated code.
    fallback = f"transform(array({token}), token -> IF({is_integer}, try_cast({as_decimal} AS bigint), NULL))[0]"
    return f"coalesce(try_cast({token} AS bigint), {fallback})"
