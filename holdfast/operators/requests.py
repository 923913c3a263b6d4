"""Scoring request validation. All transformations are stateless and support batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.functions.json_values import keys_if_nested
from holdfast.functions.sql import array, case_when, literal, quote, struct
from holdfast.operators.frames import derive, derive_without_pushdown
from holdfast.operators.json_records import (
    PARSED_OBJECT,
    extract_typed_fields,
    parse_json_object,
)
from holdfast.schemas import REQUEST_DEFAULTS, REQUEST_FIELDS, Schema

BODY_COLUMN = "body"

IS_ACCEPTED = "array_size(errors) = 0"
IS_MALFORMED = "get(errors, 0).error <=> 'not_an_object'"


def validate_requests(
    requests: DataFrame,
    fields: Schema = REQUEST_FIELDS,
    defaults: Mapping[str, object] = REQUEST_DEFAULTS,
) -> DataFrame:
    """Parse each JSON ``body`` into typed columns and add an ``errors`` array of all validation errors.

    Field names must match exactly and unknown fields are ignored. An absent field uses its default,
    or is reported as ``missing`` if it has none. String fields accept only strings, and numeric
    fields also accept quoted numbers; anything else, including null, is reported as ``wrong_type``.
    Value ranges are not validated. The raw body is retained only for rejected requests.
    """
    parsed_df = parse_json_object(
        requests, BODY_COLUMN, dict.fromkeys(fields, "variant")
    )
    typed_df = extract_typed_fields(
        derive_without_pushdown(parsed_df, _keys=keys_if_nested(BODY_COLUMN)),
        PARSED_OBJECT,
        fields,
        quoted_numbers=True,
    )

    value_exprs, field_errors = {}, []
    for name in fields:
        is_absent = f"{PARSED_OBJECT}.{quote(name)} IS NULL AND NOT array_contains(_keys, {literal(name)})"
        value_exprs[name] = (
            f"IF({is_absent}, {literal(defaults.get(name))}, {quote(name)})"
        )
        cases = [
            (is_absent, None if name in defaults else "missing"),
            (f"{quote(name)} IS NULL", "wrong_type"),
        ]
        field_errors.append(struct(field_name=literal(name), error=case_when(cases)))
    parse_errors = array(
        [struct(field_name=literal(BODY_COLUMN), error="'not_an_object'")]
    )
    errors = f"IF({PARSED_OBJECT} IS NULL, {parse_errors}, filter({array(field_errors)}, f -> f.error IS NOT NULL))"
    validated_df = derive_without_pushdown(typed_df, **value_exprs, errors=errors).drop(
        PARSED_OBJECT, "_keys"
    )
    return derive(
        validated_df, **{BODY_COLUMN: f"IF({IS_ACCEPTED}, NULL, {BODY_COLUMN})"}
    )


def accepted_requests(validated_df: DataFrame) -> DataFrame:
    """Return the typed records of requests that passed validation."""
    return validated_df.filter(IS_ACCEPTED).drop(BODY_COLUMN, "errors")


def rejected_requests(
    validated_df: DataFrame, fields: Schema = REQUEST_FIELDS
) -> DataFrame:
    """Return requests that failed validation, with their raw body and errors."""
    return validated_df.filter(f"NOT {IS_ACCEPTED}").drop(*fields)
