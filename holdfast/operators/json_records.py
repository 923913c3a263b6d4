"""Parse untrusted JSON strings into typed columns."""

from pyspark.sql import DataFrame

from holdfast.functions import json_values
from holdfast.functions.sql import quote
from holdfast.operators.frames import (
    derive,
    derive_without_pushdown,
    break_codegen_stage,
)
from holdfast.schemas import Schema

PARSED_OBJECT = "_object"


def parse_json_object(df: DataFrame, json_col: str, fields: Schema) -> DataFrame:
    """Parse ``json_col`` into the struct ``_object``, which is null unless the input is a single JSON object."""
    with_sentinel = derive_without_pushdown(
        df, _seal=json_values.sentinel_for(quote(json_col))
    )
    parsed = derive_without_pushdown(
        with_sentinel,
        **{
            PARSED_OBJECT: json_values.parse_with_sentinel(
                quote(json_col), "_seal", fields
            )
        },
    )
    return derive(
        parsed,
        **{PARSED_OBJECT: json_values.extract_single_object(PARSED_OBJECT, "_seal")},
    ).drop("_seal")


def extract_typed_fields(
    df: DataFrame, struct_col: str, fields: Schema, quoted_numbers: bool = False
) -> DataFrame:
    """Add a typed column for each variant field in ``struct_col``. Type mismatches become null."""
    token_exprs, numeric_exprs = {}, {}
    for name, data_type in fields.items():
        variant = f"{struct_col}.{quote(name)}"
        if data_type == "string":
            token_exprs[name] = json_values.text_value(variant)
        else:
            convert = (
                json_values.finite_number
                if data_type == "double"
                else json_values.whole_number
            )
            token_exprs[name], numeric_exprs[name] = f"to_json({variant})", convert(
                quote(name)
            )
    df = break_codegen_stage(derive(df, **token_exprs))
    if quoted_numbers:
        df = break_codegen_stage(
            derive(
                df,
                **{
                    name: json_values.unquote_number(quote(name))
                    for name in numeric_exprs
                },
            )
        )
    return derive(df, **numeric_exprs)
