"""Serialization and parsing of the prediction log: one JSON line per prediction and its request."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from holdfast.functions.churn import predicts_churn
from holdfast.functions.dates import parse_timestamp
from holdfast.functions.sql import to_ddl, literal, struct
from holdfast.operators.frames import derive_without_pushdown, project
from holdfast.operators.json_records import (
    PARSED_OBJECT,
    extract_typed_fields,
    parse_json_object,
)
from holdfast.schemas import REQUEST_FIELDS

LINE_COLUMN = "line"

_PREDICTION_FIELDS = {
    "timestamp": "string",
    "prediction_prob": "double",
    "prediction_class": "bigint",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def to_log_lines(
    df: DataFrame, timestamp: str, request: str, probability: str
) -> DataFrame:
    """Serialize each row's timestamp, request struct and probability into a JSON ``line``."""
    record = struct(
        timestamp=timestamp,
        input=request,
        prediction_prob=probability,
        prediction_class=f"int({predicts_churn(probability)})",
    )
    return project(df, **{LINE_COLUMN: f"to_json({record}, {literal(_WRITE_OPTIONS)})"})


def flatten(lines: DataFrame, fields: Iterable[str] = REQUEST_FIELDS) -> DataFrame:
    """Replace each valid ``line`` with ``logged_at``, the request fields and the prediction.

    A line is valid if it is a JSON object with an ``input`` object and a numeric probability;
    all others are dropped. Missing or wrongly typed values become null. Parsing is the main
    cost, so pass only the ``fields`` you need. Supports streaming DataFrames.
    """
    passthrough_columns = [name for name in lines.columns if name != LINE_COLUMN]
    input_types = {name: REQUEST_FIELDS[name] for name in fields}
    schema = {
        **dict.fromkeys(_PREDICTION_FIELDS, "variant"),
        "input": f"struct<{to_ddl(dict.fromkeys(input_types, 'variant'))}>",
    }
    parsed = extract_typed_fields(
        parse_json_object(lines, LINE_COLUMN, schema), PARSED_OBJECT, _PREDICTION_FIELDS
    )
    predictions = derive_without_pushdown(
        parsed,
        _input=f"{PARSED_OBJECT}.input",
        logged_at=parse_timestamp("timestamp"),
        prediction_prob="prediction_prob",
        prediction_class="try_cast(prediction_class AS int)",
    )
    valid_rows = predictions.filter(
        "_input IS NOT NULL AND prediction_prob IS NOT NULL"
    )
    typed = extract_typed_fields(valid_rows, "_input", input_types)
    return project(
        typed,
        *passthrough_columns,
        "logged_at",
        *input_types,
        "prediction_prob",
        "prediction_class",
    )
