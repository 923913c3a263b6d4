"""Read delivered CSV files with a declared schema, without silently dropping malformed lines.

Lines are read as text because Spark's CSV reader skips whitespace-only lines. Fields are split
before they are cast, so a rejected line can report which column is invalid.
"""

import csv
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.sql import case_when, literal, quote
from holdfast.operators.frames import (
    union_by_name,
    derive,
    derive_without_pushdown,
    project,
    summarize,
)
from holdfast.schemas import KEY, Schema

IS_REJECTED = "reason IS NOT NULL"

_INTEGER_PATTERN = literal(r"\A *[+-]?\d+ *\z")
_DECIMAL_PATTERN = literal(r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z")
_FIELD_WITH_DELIMITER_PATTERN = literal(r'("(?:[^"]++|"")*+"(?=,)|[^,]*+),')
_QUOTED_FIELD_PATTERN = literal(r'\A"(?:[^"]++|"")*+"\z')
# Fields matching these patterns need no further regex check: they cast to null if and only if invalid for their type.
_UNQUOTED_FIELD_PATTERNS = {
    "string": r'[^,"]*',
    "bigint": r"-?\d*",
    "double": r"-?\d{0,18}(?:\.\d+)?",
}
_HEADER = "header"
_HEADER_READER_THREADS = 32


class HeaderError(ValueError):
    """Raised when a file's header does not match its table's columns."""


def normalize_names(names: Sequence[str]) -> list[str]:
    """Trim and lowercase column names, raising ``HeaderError`` if the result has duplicates."""
    normalized = [name.strip().lower() for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise HeaderError(
            f"Column names collide once trimmed and lower-cased: {duplicates}"
        )
    return normalized


def parse_header(header: str) -> tuple[str, ...]:
    """Parse a header line into normalized column names."""
    return tuple(
        normalize_names(
            next(csv.reader([header.removeprefix("\ufeff")], skipinitialspace=True))
        )
    )


def require_columns(names: Sequence[str], schema: Schema, file_name: str) -> None:
    """Raise ``HeaderError`` unless the header has exactly the schema's columns, in any order."""
    if set(names) != set(schema):
        raise HeaderError(
            f"{file_name} has the columns {list(names)}, but should have {list(schema)}"
        )


def split_fields(line: str) -> str:
    """Build SQL that splits a line into an array of fields. Quotes inside a quoted field are escaped by doubling."""
    unquoted = f"""IF(field RLIKE {_QUOTED_FIELD_PATTERN}, replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    quoted_split = f"transform(regexp_extract_all(concat({line}, ','), {_FIELD_WITH_DELIMITER_PATTERN}), field -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quoted_split}, split({line}, ','))"""


def _is_valid_for_type(field: str, data_type: str) -> str:
    return {
        "string": f"{field} != ''",
        "bigint": f"({field} RLIKE {_INTEGER_PATTERN} AND try_cast({field} AS bigint) IS NOT NULL)",
        "double": f"({field} RLIKE {_DECIMAL_PATTERN} AND abs(try_cast({field} AS double)) < double('inf'))",
    }[data_type]


def validate_lines(lines: DataFrame, names_expr: str, schema: Schema) -> DataFrame:
    """Parse each ``line`` into the schema's typed columns and add a rejection ``reason``, null if valid.

    ``names_expr`` is a SQL expression for the column names in the line's header. The reason is ``field_count``, or
    ``bad_value`` with the first invalid column in ``column_name``. Columns not in the schema are validated as integers.
    """
    raw_cols = {name: f"_text_{i}" for i, name in enumerate(schema)}
    raw_exprs = {
        raw: f"get(_fields, int(array_position({names_expr}, {literal(n)})) - 1)"
        for n, raw in raw_cols.items()
    }
    casts = {
        n: f"IF({_is_valid_for_type(raw, schema[n])}, try_cast({raw} AS {schema[n]}), NULL)"
        for n, raw in raw_cols.items()
    }
    # Extract each field once. Repeating the lookup in every check would generate a method too large for the JVM to compile.
    raw_df = derive(
        derive_without_pushdown(lines, _fields=split_fields("line")), **raw_exprs
    )
    typed_df = derive_without_pushdown(raw_df, **casts).drop(*raw_exprs)

    # The invalid-column search is interpreted (no codegen), so run it only when a non-empty field has no typed value.
    non_null_count = " + ".join(f"int({quote(name)} IS NOT NULL)" for name in schema)
    cases = " ".join(
        f"WHEN {literal(name)} THEN {_is_valid_for_type('_fields[no]', dtype)}"
        for name, dtype in schema.items()
    )
    is_invalid = f"_fields[no] != '' AND NOT CASE name {cases} ELSE {_is_valid_for_type('_fields[no]', 'bigint')} END"
    has_all_fields = f"size(_fields) = size({names_expr})"
    has_unparsed_field = (
        f"{has_all_fields} AND {non_null_count} < size(array_remove(_fields, ''))"
    )
    first_invalid = f"get(filter({names_expr}, (name, no) -> {is_invalid}), 0)"
    flagged_df = derive_without_pushdown(
        typed_df, column_name=f"IF({has_unparsed_field}, {first_invalid}, NULL)"
    )
    return _with_rejection_reason(flagged_df, has_all_fields)


def _validate_fixed_order_lines(
    lines: DataFrame, names: Sequence[str], schema: Schema
) -> DataFrame:
    """Validate like :func:`validate_lines`, when every line has the schema's columns in the order of ``names``.

    With a known column order, a single regex validates all fields of a plain unquoted line, each field is
    cast once, and the invalid-column search runs in generated code.
    """
    plain_line_pattern = literal(
        rf"\A{','.join(_UNQUOTED_FIELD_PATTERNS[schema[name]] for name in names)}\z"
    )
    raw_exprs = {name: f"get(_fields, {i})" for i, name in enumerate(names)}

    def cast_field(field: str, data_type: str) -> str:
        has_valid_format = (
            f"{field} RLIKE {_INTEGER_PATTERN}"
            if data_type == "bigint"
            else _is_valid_for_type(field, data_type)
        )
        return f"IF({field} != '' AND (_plain OR {has_valid_format}), try_cast({field} AS {data_type}), NULL)"

    split_df = derive(
        lines, _fields=split_fields("line"), _plain=f"line RLIKE {plain_line_pattern}"
    )
    typed_df = derive(
        split_df,
        **{
            name: cast_field(raw_exprs[name], data_type)
            for name, data_type in schema.items()
        },
    )
    has_all_fields = f"size(_fields) = {len(names)}"
    first_invalid = case_when(
        [
            (f"{quote(name)} IS NULL AND {raw} != ''", name)
            for name, raw in raw_exprs.items()
        ]
    )
    flagged_df = derive_without_pushdown(
        typed_df, column_name=f"IF({has_all_fields}, {first_invalid}, NULL)"
    )
    return _with_rejection_reason(flagged_df, has_all_fields).drop("_plain")


def _with_rejection_reason(flagged_df: DataFrame, has_all_fields: str) -> DataFrame:
    reason = case_when(
        [
            (f"NOT {has_all_fields}", "field_count"),
            ("column_name IS NOT NULL", "bad_value"),
        ]
    )
    return derive(flagged_df, reason=reason).drop("_fields")


def infer_schema(
    spark: SparkSession, path: str, string_columns: Collection[str] = (KEY, "gender")
) -> Schema:
    """Infer a schema for :func:`read_csv` when none is declared. This scans every file.

    A single invalid value makes the whole column a string, which is why ingestion declares its schemas.
    """
    names, types = zip(
        *spark.read.csv(path, header=True, inferSchema=True, escape='"').dtypes
    )
    numeric_types = {"int": "bigint", "bigint": "bigint", "double": "double"}
    return {
        name: (
            "string"
            if name in string_columns
            else numeric_types.get(data_type, "string")
        )
        for name, data_type in zip(normalize_names(names), types)
    }


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read and validate the lines of a CSV file, directory or glob. Only empty lines are skipped.

    Each file's header determines its column order. Only headers are read eagerly, so a missing
    source or invalid header raises before any data is scanned. Header rows are marked as
    rejected; use :func:`drop_header_rows` to remove them.
    """
    paths = sorted(
        file.path for file in files.list_data_files(spark, path) if file.size
    )
    if not paths:
        raise FileNotFoundError(f"There are no CSV files at {path}")
    layouts = defaultdict(dict)
    with ThreadPoolExecutor(min(_HEADER_READER_THREADS, len(paths))) as pool:
        for file, header in zip(
            paths, pool.map(partial(files.first_line, spark), paths)
        ):
            names = parse_header(header or "")
            require_columns(names, schema, file)
            layouts[names][files.escape_glob(file)] = header.removeprefix("\ufeff")

    def read_layout(names: Sequence[str], headers: dict[str, str]) -> DataFrame:
        lines = project(
            spark.read.text(list(headers)),
            file_name="_metadata.file_path",
            line="value",
        )
        is_header = (
            f"line IN ({', '.join(map(literal, sorted(set(headers.values()))))})"
        )
        validated_df = _validate_fixed_order_lines(
            lines.filter("line != ''"), names, schema
        )
        return derive(
            validated_df, reason=f"IF({is_header}, {literal(_HEADER)}, reason)"
        )

    return union_by_name(read_layout(*layout) for layout in layouts.items())


def drop_header_rows(rejected_df: DataFrame) -> DataFrame:
    """Drop one header per file from the lines rejected by :func:`read_csv`. Duplicate headers become ``bad_value``."""
    is_header = f"reason = {literal(_HEADER)}"
    headers = summarize(
        rejected_df.filter(is_header),
        ["file_name", "column_name"],
        line="min(line)",
        lines="count(*)",
    )
    duplicate_headers = derive(
        headers, reason="explode(array_repeat('bad_value', int(lines - 1)))"
    ).drop("lines")
    return union_by_name([rejected_df.filter(f"NOT {is_header}"), duplicate_headers])


def select_accepted_rows(
    validated_df: DataFrame, schema: Schema, *extra_columns: str
) -> DataFrame:
    return project(validated_df.filter(f"NOT ({IS_REJECTED})"), *schema, *extra_columns)


def rejected_lines(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    return project(
        validated_df.filter(IS_REJECTED), *extra_columns, "reason", "column_name"
    )
