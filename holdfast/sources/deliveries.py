"""Parse CSV deliveries captured as a table with one row per line of text.

The table has the columns ``source_name``, ``file_name``, ``line_no`` (1 is the header) and ``line``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from holdfast import files
from holdfast.functions.sql import literal, quote_all
from holdfast.operators.frames import union_by_name, derive, project, summarize
from holdfast.operators.joins import join_lookup, text_row_equivalents
from holdfast.schemas import SOURCE_TABLES
from holdfast.sources import csv_files

LINES_PER_PART = 250_000

_FILE_KEY_COLUMNS = ["source_name", "file_name"]
_HEADER_TRIM_CHARS = literal(' \t"\ufeff')


def _filter_by_sources(lines: DataFrame, sources: Iterable[str]) -> DataFrame:
    return lines.filter(f"source_name IN ({', '.join(map(literal, sources))})")


def validate_delivery(
    lines: DataFrame, sources: Sequence[str], exact_headers: bool = True
) -> DataFrame:
    """Parse and validate the lines of the given sources with :func:`csv_files.validate_lines`.

    Each line is joined to its file's header, so lines are scanned once even when headers differ. Headers
    and empty lines are dropped. If ``exact_headers`` is false, a file with a mismatched header is validated
    against its own columns instead of raising. A file with no line 1 uses its table's column order.
    """
    source_lines = _filter_by_sources(lines, sources)
    expected_names = f"{literal({source: list(SOURCE_TABLES[source]) for source in sources})}[source_name]"
    names_expr = f"transform({csv_files.split_fields('line')}, name -> lower(btrim(name, {_HEADER_TRIM_CHARS})))"
    headers = summarize(
        source_lines.filter("line_no = 1"),
        _FILE_KEY_COLUMNS,
        line="min_by(line, line_id)",
    )
    headers = project(headers, *_FILE_KEY_COLUMNS, _names=names_expr)
    mismatch_expr = f"IF(array_sort(_names) = array_sort({expected_names}), NULL, struct({quote_all(headers.columns)}))"
    header_text = "concat_ws(',', file_name, _names)"
    size_estimate, mismatch = summarize(
        headers, weight=text_row_equivalents(header_text), wrong=f"min({mismatch_expr})"
    ).first()
    if exact_headers and mismatch:
        source, file_name, actual_names = mismatch
        csv_files.require_columns(
            csv_files.normalize_names(actual_names), SOURCE_TABLES[source], file_name
        )

    rows = join_lookup(
        source_lines.filter("line_no != 1 AND line != ''"),
        headers,
        _FILE_KEY_COLUMNS,
        size_estimate,
        "left",
    )
    schema = {
        name: data_type
        for source in sources
        for name, data_type in SOURCE_TABLES[source].items()
    }
    return csv_files.validate_lines(
        derive(rows, _names=f"coalesce(_names, {expected_names})"), "_names", schema
    ).drop("_names")


def get_accepted_delivery_rows(lines: DataFrame, source: str) -> DataFrame:
    """Return the accepted rows of one source, with their ``line_id``, ``file_name`` and ``line_no``."""
    validated_df = validate_delivery(lines, [source])
    return csv_files.select_accepted_rows(
        validated_df, SOURCE_TABLES[source], "line_id", "file_name", "line_no"
    )


def get_rejected_delivery_lines(lines: DataFrame) -> DataFrame:
    """Return the location and rejection reason of every line that ingestion would reject."""
    validated_df = validate_delivery(lines, list(SOURCE_TABLES), exact_headers=False)
    return csv_files.rejected_lines(
        validated_df, "line_id", *_FILE_KEY_COLUMNS, "line_no"
    )


def compute_file_digests(delivery_df: DataFrame) -> DataFrame:
    """Compute an order-independent ``digest`` of each delivered file's numbered lines or rows.

    ``line_id`` is excluded from the hash because a redelivered file gets new IDs.
    """
    row_hash = f"xxhash64(to_json(struct({quote_all(sorted(set(delivery_df.columns) - {'line_id'}))})))"
    group_keys = [name for name in _FILE_KEY_COLUMNS if name in delivery_df.columns]
    return summarize(
        delivery_df,
        group_keys,
        digest=f"concat_ws(':', count(*), sum(CAST({row_hash} AS decimal(28, 0))))",
    )


def unpack_delivery(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> dict[str, str]:
    """Write the delivery to a new directory as CSV files and return the path of each source.

    Large files are split into parts, each with a copy of the header and written by its own task.
    """
    chunked_df = derive(
        _filter_by_sources(lines, SOURCE_TABLES),
        part=f"(line_no - 1) div {lines_per_part}",
    )
    later_parts = project(
        chunked_df.filter("part > 0"), *_FILE_KEY_COLUMNS, "part"
    ).distinct()
    header_copies = (
        chunked_df.filter("line_no = 1")
        .drop("part")
        .join(later_parts, _FILE_KEY_COLUMNS)
    )
    part_keys = [*_FILE_KEY_COLUMNS, "part"]
    sorted_df = (
        union_by_name([chunked_df, header_copies])
        .repartition(*part_keys)
        .sortWithinPartitions(*part_keys, "line_no")
    )
    project(sorted_df, *part_keys, "line").write.partitionBy(*part_keys).text(folder)
    return {
        source: files.join(folder, f"source_name={source}") for source in SOURCE_TABLES
    }
