"""Drift detection over time, using fixed bins derived from the baseline.

Exact distances need every value, whereas counts per time window and bin are additive, so they are
the only state a stream has to keep. Numeric columns are binned by the baseline's deciles; each text
value gets its own bin. Scores are Jensen-Shannon distances between the binned distributions.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array, literal
from holdfast.operators.distances import JENSEN_SHANNON
from holdfast.operators.drift import dataset_drift_aggregates, with_distance_drift_flag
from holdfast.operators.frames import (
    derive,
    column_name_expr,
    project,
    unpivot_values,
    summarize,
)
from holdfast.operators.quantiles import empirical_distributions, nearest_rank_quantile

# Maps each numeric column to its inner bin edges, and each text column to None.
Edges = Mapping[str, Sequence[float] | None]

# A bin label is the bin index, "=" followed by the text value, or "unseen".
BIN = ["column_name", "bin"]
_UNSEEN_BIN = "unseen"


def decile_edges(
    baseline: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> Edges:
    """Return the exact deciles of each numeric column. Columns without values have no edges."""
    edges = {**{name: [] for name in numbers}, **dict.fromkeys(texts)}
    if numbers:
        deciles_expr = array(
            nearest_rank_quantile(Fraction(decile, 10)) for decile in range(1, 10)
        )
        for row in summarize(
            empirical_distributions(baseline, numbers),
            ["column_no"],
            edges=deciles_expr,
        ).collect():
            edges[numbers[row.column_no]] = row.edges
    return edges


def assign_bins(df: DataFrame, edges: Edges, *passthrough_columns: str) -> DataFrame:
    """Return one row per input row and ``column_name``, with its ``bin`` label. Null values get a null bin."""
    numeric_columns = [name for name in edges if edges[name] is not None]
    text_columns = [name for name in edges if edges[name] is None]
    edges_by_position = zip_longest(
        *(edges[name] for name in numeric_columns), fillvalue=math.inf
    )
    bin_index_expr = " + ".join(
        [
            "0",
            *(
                f"int(value > get({literal(bounds)}, column_no))"
                for bounds in edges_by_position
            ),
        ]
    )
    return project(
        unpivot_values(df, numeric_columns, text_columns, *passthrough_columns),
        *passthrough_columns,
        column_name=column_name_expr([*numeric_columns, *text_columns]),
        bin=f"IF(value IS NULL, concat('=', category), string({bin_index_expr}))",
    )


def count_baseline_bins(baseline: DataFrame, edges: Edges) -> DataFrame:
    """Count the baseline values in each bin, as ``in_baseline``."""
    return summarize(assign_bins(baseline, edges).dropna(), BIN, in_baseline="count(*)")


def _compute_drift_scores(
    counts: DataFrame, baseline: DataFrame, period_column: str
) -> DataFrame:
    """Score drift per period and column from bin counts (``in_current``) and column totals (``current_count``)."""
    # Small enough to broadcast: one row per column.
    totals_df = F.broadcast(
        summarize(baseline, ["column_name"], baseline_count="sum(in_baseline)")
    )
    joined_df = counts.join(baseline, BIN, "left").join(
        totals_df, "column_name", "left"
    )
    scores_df = summarize(
        joined_df.fillna(0, "in_baseline"),
        [period_column, "column_name"],
        current_count="max(current_count)",
        score=JENSEN_SHANNON,
    )
    return with_distance_drift_flag(scores_df)


def merge_unseen_bins(
    rows: DataFrame, baseline: DataFrame, join_keys: Sequence[str] = BIN
) -> DataFrame:
    """Relabel all bins missing from the baseline as unseen. Merging their counts does not affect drift scores."""
    merged_bin_expr = (
        f"IF(bin IS NOT NULL AND in_baseline IS NULL, {literal(_UNSEEN_BIN)}, bin)"
    )
    return derive(
        rows.join(baseline, list(join_keys), "left"), bin=merged_bin_expr
    ).drop("in_baseline")


def _merge_unseen_bin_counts(
    counts: DataFrame, baseline: DataFrame, period_column: str
) -> DataFrame:
    merged_df = merge_unseen_bins(counts.dropna(subset="bin"), baseline)
    return summarize(merged_df, [period_column, *BIN], in_current="sum(in_current)")


def _with_column_totals(counts: DataFrame, period_column: str) -> DataFrame:
    return derive(
        counts,
        current_count=f"sum(in_current) OVER (PARTITION BY {period_column}, column_name)",
    )


def compute_window_drift(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the drift score and flag per ``window_start`` and column from the windowed bin counts."""
    merged_df = _merge_unseen_bin_counts(counts, baseline, "window_start")
    return _compute_drift_scores(
        _with_column_totals(merged_df, "window_start"), baseline, "window_start"
    )


def cumulative_verdicts(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Evaluate dataset-level drift over all data logged before each ``window_end``, returned as ``checked_at``."""
    # Every log line is counted once per column, including null values.
    column_counts_df = summarize(
        counts, ["window_end", "column_name"], lines="sum(in_current)"
    )
    # These unpartitioned windows process one row per check, so their input grows with time, not traffic.
    checks_df = project(
        summarize(column_counts_df, ["window_end"], lines="max(lines)"),
        "window_end",
        check_no="row_number() OVER (ORDER BY window_end)",
        last_check_no="int(count(*) OVER ())",
        line_count="sum(lines) OVER (ORDER BY window_end)",
    )
    bin_counts_df = _merge_unseen_bin_counts(counts, baseline, "window_end").join(
        checks_df, "window_end"
    )
    bin_window = "OVER (PARTITION BY column_name, bin ORDER BY check_no)"
    running_totals_df = derive(
        bin_counts_df,
        in_current=f"sum(in_current) {bin_window}",
        holds_until=f"coalesce(lead(check_no) {bin_window} - 1, last_check_no)",
    )
    forward_filled_df = project(
        running_totals_df,
        *BIN,
        "in_current",
        check_no="explode(sequence(check_no, holds_until))",
    )
    scores_df = _compute_drift_scores(
        _with_column_totals(forward_filled_df, "check_no"), baseline, "check_no"
    )
    drift_aggregates = dataset_drift_aggregates()
    return summarize(
        checks_df.withColumnRenamed("window_end", "checked_at").join(
            scores_df, "check_no", "left"
        ),
        ["checked_at", "line_count"],
        scored_columns="int(count(drifted))",
        drifted_count="int(count_if(drifted))",
        drift_share=drift_aggregates["drift_share"],
        max_score="max(score)",
        dataset_drift=drift_aggregates["dataset_drift"],
    )
