"""Drift detection between production traffic and a model's training data.

Functions that take ``predictions`` scan it more than once, so the parsed log should be persisted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import significance
from holdfast.functions.churn import predicts_churn
from holdfast.functions.dates import utc_date
from holdfast.functions.numbers import to_number
from holdfast.functions.sql import case_when, literal, quote, struct
from holdfast.operators.distances import (
    compare_distributions,
    compare_distributions_by_period,
)
from holdfast.operators.frames import (
    union_by_name,
    derive,
    explode_records,
    column_name_expr,
    numeric_columns,
    project,
    unpivot_numeric,
    summarize,
    with_placeholder_rows,
)
from holdfast.operators.joins import join_salted
from holdfast.schemas import KEY, LABEL

# Drift is flagged when a p-value is below the significance level or a distance is at or above the threshold.
SIGNIFICANCE_LEVEL = 0.05
DISTANCE_THRESHOLD = 0.1

# Minimum share of drifted columns required to flag dataset drift.
DATASET_DRIFT_SHARE = 0.5

# Above this baseline size, statistical tests flag negligible differences, so distance metrics are used instead.
MAX_VALUES_FOR_TESTS = 1_000
# A numeric column with at most this many distinct values is treated as categorical.
MAX_NUMERIC_CATEGORIES = 5

MIN_STDDEV = 0.001
SKEW_TOLERANCE = 1e-6

_BASE_REPORT_COLUMNS = ("column_name", "baseline_count", "current_count")
_BOTH_NON_EMPTY = "baseline_count > 0 AND current_count > 0"

_KS_P_VALUE = significance.kolmogorov_tail(
    "ks_statistic * sqrt(try_divide(double(baseline_count) * current_count, baseline_count + current_count))"
)
_CHI_SQUARE_P_VALUE = (
    f"CASE WHEN NOT ({_BOTH_NON_EMPTY}) THEN NULL WHEN unseen_categories > 0 THEN 0 "
    f"ELSE {significance.chi_square_tail('chi_square', '(baseline_categories - 1)')} END"
)
_WASSERSTEIN_SCORE = (
    f"wasserstein / greatest(baseline_deviation, {literal(MIN_STDDEV)})"
)


def _z_score(baseline_hits: str, current_hits: str) -> str:
    """Return SQL for the two-proportion z statistic, which is 0 if the pooled variance is zero."""
    pooled = f"({baseline_hits} + {current_hits}) / (baseline_count + current_count)"
    std_error = (
        f"sqrt({pooled} * (1 - {pooled}) * (1 / baseline_count + 1 / current_count))"
    )
    difference = f"{current_hits} / current_count - {baseline_hits} / baseline_count"
    return f"IF({_BOTH_NON_EMPTY}, coalesce(try_divide({difference}, {std_error}), 0), NULL)"


def _with_p_value(stats: DataFrame, p_value: str) -> DataFrame:
    results = derive(
        derive(stats, p_value=p_value), p_value=significance.clamp_p_value("p_value")
    )
    return derive(results, drifted=f"p_value < {literal(SIGNIFICANCE_LEVEL)}")


def with_distance_drift_flag(stats: DataFrame, score: str = "score") -> DataFrame:
    return derive(
        stats, score=score, drifted=f"{score} >= {literal(DISTANCE_THRESHOLD)}"
    )


def dataset_drift_aggregates(over_clause: str = "") -> dict[str, str]:
    """Return SQL aggregates over the per-column ``drifted`` flags. Both are null if no column was scored."""
    share = f"avg(int(drifted)) {over_clause}"
    return {
        "drift_share": share,
        "dataset_drift": f"{share} >= {literal(DATASET_DRIFT_SHARE)}",
    }


def get_shared_columns(
    baseline: DataFrame, current_columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the baseline's numeric and non-numeric columns found in ``current_columns``, excluding key and label."""
    shared = [
        name
        for name in baseline.columns
        if name in current_columns and name not in (KEY, LABEL)
    ]
    numeric = numeric_columns(baseline)
    return [name for name in shared if name in numeric], [
        name for name in shared if name not in numeric
    ]


def ks_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value per column."""
    results = _with_p_value(
        compare_distributions(baseline, current, numbers=columns), _KS_P_VALUE
    )
    return project(
        results.withColumnRenamed("ks_statistic", "statistic"),
        *_BASE_REPORT_COLUMNS,
        "statistic",
        "p_value",
        "drifted",
    )


def wasserstein_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact Wasserstein ``distance`` per column; ``score`` is normalized by the baseline stddev."""
    scored = with_distance_drift_flag(
        compare_distributions(baseline, current, numbers=columns), _WASSERSTEIN_SCORE
    )
    metric_cols = [
        "baseline_mean",
        "current_mean",
        "distance",
        "baseline_deviation",
        "score",
        "drifted",
    ]
    return project(
        scored.withColumnRenamed("wasserstein", "distance"),
        *_BASE_REPORT_COLUMNS,
        *metric_cols,
    )


def jensen_shannon_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the Jensen-Shannon distance between each column's baseline and current category distributions."""
    scored = with_distance_drift_flag(
        compare_distributions(baseline, current, texts=columns), "jensen_shannon"
    )
    scored = derive(scored, categories="baseline_categories + unseen_categories")
    return project(scored, *_BASE_REPORT_COLUMNS, "categories", "score", "drifted")


def chi_square_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Test current category counts against baseline proportions. Any unseen category counts as drift."""
    results = derive(
        _with_p_value(
            compare_distributions(baseline, current, texts=columns), _CHI_SQUARE_P_VALUE
        ),
        statistic="chi_square",
        degrees_of_freedom=f"IF({_BOTH_NON_EMPTY}, baseline_categories - 1, NULL)",
        unseen_categories=f"IF({_BOTH_NON_EMPTY}, unseen_categories, NULL)",
    )
    return project(
        results,
        *_BASE_REPORT_COLUMNS,
        "statistic",
        "degrees_of_freedom",
        "unseen_categories",
        "p_value",
        "drifted",
    )


def proportion_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Run a two-proportion z-test on each column's share of positive values."""
    datasets = {"baseline": baseline, "current": current}
    values = union_by_name(
        project(unpivot_numeric(df, columns), "column_no", **{name: "value > 0"})
        for name, df in datasets.items()
    )
    counts = summarize(
        with_placeholder_rows(values, columns),
        ["column_no"],
        **{f"{name}_count": f"count({name})" for name in datasets},
        **{f"{name}_hits": f"count_if({name})" for name in datasets},
    )
    proportions = derive(
        counts,
        column_name=column_name_expr(columns),
        **{
            f"{name}_share": f"try_divide({name}_hits, {name}_count)"
            for name in datasets
        },
        z_score=_z_score("baseline_hits", "current_hits"),
    )
    results = _with_p_value(proportions, significance.normal_two_sided_tail("z_score"))
    return project(
        results,
        *_BASE_REPORT_COLUMNS,
        "baseline_share",
        "current_share",
        "z_score",
        "p_value",
        "drifted",
    )


def _with_selected_drift_method(stats: DataFrame) -> DataFrame:
    """Select and apply a drift method for each column based on its type, cardinality and baseline size."""
    cardinality = "baseline_categories + unseen_categories"
    is_continuous = f"is_numeric AND {cardinality} > {MAX_NUMERIC_CATEGORIES}"
    use_stat_test = f"baseline_count <= {MAX_VALUES_FOR_TESTS}"
    methods = {
        "ks": (f"{use_stat_test} AND {is_continuous}", _KS_P_VALUE),
        "chi_square": (f"{use_stat_test} AND {cardinality} > 2", _CHI_SQUARE_P_VALUE),
        "z_test": (use_stat_test, significance.normal_two_sided_tail("z_score")),
        "wasserstein": (is_continuous, _WASSERSTEIN_SCORE),
        "jensen_shannon": ("true", "jensen_shannon"),
    }
    with_method = derive(
        stats,
        method=case_when((condition, name) for name, (condition, _) in methods.items()),
        z_score=_z_score("mode_in_baseline", "mode_in_current"),
        threshold=f"IF({use_stat_test}, {literal(SIGNIFICANCE_LEVEL)}, {literal(DISTANCE_THRESHOLD)})",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {score}" for name, (_, score) in methods.items()
    )
    scored = derive(with_method, score=f"CASE method {when_clauses} END")
    scored = derive(
        scored,
        score=f"IF({use_stat_test}, {significance.clamp_p_value('score')}, score)",
    )
    return derive(
        scored, drifted=f"IF({use_stat_test}, score < threshold, score >= threshold)"
    )


def column_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return the method, score and drift flag per shared column, with the dataset-level result on every row."""
    results = _with_selected_drift_method(
        compare_distributions(
            baseline, current, *get_shared_columns(baseline, current.columns)
        )
    )
    return project(
        results,
        *_BASE_REPORT_COLUMNS,
        "method",
        "score",
        "threshold",
        "drifted",
        **dataset_drift_aggregates("OVER ()"),
    )


def _with_log_date(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    return project(
        predictions.dropna(subset="logged_at"), *columns, log_date=utc_date("logged_at")
    )


def daily_drift(baseline: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the dataset drift flag and the drifted columns for each UTC day of logged predictions."""
    numeric_cols, categorical_cols = get_shared_columns(baseline, predictions.columns)
    logs = _with_log_date(predictions, [*numeric_cols, *categorical_cols])
    results = _with_selected_drift_method(
        compare_distributions_by_period(
            baseline, logs, "log_date", numeric_cols, categorical_cols
        )
    )
    return summarize(
        union_by_name([results, summarize(logs, ["log_date"], line_count="count(*)")]),
        ["log_date"],
        line_count="sum(line_count)",
        scored_columns="int(count(drifted))",
        drifted_columns="array_sort(collect_list(IF(drifted, column_name, NULL)))",
        **dataset_drift_aggregates(),
    )


def score_drift(predictions: DataFrame) -> DataFrame:
    """Measure drift in predicted probabilities per UTC day, using the first logged day as the baseline."""
    logs = _with_log_date(predictions, ["prediction_prob"])
    first_day = logs.filter(
        F.col("log_date") == summarize(logs, first="min(log_date)").scalar()
    )
    distances = compare_distributions_by_period(
        first_day, logs, "log_date", numbers=["prediction_prob"]
    )
    churn_shares = summarize(
        logs, ["log_date"], churn_share=f"avg(int({predicts_churn('prediction_prob')}))"
    )
    daily_stats = with_distance_drift_flag(distances, _WASSERSTEIN_SCORE).join(
        churn_shares, "log_date"
    )
    renames = {
        "current_count": "line_count",
        "current_mean": "mean_probability",
        "wasserstein": "distance",
    }
    metric_cols = [
        "line_count",
        "mean_probability",
        "churn_share",
        "distance",
        "score",
        "drifted",
    ]
    return project(daily_stats.withColumnsRenamed(renames), "log_date", *metric_cols)


def serving_skew(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Measure how often, and by how much, request values differ from the subscriber's stored features."""
    numeric_cols, categorical_cols = get_shared_columns(features, predictions.columns)
    columns = [*numeric_cols, *categorical_cols]
    requests = project(
        predictions.dropna(subset=KEY),
        KEY,
        **{f"sent_{name}": quote(name) for name in columns},
    )
    joined = join_salted(requests, project(features, KEY, *columns), [KEY])

    records = []
    for column_no, name in enumerate(columns):
        stored_col = quote(name)
        request_col = quote(f"sent_{name}")
        abs_diff = (
            f"abs({to_number(stored_col)} - {to_number(request_col)})"
            if name in numeric_cols
            else "double(NULL)"
        )
        is_mismatch = (
            f"{abs_diff} > {literal(SKEW_TOLERANCE)}"
            if name in numeric_cols
            else f"{stored_col} != {request_col}"
        )
        records.append(
            struct(column_no=str(column_no), differs=is_mismatch, gap=abs_diff)
        )
    skew = summarize(
        with_placeholder_rows(explode_records(joined, records), columns),
        ["column_no"],
        compared="count(differs)",
        mismatches="count_if(differs)",
        mismatch_share="avg(int(differs))",
        mean_abs_difference="avg(gap)",
    )
    return skew.selectExpr(
        f"{column_name_expr(columns)} AS column_name", "* EXCEPT (column_no)"
    )
