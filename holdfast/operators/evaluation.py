"""Evaluation metrics for how well scores separate churned from retained subscribers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.churn import IS_LABELLED, predicts_churn
from holdfast.functions.dates import utc_date
from holdfast.functions.numbers import to_number
from holdfast.functions.sql import quote
from holdfast.operators.frames import (
    derive,
    column_name_expr,
    project,
    unpivot_numeric,
    summarize,
    with_placeholder_rows,
)
from holdfast.operators.joins import join_salted
from holdfast.operators.ordering import group_sum, running_sum, scan
from holdfast.schemas import KEY, LABEL

# Aggregates over the output of _label_counts. AUC is the normalized Mann-Whitney U statistic.
_AUC_AGGREGATES = {
    "positives": "coalesce(sum(churned), 0)",
    "negatives": "coalesce(sum(stayed), 0)",
    "auc": "try_divide(sum(churned * (stayed_through - stayed / 2)), double(sum(churned)) * sum(stayed))",
}


def _label_counts(
    scored: DataFrame, group_cols: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Count positives, negatives and cumulative negatives per group and distinct ``value``."""
    counts = summarize(
        scored.filter(f"{IS_LABELLED} AND value IS NOT NULL"),
        [*group_cols, "value"],
        churned=f"count_if({LABEL} = 1)",
        stayed=f"count_if({LABEL} = 0)",
        **extra_aggregates,
    )
    return scan(counts, group_cols, ["value"], stayed_through=running_sum("stayed"))


def roc_auc(
    scored: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. AUC is null unless both classes are present."""
    values = project(scored, *group_cols, LABEL, value=to_number(quote(score_col)))
    return summarize(_label_counts(values, group_cols), group_cols, **_AUC_AGGREGATES)


def gains_table(scored: DataFrame, score_col: str, bands: int = 10) -> DataFrame:
    """Build a cumulative gains table, splitting subscribers into equal-sized bands by descending score.

    ``share_contacted``, ``share_caught`` (recall) and their ratio ``lift`` are cumulative from the top band.
    Tied scores are all assigned to the band of the first tied row, so ``lowest_score`` can be used as a
    threshold. Empty bands are omitted, and rows missing a label or a score are excluded.
    """
    values = project(
        scored.filter(IS_LABELLED), LABEL, value=to_number(quote(score_col))
    ).filter("value IS NOT NULL")
    counts = summarize(
        values, ["value"], tied="count(*)", churned=f"count_if({LABEL} = 1)"
    )
    ranked = scan(
        counts, [], ["value"], through=running_sum("tied"), total=group_sum("tied")
    )
    band_stats = summarize(
        derive(ranked, band=f"int((total - through) * {bands} div total) + 1"),
        ["band"],
        subscribers="sum(tied)",
        churned="sum(churned)",
        lowest_score="min(value)",
        mean_score="sum(value * tied) / sum(tied)",
        churn_rate="sum(churned) / sum(tied)",
    )
    cumulative_share = (
        "try_divide(sum({0}) OVER (ORDER BY band), sum({0}) OVER ())".format
    )
    gains = derive(
        band_stats,
        share_contacted=cumulative_share("subscribers"),
        share_caught=cumulative_share("churned"),
    )
    return derive(gains, lift="share_caught / share_contacted")


def feature_auc(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of each column, using its values as the score."""
    counts = _label_counts(unpivot_numeric(df, columns, LABEL), ["column_no"])
    auc_by_column = summarize(
        with_placeholder_rows(counts, columns), ["column_no"], **_AUC_AGGREGATES
    )
    return auc_by_column.selectExpr(
        f"{column_name_expr(columns)} AS feature", *_AUC_AGGREGATES
    )


def evaluate_served_predictions(predictions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute the confusion matrix and AUC of logged predictions per UTC day, using labels observed later."""
    served = project(
        predictions.dropna(subset=[KEY, "logged_at"]),
        KEY,
        "prediction_class",
        log_date=utc_date("logged_at"),
        value="prediction_prob",
    )
    labelled = join_salted(served, project(cohort, KEY, LABEL), [KEY])
    predicted_churn = predicts_churn("value")
    counts = _label_counts(
        labelled,
        ["log_date"],
        conflicts=f"count_if(prediction_class != int({predicted_churn}))",
    )
    return summarize(
        counts,
        ["log_date"],
        true_positives=f"sum(IF({predicted_churn}, churned, 0))",
        false_positives=f"sum(IF({predicted_churn}, stayed, 0))",
        true_negatives=f"sum(IF({predicted_churn}, 0, stayed))",
        false_negatives=f"sum(IF({predicted_churn}, 0, churned))",
        class_conflicts="sum(conflicts)",
        auc=_AUC_AGGREGATES["auc"],
    )
