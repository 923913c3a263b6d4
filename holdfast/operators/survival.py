"""Survival analysis of right-censored membership durations (Kaplan and Meier, 1958)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import quote_all
from holdfast.operators.frames import derive, project, summarize


def retention_curve(spells: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Estimate the Kaplan-Meier curve per group: the fraction of spells ``retained`` beyond ``days``.

    Each spell (membership period) has ``observed_days`` and ``has_churned``. A spell that has not churned
    is ``censored``: it counts as ``at_risk`` while observed, then leaves the risk set. Spells with null
    ``observed_days`` are excluded. Spells are pre-aggregated, so each window partition has at most one row per day.
    """
    counts_df = summarize(
        derive(spells, days="observed_days").filter("days IS NOT NULL"),
        [*group_columns, "days"],
        churned="count_if(has_churned)",
        censored="count_if(NOT has_churned)",
    )
    partition_clause = (
        f"PARTITION BY {quote_all(group_columns)}" if group_columns else ""
    )
    at_risk_df = derive(
        counts_df,
        at_risk=f"sum(churned + censored) OVER ({partition_clause} ORDER BY days DESC)",
    )
    survival_expr = f"IF(churned = at_risk, 0, exp(sum(log1p(-churned / at_risk)) OVER ({partition_clause} ORDER BY days)))"
    return project(
        at_risk_df,
        *group_columns,
        "days",
        "at_risk",
        "churned",
        "censored",
        retained=survival_expr,
    )
