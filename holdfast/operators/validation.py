"""Data quality rules that a feature table must pass before model training."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.numbers import to_number
from holdfast.functions.sql import literal, quote, struct
from holdfast.operators.frames import explode_records, project, summarize
from holdfast.schemas import KEY, LABEL


class Check(NamedTuple):
    """A named SQL predicate with a ``{value}`` placeholder."""

    name: str
    condition: str


class Rule(NamedTuple):
    """Requires a column to exist with the given type and every value to pass a check. Null and NaN fail."""

    column: str
    data_type: str
    check: Check

    def value(self, df: DataFrame) -> str:
        """Return SQL for the column's value, which is null if the column is missing."""
        column = quote(self.column) if self.column in df.columns else "NULL"
        is_numeric = self.data_type in ("int", "bigint", "double")
        return (
            to_number(column)
            if is_numeric
            else f"try_cast({column} AS {self.data_type})"
        )

    def is_broken(self, df: DataFrame) -> str:
        return f"(({self.check.condition.format(value=self.value(df))}) IS NOT TRUE)"


NOT_NULL = Check("not_null", "{value} IS NOT NULL")
NON_NEGATIVE = Check("at_least_0", "{value} >= 0")

FEATURE_RULES = (
    Rule(KEY, "string", NOT_NULL),
    Rule("total_payment", "double", NON_NEGATIVE),
    Rule("total_transactions", "bigint", NON_NEGATIVE),
    Rule(
        "avg_plan_days",
        "double",
        Check("from_0_to_450", "{value} >= 0 AND {value} <= 450"),
    ),
    Rule("total_secs_played", "double", NON_NEGATIVE),
    Rule("active_days", "bigint", NON_NEGATIVE),
    Rule("recent_30_active_days", "bigint", NON_NEGATIVE),
    Rule("previous_30_active_days", "bigint", NON_NEGATIVE),
    Rule(LABEL, "bigint", Check("is_0_or_1", "{value} IN (0, 1)")),
)


def violates_any_rule(df: DataFrame, rules: Sequence[Rule] = FEATURE_RULES) -> str:
    """Return a SQL predicate matching the rows of ``df`` that violate at least one rule."""
    return f"({' OR '.join(rule.is_broken(df) for rule in rules)})"


def validate(df: DataFrame, rules: Sequence[Rule] = FEATURE_RULES) -> DataFrame:
    """Return one row per rule with its failure count and the table's pass/fail status, in a single scan."""
    dtypes = dict(df.dtypes)
    type_matches = [dtypes.get(rule.column) == rule.data_type for rule in rules]
    failure_counts = {
        f"failures_{i}": f"count_if({rule.is_broken(df)})"
        for i, rule in enumerate(rules)
    }
    records = (
        struct(
            column_name=literal(rule.column),
            rule=literal(rule.check.name),
            type_ok=literal(type_ok),
            checked_rows="checked_rows",
            failures=count_column,
            table_passed=f"{literal(all(type_matches))} AND {' + '.join(failure_counts)} = 0",
        )
        for rule, type_ok, count_column in zip(rules, type_matches, failure_counts)
    )
    return explode_records(
        summarize(df, checked_rows="count(*)", **failure_counts), records
    )


def failure_cases(df: DataFrame, rules: Sequence[Rule] = FEATURE_RULES) -> DataFrame:
    """Return one row per subscriber and violated rule, with the failing value."""
    records = (
        struct(
            subscriber=f"string({KEY if KEY in df.columns else 'NULL'})",
            column_name=literal(rule.column),
            rule=literal(rule.check.name),
            failing_value=f"try_cast(string({rule.value(df)}) AS double)",
            is_broken=rule.is_broken(df),
        )
        for rule in rules
    )
    violations_df = explode_records(
        df.filter(violates_any_rule(df, rules)), records
    ).filter("is_broken")
    return project(
        violations_df.withColumnRenamed("subscriber", KEY),
        KEY,
        "column_name",
        "rule",
        "failing_value",
    )
