"""Feature preprocessing shared by training, batch scoring and streaming."""

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from holdfast.functions.bins import age_group
from holdfast.functions.numbers import to_number
from holdfast.functions.sql import literal
from holdfast.operators.frames import derive, break_codegen_stage, summarize
from holdfast.operators.rollups import ACTIVITY_TREND, with_ratios
from holdfast.schemas import FEATURE_TABLE, KEY, LABEL

CATEGORICAL_COLUMNS = ("city", "gender", "registered_via", "age_group")

# The key, the label and the raw dates are excluded from model inputs.
NON_INPUT_COLUMNS = (
    KEY,
    LABEL,
    *(name for name, data_type in FEATURE_TABLE.items() if data_type == "date"),
)

# Fallback medians, used before fitting or when there are no valid values to fit on.
DEFAULT_MEDIANS = {"bd": 28.0, "registration_age_days": 365.0}


def is_plausible_age(age: str) -> str:
    return f"({age} > 0 AND {age} <= 100)"


_AGE = to_number("bd")
_TENURE = to_number("registration_age_days")
_VALID_VALUES = {
    "bd": f"IF({is_plausible_age(_AGE)}, {_AGE}, NULL)",
    "registration_age_days": f"IF({_TENURE} >= 0, {_TENURE}, NULL)",
}


def input_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that may be used as model inputs."""
    return [name for name in columns if name not in NON_INPUT_COLUMNS]


def imputation_medians(features: DataFrame) -> DataFrame:
    """Compute the ``valid_count`` and exact ``median_value`` of each imputed ``feature``'s valid values.

    The median aggregate keeps one counter per distinct value. The values are whole years or days,
    so their cardinality is bounded regardless of the number of subscribers.
    """
    records = []
    for name, default in DEFAULT_MEDIANS.items():
        valid_value = (
            _VALID_VALUES[name] if name in features.columns else "double(NULL)"
        )
        records.append(
            f"struct({literal(name)} AS feature, count({valid_value}) AS valid_count, "
            f"coalesce(median({valid_value}), {literal(default)}) AS median_value)"
        )
    return summarize(features, medians=f"array({', '.join(records)})").selectExpr(
        "inline(medians)"
    )


class FeaturePreparerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes ages, normalizes categories and derives ratios, skipping steps whose input columns are missing.

    The transform is idempotent and uses only projections, so it also supports streaming DataFrames.
    A new instance uses the default medians.
    """

    medianAge = Param(
        Params._dummy(),
        "medianAge",
        "replaces missing and implausible ages",
        TypeConverters.toFloat,
    )
    medianRegistrationAge = Param(
        Params._dummy(),
        "medianRegistrationAge",
        "replaces missing registration ages",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        medianAge: float = DEFAULT_MEDIANS["bd"],
        medianRegistrationAge: float = DEFAULT_MEDIANS["registration_age_days"],
    ):
        super().__init__()
        self._set(medianAge=medianAge, medianRegistrationAge=medianRegistrationAge)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_age = f"coalesce({_VALID_VALUES['bd']}, {literal(self.getOrDefault(self.medianAge))})"
        cleaning_exprs = {
            "bd": imputed_age,
            "gender": "lower(coalesce(string(gender), 'unknown'))",
            "city": "coalesce(string(city), '-1')",
            "registered_via": "coalesce(string(registered_via), '-1')",
        }
        fill_values = {
            "registration_age_days": self.getOrDefault(self.medianRegistrationAge),
            "days_since_last_transaction": -1,
            "days_until_membership_expire": 0,
            "has_transaction_history": 0,
            "has_log_history": 0,
        }
        dtypes = dict(dataset.dtypes)
        for name, fill_value in fill_values.items():
            numeric_expr = name if dtypes.get(name) == "bigint" else to_number(name)
            cleaning_exprs[name] = (
                f"CAST(coalesce({numeric_expr}, {literal(fill_value)}) AS {FEATURE_TABLE[name]})"
            )

        available_columns = set(dtypes)
        updates = {
            name: expr
            for name, expr in cleaning_exprs.items()
            if name in available_columns
        }
        if "bd" in available_columns:
            updates["age_group"] = age_group(imputed_age)
        if {"recent_30_active_days", "previous_30_active_days"} <= available_columns:
            updates["activity_trend_abs"] = ACTIVITY_TREND
        return with_ratios(derive(break_codegen_stage(dataset), **updates))


class FeaturePreparer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the two imputation medians of a :class:`FeaturePreparerModel`."""

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        medians = {
            row.feature: row.median_value
            for row in imputation_medians(dataset).collect()
        }
        return FeaturePreparerModel(medians["bd"], medians["registration_age_days"])


def prepare_features(features: DataFrame) -> DataFrame:
    """Fit a :class:`FeaturePreparer` on a materialized feature table and transform the same rows."""
    return FeaturePreparer().fit(features).transform(features)
