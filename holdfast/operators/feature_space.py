"""Feature standardization and two-component PCA for subscriber clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.numbers import to_number
from holdfast.functions.sql import literal, quote
from holdfast.operators.frames import (
    derive,
    derive_without_pushdown,
    break_codegen_stage,
)
from holdfast.operators.moments import pairwise_moments

# Behavioural features used for clustering.
CLUSTER_FEATURES = (
    "days_since_last_transaction",
    "days_until_membership_expire",
    "total_transactions",
    "total_payment",
    "avg_payment_value",
    "avg_plan_days",
    "cancel_rate",
    "promo_ratio",
    "auto_renew_ratio",
    "total_secs_played",
    "avg_secs_played_daily",
    "total_unique_songs",
    "avg_unique_songs_daily",
    "completion_rate",
    "uniqueness_rate",
    "active_days",
    "recent_30_secs",
    "recent_30_active_days",
    "recent_listening_ratio",
    "recent_activity_ratio",
    "registration_age_days",
)

COMPONENTS = ("pca_1", "pca_2")


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted scaling and PCA parameters. Missing values are imputed as 0; constant features get a z-score of 0."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    loadings: list[list[float]]
    explained_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, candidate_features: Sequence[str] = CLUSTER_FEATURES
    ) -> "FeatureSpace":
        """Fit scaling and PCA on the candidate features present in ``df``.

        The covariance of z-scores is the correlation of the raw values, so one pass gives both
        the scaling and the components. Uses population standard deviations.
        """
        features = [name for name in candidate_features if name in df.columns]
        if not features:
            raise ValueError(
                f"The table has none of the clustering features {list(candidate_features)}"
            )
        num_features = len(features)
        means = np.zeros(num_features)
        covariance = np.zeros((num_features, num_features))
        for pair in pairwise_moments(
            df, [to_number(quote(f), 0) for f in features]
        ).collect():
            means[pair.a] = pair.mean_a
            if pair.squares_a > 0 and pair.squares_b > 0:
                covariance[pair.a, pair.b] = pair.products / pair.n

        stddevs = np.sqrt(covariance.diagonal())
        scales = np.where(stddevs > 0, stddevs, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(scales, scales)
        )
        loadings = np.zeros((len(COMPONENTS), num_features))
        for loading, eigenvector in zip(loadings, eigenvectors.T[::-1]):
            loading += eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        explained_ratio = (
            eigenvalues[-len(COMPONENTS) :].sum() / eigenvalues.sum()
            if stddevs.any()
            else 0
        )
        return cls(
            features,
            means.tolist(),
            stddevs.tolist(),
            loadings.tolist(),
            float(explained_ratio),
        )

    @property
    def axes(self) -> list[str]:
        """Names of the z-score columns added by :meth:`with_z_scores`."""
        return [f"{name}_z" for name in self.features]

    def with_z_scores(self, df: DataFrame) -> DataFrame:
        z_scores = (
            (
                f"({to_number(quote(name), 0)} - {literal(mean)}) * {literal(1 / stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return derive(break_codegen_stage(df), **dict(zip(self.axes, z_scores)))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the features with their z-scores."""
        scaled = derive(
            self.with_z_scores(df), **dict(zip(self.features, map(quote, self.axes)))
        )
        return scaled.drop(*self.axes)

    def with_components(self, df: DataFrame) -> DataFrame:
        """Add the z-scores, ``pca_1`` and ``pca_2``. Each component's largest-magnitude loading is positive."""
        projections = (
            " + ".join(
                f"{literal(weight)} * {quote(z_col)}"
                for weight, z_col in zip(loading, self.axes)
            )
            for loading in self.loadings
        )
        return derive_without_pushdown(
            break_codegen_stage(self.with_z_scores(df)),
            **dict(zip(COMPONENTS, projections)),
        )
