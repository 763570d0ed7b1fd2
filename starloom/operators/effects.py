"""An additive model of categorical factors and a linear trend, fitted by backfitting.

Each factor's effects are stored in a DataFrame rather than a local vector, so factors can have
arbitrarily high cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, zeroifnull

from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts ``intercept + slope * trend`` plus each factor's per-level effect."""

    trend: str
    intercept: float
    slope: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Levels unseen in training have zero effect."""
        df = df.withColumn(output_col, col(self.trend) * self.slope + self.intercept)
        for factor, effects_df in self.effects.items():
            adjusted = col(output_col) + zeroifnull("_effect")
            df = (
                lookup_join(df, effects_df, [factor])
                .withColumn(output_col, adjusted)
                .drop("_effect")
            )
        return df


def fit_additive_model(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    trend: str,
    sweeps: int = 2,
    shrinkage: float = 0.1,
) -> AdditiveModel | None:
    """Fit the model by penalised least squares, or return None if there are no rows.

    Each sweep sets every factor's effects in turn to the mean partial residual, then refits the
    trend. ``shrinkage`` acts as a pseudo-count of zero-effect rows at each level. The input is
    scanned once and aggregated to a mean and a weight per combination of levels and trend value.
    """
    aggregated = checkpoint(
        df.groupBy(*factors, trend).agg(
            avg(target).alias(target), count(target).alias("_n")
        )
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("_n") * value), F.sum("_n"))

    target_mean, trend_mean = aggregated.agg(
        weighted_mean(col(target)), weighted_mean(col(trend))
    ).first()
    if target_mean is None:
        return None
    model = AdditiveModel(trend, target_mean, 0.0, {})
    residual = col(target) - col("_fitted")
    centred = col(trend) - trend_mean
    effect = (F.sum(col("_n") * residual) / (F.sum("_n") + shrinkage)).alias("_effect")
    for _ in range(sweeps):
        for factor in factors:
            other_effects = {
                name: effects_df
                for name, effects_df in model.effects.items()
                if name != factor
            }
            by_level = (
                replace(model, effects=other_effects)
                .predict(aggregated, "_fitted")
                .groupBy(factor)
            )
            effects = {
                **other_effects,
                factor: broadcast_if_small(by_level.agg(effect)),
            }
            model = replace(model, effects=effects)
        residual_fit = model.predict(aggregated, "_fitted").agg(
            try_divide(
                weighted_mean(residual * centred), weighted_mean(centred * centred)
            ),
            weighted_mean(residual),
        )
        slope_delta, mean_residual = (value or 0.0 for value in residual_fit.first())
        intercept = model.intercept + mean_residual - slope_delta * trend_mean
        model = replace(model, intercept=intercept, slope=model.slope + slope_delta)
    return model
