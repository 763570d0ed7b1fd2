"""Statistical models of hospital costs and wages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_replace,
    trim,
    var_pop,
    year,
)

from starloom.analytics.star import join_dimension, costs_by_state_and_year
from starloom.model.schema import HOSPITAL
from starloom.operators.effects import fit_additive_model
from starloom.operators.ordering import get_max_key
from starloom.session import checkpoint
from starloom.sources.tables import TableSource

# Clamping to this magnitude keeps exp() from overflowing or underflowing a double.
_MAX_EXPONENT = 700.0


def excess_costs(star: TableSource, reports: DataFrame, cutoff_year: int) -> DataFrame:
    """Compare each state's costs from ``cutoff_year`` onward with its historical trend.

    Fits ``ln(cost) = intercept + slope * year`` by least squares on stored facts before that year,
    with a fixed effect per provider and a slope per state. Demeaning by provider removes the fixed
    effects, so the fit is exact and needs only sums. Cleaned reports are then scored against the
    fit: an ``excess_ratio`` of 1 means on trend.
    """
    provider_key = ["state_code", "provider_ccn"]
    log_cost = log("total_costs")
    history = costs_by_state_and_year(star).filter(
        (col("total_costs") > 0) & (col("cal_year") < cutoff_year)
    )
    provider_stats = checkpoint(
        join_dimension(history, star, HOSPITAL, "provider_ccn")
        .groupBy(provider_key)
        .agg(
            avg("cal_year").alias("mean_year"),
            avg(log_cost).alias("mean_log"),
            (count("*") * var_pop("cal_year")).alias("year_squares"),
            (count("*") * covar_pop("cal_year", log_cost)).alias("products"),
            (F.min("cal_year") < F.max("cal_year")).alias("spans_years"),
        )
    )
    slopes = (
        provider_stats.filter("spans_years")
        .groupBy("state_code")
        .agg((F.sum("products") / F.sum("year_squares")).alias("slope"))
    )
    actuals = (
        reports.withColumn("cal_year", year("fiscal_year_begin_date"))
        .filter((col("total_costs") > 0) & (col("cal_year") >= cutoff_year))
        .groupBy(*provider_key, "cal_year")
        .agg(count("*").alias("n"), avg(log_cost).alias("actual_log"))
    )
    deviations = (
        actuals.join(provider_stats, provider_key)
        .groupBy("state_code", "cal_year")
        .agg(
            F.sum("n").alias("reports"),
            expr("sum(n * (actual_log - mean_log)) / sum(n) AS rise"),
            expr("sum(n * (cal_year - mean_year)) / sum(n) AS years_on"),
        )
    )
    return deviations.join(slopes, "state_code").selectExpr(
        "state_code",
        "cal_year",
        "reports",
        "exp(slope) AS yearly_growth",
        "exp(rise - slope * years_on) AS excess_ratio",
    )


def predict_latest_wages(estimates: DataFrame) -> DataFrame:
    """Return a ``predicted_wage`` for each estimate in the latest batch.

    The annual mean wage is modelled as a product of occupation, area and industry factors with a
    constant yearly growth rate. The model is trained on earlier batches only. Predictions are null
    if there is no training data.
    """
    factors = {
        "occupation": coalesce(_normalize_title("occ_title"), "occ_code"),
        "area": coalesce(_normalize_title("area_title"), "prim_state"),
        "industry": col("naics"),
    }
    output_cols = ["src_seq", "batch_year", "a_mean"]
    df = checkpoint(estimates.withColumns(factors).select(*output_cols, *factors))
    is_latest = col("batch_year") == get_max_key(df, "batch_year")
    train_df = df.filter(~is_latest & (col("a_mean") > 0)).withColumn(
        "log_wage", log("a_mean")
    )
    model = fit_additive_model(train_df, "log_wage", list(factors), trend="batch_year")
    latest_df = df.filter(is_latest)
    if model is None:
        return latest_df.select(
            *output_cols, lit(None).cast("double").alias("predicted_wage")
        )
    exponent = greatest(least("log_wage", lit(_MAX_EXPONENT)), lit(-_MAX_EXPONENT))
    return model.predict(latest_df, "log_wage").select(
        *output_cols, exp(exponent).alias("predicted_wage")
    )


def _normalize_title(column: str) -> Column:
    """Lowercase a title, trim it and collapse repeated whitespace."""
    return lower(trim(regexp_replace(column, r"\s+", " ")))
