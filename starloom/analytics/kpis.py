"""Trends in hospital costs, wages and employment.

Reports read the stored star schema, cleaned feed rows, or both. Facts are pre-aggregated by
foreign key before joining dimensions that grow with the data, so a high-volume provider or
occupation contributes only a few rows and does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    covar_pop,
    desc,
    expr,
    first,
    grouping,
    min_by,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
)

from starloom.analytics.star import join_dimension, costs_by_state_and_year
from starloom.functions.dates import extract_calendar_fields
from starloom.model.costs import profit
from starloom.model.schema import (
    COST_FACTS,
    DATE,
    GEOGRAPHY,
    HOSPITAL,
    OCCUPATION,
    GEOGRAPHY_KEY,
    WAGE_FACTS,
)
from starloom.operators.dedup import first_per_key
from starloom.operators.medians import compute_group_medians
from starloom.operators.ordering import get_top_n_per_group
from starloom.operators.trends import get_prior_year_value
from starloom.session import checkpoint
from starloom.sources.tables import TableSource

_STATE_YEAR_KEY = ["state_code", "cal_year"]

# Relative tolerance for floating-point error in a mean caused by summation order.
_ROUNDING_TOLERANCE = 1e-12


def yearly_cost_trend(star: TableSource) -> DataFrame:
    """Return report counts, total costs and year-over-year cost change per state and year."""
    totals = (
        costs_by_state_and_year(star)
        .groupBy(_STATE_YEAR_KEY)
        .agg(_row_count("reports"), _sum_total_costs())
    )
    return _with_cost_change(totals)


def yearly_provider_trend(star: TableSource) -> DataFrame:
    """Return the ``yearly_cost_trend`` metrics plus a distinct provider count."""
    version_totals = (
        costs_by_state_and_year(star)
        .groupBy(*_STATE_YEAR_KEY, "hospital_id")
        .agg(_row_count("reports"), _sum_total_costs())
    )
    totals = (
        join_dimension(version_totals, star, HOSPITAL, "provider_ccn", how="left")
        .groupBy(_STATE_YEAR_KEY)
        .agg(
            *_sums("reports"),
            count_distinct("provider_ccn").alias("providers"),
            _sum_total_costs(),
        )
    )
    return _with_cost_change(totals)


def cost_percentiles(
    star: TableSource,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 300,
) -> DataFrame:
    """Estimate cost percentiles per state and year, with rank error up to ``1 / accuracy``."""
    sketch = percentile_approx(
        "total_costs", [pct / 100 for pct in percentiles], accuracy
    )
    percentile_cols = (
        col("sketch")[i].alias(f"pct{pct}") for i, pct in enumerate(percentiles)
    )
    return (
        _non_null_costs(star)
        .groupBy(_STATE_YEAR_KEY)
        .agg(_row_count("reports"), sketch.alias("sketch"))
        .select(*_STATE_YEAR_KEY, "reports", *percentile_cols)
    )


def cost_beside_wage(star: TableSource) -> DataFrame:
    """Return mean hospital cost and mean annual wage for each state and year that has both."""
    costs = (
        _non_null_costs(star)
        .groupBy(_STATE_YEAR_KEY)
        .agg(_row_count("reports"), avg("total_costs").alias("mean_cost"))
    )
    version_totals = (
        star.read(WAGE_FACTS)
        .filter("mean_wage IS NOT NULL")
        .groupBy("demographic_id", col("batch_year").alias("cal_year"))
        .agg(_row_count("wage_estimates"), F.sum("mean_wage").alias("wages"))
    )
    wages = (
        join_dimension(version_totals, star, OCCUPATION, "area_code")
        .groupBy(col("area_code").alias("state_code"), "cal_year")
        .agg(*_sums("wage_estimates", "wages"))
    )
    mean_wage = (col("wages") / col("wage_estimates")).alias("mean_wage")
    return costs.join(wages, _STATE_YEAR_KEY).select(
        *_STATE_YEAR_KEY, "reports", "wage_estimates", "mean_cost", mean_wage
    )


def compare_costs_before_after(
    star: TableSource, reports: DataFrame, cutoff_year: int
) -> DataFrame:
    """Compare the same providers' mean costs before and from ``cutoff_year``, per state.

    Earlier costs come from the stored facts and later ones from cleaned reports. Providers are
    weighted equally and assigned to the state of their first report in the later period.
    """
    version_totals = (
        join_dimension(
            star.read(COST_FACTS).filter("total_costs IS NOT NULL"),
            star,
            DATE,
            "cal_year",
        )
        .filter(col("cal_year") < cutoff_year)
        .groupBy("hospital_id")
        .agg(_row_count("reports"), _sum_total_costs())
    )
    before_df = (
        join_dimension(version_totals, star, HOSPITAL, "provider_ccn")
        .groupBy("provider_ccn")
        .agg((F.sum("total_costs") / F.sum("reports")).alias("before"))
    )
    after_df = (
        reports.filter(year("fiscal_year_begin_date") >= cutoff_year)
        .groupBy("provider_ccn")
        .agg(
            avg("total_costs").alias("after"),
            min_by("state_code", "src_seq").alias("state"),
        )
    )
    return (
        before_df.join(after_df, "provider_ccn")
        .groupBy(col("state").alias("state_code"))
        .agg(
            _row_count("providers"),
            avg("before").alias("cost_before"),
            avg("after").alias("cost_after"),
        )
        .withColumn("cost_ratio", try_divide("cost_after", "cost_before"))
    )


def rural_urban_margins(reports: DataFrame) -> DataFrame:
    """Return income, profit, loss rate and exact median margin by rural/urban class and quarter."""
    group_cols = ["rural_versus_urban", "cal_year", "cal_quarter"]
    df = checkpoint(
        reports.withColumns(extract_calendar_fields("fiscal_year_begin_date")).select(
            *group_cols,
            col("total_revenue").alias("total_income"),
            profit().alias("profit"),
            (col("net_income") < 0).cast("int").alias("loss"),
            col("profit_margin").alias("median_margin"),
        )
    )
    totals = df.groupBy(group_cols).agg(
        _row_count("reports"),
        *_sums("total_income", "profit"),
        avg("loss").alias("loss_share"),
    )
    return totals.join(
        compute_group_medians(df, group_cols, ["median_margin"]), group_cols
    )


def medicaid_rollup(star: TableSource) -> DataFrame:
    """Roll up yearly Medicaid and CHIP charges and revenue by city, county, state and overall."""
    charges = zeroifnull("medicaid_charges") + zeroifnull("stand_alone_chip_charges")
    revenue = zeroifnull("net_revenue_from_medicaid") + zeroifnull(
        "net_revenue_from_stand_alone_chip"
    )
    version_totals = (
        join_dimension(star.read(COST_FACTS), star, DATE, "cal_year")
        .groupBy("cal_year", "geographic_id", "hospital_id")
        .agg(
            _row_count("reports"),
            F.sum(charges).alias("charges"),
            F.sum(revenue).alias("revenue"),
        )
    )
    providers = join_dimension(
        version_totals, star, HOSPITAL, "provider_ccn", how="left"
    )
    grouping_sets = [
        ["cal_year", *GEOGRAPHY_KEY[:depth]] for depth in range(len(GEOGRAPHY_KEY) + 1)
    ]
    geo_level = (
        when(grouping("state_code") == 1, "all")
        .when(grouping("county") == 1, "state")
        .when(grouping("city") == 1, "county")
        .otherwise("city")
    )
    return (
        join_dimension(providers, star, GEOGRAPHY, *GEOGRAPHY_KEY)
        .groupingSets(grouping_sets, "cal_year", *GEOGRAPHY_KEY)
        .agg(
            geo_level.alias("geo_level"),
            count_distinct("provider_ccn").alias("providers"),
            *_sums("reports", "charges", "revenue"),
        )
        .select(
            "cal_year",
            "geo_level",
            *GEOGRAPHY_KEY,
            "reports",
            "providers",
            "charges",
            "revenue",
        )
        .withColumn("recovery_rate", try_divide("revenue", "charges"))
    )


def top_cost_growth(star: TableSource, count: int) -> DataFrame:
    """Return the top ``count`` providers by year-over-year cost increase per state and year."""
    version_totals = (
        _non_null_costs(star)
        .groupBy(*_STATE_YEAR_KEY, "hospital_id")
        .agg(_sum_total_costs())
    )
    previous_costs = get_prior_year_value(
        "total_costs", ["state_code", "provider_ccn"], "cal_year"
    )
    changes = (
        join_dimension(version_totals, star, HOSPITAL, "provider_ccn")
        .groupBy(*_STATE_YEAR_KEY, "provider_ccn")
        .agg(_sum_total_costs())
        .withColumn("previous_costs", previous_costs)
        .filter("previous_costs IS NOT NULL")
        .withColumn("cost_change", col("total_costs") - col("previous_costs"))
    )
    order_by = [desc("cost_change"), "provider_ccn"]
    return get_top_n_per_group(
        changes, "cost_rank", _STATE_YEAR_KEY, order_by, count
    ).select(
        *_STATE_YEAR_KEY,
        "cost_rank",
        "provider_ccn",
        "total_costs",
        "previous_costs",
        "cost_change",
    )


def wage_trend(star: TableSource) -> DataFrame:
    """Return mean wages, P75/P25 ratio and growth per occupation and year, across all areas."""
    spread = expr(
        "if(pct25_annual_wage > 0, pct75_annual_wage / pct25_annual_wage, NULL)"
    )
    metrics = ["mean_wage", "mean_hourly_wage", "wage_spread"]
    version_totals = (
        star.read(WAGE_FACTS)
        .withColumn("wage_spread", spread)
        .groupBy("demographic_id", "batch_year")
        .agg(
            _row_count("wage_estimates"),
            *_sums(*metrics),
            *(F.count(m).alias(f"n_{m}") for m in metrics),
        )
    )
    previous_wage = get_prior_year_value(
        "mean_wage", ["occupation_title"], "batch_year"
    )
    return (
        join_dimension(version_totals, star, OCCUPATION, "occupation_title")
        .filter("occupation_title IS NOT NULL")
        .groupBy("occupation_title", "batch_year")
        .agg(
            *_sums("wage_estimates"),
            *(try_divide(F.sum(m), F.sum(f"n_{m}")).alias(m) for m in metrics),
        )
        .withColumn("growth_ratio", try_divide("mean_wage", previous_wage))
    )


def employment_trend(estimates: DataFrame) -> DataFrame:
    """Return employment and employment-weighted wage per industry, occupation and year.

    Employment is also indexed to the first year of each series. Estimates are deduplicated by
    area, keeping the first in each batch.
    """
    series_key = ["naics", "occ_title"]
    dedup_key = [*series_key, "batch_year", "area_title", "prim_state"]
    valid_df = estimates.filter("occ_title IS NOT NULL").select(
        *dedup_key, "src_seq", "tot_emp", "a_mean"
    )
    payroll = F.sum(col("tot_emp") * col("a_mean"))
    baseline = first("employment").over(
        Window.partitionBy(series_key).orderBy("batch_year")
    )
    return (
        first_per_key(valid_df, dedup_key, "src_seq")
        .groupBy(*series_key, "batch_year")
        .agg(
            _row_count("areas"),
            F.sum("tot_emp").alias("employment"),
            try_divide(payroll, F.sum("tot_emp")).alias("weighted_wage"),
        )
        .withColumn("employment_index", try_divide(100 * col("employment"), baseline))
    )


def cost_wage_correlation(reports: DataFrame, estimates: DataFrame) -> DataFrame:
    """Regress state mean costs on mean annual wages for each year with at least three states.

    Means that differ only by floating-point error are treated as constant. Constant wages give a
    null correlation, slope and intercept; constant costs give a zero slope and a null correlation.
    """

    def stable_mean(column: str) -> Column:
        return when(F.min(column) == F.max(column), F.min(column)).otherwise(
            avg(column)
        )

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _ROUNDING_TOLERANCE * F.max(
            F.abs(column)
        )

    def variance_or_null(column: str) -> Column:
        return when(has_variance(column), var_pop(column))

    costs = reports.groupBy(
        "state_code", year("fiscal_year_begin_date").alias("cal_year")
    ).agg(stable_mean("total_costs").alias("cost"))
    wages = estimates.groupBy(
        col("prim_state").alias("state_code"), col("batch_year").alias("cal_year")
    ).agg(stable_mean("a_mean").alias("wage"))
    covariance = when(has_variance("cost"), covar_pop("wage", "cost")).otherwise(0.0)
    slope = try_divide(covariance, variance_or_null("wage"))
    stddev_product = sqrt(variance_or_null("wage")) * sqrt(variance_or_null("cost"))
    return (
        costs.join(wages.filter("wage IS NOT NULL"), _STATE_YEAR_KEY)
        .groupBy("cal_year")
        .agg(
            _row_count("states"),
            try_divide(covariance, stddev_product).alias("correlation"),
            slope.alias("slope"),
            (avg("cost") - slope * avg("wage")).alias("intercept"),
        )
        .filter("states >= 3")
    )


def _non_null_costs(star: TableSource) -> DataFrame:
    return costs_by_state_and_year(star).filter("total_costs IS NOT NULL")


def _with_cost_change(totals: DataFrame) -> DataFrame:
    previous_costs = get_prior_year_value("total_costs", ["state_code"], "cal_year")
    return totals.withColumn("cost_change", col("total_costs") - previous_costs)


def _row_count(alias: str) -> Column:
    return F.count("*").alias(alias)


def _sum_total_costs() -> Column:
    return F.sum("total_costs").alias("total_costs")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
