"""KPIs and models computed from the star schema and the incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import kpis, models, providers
from starloom.model import costs, wages
from starloom.model.schema import COST_REPORTS, HOSPITAL_INFO, WAGE_ROWS
from starloom.sources.tables import ParquetSource

# The first year of the pandemic, used as the cutoff for before/after comparisons.
CUTOFF_YEAR = 2020


def kpi_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total hospital costs per state and year, with the year-over-year change."""
    return kpis.yearly_cost_trend(ParquetSource(spark, data_dir))


def kpi_cost_vs_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hospital cost and mean annual wage per state and year."""
    return kpis.cost_beside_wage(ParquetSource(spark, data_dir))


def kpi_cost_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the same hospitals' mean costs before 2020 and from 2020 onward, by state."""
    source = ParquetSource(spark, data_dir)
    return kpis.compare_costs_before_after(
        source, _read_clean_reports(source), CUTOFF_YEAR
    )


def kpi_rural_urban_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly profit, loss share and median margin for rural and urban hospitals."""
    return kpis.rural_urban_margins(_read_clean_reports(ParquetSource(spark, data_dir)))


def kpi_medicaid_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly Medicaid and CHIP charges and revenue by city, county, state and overall."""
    return kpis.medicaid_rollup(ParquetSource(spark, data_dir))


def kpi_top_cost_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by year-over-year cost increase in each state and year."""
    return kpis.top_cost_growth(ParquetSource(spark, data_dir), count=10)


def kpi_wage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupation's mean wage, wage spread and yearly growth across all areas."""
    return kpis.wage_trend(ParquetSource(spark, data_dir))


def kpi_employment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment and employment-weighted wages per industry, occupation and year."""
    raw_df = ParquetSource(spark, data_dir).read(WAGE_ROWS)
    return kpis.employment_trend(wages.clean_estimates(raw_df, ["tot_emp", "a_mean"]))


def kpi_cost_wage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly correlation between state-level hospital costs and wages."""
    source = ParquetSource(spark, data_dir)
    estimates_df = wages.clean_estimates(source.read(WAGE_ROWS), ["a_mean"])
    return kpis.cost_wage_correlation(_read_clean_reports(source), estimates_df)


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hospital cost percentiles per state and year."""
    return kpis.cost_percentiles(ParquetSource(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest stored cost report across all its name versions."""
    return providers.latest_reports(ParquetSource(spark, data_dir))


def provider_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the continuing, returning, new and churned providers in each batch."""
    source = ParquetSource(spark, data_dir)
    reports_df = costs.parse_reports(source.read(COST_REPORTS))
    return providers.turnover(reports_df, source.read(HOSPITAL_INFO))


def hospital_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into connected components, linked by a shared name within the same city."""
    raw_df = ParquetSource(spark, data_dir).read(COST_REPORTS)
    return providers.group_linked_providers(costs.parse_reports(raw_df))


def excess_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's excess costs from 2020 onward relative to the pre-2020 trend."""
    source = ParquetSource(spark, data_dir)
    return models.excess_costs(source, _read_clean_reports(source), CUTOFF_YEAR)


def wage_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the annual wage for every estimate in the latest batch, including suppressed ones."""
    estimates_df = wages.typed_estimates(
        ParquetSource(spark, data_dir).read(WAGE_ROWS), ["a_mean"]
    )
    return models.predict_latest_wages(estimates_df)


def _read_clean_reports(source: ParquetSource) -> DataFrame:
    return costs.clean_reports(source.read(COST_REPORTS))
