"""Track providers across batches, name changes and provider numbers (CCNs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when

from starloom.analytics.star import join_dimension
from starloom.model.schema import COST_FACTS, DATE, HOSPITAL, GEOGRAPHY_KEY
from starloom.operators.components import connected_components_by_shared_values
from starloom.operators.joins import lookup_join
from starloom.sources.tables import TableSource

# Sentinel batch years for providers already in the dimension. They sort before any real year.
_STORED_CURRENT, _STORED_EXPIRED = 0, -1


def latest_reports(star: TableSource) -> DataFrame:
    """Return each provider's latest cost fact across all its names, by date, batch, then id."""
    fact = struct("begin_date", "batch_year", "fact_id", "total_costs", "net_income")
    latest_per_version = (
        join_dimension(star.read(COST_FACTS), star, DATE, "begin_date")
        .groupBy("hospital_id")
        .agg(F.max(fact).alias("fact"), count("*").alias("reports"))
    )
    return (
        join_dimension(
            latest_per_version, star, HOSPITAL, "provider_ccn", "hospital_name"
        )
        .groupBy("provider_ccn")
        .agg(
            F.max(struct("fact.*", "hospital_name")).alias("latest"),
            F.sum("reports").alias("reports"),
        )
        .select(
            "provider_ccn",
            "latest.fact_id",
            "latest.begin_date",
            "latest.hospital_name",
            "latest.total_costs",
            "latest.net_income",
            "reports",
        )
    )


def turnover(reports: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Count continuing, returning, first-time and dropped-out providers per batch.

    The dimension's current providers are the baseline for the first batch.
    """
    sentinel_year = when(col("is_current"), _STORED_CURRENT).otherwise(_STORED_EXPIRED)
    provider_years = (
        reports.select("provider_ccn", "batch_year")
        .union(hospitals.select("provider_ccn", sentinel_year))
        .distinct()
    )
    last_seen = lag("batch_year").over(
        Window.partitionBy("provider_ccn").orderBy("batch_year")
    )
    transitions = (
        provider_years.withColumn("last_seen", last_seen)
        .filter(col("batch_year") != _STORED_EXPIRED)
        .groupBy("batch_year", "last_seen")
        .count()
    )

    # An unpartitioned window is safe here: there is at most one row per pair of years.
    window = Window.orderBy("batch_year")
    previous_batch = F.max("batch_year").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(col("last_seen").isNull(), "first_time")
        .when(col("last_seen") == previous_batch, "continuing")
        .otherwise("returned")
    )
    status_counts = (
        F.sum(when(col("kind") == name, col("count")).otherwise(0)).alias(name)
        for name in ("continuing", "returned", "first_time")
    )
    return (
        transitions.withColumn("kind", status)
        .groupBy("batch_year")
        .agg(F.sum("count").alias("providers"), *status_counts)
        .withColumn(
            "dropped_out", lag("providers", 1, 0).over(window) - col("continuing")
        )
        .filter(col("batch_year") != _STORED_CURRENT)
    )


def group_linked_providers(reports: DataFrame) -> DataFrame:
    """Group providers into connected components linked by a shared hospital name and city."""
    match_cols = ["hospital_name", *GEOGRAPHY_KEY]
    components = connected_components_by_shared_values(
        reports, "provider_ccn", match_cols, "lineage_id"
    )
    component_sizes = components.groupBy("lineage_id").agg(
        count("*").alias("lineage_size")
    )
    return lookup_join(components, component_sizes, ["lineage_id"])
