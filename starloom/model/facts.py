"""Build fact rows from staging rows, using one of two rule sets.

The *keyed* rules produce exactly one fact per staging row. Each foreign key is looked up on the
full natural key among the current dimension rows, and is -1 if unmatched. Totals reconcile with
staging.

The *coarse* rules join dates on year, geography on state and, for financial facts, hospitals on
name. They keep one staging row per hospital or occupation and drop unmatched rows, so measures can
be both lost and double-counted. They exist to support reports that were built on that grain.

Every builder takes the staging rows and a table source for the dimensions. Staging columns are
passed through, and the fact table's schema determines which are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from starloom.functions.dates import make_calendar_date
from starloom.model import schema
from starloom.model.schema import GEOGRAPHY, HOSPITAL, OCCUPATION, UNRESOLVED_ID
from starloom.operators.dedup import first_per_key
from starloom.operators.history import get_current_ids, get_versions_as_of
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.scd import Dimension
from starloom.session import choose_partition_count
from starloom.sources.tables import Table, TableSource

_DATE_JOIN_KEY = ("cal_year", "cal_month", "cal_day")


def keyed_report_facts(staging: DataFrame, star: TableSource) -> DataFrame:
    """Add ``date_id``, ``geographic_id`` and ``hospital_id`` to each staged report.

    The hospital join runs last because it may require a shuffle, and by then the geography
    columns can be pruned.
    """
    facts = lookup_join(staging, _max_date_ids(star, _DATE_JOIN_KEY), _DATE_JOIN_KEY)
    facts = _with_current_id(_with_current_id(facts, GEOGRAPHY, star), HOSPITAL, star)
    return _fill_unresolved_keys(facts, "date_id", "geographic_id", "hospital_id")


def keyed_wage_facts(staging: DataFrame, star: TableSource) -> DataFrame:
    """Add ``demographic_id`` and the batch year's highest ``date_id`` to each estimate."""
    facts = lookup_join(staging, _batch_date_ids(star), ["batch_year"])
    facts = _with_current_id(facts, OCCUPATION, star)
    return _fill_unresolved_keys(facts, "date_id", "demographic_id")


def build_point_in_time_report_facts(
    staging: DataFrame, star: TableSource
) -> DataFrame:
    """Join each report to the hospital and geography versions valid as of its ``begin_date``.

    Use this for late-arriving and restated reports, where the current versions may not apply.
    """
    reports = staging.withColumn("begin_date", make_calendar_date())
    facts = reports.drop(*HOSPITAL.tracked)
    for dimension in (GEOGRAPHY, HOSPITAL):
        dim_df = star.read(schema.DIMENSION_TABLES[dimension])
        as_of_versions = get_versions_as_of(dimension, dim_df, reports, "begin_date")
        facts = lookup_join(facts, as_of_versions, [*dimension.key, "begin_date"])
    return _fill_unresolved_keys(facts, "geographic_id", "hospital_id")


def coarse_financial_facts(staging: DataFrame, star: TableSource) -> DataFrame:
    """Keep one report per hospital name; join current hospitals on name and geography on state."""
    with_date_id = lookup_join(
        staging, _max_date_ids(star, ["cal_year"]), ["cal_year"], "inner"
    )
    reports = _get_latest_per_key(
        with_date_id, ["hospital_name"], ["state_code", *schema.FINANCIAL_MEASURES]
    )
    hospitals = star.read(schema.HOSPITAL_INFO).filter("is_current")
    with_hospital_id = lookup_join(
        hospitals.select("hospital_id", "hospital_name"),
        reports,
        ["hospital_name"],
        "inner",
    )
    geographies = star.read(schema.GEOGRAPHIC_INFO).select(
        "state_code", "geographic_id"
    )
    # The next join fans out. An explicit partition count prevents Spark from coalescing its input.
    repartitioned = with_hospital_id.repartition(
        choose_partition_count(hospitals), "hospital_id"
    )
    return lookup_join(
        repartitioned, broadcast_if_small(geographies), ["state_code"], "inner"
    )


def coarse_cost_facts(staging: DataFrame, star: TableSource) -> DataFrame:
    """Join one report per provider to all its versions, with the state's lowest geography id."""
    geographies_by_state = star.read(schema.GEOGRAPHIC_INFO).groupBy("state_code")
    min_geographic_ids = geographies_by_state.agg(
        F.min("geographic_id").alias("geographic_id")
    )
    with_date_id = lookup_join(
        staging, _max_date_ids(star, ["cal_year"]), ["cal_year"], "inner"
    )
    with_geographic_id = lookup_join(
        with_date_id, min_geographic_ids, ["state_code"], "inner"
    )
    reports = _get_latest_per_key(
        with_geographic_id, HOSPITAL.key, ["geographic_id", *schema.COST_MEASURES]
    )
    return _join_all_versions(reports, HOSPITAL, star)


def coarse_wage_facts(staging: DataFrame, star: TableSource) -> DataFrame:
    """Join one estimate per occupation key to all its versions. Null keys never match."""
    non_null = staging.dropna(subset=list(OCCUPATION.key))
    with_date_id = lookup_join(non_null, _batch_date_ids(star), ["batch_year"], "inner")
    estimates = _get_latest_per_key(
        with_date_id, OCCUPATION.key, list(schema.WAGE_MEASURES)
    )
    return _join_all_versions(estimates, OCCUPATION, star)


@dataclass(frozen=True)
class FactSpec:
    """A fact table with its staging table, builders, primary dimension and primary measure."""

    name: str
    table: Table
    staging: Table
    keyed: Callable[[DataFrame, TableSource], DataFrame]
    coarse: Callable[[DataFrame, TableSource], DataFrame]
    member: Dimension
    amount: str


FINANCIAL_FACT = FactSpec(
    name="financial",
    table=schema.FINANCIAL_FACTS,
    staging=schema.FINANCIAL_STAGING,
    keyed=keyed_report_facts,
    coarse=coarse_financial_facts,
    member=HOSPITAL,
    amount="total_income",
)
COST_FACT = FactSpec(
    name="cost",
    table=schema.COST_FACTS,
    staging=schema.COST_STAGING,
    keyed=keyed_report_facts,
    coarse=coarse_cost_facts,
    member=HOSPITAL,
    amount="total_costs",
)
WAGE_FACT = FactSpec(
    name="wage",
    table=schema.WAGE_FACTS,
    staging=schema.WAGE_STAGING,
    keyed=keyed_wage_facts,
    coarse=coarse_wage_facts,
    member=OCCUPATION,
    amount="mean_wage",
)
FACTS = (FINANCIAL_FACT, COST_FACT, WAGE_FACT)


def _max_date_ids(star: TableSource, group_cols: Sequence[str]) -> DataFrame:
    """Return the highest ``date_id`` per year or day, which is always small enough to broadcast."""
    dates = star.read(schema.DATE_DIMENSION)
    return broadcast(dates.groupBy(*group_cols).agg(F.max("date_id").alias("date_id")))


def _batch_date_ids(star: TableSource) -> DataFrame:
    return _max_date_ids(star, ["cal_year"]).withColumnRenamed("cal_year", "batch_year")


def _with_current_id(
    df: DataFrame, dimension: Dimension, star: TableSource
) -> DataFrame:
    dim_df = star.read(schema.DIMENSION_TABLES[dimension])
    return lookup_join(df, get_current_ids(dimension, dim_df), dimension.key)


def _fill_unresolved_keys(df: DataFrame, *foreign_keys: str) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, lit(UNRESOLVED_ID)) for name in foreign_keys}
    )


def _get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``date_id`` per key, breaking ties by lowest ``src_seq``."""
    projected = df.select(*key_cols, "src_seq", "batch_year", "date_id", *value_cols)
    return first_per_key(projected, key_cols, struct(-col("date_id"), "src_seq"))


def _join_all_versions(
    df: DataFrame, dimension: Dimension, star: TableSource
) -> DataFrame:
    dim_df = star.read(schema.DIMENSION_TABLES[dimension])
    return lookup_join(
        dim_df.select(dimension.id_column, *dimension.key), df, dimension.key, "inner"
    )
