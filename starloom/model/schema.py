"""Schema definitions for the source feeds, the warehouse tables and the four dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from starloom.functions.dates import CALENDAR_FIELDS, OPEN_END_DATE_SQL
from starloom.operators.scd import ROLLBACK_COLUMNS, Dimension, ScdType
from starloom.sources.tables import Table

# Foreign key value for a fact with no matching dimension row.
UNRESOLVED_ID = -1

GEOGRAPHY_KEY = ("state_code", "county", "city")
OCCUPATION_KEY = ("naics", "occupation_title", "area_name", "area_code")

# The monetary columns of a cost report.
AMOUNT_COLUMNS = (
    "medicaid_charges",
    "stand_alone_chip_charges",
    "total_costs",
    "net_income",
    "net_revenue_from_medicaid",
    "net_revenue_from_stand_alone_chip",
    "net_income_from_service_to_patients",
    "total_other_expenses",
)

# The 18 required columns of a cost report.
COST_COLUMNS = (
    "provider_ccn",
    "hospital_name",
    *GEOGRAPHY_KEY,
    "rural_versus_urban",
    "medicare_cbsa_number",
    *AMOUNT_COLUMNS,
    "cost_to_charge_ratio",
    "fiscal_year_begin_date",
    "fiscal_year_end_date",
)

# The 22 required columns of a wage estimate: the industry code, 7 text and 14 numeric columns.
WAGE_TEXT_COLUMNS = (
    "naics_title",
    "area_type",
    "area_title",
    "prim_state",
    "own_code",
    "occ_code",
    "occ_title",
)
WAGE_NUMERIC_COLUMNS = (
    "tot_emp",
    "emp_prse",
    "h_mean",
    "a_mean",
    "h_pct10",
    "h_pct25",
    "h_median",
    "h_pct75",
    "h_pct90",
    "a_pct10",
    "a_pct25",
    "a_median",
    "a_pct75",
    "a_pct90",
)
WAGE_COLUMNS = ("naics", *WAGE_TEXT_COLUMNS, *WAGE_NUMERIC_COLUMNS)

COST, WAGE = "cost", "wage"
FEED_COLUMNS = {COST: COST_COLUMNS, WAGE: WAGE_COLUMNS}

# Text column widths in a SQL database: overrides for the narrow columns, and the default.
_NARROW_TEXT_WIDTHS = {"state_code": 10, "area_code": 10, "rural_vs_urban": 50}
_DEFAULT_TEXT_WIDTH = 255

# The same widths keyed by feed and source column, for the text columns that are published.
TEXT_WIDTHS = {
    COST: {
        "hospital_name": _DEFAULT_TEXT_WIDTH,
        "state_code": _NARROW_TEXT_WIDTHS["state_code"],
        "county": _DEFAULT_TEXT_WIDTH,
        "city": _DEFAULT_TEXT_WIDTH,
        "rural_versus_urban": _NARROW_TEXT_WIDTHS["rural_vs_urban"],
    },
    WAGE: {
        "area_title": _DEFAULT_TEXT_WIDTH,
        "prim_state": _NARROW_TEXT_WIDTHS["area_code"],
        "occ_code": _DEFAULT_TEXT_WIDTH,
        "occ_title": _DEFAULT_TEXT_WIDTH,
    },
}

# The measures of the three fact tables. Wage measures are mapped to their source columns.
FINANCIAL_MEASURES = ("total_income", "profit", "profit_margin")
COST_MEASURES = (
    *(name for name in AMOUNT_COLUMNS if name != "total_other_expenses"),
    "cost_to_charge_ratio",
)
WAGE_MEASURES = {
    "mean_hourly_wage": "h_mean",
    "mean_wage": "a_mean",
    "median_annual_wage": "a_median",
    "pct25_annual_wage": "a_pct25",
    "pct25_hourly_wage": "h_pct25",
    "pct75_annual_wage": "a_pct75",
    "pct75_hourly_wage": "h_pct75",
}


def columns_of_type(sql_type: str, names: Iterable[str]) -> dict[str, str]:
    """Map each column name to the given SQL type."""
    return dict.fromkeys(names, sql_type)


def sql_width(name: str) -> int:
    """Return the width of a warehouse text column in a SQL database."""
    return _NARROW_TEXT_WIDTHS.get(name, _DEFAULT_TEXT_WIDTH)


def define_dimension_table(name: str, columns: dict[str, str]) -> Table:
    """Define a dimension table of any SCD type, adding validity columns to the given columns."""
    return Table(
        name,
        {
            **columns,
            "effective_date": "date",
            "expiration_date": "date",
            "is_current": "boolean",
        },
        {
            "effective_date": "current_date()",
            "expiration_date": OPEN_END_DATE_SQL,
            "is_current": "true",
        },
        hidden=ROLLBACK_COLUMNS,
    )


def _define_fact_table(
    name: str, foreign_keys: tuple[str, ...], measures: Iterable[str]
) -> Table:
    columns = {
        "fact_id": "bigint",
        "batch_year": "int",
        **columns_of_type("bigint", foreign_keys),
    }
    return Table(
        name,
        {**columns, **columns_of_type("double", measures)},
        dict.fromkeys(foreign_keys, str(UNRESOLVED_ID)),
        partition_by="batch_year",
    )


# A row's unique sequence number in its feed, which defines row order, and its delivery year.
_LINEAGE_FIELDS = {"src_seq": "bigint", "batch_year": "int"}
_OCCUPATION_KEY_FIELDS = {
    "naics": "int",
    **columns_of_type("string", OCCUPATION_KEY[1:]),
}
_STAGED_REPORT_FIELDS = {
    **_LINEAGE_FIELDS,
    **columns_of_type("int", CALENDAR_FIELDS),
    "provider_ccn": "bigint",
    **columns_of_type("string", ("hospital_name", *GEOGRAPHY_KEY)),
}

# Raw source tables, with unparsed values.
COST_REPORTS = Table(
    "cost_reports",
    {
        **_LINEAGE_FIELDS,
        **columns_of_type("string", COST_COLUMNS),
        "provider_ccn": "bigint",
    },
).with_columns(street_address="string", number_of_beds="string", remarks="string")
WAGE_ROWS = Table(
    "wage_rows", {**_LINEAGE_FIELDS, **columns_of_type("string", WAGE_COLUMNS)}
).with_columns(o_group="string", annual_only="string")
RAW_TABLES = {COST: COST_REPORTS, WAGE: WAGE_ROWS}
RESTATEMENT_TABLES = {
    feed: replace(table, name=f"{feed}_restatements")
    for feed, table in RAW_TABLES.items()
}
LANDING_FILES = Table(
    "landing_files",
    {
        "file_name": "string",
        "feed": "string",
        "batch_year": "int",
        "file_bytes": "binary",
    },
)
OCCUPATION_FIXES = Table(
    "occupation_fixes",
    {
        "fix_id": "bigint",
        "entered_at": "timestamp_ntz",
        **_OCCUPATION_KEY_FIELDS,
        "industry_group": "string",
    },
)

# Dimensions. Despite its name, industry_group holds the occupation code.
HOSPITAL_INFO = define_dimension_table(
    "hospital_info",
    {"hospital_id": "bigint", "provider_ccn": "bigint", "hospital_name": "string"},
)
GEOGRAPHIC_INFO = define_dimension_table(
    "geographic_info",
    {
        "geographic_id": "bigint",
        **columns_of_type("string", (*GEOGRAPHY_KEY, "rural_vs_urban")),
    },
)
OCCUPATIONAL_INFO = define_dimension_table(
    "occupational_info",
    {"demographic_id": "bigint", **_OCCUPATION_KEY_FIELDS, "industry_group": "string"},
)
DATE_DIMENSION = Table(
    "date_dimension",
    {"date_id": "bigint", **columns_of_type("int", CALENDAR_FIELDS)},
    hidden=ROLLBACK_COLUMNS,
)

# Staging tables: the natural keys and measures of the latest batch.
FINANCIAL_STAGING = Table(
    "financial_staging",
    {**_STAGED_REPORT_FIELDS, **columns_of_type("double", FINANCIAL_MEASURES)},
)
COST_STAGING = Table(
    "cost_staging",
    {**_STAGED_REPORT_FIELDS, **columns_of_type("double", COST_MEASURES)},
)
WAGE_STAGING = Table(
    "wage_staging",
    {
        **_LINEAGE_FIELDS,
        **_OCCUPATION_KEY_FIELDS,
        **columns_of_type("double", WAGE_MEASURES),
    },
)

FINANCIAL_FACTS = _define_fact_table(
    "financial_facts", ("hospital_id", "geographic_id", "date_id"), FINANCIAL_MEASURES
)
COST_FACTS = _define_fact_table(
    "cost_facts", ("date_id", "hospital_id", "geographic_id"), COST_MEASURES
)
WAGE_FACTS = _define_fact_table(
    "wage_facts", ("demographic_id", "date_id"), WAGE_MEASURES
)

HOSPITAL = Dimension("hospital", "hospital_id", ("provider_ccn",), ("hospital_name",))
GEOGRAPHY = Dimension("geography", "geographic_id", GEOGRAPHY_KEY, ("rural_vs_urban",))
OCCUPATION = Dimension(
    "occupation", "demographic_id", OCCUPATION_KEY, ("industry_group",)
)
DATE = Dimension("date", "date_id", CALENDAR_FIELDS, scd_type=ScdType.OVERWRITE)

VERSIONED_DIMENSIONS = (HOSPITAL, GEOGRAPHY, OCCUPATION)
DIMENSION_TABLES = {
    HOSPITAL: HOSPITAL_INFO,
    GEOGRAPHY: GEOGRAPHIC_INFO,
    OCCUPATION: OCCUPATIONAL_INFO,
    DATE: DATE_DIMENSION,
}
STAGING_TABLES = (FINANCIAL_STAGING, COST_STAGING, WAGE_STAGING)
FACT_TABLES = (FINANCIAL_FACTS, COST_FACTS, WAGE_FACTS)
STAR_TABLES = (*DIMENSION_TABLES.values(), *STAGING_TABLES, *FACT_TABLES)


def with_lineage_column(fact_table: Table) -> Table:
    """Add a nullable ``src_seq`` column to a fact table to trace each fact to its source row."""
    defaults = {**fact_table.defaults, "src_seq": "NULL"}
    return replace(fact_table.with_columns(src_seq="bigint"), defaults=defaults)
