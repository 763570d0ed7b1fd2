"""Date parsing and conversion between dates and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, make_date, month, quarter, year

from starloom.functions.names import quoted

CALENDAR_FIELDS = ("cal_year", "cal_quarter", "cal_month", "cal_day")

# Sentinel expiration date for the current version of a record.
OPEN_END_DATE_SQL = "DATE'9999-12-31'"

_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(name: str) -> Column:
    """Parse a valid date in strict ``m/d/yyyy`` or ``yyyy-mm-dd`` format; otherwise return null."""
    col_sql = quoted(name)
    return expr(f"""try_cast(CASE
            WHEN {col_sql} RLIKE r'{_MONTH_DAY_YEAR_PATTERN}'
                THEN regexp_replace({col_sql}, r'{_MONTH_DAY_YEAR_PATTERN}', '$3-$1-$2')
            WHEN {col_sql} RLIKE r'{_ISO_DATE_PATTERN}' THEN {col_sql}
        END AS date)""")


def extract_calendar_fields(name: str) -> dict[str, Column]:
    """Extract a date's calendar (not fiscal) year, quarter, month and day for ``withColumns``."""
    extractors = (year, quarter, month, dayofmonth)
    return {field: extract(name) for field, extract in zip(CALENDAR_FIELDS, extractors)}


def make_calendar_date() -> Column:
    """Build a date from a row's calendar fields."""
    return make_date("cal_year", "cal_month", "cal_day")


def year_start_date(name: str) -> Column:
    """Return 1 January of the year in the named column."""
    return expr(f"make_date({quoted(name)}, 1, 1)")


def open_end_date() -> Column:
    """Return the sentinel expiration date for the current version of a record."""
    return expr(OPEN_END_DATE_SQL)
