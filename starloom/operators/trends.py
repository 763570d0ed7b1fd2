"""Year-over-year comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import first


def get_prior_year_value(measure: str, key: Sequence[str], year_column: str) -> Column:
    """Return the key's ``measure`` for the previous year, or null if that year has no row.

    The input must already be aggregated to one row per key and year.
    """
    return first(measure).over(
        Window.partitionBy(*key).orderBy(year_column).rangeBetween(-1, -1)
    )
