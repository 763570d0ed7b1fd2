"""Data profiling for incoming rows before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starloom.functions.cells import (
    NULL_TOKENS,
    SUPPRESSION_MARKERS,
    is_blank,
    is_marker,
    all_present,
)
from starloom.functions.names import string_array_sql
from starloom.operators.columns import with_columns_once
from starloom.operators.scd import Dimension

# Estimates from 2**14 buckets have a standard error below 1%.
_NUM_BUCKETS = 1 << 14


def profile_missing_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count blanks and suppression markers per batch and column.

    ``sole_blanks`` counts rows where the column is the only blank one. Rows are pre-aggregated by
    missing-value pattern, so only distinct patterns are exploded. Complete rows, the common case,
    share a single null pattern.
    """
    has_missing = ~all_present(columns, NULL_TOKENS + SUPPRESSION_MARKERS)
    patterns = (
        with_columns_once(raw_df, {"irregular": has_missing})
        .groupBy(
            "batch_year",
            when(col("irregular"), array(*map(is_blank, columns))).alias("blank"),
            when(col("irregular"), array(*map(is_marker, columns))).alias("marked"),
        )
        .agg(count("*").alias("n"))
    )
    exploded_df = patterns.selectExpr(
        "*",
        "size(array_remove(blank, false)) = 1 AS one_blank",
        f"posexplode({string_array_sql(columns)}) AS (place, column_name)",
    )
    return exploded_df.groupBy("batch_year", "column_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(blank[place], n, 0)) AS blanks"),
        expr("sum(if(blank[place] AND one_blank, n, 0)) AS sole_blanks"),
        expr("sum(if(marked[place], n, 0)) AS markers"),
    )


def find_oversized_values(
    raw_df: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length in code points."""
    length_structs = (
        struct(
            lit(name).alias("column_name"),
            length(name).alias("text_length"),
            lit(max_length).alias("max_length"),
        )
        for name, max_length in max_lengths.items()
    )
    too_many_bytes = (
        greatest(*(octet_length(c) - n for c, n in max_lengths.items()), lit(0)) > 0
    )
    return (
        raw_df.filter(too_many_bytes)
        .select("src_seq", "batch_year", inline(array(*length_structs)))
        .filter("text_length > max_length")
    )


def estimate_key_cardinality(raw_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return row counts and approximate distinct key counts per batch and overall (``all``).

    Rows with a null in any key column are excluded. Keys are hashed into buckets, each of which
    keeps its minimum hash. The minima are exponentially distributed with a rate equal to the keys
    per bucket, which is estimated by maximum likelihood. The estimate takes a single pass and is
    independent of duplicates, row order and partitioning.
    """
    key_hash = xxhash64(*key_cols)
    buckets = (
        raw_df.dropna(subset=list(key_cols))
        .groupBy("batch_year", pmod(key_hash, lit(_NUM_BUCKETS)).alias("bucket"))
        .agg(
            count("*").alias("n"),
            F.min(shiftrightunsigned(key_hash, 32)).alias("lowest"),
        )
    )
    labels = array(col("batch_year").cast("string"), lit("all"))
    non_empty_buckets = count("*")
    min_hash_sum = F.sum("lowest") / 2.0**32 + (_NUM_BUCKETS - non_empty_buckets)
    return (
        buckets.withColumn("batch_label", explode(labels))
        .groupBy("batch_label", "bucket")
        .agg(F.sum("n").alias("n"), F.min("lowest").alias("lowest"))
        .groupBy("batch_label")
        .agg(
            F.sum("n").alias("row_count"),
            F.round(_NUM_BUCKETS * non_empty_buckets / min_hash_sum)
            .cast("bigint")
            .alias("distinct_keys"),
        )
    )


def find_conflicting_keys(dimension: Dimension, incoming_df: DataFrame) -> DataFrame:
    """Return keys with conflicting values within a batch, and the value a load would keep."""
    (tracked_col,) = dimension.tracked
    key_cols = ["batch_year", *dimension.key]
    value_counts = incoming_df.groupBy(*key_cols, tracked_col).agg(
        F.min("src_seq").alias("seq"), count("*").alias("n")
    )
    return (
        value_counts.groupBy(*key_cols)
        .agg(
            F.min("seq").alias("first_seq"),
            min_by(tracked_col, "seq").alias("kept_value"),
            F.sum("n").alias("row_count"),
            count("*").alias("distinct_values"),
            (F.sum("n") - min_by("n", "seq")).alias("overruled_rows"),
        )
        .filter("distinct_values > 1")
    )
