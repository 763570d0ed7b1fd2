"""Helpers for adding computed columns to a DataFrame while preserving its existing columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    inline,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.functions.names import quoted

# Keep chunks small: a kernel's intermediate arrays are tens of times the size of its input text.
MAX_CHUNK_BYTES = 1 << 20
MAX_CHUNK_ROWS = 2048

Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots as literal characters."""
    return col(quoted(name))


def temp_column_name(label: str) -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row, and add or replace a column for each of its fields.

    Uses a generator because the optimizer inlines an ordinary expression into every filter on it.
    """
    name = temp_column_name("fields")
    df = df.select("*", explode_outer(F.array(struct_expr)).alias(name))
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def select_rows_with(
    df: DataFrame, input_cols: Sequence[str], selector: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``selector`` keeps or duplicates, with their original schema and values.

    ``selector`` sees only ``input_cols`` by name, so its outputs can't overwrite original columns.
    """
    row_col = temp_column_name("row")
    packed_df = df.select(*map(column, input_cols), struct("*").alias(row_col))
    return selector(packed_df).select(inline(F.array(row_col)))


def apply_chunked_kernel(
    kernel: Kernel,
    schema_ddl: str,
    *inputs: Column,
    max_chunk_size: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to the inputs in an Arrow UDF, returning a struct with ``schema_ddl``.

    The kernel takes one Arrow array per input and returns one array per field. The first input
    must contain strings or lists. Each call receives about ``max_chunk_size`` bytes or elements of
    it, or a single row that exceeds that limit.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, stop in split_by_size(
                _value_lengths(arrays[0]), max_chunk_size, MAX_CHUNK_ROWS
            ):
                results = kernel(*(array[start:stop] for array in arrays))
                typed_arrays = [
                    pa.array(x).cast(f.type) for x, f in zip(results, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(typed_arrays, fields=arrow_fields)

    return compute(
        struct(*(value.alias(f"input{i}") for i, value in enumerate(inputs)))
    )


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def split_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` ranges of up to ``max_items`` items totalling at most ``max_size``.

    An item larger than ``max_size`` gets its own range.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + (max_items or len(sizes)))
        yield start, stop
        start = stop


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
