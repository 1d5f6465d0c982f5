"""Helpers for running Arrow UDFs over a text column and adding the results to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 512 * 1024


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a row key that disambiguates duplicate or null ids by text hash. It sorts by id, with nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def map_texts(
    make_transform: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *extra_cols: Column
) -> Column:
    """Apply a vectorised function to ``text`` and any ``extra_cols`` as an Arrow UDF.

    Each task calls ``make_transform`` once to create the function. It receives about ``SLICE_BYTES`` of whole texts
    at a time, so its memory use depends on the longest text rather than the session's Arrow batch size.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            columns = batch.flatten()
            for start, length in text_slices(columns[0]):
                yield transform(
                    *(column.slice(start, length) for column in columns)
                ).cast(arrow_type)

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(run, spark_type).asNondeterministic()(
        F.struct(sanitize_text(), *extra_cols)
    )


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays or lists."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``join_key`` to the first column of ``lookup_df``, adding the row or null as struct ``output_col``."""
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    return df.join(
        struct_df, join_key == F.col(output_col)[lookup_df.columns[0]], "left"
    )


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, length)`` slices of about ``SLICE_BYTES`` each, without splitting individual texts."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return zip(starts.tolist(), lengths.tolist())
