"""Apply vectorized Python functions to DataFrames in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so batches are sliced to this size.
SLICE_SIZE = 1 << 20

# Spark sends Python batches of up to 64 MB, and both sides then hold several off-heap buffers of
# that size. This smaller default applies unless the session sets its own.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2_000_000

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def slices(values: pa.Array) -> list[slice]:
    """Return row slices of at most `SLICE_SIZE` bytes or elements, not counting their first row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_SIZE
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(values)])]


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into size-bounded `slices` based on its `text` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    )


def to_record_batches(
    rows: Iterator[tuple], output_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches by row count. Assumes the rows are small."""
    while batch_rows := list(islice(rows, 8192)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=output_schema)


def map_texts(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map `compute` over slices of a DataFrame with a `text` column, returning rows of `schema`."""
    _set_default_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(compute(batch), output_schema)
            for batch in text_slices(batches)
        )

    return df.mapInArrow(process_batches, schema)


def with_computed_columns(
    df: DataFrame, input_col: str, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `input_col`.

    Only that column is sent to Python, and only once, however often the results are referenced.
    """
    _set_default_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slices(values):
                yield pa.RecordBatch.from_pydict(
                    compute(values[row_slice]), output_schema
                ).to_struct_array()

    computed = F.arrow_udf(process_batches, StructType.fromDDL(schema))(input_col)
    return with_struct_fields(df, computed, output_schema.names)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields `names` of a struct as columns. The struct is evaluated once per row."""
    return df.select(*columns_except(df, names), F.inline(F.array(struct)))


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return all columns not in `names`, ignoring column case. `names` must be lower-case."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in names
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
