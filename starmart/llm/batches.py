"""Helpers for vectorized text processing in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text; at this size they still fit in the CPU cache.
_SLICE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` unless the session already configures a limit.

    A task holds several copies of a batch outside the JVM heap, and Spark's default is 16 times as large.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def text_or_empty(column: str) -> Column:
    """Cast `column` to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the `len(texts) + 1` offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array delimited by `offsets` without copying `data`. Inverse of `to_utf8_buffer`."""
    contiguous_offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.LargeStringArray.from_buffers(
        len(contiguous_offsets) - 1,
        pa.py_buffer(contiguous_offsets),
        pa.py_buffer(data),
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position between the first and last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts, each exceeding `max_bytes` by at most one text."""
    if len(texts):
        _, offsets = to_utf8_buffer(texts)
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
        )
        split_indices = np.unique(
            [*np.searchsorted(offsets, target_offsets), len(texts)]
        ).tolist()
        yield from map(slice, split_indices, split_indices[1:])


def add_computed_columns(
    df: DataFrame,
    input_column: str,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in `output_ddl`. `compute` maps a slice of `input_column` to one array per output column.

    Only `input_column` is serialized to Python, with no shuffle. Existing columns with the same names are replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for text_slice in iter_text_slices(texts):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(
                    compute(texts[text_slice]), fields, strict=True
                )
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Filters are not pushed down through a generator, so filtering on the result never re-evaluates the UDF.
    return df.drop(*schema.names).select(
        "*", inline(array(compute_batch(text_or_empty(input_column))))
    )
