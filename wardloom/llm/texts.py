"""Text helpers for Spark columns and Arrow arrays, and Arrow UDF wrappers that connect the two."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than the input text, so Arrow batches are processed in slices of this size.
SLICE_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``docs`` as a column. Spark evaluates any Python UDF in it only once."""
    field_names = docs.select(struct).schema[0].dataType.names
    return docs.withColumns({name: struct[name] for name in field_names})


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the ``len(texts) + 1`` offsets into it."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice and is never split."""
    _, offsets = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a non-null text column. Invalid UTF-8 is first replaced with U+FFFD."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_bytes))

    return arrow_udf(apply, from_arrow_type(result_type))(make_valid_utf8(text))


def map_texts(
    func: Callable[[str], object], text: Column, result_type: pa.DataType
) -> Column:
    """Apply a scalar function to each value of a non-null text column."""
    return map_slices(
        lambda texts: pa.array([*map(func, texts.to_pylist())], result_type),
        text,
        result_type,
    )
