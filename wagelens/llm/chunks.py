"""Apply NumPy and Arrow functions to a column in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.frames import text_or_empty

# Target chunk size, which may be exceeded by at most one value. Every row adds a fixed overhead, even if empty.
_CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

# Spark's default Arrow batches of text reach 64 MB, and each task holds several off-heap copies of a batch.
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def chunk_slices(sizes: pa.Array) -> Iterator[slice]:
    """Return slices that split a batch into chunks, given each value's byte size. Values are never split."""
    chunk_ids = (
        np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES)
        // _CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(pc.binary_length(batch["text"]))
    )


def map_chunks(
    func: Callable[[pa.Array], dict], fields: str, values: Column, sizes: Column
) -> Column:
    """Apply ``func`` to chunks of ``values`` and return a struct column with the schema ``fields``.

    ``func`` must return one array per field. As a side effect, this sets a small Arrow batch size on the active
    session unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_OPTION, conf.get(_BATCH_OPTION, str(_BATCH_BYTES)))

    @F.arrow_udf(f"struct<{fields}>")
    def apply_in_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, batch_sizes in batches:
            for row_slice in chunk_slices(batch_sizes):
                yield pa.record_batch(func(batch[row_slice])).to_struct_array()
        pa.default_memory_pool().release_unused()

    return apply_in_chunks(values, sizes)


def map_texts(func: Callable[[pa.Array], dict], fields: str, column: str) -> Column:
    """Apply ``map_chunks`` to a text column, treating nulls as empty strings."""
    return map_chunks(
        func, fields, text_or_empty(column), F.octet_length(text_or_empty(column))
    )


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the non-empty words, returning their row indices, their dictionary indices and the dictionary."""
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
