"""Executor-side text utilities that split Arrow batches into bounded chunks and expose them as flat NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_SIZE = 1 << 20
_CHUNK_ROWS = 512


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a matrix. Every list must have `width` values."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


class CharacterTable:
    """A lazily populated lookup table from characters to non-negative integers, indexed by arrays of code points."""

    def __init__(self, func: Callable[[str], int], dtype: type = np.int8):
        self._describe, self._dtype = func, dtype

    def __reduce__(self):
        return type(self), (self._describe, self._dtype)

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(0x110000, -1, self._dtype)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]):
            self._known[code_point] = self._describe(chr(code_point))
        return self._known.take(code_points)


class TextBatch:
    """A batch of non-null strings stored contiguously, accessible as UTF-8 `data` or as code points."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string())
        _, offsets, data = self.strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(strings) + 1, self.strings.offset * 8
        )
        self.data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.byte_bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.strings)

    @property
    def octets(self) -> np.ndarray:
        """The concatenated UTF-8 bytes of all texts."""
        return np.frombuffer(self.data, np.uint8)

    @cached_property
    def codes(self) -> np.ndarray:
        """The concatenated code points of all texts."""
        return np.frombuffer(self.data.decode().encode("utf-32-le"), np.uint32)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each text in `codes`, followed by the total number of code points."""
        return lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each code point."""
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.bounds))

    def cut(self, char_offsets: np.ndarray) -> pa.LargeStringArray:
        """Return the substrings between consecutive `char_offsets`, which are ascending code point positions."""
        byte_offsets = np.flatnonzero(np.append(self.octets & 0xC0 != 0x80, True))[
            char_offsets
        ]
        return pa.LargeStringArray.from_buffers(
            len(char_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)
        )


def chunk_slices(sizes: pa.Array) -> Iterator[slice]:
    """Yield row slices small enough for working arrays to fit in CPU cache. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.to_numpy())
    start = 0
    while start < len(sizes):
        size_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_SIZE, "right")) - 1
        )
        stop = min(max(size_limit_stop, start + 1), start + _CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def chunks(strings: pa.Array) -> Iterator[TextBatch]:
    """Split the array into batches of bounded size, preserving order and keeping each string intact."""
    return (
        TextBatch(strings[row_slice])
        for row_slice in chunk_slices(pc.binary_length(strings))
    )


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], Sequence],
    result_ddl: str,
    keep_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Apply `func` to batches of text and return `keep_cols` followed by the columns in `result_ddl`.

    `func` must return one sequence per result column, with one value per input row.
    """
    schema = StructType(
        docs.select(*keep_cols).schema.fields + StructType.fromDDL(result_ddl).fields
    )
    names = schema.names
    result_types = to_arrow_schema(StructType.fromDDL(result_ddl)).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, strings = batch.columns
            for row_slice in chunk_slices(pc.binary_length(strings)):
                results = map(
                    pa.array, func(TextBatch(strings[row_slice])), result_types
                )
                yield pa.record_batch(
                    [*(column[row_slice] for column in passthrough), *results],
                    names=names,
                )

    inputs = docs.select(*keep_cols, sanitized_text())
    return inputs.toDF(
        *(f"input_{index}" for index in range(len(inputs.columns)))
    ).mapInArrow(process_batches, schema)
