"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays are stored as a flat array of values plus row offsets, called *bounds*: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.sqltext import column

Ragged = tuple[np.ndarray, np.ndarray]

# Process texts in chunks small enough for their temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
ROW_OVERHEAD = 1 << 9


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Return the bounds of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs that begin wherever ``is_run_start`` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def odd_multipliers(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom odd 64-bit integers."""
    return splitmix64(np.arange(1, count + 1)) | np.uint64(1)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode a ragged array as an Arrow binary array holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(array: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> Ragged:
    """Decode an Arrow binary array into values and bounds. Inverse of :func:`to_binary`."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def chunk_slices(*texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes``. An oversized row ends its chunk, unsplit."""
    sizes = sum(pc.binary_length(array).to_numpy() for array in texts)
    offsets = lengths_to_bounds(sizes + ROW_OVERHEAD)[:-1]
    for start, stop in pairwise(
        run_bounds(change_mask(offsets // chunk_bytes)).tolist()
    ):
        yield slice(start, stop)


def release_memory() -> None:
    """Release unused pool memory so that reused workers do not retain earlier tasks' peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def valid_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(column(text), F.lit("")))


def map_text_chunks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        release_memory()
        chunks = chunk_slices(texts, chunk_bytes=chunk_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return F.arrow_udf(apply, result_type)(valid_text(text))
