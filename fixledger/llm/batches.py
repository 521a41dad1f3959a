"""Run NumPy kernels over Arrow batches of text in size-limited slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, isnotnull, when

from fixledger.functions.expressions import ColumnOrName, as_column
from fixledger.llm.frames import as_bytes


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName,
    slice_bytes: int = 4 << 20,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, in binary arrays of at most ``slice_bytes``.

    Texts are never split, so an oversized text gets its own slice. Null texts are passed as empty values.
    """

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield kernel(texts[row_slice])
                # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for a projection.
    return arrow_udf(run_kernel, return_type).asNondeterministic()(
        _to_kernel_input(text)
    )


def apply_text_kernel_with_arg(
    kernel: Callable[[pa.Array, pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName,
    arg: Column,
    slice_bytes: int,
) -> Column:
    """Like ``apply_text_kernel``, but pass an additional per-row argument to the kernel."""

    def run_kernel(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, arg_values in batches:
            for row_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield kernel(texts[row_slice], arg_values[row_slice])
                pa.default_memory_pool().release_unused()

    return arrow_udf(run_kernel, return_type).asNondeterministic()(
        _to_kernel_input(text), arg
    )


def _to_kernel_input(text: ColumnOrName) -> Column:
    # Reference a derived column twice to prevent inlining into the UDF call, where Spark cannot evaluate a lambda.
    return as_bytes(when(isnotnull(text), as_column(text)))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the offsets of its values within that view."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
