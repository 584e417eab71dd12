"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from zonelens.functions.columns import ColumnOrName
from zonelens.llm.corpus import whole_text

Built = TypeVar("Built")

SLICE_BYTES = 4 << 20


class WorkerBroadcast(Generic[Built]):
    """A one-time broadcast of plain, size-bounded data from which each Python worker builds and caches an object."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return this worker's object, building it on first use. It stays cached while tasks use the broadcast."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


class BoundedCache(dict):
    """A memoization cache for `compute` that is cleared once the total weight of its keys exceeds `capacity`."""

    def __init__(
        self, compute: Callable, capacity: int, weigher: Callable[[Any], int] = len
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._weigh = weigher
        self._weight = 0

    def __missing__(self, key: Any) -> Any:
        if self._weight > self._capacity:
            self.clear()
            self._weight = 0
        self._weight += self._weigh(key)
        value = self[key] = self._compute(key)
        return value


def map_text_batches(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: ColumnOrName
) -> Column:
    """Apply `kernel` as an Arrow UDF. It receives batches of full, non-null texts and returns one result per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield kernel(texts[row_slice].cast(pa.string()))

    # The UDF is deterministic. The flag only stops the optimizer from copying the expensive call into later filters.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(whole_text(text))


def map_each_text(
    func: Callable[[str], Any], result_type: str, text: ColumnOrName
) -> Column:
    """Return a column that applies `func` to each full text, treating null as ''."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_batches(
        lambda texts: pa.array(list(map(func, texts.to_pylist())), arrow_type),
        result_type,
        text,
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    offsets = prefix_sums(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert the texts to Python strings. This is several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets of the text boundaries."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of the integer `values`, with a leading 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two parallel arrays: each index i repeated `counts[i]` times, and positions 0 to `counts[i]` - 1."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - prefix_sums(counts)[parent_indices],
    )
