"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) construction for many short strings.

Each pass inserts one more symbol of every string, from the last column to the first (Cox, Garofalo, Rosone and
Sciortino, "Lightweight LCP construction for very large collections of strings", 2016). Rows represent suffixes in
sorted order. Each holds the symbol preceding its suffix and the LCP length with the previous row. Rows are stored
in files that are only read and written sequentially, one chunk at a time.

These are anonymous spill files in the task's Spark local directory, and they are deleted by the time the task ends.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import BinaryIO

import numpy as np

CHUNK_ROWS = 1 << 18
END_MARK = 0

_ALPHABET_SIZE = 256


@contextmanager
def collection_index(
    data: np.ndarray, borders: np.ndarray, longest: int, chunk_rows: int = CHUNK_ROWS
) -> Iterator[CollectionIndex]:
    """Index the strings delimited by `borders` in the byte array `data`. LCP lengths are capped at `longest`."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    with ExitStack() as stack:
        spill_files = [
            stack.enter_context(tempfile.TemporaryFile(dir=spill_dir)) for _ in range(3)
        ]
        index = CollectionIndex(*spill_files, longest, chunk_rows)
        index.build(data, borders)
        yield index


class CollectionIndex:
    """BWT/LCP index double-buffered in two files. A journal records each pass's inserted rows and their string ids."""

    def __init__(
        self,
        current: BinaryIO,
        spare: BinaryIO,
        journal: BinaryIO,
        longest: int,
        chunk_rows: int,
    ) -> None:
        self._current = current
        self._spare = spare
        self._journal = journal
        self._longest = longest
        self._chunk_rows = chunk_rows
        lcp_dtype = np.min_scalar_type(longest)
        self._row = np.dtype(
            {"names": ["symbol", "prefix"], "formats": [np.uint8, lcp_dtype]},
            align=True,
        )
        self._row_count = 0
        self._inserted: list[int] = []

    def build(self, data: np.ndarray, borders: np.ndarray) -> None:
        """Build the index. Each string starts as an empty suffix at its end column, so all finish in the same pass."""
        lengths = np.diff(borders)
        rows = string_ids = np.empty(0, np.int64)
        for column in range(lengths.max(initial=0), -1, -1):
            new_string_ids = np.flatnonzero(lengths == column)
            n_empty_suffixes = len(string_ids) + len(new_string_ids)
            extended, updated_rows, lcps = self._extend(rows)
            order = np.argsort(data[borders[string_ids] + column], kind="stable")
            rows = np.concatenate(
                [
                    np.arange(len(string_ids), n_empty_suffixes),
                    extended[order] + n_empty_suffixes,
                ]
            )
            string_ids = np.concatenate([new_string_ids, string_ids[order]])
            symbols = (
                data[borders[string_ids] + column - 1]
                if column
                else np.full(len(string_ids), END_MARK)
            )
            self._insert(rows, symbols, updated_rows + n_empty_suffixes, lcps)
            self._journal.write(
                np.concatenate([rows, string_ids], dtype=np.int32, casting="same_kind")
            )
            self._inserted.append(len(rows))

    def chunks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's starting row index and its rows, which have the fields `symbol` and `prefix`."""
        self._current.seek(0)
        for chunk_start in range(0, self._row_count, self._chunk_rows):
            yield chunk_start, self._read(
                min(self._chunk_rows, self._row_count - chunk_start)
            )

    def equal_prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return string id, offset and group for each suffix that shares its first `longest` symbols with another."""
        matches = np.concatenate(
            [
                i + np.flatnonzero(rows["prefix"] == self._longest)
                for i, rows in self.chunks()
            ]
        )
        is_group_start = np.diff(matches, prepend=-1) > 1
        group_starts = np.flatnonzero(is_group_start)
        groups = np.cumsum(is_group_start) - 1
        string_ids, offsets = self.locate(
            np.insert(matches, group_starts, matches[group_starts] - 1)
        )
        return (
            string_ids,
            offsets,
            np.insert(groups, group_starts, groups[group_starts]),
        )

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array entries (string id and offset) at `rows` by replaying the journal in reverse."""
        string_ids, offsets = np.empty((2, len(rows)), np.int32)
        pending = np.arange(len(rows))
        position = 8 * sum(self._inserted)
        for column, count in enumerate(reversed(self._inserted)):
            if not len(pending):
                break
            position = self._journal.seek(position - 8 * count)
            inserted_rows, inserted_ids = np.frombuffer(
                self._journal.read(8 * count), np.int32
            ).reshape(2, -1)
            ranks = np.searchsorted(inserted_rows, rows)
            found = inserted_rows.take(ranks, mode="clip") == rows
            string_ids[pending[found]], offsets[pending[found]] = (
                inserted_ids[ranks[found]],
                column,
            )
            pending = pending[~found]
            rows = (rows - ranks)[~found]
        return string_ids, offsets

    def _extend(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the LF mapping to `rows`. Return their new positions, the rows to update and those rows' new LCPs.

        The k-th occurrence of a symbol maps to the k-th suffix starting with it. That suffix's LCP is one more than
        the minimum LCP since the symbol's previous occurrence. Positions exclude empty suffixes.
        """
        seen_counts = np.zeros(_ALPHABET_SIZE, np.int64)
        running_min_lcp = np.full(_ALPHABET_SIZE, -1)
        mapped = np.empty((2, len(rows)), np.int64)
        lcp_updates = [np.empty((3, 0), np.int64)]
        for chunk_start, chunk in self.chunks():
            symbols = np.ascontiguousarray(chunk["symbol"])
            lcps = np.append(chunk["prefix"], chunk["prefix"].dtype.type(self._longest))
            low, high = np.searchsorted(rows, [chunk_start, chunk_start + len(chunk)])
            active = rows[low:high] - chunk_start
            is_active = np.zeros(len(chunk), bool)
            is_active[active] = True

            by_symbol = np.argsort(symbols, kind="stable")
            stops = np.searchsorted(
                symbols, np.arange(_ALPHABET_SIZE, dtype=np.uint8), "right", by_symbol
            )
            counts = np.diff(stops, prepend=0)
            starts, present = stops - counts, counts > 0
            needs_update = is_active.take(by_symbol)
            indices = np.flatnonzero(needs_update)
            symbol = symbols[by_symbol[indices]]
            mapped[:, low + np.argsort(symbols[active], kind="stable")] = (
                symbol,
                indices + (seen_counts - starts)[symbol],
            )

            # The row after each new one also changes. It maps from the next occurrence, possibly in a later chunk.
            needs_update[np.minimum(indices + 1, len(chunk) - 1)] = needs_update[
                starts[present]
            ] = True
            indices = np.flatnonzero(needs_update)
            symbol = symbols[by_symbol[indices]]
            is_first = indices == starts[symbol]
            min_lcp = _range_minima(
                lcps,
                np.where(is_first, 0, by_symbol[indices - 1] + 1),
                by_symbol[indices] + 1,
            )
            min_lcp[is_first] = np.minimum(min_lcp[is_first], running_min_lcp[present])
            lcp_updates.append(
                np.stack(
                    [symbol, indices + (seen_counts - starts)[symbol], min_lcp + 1]
                )
            )

            seen_counts += counts
            if chunk_start + len(chunk) < self._row_count:
                running_min_lcp = np.minimum(running_min_lcp, lcps.min())
                running_min_lcp[present] = _range_minima(
                    lcps, by_symbol[stops[present] - 1] + 1, len(chunk)
                )
        bucket_starts = np.cumsum(seen_counts) - seen_counts
        symbol, rank, lcp = np.concatenate(lcp_updates, axis=1)
        return (
            bucket_starts[mapped[0]] + mapped[1],
            bucket_starts[symbol] + rank,
            np.minimum(lcp, self._longest),
        )

    def _insert(
        self,
        rows: np.ndarray,
        symbols: np.ndarray,
        updated_rows: np.ndarray,
        lcps: np.ndarray,
    ) -> None:
        """Merge the existing and new rows into the spare file, apply the LCP updates, and swap the files."""
        self._row_count += len(rows)
        self._current.seek(0)
        self._spare.seek(0)
        packed_dtype = f"u{self._row.itemsize}"
        for chunk_start in range(0, self._row_count, self._chunk_rows):
            chunk = np.zeros(
                min(self._chunk_rows, self._row_count - chunk_start), self._row
            )
            new = slice(*np.searchsorted(rows, [chunk_start, chunk_start + len(chunk)]))
            is_existing = np.ones(len(chunk), bool)
            is_existing[rows[new] - chunk_start] = False
            chunk.view(packed_dtype)[is_existing] = self._read(
                len(chunk) - len(rows[new])
            ).view(packed_dtype)
            chunk["symbol"][rows[new] - chunk_start] = symbols[new]
            in_chunk = (updated_rows >= chunk_start) & (
                updated_rows < chunk_start + len(chunk)
            )
            chunk["prefix"][updated_rows[in_chunk] - chunk_start] = lcps[in_chunk]
            self._spare.write(chunk.view(packed_dtype))
        self._current, self._spare = self._spare, self._current

    def _read(self, count: int) -> np.ndarray:
        return np.frombuffer(self._current.read(count * self._row.itemsize), self._row)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    """Return each range's minimum, or the value at its start if empty. Descending order avoids reducing the gaps."""
    minima = values[starts].astype(np.int64)
    to_reduce = np.flatnonzero(stops - starts > 1)
    to_reduce = to_reduce[np.argsort(-starts[to_reduce])]
    bounds = np.column_stack(
        [starts[to_reduce], np.broadcast_to(stops, len(starts))[to_reduce]]
    )
    minima[to_reduce] = np.minimum.reduceat(values, bounds.ravel())[::2]
    return minima
