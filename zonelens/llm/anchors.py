"""Split texts into short overlapping segments so that identical byte windows fall in segments with the same anchor.

The anchor of a window is the minimum hash among its substrings of about a third of its length (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

import numpy as np

from zonelens.llm.tasks import expand_counts

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_BYTE_HASH_TABLE = np.random.default_rng(0).integers(
    0, 1 << 64, 256, np.uint64
) | np.uint64(1)


def segments(
    data: np.ndarray, boundaries: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Segment the texts delimited by `boundaries`. Each window is in exactly one segment, shorter than two windows.

    Return each segment's `text` index, `start` and `stop` offsets within that text, `anchor`, and whether the anchor
    `recurs` in the segment. If it doesn't, all windows in the segment are distinct.
    """
    n_windows = len(data) - window + 1
    forced_splits = np.unique(np.concatenate([boundaries, boundaries - window + 1]))
    runs = [np.empty((4, 0), np.int64)]
    for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        batch_stop = min(n_windows, batch_start + _WINDOW_BATCH_SIZE)
        splits = (
            forced_splits[
                slice(*np.searchsorted(forced_splits, [batch_start, batch_stop]))
            ]
            - batch_start
        )
        runs.append(
            _find_anchor_runs(
                data[batch_start : batch_stop + window - 1], splits, window
            )
        )
        runs[-1][:2] += batch_start
    start, stop, anchor, recurs = np.concatenate(runs, axis=1)
    text = np.searchsorted(boundaries, start, "right") - 1
    in_bounds = stop <= boundaries[text + 1]
    columns = {
        "text": text,
        "start": start - boundaries[text],
        "stop": stop - boundaries[text],
        "anchor": anchor,
    }
    return {
        name: values[in_bounds]
        for name, values in {**columns, "recurs": recurs}.items()
    }


def _find_anchor_runs(data: np.ndarray, splits: np.ndarray, window: int) -> np.ndarray:
    """Return start, stop, anchor and recurrence flag per run of same-anchor windows. Runs also break at `splits`."""
    hashes, width = _BYTE_HASH_TABLE.take(data), 1
    while 2 * width <= window // 3:
        hashes = hashes[:-width] * _BYTE_HASH_TABLE[width.bit_length()] + hashes[width:]
        width *= 2
    hashes_per_window = window - width + 1
    # Pack the position into the low bits so it can be recovered from the minimum and ties resolve to the leftmost.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    positions = (minima & _POSITION_MASK).view(np.int64)
    anchors = hashes.view(np.int64).take(positions)

    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[splits] = True
    run_bounds = np.flatnonzero(is_boundary)
    # Split long runs. Only periodic text has the same anchor for more windows than a single occurrence can cover.
    run, segment_index = expand_counts(-(-np.diff(run_bounds) // hashes_per_window))
    first = run_bounds[run] + segment_index * hashes_per_window
    last = np.minimum(first + hashes_per_window, run_bounds[run + 1]) - 1
    return np.stack(
        [first, last + window, anchors[first], positions[first] != positions[last]]
    )
