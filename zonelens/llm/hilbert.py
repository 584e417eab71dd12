"""Hilbert curve indexing in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `cells`, using `bits` bits per coordinate.

    Cells with consecutive indices are adjacent in the grid.
    """
    axes = cells.astype(np.int64)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_upper = axis >> level & 1
            index = index << 1 | (index & 1 ^ is_upper)
            # In the upper half of an axis, invert the first axis's low bits. Otherwise swap them with this axis's.
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_upper, low_bits_mask, swap_mask)
            axis ^= swap_mask
    return index
