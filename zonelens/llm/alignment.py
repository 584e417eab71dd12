"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in `left` of one longest common subsequence of `left` and `right`."""
    common = set(left).intersection(right)
    positions = [pos for pos, item in enumerate(left) if item in common]
    lcs_indices = _align(
        [left[pos] for pos in positions], [item for item in right if item in common]
    )
    return [positions[index] for index in lcs_indices]


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = _split_and_align(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + pos for pos in middle),
        *range(len(left) - suffix_len, len(left)),
    ]


def _split_and_align(left: list[int], right: list[int]) -> list[int]:
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    split = int(
        np.argmax(
            _lengths(left[:mid], right) + _lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return _align(left[:mid], right[:split]) + [
        mid + pos for pos in _align(left[mid:], right[split:])
    ]


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    right_items = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_items == item))
        )
    return lengths


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
