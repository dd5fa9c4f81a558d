"""External-memory Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the construction of Bauer, Cox and Rosone (2013) with the LCP extension of Cox et al. (2016). Columns are processed
from last to first. Each step inserts one symbol from every string, and only one column is in memory at a time.

The strings are aligned so that only suffixes starting in the same column need to be compared. Suffixes are
therefore ordered by column first, as in Durbin's positional BWT (2014). Each step then appends a new segment to
the files instead of inserting between existing entries, so construction takes linear time.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np


def write_columns(
    data: np.ndarray, starts: np.ndarray, width: int, columns_file: BinaryIO
) -> None:
    """Transpose the strings ``data[start:start + width]`` into a file, last column first."""
    strings = np.lib.stride_tricks.sliding_window_view(data, width)
    for end in range(width, 0, -16):
        columns_file.write(strings[starts, max(end - 16, 0) : end].T[::-1].tobytes())


def build(
    columns_file: BinaryIO,
    n_strings: int,
    max_prefix: int,
    bwt_file: BinaryIO,
    lcp_file: BinaryIO,
) -> None:
    """Append one segment per column to ``bwt_file`` and ``lcp_file``.

    The BWT segment holds the column's symbols, ordered by the suffixes that follow them. The LCP segment holds the
    common prefix length of each sorted suffix starting in that column and its successor, capped at ``max_prefix``.
    """
    order = np.arange(n_strings)
    lcp = np.zeros(n_strings, _lcp_dtype(max_prefix))
    for column in _read_segments(columns_file, n_strings, np.dtype(np.uint8)):
        symbols = column[order]
        permutation = np.argsort(symbols, kind="stable")
        # The previous LCP of two newly adjacent suffixes is the minimum of the LCP values between them.
        lcp = np.minimum(np.minimum.reduceat(lcp, permutation), max_prefix - 1) + 1
        lcp[np.flatnonzero(np.diff(symbols[permutation]))] = 0
        lcp[-1] = 0
        order = order[permutation]
        bwt_file.write(symbols)
        lcp_file.write(lcp)


def recover_suffix_array(
    bwt_file: BinaryIO, lcp_file: BinaryIO, n_strings: int, max_prefix: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each column's suffix array (as string indices) and LCP array via LF mapping, last column first."""
    order = np.arange(n_strings)
    lcp_segments = _read_segments(lcp_file, n_strings, _lcp_dtype(max_prefix))
    for symbols, lcp in zip(
        _read_segments(bwt_file, n_strings, np.dtype(np.uint8)), lcp_segments
    ):
        order = order[np.argsort(symbols, kind="stable")]
        yield order, lcp


def _lcp_dtype(max_prefix: int) -> np.dtype:
    return np.min_scalar_type(max_prefix)


def _read_segments(
    file: BinaryIO, length: int, dtype: np.dtype
) -> Iterator[np.ndarray]:
    file.seek(0)
    while segment := file.read(length * dtype.itemsize):
        yield np.frombuffer(segment, dtype)
