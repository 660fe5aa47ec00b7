"""Counting what the sets of two blocks have in common.

A set is a number (``owner``) with its members, one entry each. Counts build up in a table of some sets of the
one block by all sets of the other, so no pair is ever a row before its count is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Matches and table cells worked on at a time; a single set may need more, up to the entries of both blocks.
AT_ONCE = 250_000
# Cells per match from which on sorting the matches is quicker.
SPARSE = 20


def common_members(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], min_common: int, min_jaccard: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of a ``left`` and a ``right`` set with enough in common, as (left owners, right owners, counts).

    Each side is (owners, members), with no entry twice.
    """
    rows, row, row_size = np.unique(left[0], return_inverse=True, return_counts=True)
    columns, column, column_size = np.unique(right[0], return_inverse=True, return_counts=True)
    if not len(rows) or not len(columns):
        return
    by_row = np.argsort(row, kind="stable")
    row, member = row[by_row], left[1][by_row]
    by_member = np.argsort(right[1], kind="stable")
    column, sought = column[by_member], right[1][by_member]
    start = np.searchsorted(sought, member, "left")
    matches = np.searchsorted(sought, member, "right") - start

    # Where few pairs have anything in common, their cells are sorted instead of laying out the whole table.
    sparse = matches.sum() * SPARSE < len(rows) * len(columns)
    work = np.bincount(row, matches, len(rows)) + (0 if sparse else len(columns))
    lot = (np.cumsum(work) // AT_ONCE).astype(np.int64)
    firsts = np.flatnonzero(np.diff(lot, prepend=-1))
    for first, end in zip(firsts, [*firsts[1:], len(rows)]):
        entries = slice(*np.searchsorted(row, [first, end]))
        n = matches[entries]
        place = np.arange(n.sum()) + np.repeat(start[entries] - np.cumsum(n) + n, n)
        cells = np.repeat((row[entries] - first) * len(columns), n) + column[place]
        if sparse:
            cell, common = np.unique(cells, return_counts=True)
        else:
            common = np.bincount(cells)
            cell = np.arange(len(common))
        often = common >= min_common
        cell, common = cell[often], common[often]
        a, b = first + cell // len(columns), cell % len(columns)
        enough = common / (row_size[a] + column_size[b] - common) >= min_jaccard
        yield rows[a[enough]], columns[b[enough]], common[enough]
