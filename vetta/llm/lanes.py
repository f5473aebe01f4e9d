"""Running a finite automaton over many texts at once.

Texts are cut into pieces of equal length that advance side by side, one
symbol of every piece per step, so that the work per symbol is a few array
operations over thousands of pieces.
"""

import numpy as np

PIECE = 256


def pieces(first, length=PIECE):
    """Start, end and text of the pieces of texts that lie at ``first[i]`` to ``first[i + 1]``, longest first."""
    sizes = np.diff(first)
    counts = -(-sizes // length)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = first[:-1][text] + number * length
    ends = np.minimum(starts + length, first[1:][text])
    order = np.argsort(starts - ends, kind="stable")
    return starts[order], ends[order], text[order]


def steps(starts, ends):
    """For each step, the positions at which the pieces still running stand; these are always the first ones."""
    sizes = ends - starts
    for k in range(int(sizes[0]) if len(sizes) else 0):
        yield starts[: np.searchsorted(-sizes, -k, side="left")] + k
