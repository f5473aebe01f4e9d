"""Words and word-sequence hashes of whole Arrow batches, without a Python loop per word.

A batch's text column is one long UTF-8 buffer. Word borders come from a
256-entry byte table, and every hash is a polynomial over 64-bit codes taken
from one running sum, so a sequence of any length costs the same. Texts are
handled in slices of bounded size; a text longer than a slice is a slice of
its own, so memory follows the longest single text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}

#: True for every byte that is neither a space nor one of the control characters 0x09 to 0x0D.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: True for digits, ASCII letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x):
    """Spread the bits of 64-bit integers, so that any part of the result serves as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def _power_table(base, n):
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def span_hashes(codes, starts, ends):
    """A 64-bit hash of ``codes[start:end]`` for each pair of ``starts`` and ``ends``."""
    n = len(codes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _power_table(_RATIO, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """The words of the texts in one slice; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray | None

    @property
    def counts(self):
        return np.diff(self.first)

    def sequences(self, n):
        """Positions at which ``n`` words of one text start, and a hash of each such sequence."""
        size = len(self.starts)
        if size < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        left = np.repeat(self.first[1:], self.counts) - np.arange(size)
        at = np.flatnonzero(left >= n)
        return at, span_hashes(self.hashes, at, at + n)

    def text_of(self, positions):
        """The number, within the slice, of the text that holds each word position."""
        return np.searchsorted(self.first, positions, side="right") - 1


def utf8_buffer(texts):
    """The bytes of an Arrow string array and the offset of each text; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    return (np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)), offsets


def slices(offsets, limit=SLICE_BYTES):
    """Ranges of consecutive texts of at most ``limit`` bytes together, or a single longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield slice(at, min(end, n))
        at = min(end, n)


def split_words(texts, word_bytes=NOT_BLANK, lower=False, hashed=True):
    """Yield :class:`Words` for each slice of an Arrow string array.

    ``word_bytes`` says which bytes belong to words; ``lower`` hashes A-Z as
    a-z. A null or empty text has no words.
    """
    buffer, offsets = utf8_buffer(texts)
    for rows in slices(offsets):
        bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        data = buffer[offsets[rows.start] : offsets[rows.stop]]
        inside = word_bytes.take(data)
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        after = before[1:].copy()
        before = before[:-1]
        before[bounds[:-1][bounds[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~before)
        after[:-1] = inside[1:]
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        hashes = span_hashes((_LOWER_CODES if lower else _CODES).take(data), starts, ends) if hashed else None
        yield Words(rows, data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes)
