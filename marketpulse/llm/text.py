"""Vectorised word hashes and shingle sets of Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SIGNS = SPACE.copy()
SIGNS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_SYMBOL = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SYMBOL[ord("A") : ord("Z") + 1] = _SYMBOL[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_PIECE_BYTES = 1 << 19


class Words(NamedTuple):
    """The words of a text column; ``row`` has the first word of each text and, last, their number."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums and ranges of them are uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def sums_before(x: np.ndarray) -> np.ndarray:
    """The sum of the values before each position, modulo 2**64, and last that of all."""
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x, out=sums[1:])
    return sums


_POWER = _powers(_BASE, _PIECE_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _PIECE_BYTES)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: int, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts take about ``most_bytes``, one row at least."""
    _, offsets = utf8(batch.column(text))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(column: pa.Array, apart: np.ndarray = SPACE) -> Words:
    """Hash every word of every text, in pieces of half a megabyte that end between words.

    ``apart`` marks the bytes that separate words.
    """
    raw, offsets = utf8(column)
    found, at = [], 0
    while at < len(raw):
        to, reach = len(raw), _PIECE_BYTES
        while at + reach < len(raw):
            spaces = np.flatnonzero(apart[raw[at : at + reach]])
            text = offsets[np.searchsorted(offsets, at + reach, "right") - 1]
            to = max(at + spaces[-1] + 1 if len(spaces) else at, text)
            if to > at:
                break
            to, reach = len(raw), 2 * reach
        piece = raw[at:to]
        blank = apart[piece]
        cut = np.zeros(len(piece) + 1, bool)
        cut[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, "right")] - at] = True
        cut[[0, -1]] = True
        cut[1:] |= blank
        cut[:-1] |= blank
        begin, end = np.flatnonzero(cut[:-1] & ~blank), np.flatnonzero(cut[1:] & ~blank) + 1
        power, inverse = _POWER, _INVERSE
        if len(piece) >= len(power):
            power, inverse = _powers(_BASE, len(piece)), _powers(pow(_BASE, -1, 2**64), len(piece))
        sums = sums_before(_SYMBOL[piece] * power[: len(piece)])
        found.append((mix((sums[end] - sums[begin]) * inverse[begin]), begin + at, end + at))
        at = to
    hashes, begin, end = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    return Words(hashes, begin, end, np.searchsorted(begin, offsets))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` successive words."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * _PLACE[k]
    return mix(total)


def long_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` successive words, for runs of any width."""
    power, inverse = _POWER, _INVERSE
    if len(hashes) >= len(power):
        power, inverse = _powers(_BASE, len(hashes)), _powers(pow(_BASE, -1, 2**64), len(hashes))
    sums = sums_before(hashes * power[: len(hashes)])
    n = max(0, len(hashes) - width + 1)
    return mix((sums[width:] - sums[:n]) * inverse[:n]) if n else hashes[:0]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``width`` words is one shingle, a text without words has none.
    """
    found = words(column)
    every = runs(found.hashes, width)
    for a, b in zip(found.row[:-1], found.row[1:]):
        if b - a >= width:
            shingles = np.sort(every[a : b - width + 1])
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        else:
            yield runs(found.hashes[a:b], b - a) if b > a else every[:0]
