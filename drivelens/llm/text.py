"""Vectorised word and phrase hashing over Arrow batches of texts.

Texts travel as UTF-8 bytes. A word is a maximal run of bytes other than the six ASCII spaces
(0x20 and 0x09-0x0D), so words never depend on a locale or a Unicode version. Hashes are 64-bit;
two different phrases share one with a probability of about 2**-63.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))
_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and one more than an odd multiple of two
_SLICE_BYTES = 1 << 20
_LONG_SPAN = 128


@dataclass
class Words:
    """The words of a batch of texts, in order.

    `doc` is the row of each word, `start` and `end` are byte positions in `data`, and `first` has,
    for each row, the index of its first word (one more entry closes the last row).
    """

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins; a null text is empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    ends = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[ends[0] : ends[-1]], ends - ends[0]


def row_slices(column: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about `max_bytes` of text: first row, end row, bytes, offsets.

    A text is never cut, so a longer one makes a run of its own.
    """
    data, offsets = text_bytes(column)
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        high = min(high, n)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> Words:
    """Locate the words of texts laid end to end; a word never crosses from one text to the next.

    `between` says of each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    borders = np.zeros(len(data) + 1, bool)
    borders[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | borders))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | borders))
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, doc, start, end, first)


@cache
def _random(n: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit numbers, the same in every process."""
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(_SLICE_BYTES + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal contents hash equally wherever they stand.

    Spans must be in order of their start. Short ones are hashed together, slice by slice, so memory
    stays bounded. Sums of powers modulo 2**64 coincide for some regular texts of 1,000 letters and
    more, so longer spans have their XXH64.
    """
    out = np.zeros(len(start), np.uint64)
    long = end - start >= _LONG_SPAN
    for i in np.flatnonzero(long).tolist():
        out[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]])
    if long.any():
        out[~long] = _short_hashes(data, start[~long], end[~long])
        return out
    return _short_hashes(data, start, end)


def _short_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    power, inverse = _powers()
    values = _random(256, 1)
    out = np.zeros(len(start), np.uint64)
    done = 0
    while done < len(start):
        low = int(start[done])
        stop = done + int(np.searchsorted(end[done:], low + _SLICE_BYTES, "right"))
        part = data[low : int(end[stop - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=sums[1:])
        a, b = start[done:stop] - low, end[done:stop] - low
        out[done:stop] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        done = stop
    return out


def equal_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each byte span has the same content as the span whose index `other` gives for it."""
    length = end - start
    same = length == length[other]
    long = same & (length >= _LONG_SPAN) & (other != np.arange(len(start)))
    for i in np.flatnonzero(long).tolist():
        same[i] = np.array_equal(data[start[i] : end[i]], data[start[other[i]] : end[other[i]]])
    short = np.flatnonzero(same & (length < _LONG_SPAN))
    for low in range(0, len(short), _SLICE_BYTES // 8):
        own = short[low : low + _SLICE_BYTES // 8]
        row, at = ragged(length[own])
        differ = data[start[own][row] + at] != data[start[other[own]][row] + at]
        same[own[row[differ]]] = False
    return same


def ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each entry's group, and its place in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` bytes, by the byte it starts at."""
    power, inverse = _powers()
    values = _random(256, 1)
    n = len(data) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    step = _SLICE_BYTES - width
    for low in range(0, n, step):
        part = data[low : low + step + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=sums[1:])
        found = sums[width:] - sums[:-width]
        out[low : low + len(found)] = mix(found * inverse[: len(found)])
    return out


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` consecutive word hashes; entry i is the phrase starting at word i.

    Runs that would pass the end of the array are left out; the caller drops those that cross texts.
    """
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for factor, shift in zip(_random(64, 3)[:size], range(size), strict=True):
        total += words[shift : shift + n] * factor
    return mix(total)


def phrase_starts(first: np.ndarray, size: int, n_phrases: int) -> np.ndarray:
    """Which of the phrases of `phrase_hashes` lie inside one text."""
    inside = np.ones(n_phrases, bool)
    for back in range(1, size):
        borders = first[1:-1] - back
        inside[borders[(borders >= 0) & (borders < n_phrases)]] = False
    return inside


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values, by doubling."""
    if len(values) < width:
        return values[:0]
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]
