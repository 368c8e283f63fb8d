"""Word hashes of whole Arrow batches, computed on their UTF-8 bytes with numpy.

A text column arrives in a task as one buffer of bytes and the offsets of its rows. Both word
definitions used in this package split at ASCII characters only, so a byte is either a
separator or part of a word, and neither characters nor Python strings are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer texts are handled alone.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15


def _byte_table(separators: Iterator[int]) -> np.ndarray:
    """Maps each byte to its lower-case form (A-Z only), and separators to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space: ``[^\x20\x09-\x0D]+``. NUL, which marks
#: separators, takes the place of byte 0xFF, which no UTF-8 text contains.
SPACED = _byte_table([0x20, *range(0x09, 0x0E)])
SPACED[0] = 0xFF
#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = _byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them make good hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _power_table(size: int, inverse: bool) -> np.ndarray:
    out = np.full(size, pow(_BASE, -1, 1 << 64) if inverse else _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    return _power_table(max(1 << max(n - 1, 0).bit_length(), 2 * CHUNK_BYTES), inverse)[:n]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``CHUNK_BYTES``.

    Yields first row, end row, the rows' bytes, and the rows' offsets in them. Null is empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass(frozen=True)
class Words:
    """Words of consecutive rows: ``hashes`` and byte ``starts`` of all, row i's at ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Where a character of a script without spaces starts or ends, as indices into UTF-8 ``data``.

    These are Thai and Lao (U+0E00 to 0EFF), Burmese (U+1000 to 107F), Khmer (U+1780 to 17FF), and Chinese and
    Japanese (U+3000 to 9FFF). Each takes three bytes, of which the first two tell.
    """
    leads = np.flatnonzero(data[:-2] >= 0xE0)
    pair = data[leads].astype(np.uint16) << 8 | data[leads + 1]
    ranges = ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE9BF))
    found = leads[np.any([(pair >= low) & (pair <= high) for low, high in ranges], axis=0)]
    return np.concatenate([found, found + 3])


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Hash every word of the rows; equal words, with A-Z lower-cased, get equal hashes.

    A word also ends, and the next begins, at each of ``breaks``.
    """
    mapped = table[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = mapped != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]  # a word ends with its row
    if breaks is not None:
        begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    # Separators are 0, so a word's sum may run on to the start of the next word.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mapped * powers(len(data)), out=sums[1:])
    hashes = np.diff(sums[starts], append=sums[-1:]) * powers(len(data) + 1, inverse=True)[starts]
    return Words(mix(hashes), starts, first)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of each row, in order.

    A row of fewer words, but not none, is one run. Returns the hashes and, like ``Words.first``,
    where each row's begin.
    """
    first, lengths = words.first, np.diff(words.first)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(begins[-1], dtype=np.uint64)
    factors = powers(width)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(out)) - begins[row] + first[row]
    size = np.minimum(lengths, width)[row]
    whole = bool((size == width).all())
    for k in range(width):
        if whole:
            out += words.hashes[at + k] * factors[k]
        else:
            here = size > k
            out[here] += words.hashes[at[here] + k] * factors[k]
    return mix(out + size.astype(np.uint64)), begins
