"""Words of Arrow text columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; bounds the memory of the helper arrays.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

# Words are runs of bytes other than space and the controls 0x09 to 0x0D. UTF-8 uses
# none of these bytes inside a longer character.
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of a text column and the row offsets into them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or data is None or data.size == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8)[first:last], offsets - first


def row_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a text column into slices of at most ``max_bytes`` of text, or one row.

    Hashes and counts take several times the memory of their texts, so operators work slice by
    slice and a worker's memory depends on the longest text, not on the size of Arrow batches.
    """
    _, offsets = text_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Powers of the hash base and of its inverse, grown when a longer word needs them."""

    up = _powers(_BASE, BLOCK_BYTES + 1)
    down = _powers(_INVERSE, BLOCK_BYTES + 1)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)


def _cut(data: np.ndarray, start: int) -> int:
    """End of the block from ``start``: after a separator, so that no word is cut."""
    end = start + BLOCK_BYTES
    if end >= len(data):
        return len(data)
    back = np.flatnonzero(~_IN_WORD[data[max(start, end - 4096) : end]])
    if len(back):
        return max(start, end - 4096) + int(back[-1]) + 1
    while end < len(data):  # one very long word: take all of it
        ahead = np.flatnonzero(~_IN_WORD[data[end : end + BLOCK_BYTES]])
        if len(ahead):
            return end + int(ahead[0]) + 1
        end += BLOCK_BYTES
    return len(data)


def _edges(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it; no word crosses a break."""
    inside = _IN_WORD[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    before[breaks] = False
    after[breaks[breaks > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def _blocks(data: np.ndarray, offsets: np.ndarray):
    start = 0
    while start < len(data):
        end = _cut(data, start)
        low, high = np.searchsorted(offsets, (start, end))
        yield start, data[start:end], offsets[low:high] - start
        start = end


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_buffers(texts)
    starts = [np.zeros(0, np.int64)]
    for at, block, breaks in _blocks(data, offsets):
        starts.append(_edges(block, breaks)[0] + at)
    return np.diff(np.searchsorted(np.concatenate(starts), offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word after lower-casing A-Z; return the hashes and each row's bounds in them."""
    data, offsets = text_buffers(texts)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, block, breaks in _blocks(data, offsets):
        _Tables.reach(len(block) + 1)
        first, end = _edges(block, breaks)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((_LOWER[block].astype(np.uint64) + np.uint64(1)) * _Tables.up[: len(block)], out=sums[1:])
        starts.append(first + at)
        hashes.append(mix((sums[end] - sums[first]) * _Tables.down[first]))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k : len(words) - size + 1 + k])
    return np.unique(out)
