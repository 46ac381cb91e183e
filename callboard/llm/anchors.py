"""Finding repeated windows of a fixed length in sequences of symbols.

A symbol is a byte or a word; a window is ``length`` consecutive symbols of one
document.  Within a window, the ``gram`` consecutive symbols with the smallest
hash are its anchor.  Equal windows have equal anchors, so it is enough to
compare windows that share an anchor.  Neighbouring windows mostly share their
anchor too: a *run* is a stretch of windows with the anchor at one place, and
it stands for all of them as one row.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash

# Symbols that are hashed at once; longer documents are cut with overlap.
BLOCK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(2 * BLOCK + 1, np.uint64(base))
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(32)


def _gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` symbols from each place; ``gram`` is a power of two."""
    size, hashes = 1, symbols
    while size < gram:
        hashes = hashes[:-size] * _powers(_BASE)[size] + hashes[size:]
        size *= 2
    return _mixed(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[: len(values) - (width - size)], values[width - size :])


def runs(symbols: np.ndarray, ends: np.ndarray, length: int, gram: int) -> np.ndarray:
    """The runs of a block of documents laid end to end.

    ``symbols`` are 64-bit hashes, at most 2 * BLOCK; ``ends`` says where each
    document ends.  Columns: anchor hash, hash of all symbols that the run's
    windows cover, place of the first window, and number of windows.
    """
    if len(symbols) < length:
        return np.empty((4, 0), np.int64)
    grams = _gram_hashes(symbols, gram)
    places = np.arange(len(grams), dtype=np.uint64)
    anchor = _sliding_minimum(grams & ~_PLACE | places, length - gram + 1) & _PLACE

    inside = np.ones(len(anchor), bool)
    for back in range(1, length):  # windows that reach over a document's end
        at = ends - back
        inside[at[(at >= 0) & (at < len(anchor))]] = False
    changed = np.ones(len(anchor), bool)
    changed[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    # Two short documents may meet without a window between them.
    first = ends[ends < len(anchor)]
    changed[first] = True
    start = np.flatnonzero(changed)
    size = np.diff(np.append(start, len(anchor)))
    start, size = start[inside[start]], size[inside[start]]

    sums = np.concatenate(([np.uint64(0)], np.cumsum(symbols * _powers(_BASE)[: len(symbols)])))
    stop = start + size + (length - 1)
    content = _mixed((sums[stop] - sums[start]) * _powers(_INVERSE)[start] + size.astype(np.uint64))
    return np.stack([grams[anchor[start].astype(np.int64)].view(np.int64), content.view(np.int64), start, size])


# Sums of byte times power tell short words apart; certain repetitive long words
# would share one.
LONG_WORD = 64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start and end of each word, the stretches between white space."""
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    start, end = edge[::2], edge[1::2]
    hashes = np.empty(len(start), np.uint64)
    # Sums of byte times power give each word's hash from two differences.
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + BLOCK, side="right")))
        base, stop = start[first], end[last - 1]
        if stop - base <= 2 * BLOCK:
            part = data[base:stop].astype(np.uint64) + np.uint64(1)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(part * _powers(_BASE)[: len(part)])))
            a, b = start[first:last] - base, end[first:last] - base
            hashes[first:last] = _mixed((sums[b] - sums[a]) * _powers(_INVERSE)[a])
        first = last
    for word in np.flatnonzero(end - start > LONG_WORD).tolist():
        hashes[word] = xxhash.xxh64_intdigest(text[start[word] : end[word]])
    return hashes, start, end
