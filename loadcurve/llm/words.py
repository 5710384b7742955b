"""Vectorised word hashing of whole Arrow text columns.

A word is a maximal run of ASCII letters and digits or non-ASCII characters,
with A-Z lower-cased. Every word becomes a 64-bit hash; equal words have equal
hashes in every task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time; each takes some 40 bytes of memory meanwhile.
_SLICE = 1 << 20


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """A random value per byte, 0 for separators; A-Z share the values of a-z."""
    values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    for code in range(128):
        if not chr(code).isalnum():
            values[code] = 0
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (xor-shift and multiply)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offset of each text in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def hash_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (n_texts + 1)."""
    edges = np.zeros(len(raw) + 1, bool)
    edges[offsets] = True  # a word never spans two texts
    hashes, starts, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while begin < len(raw):
        end = _word_end(raw, edges, begin + _SLICE)
        found, at = _hash_slice(raw[begin:end], edges[begin:end])
        hashes.append(found)
        starts.append(at + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _word_end(raw: np.ndarray, edges: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word goes on."""
    while at < len(raw):
        over = np.flatnonzero((_byte_values()[raw[at : at + 4096]] == 0) | edges[at : at + 4096][: len(raw) - at])
        if len(over):
            return at + int(over[0])
        at += 4096
    return len(raw)


def _hash_slice(raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words in whole words' bytes."""
    values = _byte_values()[raw]
    inside = values != 0
    starts = np.flatnonzero(inside & (edges | ~np.concatenate([[False], inside[:-1]])))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    size = 1 << max(16, int(len(raw)).bit_length())
    hashes = np.add.reduceat(values * _powers(_BASE, size)[: len(raw)], starts)
    return mix(hashes * _powers(_INVERSE, size)[starts]), starts


def windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``width`` consecutive words, and each text's first window.

    A text of fewer words, but not none, is one window.
    """
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], n) + np.repeat(first[:-1], n)
    end = np.repeat(first[1:], n)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = at + k
        inside = here < end
        out = out * np.uint64(_BASE) + np.where(inside, words[np.minimum(here, max(0, len(words) - 1))], np.uint64(0)) if len(words) else out
    return mix(out), begin
