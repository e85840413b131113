"""Word shingles of whole Arrow batches of texts, as 64-bit hashes, without a Python loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CHUNK = 1 << 22


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (multiply and xor-shift twice)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's first n powers and their inverses modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(_CHUNK + 1)


def word_hashes(text: np.ndarray, beginnings: tuple[int, ...] = ()) -> list[np.ndarray]:
    """One 64-bit hash per word of a text's bytes, in order, then one array per length of ``beginnings``.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; ASCII capitals count as small letters. A
    word's hash is a polynomial in its bytes, read off a running sum over the
    text, so that a text needs a few array operations whatever its number of
    words. The further arrays hash the first so many bytes of longer words.
    """
    inside = np.zeros(len(text) + 2, dtype=bool)
    np.logical_not(_SPACE[text], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    parts, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, side="right")))
        begin = int(starts[first])
        parts.append(_hash_words(text[begin : int(ends[last - 1])], starts[first:last] - begin, ends[first:last] - begin, beginnings))
        first = last
    if len(parts) == 1:
        return parts[0]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.empty(0, np.uint64)] * (1 + len(beginnings))


def _hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, beginnings: tuple[int, ...]) -> list[np.ndarray]:
    if len(text) > _CHUNK:
        return [_hash_long_word(text), *(_hash_long_word(text[:n]) for n in beginnings)]
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[text].astype(np.uint64) + np.uint64(1)) * _UP[: len(text)], out=sums[1:])
    out = [mix((sums[ends] - sums[starts]) * _DOWN[starts])]
    for n in beginnings:
        longer = starts[ends - starts > n]
        out.append(mix((sums[longer + n] - sums[longer]) * _DOWN[longer]))
    return out


def _hash_long_word(word: np.ndarray) -> np.ndarray:
    """The hash of one word that may be longer than the table of powers."""
    total = 0
    for at in range(0, len(word), _CHUNK):
        part = word[at : at + _CHUNK]
        value = int(((_LOWER[part].astype(np.uint64) + np.uint64(1)) * _UP[: len(part)]).sum(dtype=np.uint64))
        total = (total + value * pow(int(_BASE), at, 1 << 64)) % (1 << 64)
    return mix(np.array([total], np.uint64))


def shingle_set(text: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)[0]
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, np.uint64(width), dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + words[i : i + count]
    total = np.sort(mix(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def text_bytes(texts: pa.Array) -> list[np.ndarray]:
    """Each text of an Arrow string array as a view of its UTF-8 bytes; null texts are empty."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return []
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lengths = np.where(np.asarray(texts.is_valid()), offsets[1:] - offsets[:-1], 0)
    return [data[a : a + n] for a, n in zip(offsets, lengths, strict=False)]


def jaccard_counts(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted distinct arrays."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both, len(left) + len(right) - both
