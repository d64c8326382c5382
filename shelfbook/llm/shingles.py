"""Word shingles of whole texts as 64-bit hashes, computed on the bytes of Arrow columns.

Words are runs of anything but ASCII white space, with A-Z lower-cased, so all
work can be done on UTF-8 bytes.  Texts are handled in slices of bounded size;
one text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

WIDTH = 5
SLICE_BYTES = 1 << 20
#: Spans of more bytes are not told apart by a sum alone.
LONGEST_SUM = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of texts; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each text's range in that list (one more entry than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = ~_is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(data, begins, ends), np.searchsorted(begins, offsets)


def chunk_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces: hashes, begins and ends of the pieces, each text's range.

    A piece begins at ASCII white space after a character that is no white
    space of any kind, and at ASCII punctuation (not the apostrophe) after A-Z or a-z.
    """
    begins = _is_space(data)
    at = np.flatnonzero(begins)
    one, two, three = (np.where(at >= k, data[np.maximum(at - k, 0)], 0) for k in (1, 2, 3)) if len(at) else [np.empty(0, np.uint8)] * 3
    # U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000
    wide = (((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((three == 0xE1) & (two == 0x9A) & (one == 0x80))
            | ((three == 0xE2) & (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF)))
            | ((three == 0xE2) & (two == 0x81) & (one == 0x9F)) | ((three == 0xE3) & (two == 0x80) & (one == 0x80)))
    begins[at[_is_space(one) | wide]] = False
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    mark = (data > 32) & (data < 127) & ~letter & ((data < 48) | (data > 57)) & (data != 39)
    begins[1:] |= mark[1:] & letter[:-1]
    begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    begins = np.flatnonzero(begins)
    ends = np.append(begins[1:], len(data))[:len(begins)]
    return span_hashes(data, begins, ends), begins, ends, np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as a sorted uint64 array.

    A text with fewer words than `width` has its whole word sequence as one
    shingle; a text without words (or null) has none.
    """
    for _, data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * _STEP + words[k:k + len(rolled)]
        rolled = mix(rolled)
        for begin, end in zip(at[:-1], at[1:], strict=True):
            if end - begin >= width:
                found = np.sort(rolled[begin:end - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                whole = np.zeros(min(1, end - begin), np.uint64)
                for word in words[begin:end]:
                    whole = mix(whole * _STEP + word + np.uint64(1))
                yield whole


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1 in UTF-8 bytes."""
    out = np.where((data >= 65) & (data <= 90), data + 32, data)
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    out[accented] += 32
    return out


def letter_runs(data: np.ndarray, offsets: np.ndarray, digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of runs of letters (every byte from 0x80 on counts as one) in case-folded texts."""
    inside = ((data >= 97) & (data <= 122)) | (data >= 0x80)
    if digits:
        inside |= (data >= 48) & (data <= 57)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, from one running sum over all bytes.

    Such sums can be equal for long spans made for it, so these get a cryptographic hash.
    """
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    for i in np.flatnonzero(ends - begins > LONGEST_SUM).tolist():
        hashes[i] = int.from_bytes(blake2b(data[begins[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes
