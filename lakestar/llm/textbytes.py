"""NumPy views of the texts in an Arrow batch: UTF-8 bytes, word positions and word hashes.

A batch of texts is one contiguous byte buffer, so hashing every word or every window of it is a
handful of vector operations instead of a Python loop over strings.  All hashes are computed
modulo 2**64 from prefix sums, which makes the hash of any stretch of bytes a subtraction and a
multiplication.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: An arbitrary odd base, its inverse modulo 2**64, and a second odd multiplier for mixing.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in ``column`` end to end, and the offsets that separate them."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    size = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=size)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(offsets: np.ndarray, most_bytes: int = 1 << 20):
    """Row ranges (first, last) of about ``most_bytes`` each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    done = 1
    while done < n:  # doubling: powers[i + done] = powers[i] * base**done
        step = min(done, n - done)
        np.multiply(out[:step], np.uint64(pow(base, done, 1 << 64)), out=out[done : done + step])
        done += step
    return out


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers(max(1 << 20, 1 << (n - 1).bit_length() if n > 1 else 1), base)[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble, so that every bit of ``x`` reaches the leading bits."""
    x = x ^ (x >> np.uint64(32))
    x *= MIX
    x ^= x >> np.uint64(29)
    x *= MIX
    x ^= x >> np.uint64(32)
    return x


#: A random value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``out[i]`` covers ``data[:i]``; :func:`stretch_hash` turns two of them into a hash."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]``, equal for equal bytes wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(len(sums), INVERSE)[start])


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of word bytes; a run never crosses a row's end.

    ``is_word`` says for each of the 256 byte values whether it belongs to words.
    """
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, side="right") - 1


def byte_set(pattern: str) -> np.ndarray:
    """Which of the 256 byte values the characters of ``pattern`` are."""
    out = np.zeros(256, bool)
    out[list(pattern.encode("latin-1"))] = True
    return out


#: Bytes of words as white space separates them.
NOT_SPACE = ~byte_set(" \t\n\v\f\r")
#: Letters, digits and every byte of non-ASCII characters.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
