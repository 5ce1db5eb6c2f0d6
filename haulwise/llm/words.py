"""Words of many texts at once, as 64-bit keys.

An Arrow column of strings is one run of bytes, so words are found and hashed
with a few array operations instead of a loop over strings. A word's key is a
polynomial over its bytes, taken from running sums, and then mixed; two
different words share a key with a chance of about one in 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# ASCII white space as the text operators define it: blank, tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything but digits, letters and non-ASCII characters.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
AS_IS = np.arange(256, dtype=np.uint8)

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 17  # bytes hashed at once; the arrays then stay in the processor's cache


@dataclass
class Words:
    """Words of a column: ``keys`` in text order, ``first[i]:first[i + 1]``
    belong to text ``i``; ``start`` and ``end`` are byte places in ``data``."""

    keys: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over the whole key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and where each text starts
    (with the end of the last one added)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def find_words(texts, separators: np.ndarray = SPACE, letters: np.ndarray = LOWER) -> Words:
    """All words between ``separators`` of a string column without nulls;
    ``letters`` maps each byte first (by default A-Z to lower case)."""
    raw, at = text_bytes(texts)
    data = letters[raw]
    inside = ~separators[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = at[:-1][at[:-1] < len(data)]
    begin[heads] = inside[heads]
    tails = at[1:][at[1:] > 0] - 1
    last[tails] = inside[tails]
    start, end = np.flatnonzero(begin), np.flatnonzero(last) + 1
    return Words(span_keys(data, start, end), np.searchsorted(start, at), start, end, data)


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of the byte spans ``data[start:end]``, which follow one another."""
    keys = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = int(np.searchsorted(start, start[i] + _PIECE))
        piece, s, e = data[start[i]:end[j - 1]], start[i:j] - start[i], end[i:j] - start[i]
        up, down = _powers.upto(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * up[:len(piece)], out=total[1:])
        keys[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return keys


def word_list(words: Words, which: np.ndarray) -> list[str]:
    """The chosen words themselves."""
    raw = words.data.tobytes()
    return [raw[a:b].decode() for a, b in zip(words.start[which].tolist(), words.end[which].tolist())]


def combine(keys: np.ndarray, n: int) -> np.ndarray:
    """Keys of all runs of ``n`` neighbours, wherever texts begin."""
    out = keys[:len(keys) - n + 1].copy()
    for k in range(1, n):
        out = mix(out) + keys[k:len(keys) - n + 1 + k]
    return mix(out)
