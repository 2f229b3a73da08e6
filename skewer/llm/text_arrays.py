"""Words, lines and hashes of many texts at once, as numpy arrays.

Used inside Spark tasks: an Arrow batch is cut into slices of about a megabyte
of text, and each slice is worked on with whole-array operations. A word is a
longest run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is a slice of its own.
#: With its newlines a slice stays under 2**20 bytes, the least table of powers.
SLICE_BYTES = 1_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C13)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finaliser)."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for 2**bits places."""
    n = 1 << bits
    inverse = _U(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums that give the hash of any stretch of ``codes``; see :func:`stretch_hash`."""
    up, down = _powers(max(20, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums, down


def stretch_hash(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray,
                 end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]``, equal for equal stretches anywhere."""
    prefix, down = sums
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def row_hashes(sums: tuple[np.ndarray, np.ndarray], width: int) -> np.ndarray:
    """Cheaper hashes, of another kind, of every ``width`` consecutive codes."""
    prefix, down = sums
    h = prefix[width:] - prefix[:-width]
    h *= down[:len(h)]
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", lower: bool = False,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices of about ``max_bytes`` of text; a null text is empty."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        start, held, size = 0, [], 0
        for i in range(len(column)):
            value = column[i].as_py() or b""
            if held and size + len(value) > max_bytes:
                yield batch.slice(start, i - start), held
                start, held, size = i, [], 0
            held.append(value.translate(_LOWER) if lower else value)
            size += len(value)
        if held:
            yield batch.slice(start), held


class Words:
    """The words of a list of texts.

    ``start``, ``end``: byte range of each word in ``buf``, the texts joined by
    newlines; ``doc``: the text it belongs to; ``first``: index of each text's
    first word, with the total at the end.
    """

    def __init__(self, texts: list[bytes], apart: np.ndarray = SPACE):
        """``apart`` marks the bytes that stand between words; newline must be one."""
        self.buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.doc_start = np.concatenate(([0], np.cumsum(lengths + 1)))
        inside = np.zeros(len(self.buf) + 1, bool)
        inside[1:] = ~apart[self.buf]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.doc_start)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    @functools.cached_property
    def hash(self) -> np.ndarray:
        return stretch_hash(prefix_sums(_BYTE_CODE[self.buf]), self.start, self.end)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word index and hash of every ``width`` consecutive words of one text."""
        at = np.arange(max(0, len(self.start) - width + 1))
        at = at[self.doc[at] == self.doc[at + width - 1]]
        return at, stretch_hash(self.word_sums, at, at + width)

    @functools.cached_property
    def word_sums(self) -> tuple[np.ndarray, np.ndarray]:
        return prefix_sums(self.hash)


def byte_sums(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over raw bytes, for hashes of byte stretches."""
    return prefix_sums(_BYTE_CODE[buf])
