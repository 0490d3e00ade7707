"""Hashes of the words of whole text columns, without a Python object for each word.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. The texts of a
batch are read as one array of bytes, so that the work per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 500_000
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)  # one number for each byte value
_powers = np.ones(1, np.uint64)


def _power(count: int) -> np.ndarray:
    """_BASE ** 0 .. _BASE ** (count - 1) modulo 2**64; kept for the next block."""
    global _powers
    if len(_powers) < count:
        steps = np.full(2 * count, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose high and low bits both depend on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word of all texts in order, number of words of each text)."""
    texts = [t or b"" for t in texts]
    raw = np.frombuffer(b" ".join([*texts, b""]).translate(_FOLDED), np.uint8)
    inside = raw != 32
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]  # the last byte is a space, so every word ends
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    counts = np.diff(np.searchsorted(start, text_ends), prepend=0)
    if not len(start):
        return np.empty(0, np.uint64), counts
    sizes = end - start
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(_BYTES[raw[inside]] * _power(sizes.max())[place], first)), counts


def word_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, hashes, counts) of successive parts of a batch, as ``hash_words`` gives them.

    A part has about BLOCK_BYTES of text, or one longer text.
    """
    texts = batch.column(column).cast(pa.large_binary()).to_pylist()
    at = size = 0
    for to, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= BLOCK_BYTES or to == len(texts):
            yield (batch.slice(at, to - at), *hash_words(texts[at:to]))
            at, size = to, 0
