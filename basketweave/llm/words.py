"""Hashes of the words of many texts at once, computed on whole byte buffers with numpy."""

from __future__ import annotations

import re

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes hashed together; a longer text is cut at white space, so memory doesn't follow its length.
BUFFER = 1 << 20
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64, (2, 256), dtype=np.uint64)
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[tuple[int, bool], np.ndarray] = {}


def powers(lane: int, size: int, inverse: bool = False) -> np.ndarray:
    """1, f, f^2 ... modulo 2^64 for the lane's factor f, or for its inverse."""
    known = _powers.get((lane, inverse))
    if known is None or len(known) < size:
        factor = pow(_FACTORS[lane], -1, 2**64) if inverse else _FACTORS[lane]
        steps = np.full(max(size, BUFFER + 4096), factor, np.uint64)
        steps[0] = 1
        known = _powers[lane, inverse] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _segments(texts: list[bytes]):
    """(text number, bytes) with long texts cut at white space."""
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > BUFFER and (cut := SPACE.search(text, at + BUFFER)):
            yield i, text[at:cut.start()]
            at = cut.start()
        yield i, text[at:] if at else text


def _hash_buffer(parts: list[bytes], lane: int) -> tuple[np.ndarray, np.ndarray]:
    buffer = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    space = _SPACES[buffer]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1  # the buffer starts and ends with white space
    begin, end = change[::2], change[1::2]
    sums = np.cumsum(_VALUES[lane][buffer] * powers(lane, len(buffer)), dtype=np.uint64)
    hashes = mix((sums[end - 1] - sums[begin - 1]) * powers(lane, len(buffer), inverse=True)[begin])
    ends = np.cumsum([len(p) + 1 for p in parts])
    return hashes, np.diff(np.searchsorted(begin, ends, side="right"), prepend=0)


def word_hashes(texts: list[bytes], lane: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs free of ASCII white space) of ``texts`` in order, and the words per text.

    ``lane`` 0 or 1 chooses one of two independent hash functions.
    """
    counts, hashes, parts, held, size = np.zeros(len(texts), np.int64), [np.empty(0, np.uint64)], [], [], 0

    def flush() -> None:
        found, each = _hash_buffer(parts, lane)
        hashes.append(found)
        np.add.at(counts, held, each)

    for i, part in _segments(texts):
        if parts and size + len(part) > BUFFER:
            flush()
            parts, held, size = [], [], 0
        parts.append(part)
        held.append(i)
        size += len(part)
    if parts:
        flush()
    return np.concatenate(hashes), counts


def run_hashes(words: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the position where it starts."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    factor, total = np.uint64(_FACTORS[lane]), np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        total = total * factor + words[i:i + len(total)]
    return mix(total)


def run_starts(counts: np.ndarray, length: int) -> np.ndarray:
    """For texts of ``counts`` words laid end to end: whether a run of ``length`` words starting there stays in its text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.arange(len(ends)) + length <= ends
