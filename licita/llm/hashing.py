"""Vectorised hashes of words and word sequences, for use inside tasks.

Equal words have equal hashes in every process. Two different words share a
64-bit hash with a chance of about 2^-60, so equality of hashes stands for
equality of words where a comment says so.
"""

from __future__ import annotations

import re

import numpy as np

SPACES = b" \t\n\v\f\r"
CHUNK = 1 << 22
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_SPLIT = re.compile(rb"[ \t-\r]")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def _hash_words(data: bytes) -> np.ndarray:
    text = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(inside))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = text[inside[1:-1].view(bool)]
    first = np.cumsum(lengths) - lengths
    within = np.arange(len(letters)) - np.repeat(first, lengths)
    weights = _POWERS[within & 0xFFFF]
    if lengths.max() > len(_POWERS):  # weights of later stretches differ; those of the first one stay as they are
        weights = weights * (mix((within >> 16).astype(np.uint64)) * np.uint64(2) + np.uint64(1))
    return mix(np.add.reduceat(_BYTES[letters] * weights, first))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word; words are divided by the six ASCII white-space characters.

    Works in pieces of a few MB, cut between words, so memory stays small
    beside a very long text.
    """
    if len(data) <= CHUNK:
        return _hash_words(data)
    parts, at = [], 0
    while at < len(data):
        cut = _SPLIT.search(data, at + CHUNK)
        end = cut.start() if cut else len(data)
        parts.append(_hash_words(data[at:end]))
        at = end
    return np.concatenate(parts)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words; none if there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
    return mix(out)


def word_places(data: bytes) -> np.ndarray:
    """The byte where each word starts."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~_SPACE[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(np.diff(inside) == 1)
