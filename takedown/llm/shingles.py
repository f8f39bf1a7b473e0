"""Hashes of word shingles for many texts at once, on numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# The five primes of the XXH64 definition.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


class Words(NamedTuple):
    """The words of some texts: ``data`` holds them with one space after
    each; word i is ``data[start[i]:end[i]]``, text d has the words from
    ``first[d]`` to before ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Lower-case A-Z and split at spaces, tabs and line ends."""
    raw = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
    space = _SPACE[raw]
    closes = space[1:] & ~space[:-1]
    keep = ~space
    keep[1:] |= closes
    data = np.where(space[keep], np.uint8(0x20), raw[keep])
    end = np.flatnonzero(data == 0x20)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.searchsorted(np.flatnonzero(closes) + 1, text_ends, "right")
    return Words(data, start, end, np.concatenate([[0], first]))


def _rotl(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(acc, lane):
    return _rotl(acc + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of every ``data[start:start + length]``, one length at a time."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    view = lambda kind: np.lib.stride_tricks.as_strided(data[:8].view(kind)[:1], (len(data) - 7,), (1,))
    eight, four, out, seed = view("<u8"), view("<u4"), np.zeros(len(start), np.uint64), np.uint64(seed)
    order = np.argsort(length, kind="stable")
    sizes, begins = np.unique(length[order], return_index=True)
    with np.errstate(over="ignore"):
        for size, rows in zip(sizes.tolist(), np.split(order, begins[1:])):
            at, left = start[rows], size
            if size > 512:  # a few very long words
                out[rows] = [xxhash.xxh64_intdigest(data[a : a + size].tobytes(), int(seed)) for a in at]
                continue
            if size >= 32:
                acc = [np.full(len(at), x) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
                while left >= 32:
                    acc = [_round(a, eight[at + 8 * i]) for i, a in enumerate(acc)]
                    at, left = at + 32, left - 32
                h = sum((_rotl(a, by) for a, by in zip(acc, (1, 7, 12, 18))), np.zeros(len(at), np.uint64))
                for a in acc:
                    h = (h ^ _round(np.uint64(0), a)) * _P1 + _P4
            else:
                h = np.full(len(at), seed + _P5)
            h = h + np.uint64(size)
            while left >= 8:
                h = _rotl(h ^ _round(np.uint64(0), eight[at]), 27) * _P1 + _P4
                at, left = at + 8, left - 8
            if left >= 4:
                h = _rotl(h ^ (four[at].astype(np.uint64) * _P1), 23) * _P2 + _P3
                at, left = at + 4, left - 4
            for _ in range(left):
                h = _rotl(h ^ (data[at].astype(np.uint64) * _P5), 11) * _P1
                at = at + 1
            h = (h ^ (h >> np.uint64(33))) * _P2
            h = (h ^ (h >> np.uint64(29))) * _P3
            out[rows] = h ^ (h >> np.uint64(32))
    return out


def shingle_hashes(texts: list[bytes], size: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every shingle of ``size`` words joined by spaces;
    a text of fewer words has one shingle, a text without words none."""
    words = split_words(texts)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), count)
    at, last = np.arange(len(text)), words.first[1:][text] - 1
    whole = (at + size - 1 <= last) | (at == words.first[:-1][text])
    at, text, last = at[whole], text[whole], np.minimum(at + size - 1, last)[whole]
    return text, xxh64(words.data, words.start[at], words.end[last] - words.start[at], seed)
