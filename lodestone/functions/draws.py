"""The uniform draws of :func:`lodestone.functions.unit_uniform`, for whole arrays inside a task.

Simulations draw billions of numbers.  Here the MD5 steps run on an array of texts at
once, which takes a fraction of the time of a digest per text.
"""

from __future__ import annotations

import hashlib

import numpy as np

from lodestone.functions.columns import UNIFORM_SCALE

# The constants of MD5 (RFC 1321): rotations and word order of its four rounds, sines, first state.
_ROTATIONS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_WORDS = ((1, 0), (5, 1), (3, 5), (7, 0))
_SINES = [np.uint32(int(abs(np.sin(i + 1)) * 2**32)) for i in range(64)]
_STATE = [np.uint32(x) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]
# Longest text that fits one MD5 block with its end mark and length.
_ONE_BLOCK = 55


def unit_uniforms(before: str, middle: np.ndarray, after: str) -> np.ndarray:
    """A draw on (0, 1) for each text ``before + m + after``, with ``m`` from the byte strings ``middle``."""
    return uniform_rows(before, middle, [after])[0]


def uniform_rows(before: str, middle: np.ndarray, afters: list[str]) -> np.ndarray:
    """:func:`unit_uniforms` for each of ``afters``, one row each.  What the texts have in common is laid out once."""
    head = before.encode()
    begun = np.strings.str_len(middle) + len(head)
    longest = begun.max(initial=0)
    block = np.zeros((len(middle), max(64, len(head) + middle.dtype.itemsize)), np.uint8)
    block[:, :len(head)] = np.frombuffer(head, np.uint8)
    block[:, len(head):len(head) + middle.dtype.itemsize] = middle.view(np.uint8).reshape(len(middle), -1)
    common = np.ascontiguousarray(block[:, :64].copy().view("<u4").T)
    lengths, kind = np.unique(begun, return_inverse=True)
    rows = np.empty((len(afters), len(middle)))
    for row, after in zip(rows, afters):
        tail = after.encode()
        if longest + len(tail) > _ONE_BLOCK:
            digits = [int(hashlib.md5(head + m + tail, usedforsecurity=False).hexdigest()[:13], 16) for m in middle.tolist()]
            row[:] = digits
        else:
            first, second = _leading_words(common, _endings(lengths, tail), kind)
            row[:] = (first.byteswap().astype(np.uint64) << np.uint64(20)) | (second.byteswap() >> np.uint32(12))
    rows += 0.5
    rows /= UNIFORM_SCALE
    return rows


def _endings(lengths: np.ndarray, tail: bytes) -> np.ndarray:
    """The words that end a block after ``tail``, one column for each length of what stands before it."""
    ends = np.zeros((len(lengths), 64), np.uint8)
    for end, n in zip(ends, lengths):
        end[n:n + len(tail) + 1] = np.frombuffer(tail + b"\x80", np.uint8)
    words = ends.view("<u4").T.copy()
    words[14] = (lengths + len(tail)) * 8
    return words


def _leading_words(common: np.ndarray, endings: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two words of the MD5 digest of one block per column of ``common``, which ends
    like column ``kind`` of ``endings``."""
    words = [c | e[kind] if e.any() else c if c.any() else None for c, e in zip(common, endings)]
    a, b, c, d = (np.full(common.shape[1], x) for x in _STATE)
    mixed, high = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        turn = i // 16
        if turn == 0:
            np.bitwise_xor(c, d, out=mixed)
            mixed &= b
            mixed ^= d
        elif turn == 1:
            np.bitwise_xor(b, c, out=mixed)
            mixed &= d
            mixed ^= c
        elif turn == 2:
            np.bitwise_xor(b, c, out=mixed)
            mixed ^= d
        else:
            np.invert(d, out=mixed)
            mixed |= b
            mixed ^= c
        mixed += a
        mixed += _SINES[i]
        step, start = _WORDS[turn]
        word = (step * i + start) % 16
        if words[word] is not None:
            mixed += words[word]
        left = _ROTATIONS[turn][i % 4]
        np.right_shift(mixed, np.uint32(32 - left), out=high)
        mixed <<= np.uint32(left)
        mixed |= high
        mixed += b
        a, b, c, d, mixed = d, mixed, b, c, a
    return a + _STATE[0], b + _STATE[1]
