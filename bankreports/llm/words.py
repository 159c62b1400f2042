"""Words and word shingles of Arrow text columns, as whole-block array operations.

Texts are taken as UTF-8 bytes. A :class:`WordRule` says which bytes belong to
words and how they are folded; every word then gets a 64-bit fingerprint, and
runs of words are fingerprinted from those. Two different words (or runs) share
a fingerprint with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; only a longer single text takes more.
BLOCK_BYTES = 1 << 20

_U = np.uint64


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ _U((seed * 0x9E3779B97F4A7C15 + 0x243F6A8885A308D3) & (2**64 - 1))
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes are parts of words, and the byte that each one counts as."""

    inside: np.ndarray
    folded: np.ndarray


def _rule(inside: np.ndarray, fold_case: bool) -> WordRule:
    folded = np.arange(256, dtype=np.uint8)
    if fold_case:
        folded[65:91] += 32
    return WordRule(inside, folded)


_space = np.ones(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = False
_alnum = np.zeros(256, bool)
_alnum[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Words are runs without blanks and line breaks, compared as they stand.
EXACT = _rule(_space, False)
#: The same with A-Z taken as a-z.
FOLDED = _rule(_space, True)
#: Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z taken as a-z.
ALNUM = _rule(_alnum, True)

_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7) | _U(1)
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd multiplier modulo 2^64, at least ``n`` of them."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers), 4096), 0xD6E8FEB86659FD93, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Block:
    """Some texts: their bytes and where each text starts (``offsets`` has one more entry)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in order, in blocks of bounded size. A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a block: byte spans, fingerprints, and the first word of each text (one more entry)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """Row in the block of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, rule: WordRule) -> Words:
    """All words of the block's texts."""
    data, offsets = block.data, block.offsets
    inside = rule.inside[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    breaks = offsets[1:-1]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[breaks[breaks < len(data)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[breaks[breaks > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    length = end - start
    spelled = rule.folded[data[inside]]
    at = np.zeros(len(start), np.int64)
    np.cumsum(length[:-1], out=at[1:])
    place = np.arange(len(spelled)) - np.repeat(at, length)
    code = np.add.reduceat(_BYTE_CODES[spelled] * _powers_to(int(length.max()))[place], at)
    return Words(start, end, mix(code + length.astype(np.uint64)), np.searchsorted(start, offsets))


def affixes(block: Block, w: Words, rule: WordRule, length: int, from_end: bool = False) -> np.ndarray:
    """Fingerprint of each word's first (or last) ``length`` bytes; of the whole word if it is shorter."""
    code = np.full(len(w.start), 2 * length + from_end, np.uint64)
    for i in range(length):
        at = w.end - 1 - i if from_end else w.start + i
        within = (at >= w.start) & (at < w.end)
        code[within] += _BYTE_CODES[rule.folded[block.data[at[within]]]] * _powers_to(length)[i]
    return mix(code, 3)


def runs(code: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of each run of ``n`` consecutive words; entry i starts at word i and ignores text borders."""
    if len(code) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(code) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ code[i : i + len(out)]) * _U(0x9FB21C651E98DF25)
        out ^= out >> _U(29)
    return mix(out)


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``n``-word run inside a text, and each text's first entry (one more at the end).

    A text with fewer words, but at least one, has its whole sequence as its only entry. Repeats stay.
    """
    count = np.diff(w.first)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=first[1:])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - w.first[:-1], size)
    full = np.repeat(count >= n, size)
    out = np.zeros(first[-1], np.uint64)
    out[full] = runs(w.code, n)[place[full]]
    short = np.flatnonzero((count > 0) & (count < n))
    for k in range(1, n):
        of_k = short[count[short] == k]
        if len(of_k):
            out[first[of_k]] = runs(w.code, k)[w.first[of_k]]
    return out, first


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
