"""FM-index over a sequence of numbered words: counts and finds phrases without the text.

The sequence is held as its Burrows-Wheeler transform in a wavelet matrix.  A
phrase is searched from its last word to its first, each step narrowing a range
of the sorted suffixes by two rank queries; all phrases take a step together.
Places come from a sample of suffix positions, reached by walking back through
the text word by word.
"""

from __future__ import annotations

import pickle

import numpy as np

SAMPLE = 16


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys; where each run of equal keys starts in it; and how long the run is, for each place."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    lengths = np.diff(np.append(first, len(keys)))
    return order, np.repeat(first, lengths), np.repeat(lengths, lengths)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix, in their order.  The last symbol must occur nowhere else.

    Starts with as many symbols as fit into 64 bits and doubles the compared
    length, going on with the suffixes that are still alike.
    """
    n = len(symbols)
    width = max(1, int(symbols.max()).bit_length())
    length = 63 // width
    keys = symbols.astype(np.int64)
    for i in range(1, length):
        keys <<= width
        keys[:max(0, n - i)] |= symbols[i:]
    order, start, run = _ranks(keys)
    rank = np.empty(n, np.int64)
    rank[order] = start
    alike = np.flatnonzero(run > 1)  # places in the order that are not settled yet
    while len(alike):
        suffixes = order[alike]
        at, start, run = _ranks(rank[suffixes] * n + rank[np.minimum(suffixes + length, n - 1)])
        order[alike] = suffixes[at]
        rank[suffixes[at]] = alike[start]
        alike = alike[run > 1]
        length *= 2
    return order


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))[:-1]]).astype(np.uint32)

    def rank(self, i: np.ndarray) -> np.ndarray:
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word].astype(np.int64) + np.bitwise_count(low)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) != 0


class FMIndex:
    """Index of texts joined into one sequence of symbols from 1 on, each text ending in a 0."""

    def __init__(self, sequence: np.ndarray):
        n = len(sequence)
        ends = sequence == 0
        texts = int(ends.sum())
        # The ends of texts differ from one another, so that no comparison runs on into the next text.
        distinct = sequence.astype(np.int64) + (texts - 1)
        distinct[ends] = np.arange(texts)
        order = suffix_array(distinct)
        self.size = int(sequence.max(initial=0)) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=self.size))])
        first_of_text = np.concatenate([[True], ends[:-1]])
        marked = (order % SAMPLE == 0) | first_of_text[order]
        self.marks, self.sampled = Bits(marked), order[marked].astype(np.uint32)
        row = sequence[order - 1]
        self.levels, self.zeros = [], []
        for level in range(max(1, (self.size - 1).bit_length()) - 1, -1, -1):
            bits = (row >> level & 1).astype(bool)
            self.levels.append(Bits(bits))
            self.zeros.append(n - int(bits.sum()))
            row = np.concatenate([row[~bits], row[bits]])
        # Where each symbol's run begins below the last level.
        change = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        self.runs = np.zeros(self.size, np.int64)
        self.runs[row[change]] = change

    def _down(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Row of the suffix that begins with ``symbol`` and goes on with a suffix before row ``i``, if all such came first."""
        for depth, (bits, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            ones = bits.rank(i)
            i = np.where(symbol >> (len(self.levels) - 1 - depth) & 1, zeros + ones, i - ones)
        return self.starts[symbol] + i - self.runs[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of rows of each phrase; ``phrases`` has a row for each, filled up with -1 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.starts[-1])
        for i in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((phrases[:, i] >= 0) & (low < high))
            symbol = phrases[on, i]
            low[on], high[on] = self._down(symbol, low[on]), self._down(symbol, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence at which the suffixes of ``rows`` begin."""
        found, going, steps, rows = np.empty(len(rows), np.int64), np.arange(len(rows)), 0, rows.copy()
        while len(going):
            done = self.marks.get(rows)
            found[going[done]] = self.sampled[self.marks.rank(rows[done])] + steps
            going, rows = going[~done], rows[~done]
            i, symbol = rows, np.zeros(len(rows), np.int64)
            for bits, zeros in zip(self.levels, self.zeros, strict=True):
                one, ones = bits.get(i), bits.rank(i)
                symbol = symbol << 1 | one
                i = np.where(one, zeros + ones, i - ones)
            rows = self.starts[symbol] + i - self.runs[symbol]
            steps += 1
        return found

    def dumps(self) -> bytes:
        return pickle.dumps(self.__dict__, protocol=5)

    @classmethod
    def loads(cls, data: bytes) -> FMIndex:
        index = cls.__new__(cls)
        index.__dict__.update(pickle.loads(data))
        return index
