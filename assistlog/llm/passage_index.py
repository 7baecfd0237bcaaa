"""A compressed full-text index over word sequences: an FM-index on a wavelet matrix.

It answers how often runs of words occur, for many runs at once, by backward search.  Each level of the matrix
keeps one bit per word and a running count per 64 words.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        blocks = len(bits) // 64 + 1
        padded = np.zeros(blocks * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletMatrix:
    """Counts a symbol before any place of a sequence of small numbers."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bit = (symbols >> shift) & 1
            self.levels.append((shift, Bits(bit)))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def mapped(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place to which each symbol's count before ``at`` leads; differences of it are counts."""
        for shift, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> shift) & 1, bits.zeros + ones, at - ones)
        return at


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` ordered by the ``depth`` symbols that follow, by doubling the compared length."""
    rank, length = text.astype(np.int64), 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[: max(len(text) - length, 0)] = rank[length:] + 1
        both = rank * (len(text) + 2) + following
        order = np.argsort(both, kind="stable")
        steps = np.diff(both[order], prepend=-1) != 0
        length *= 2
        if length >= depth or steps.all():
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(steps) - 1


class PassageIndex:
    """Counts runs of up to ``depth`` words in passages that each stand for a number of copies."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, copies: np.ndarray, depth: int):
        """``words`` holds all passages one after another, ``starts`` where each begins."""
        self.known = np.unique(words)
        passage = np.zeros(len(words), np.int64)
        passage[starts[1:]] = 1
        passage = np.cumsum(passage)
        text = np.zeros(len(words) + len(starts) + 1, np.int64)
        self.place = np.arange(len(words)) + passage + 1
        text[self.place] = np.searchsorted(self.known, words) + 1
        self.text = text
        order = suffix_order(text, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.known) + 1))])
        self.matrix = WaveletMatrix(text[order - 1])
        self.base = self.matrix.mapped(np.arange(len(self.known) + 1), np.zeros(len(self.known) + 1, np.int64))
        weight = np.zeros(len(text), np.int64)
        weight[self.place] = copies[passage]
        self.weight = np.concatenate([[0], np.cumsum(weight[order])])

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from each place in ``words`` occur more than once.

        Words are matched from the last to the first; a run is given up when what it has matched occurs only once.
        """
        ends = self.place[starts] + length - 1
        last = self.text[ends]
        low, high = self.first[last], self.first[last + 1]
        open_ = np.arange(len(starts))
        for step in range(1, length + 1):
            more = self.weight[high] - self.weight[low] > 1
            open_, ends, low, high = open_[more], ends[more], low[more], high[more]
            if step == length or not len(open_):
                break
            word = self.text[ends - step]
            start = self.first[word] - self.base[word]
            low, high = start + self.matrix.mapped(word, low), start + self.matrix.mapped(word, high)
        found = np.zeros(len(starts), bool)
        found[open_] = True
        return found
