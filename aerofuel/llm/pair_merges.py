"""Byte-pair merges of many plain words at once.

Most different words of a corpus are plain Latin letters.  A tokenizer's merge
list is applied to all of them together in arrays: in each pass every word merges
its best pair, and words without one are done.  The ids are those that the
tokenizers library gives for the same words.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

# Letters of plain words: each is one character in every normal form that keeps text composed.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
NO_MERGE = np.iinfo(np.int32).max


def byte_of_character() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary of a byte-level tokenizer."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges:
    """The merge list of a byte-level BPE tokenizer, for words of ``LETTERS`` after at most one space."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        # A space before a word either belongs to the word or is dropped.
        self.drops_space = tokenizer.pre_tokenizer.pre_tokenize_str(" ab")[0][0] == "ab"
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in byte_of_character().items():
            self.inner[byte], self.last[byte] = vocabulary[character], vocabulary[character + suffix]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])  # by rank

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where in it those of each word start and how many they are."""
        if not words:
            return np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)
        text = "\n".join(words) + "\n"
        if self.drops_space:
            text = text.replace(" ", "")
        chars = np.frombuffer((text.lower() if self.lowers else text).encode(), np.uint8)
        breaks = np.flatnonzero(chars == ord("\n"))
        sizes = np.diff(breaks, prepend=-1) - 1
        chars = np.delete(chars, breaks)
        ends = np.cumsum(sizes)
        ids = self.inner[chars]
        ids[ends - 1] = self.last[chars[ends - 1]]
        # Rank of each symbol with the next one of its word.
        ranks = np.full(len(ids), NO_MERGE, np.int32)
        ranks[:-1] = self._rank(ids[:-1], ids[1:])
        ranks[ends - 1] = NO_MERGE
        word = np.arange(len(words))
        done_ids, done_words, done_sizes = [], [], []
        while len(word):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks, starts)
            open_words = best != NO_MERGE
            if not open_words.all():
                kept = np.repeat(open_words, sizes)
                done_ids.append(ids[~kept])
                done_words.append(word[~open_words])
                done_sizes.append(sizes[~open_words])
                ids, ranks = ids[kept], ranks[kept]
                word, sizes, best = word[open_words], sizes[open_words], best[open_words]
                if not len(word):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            at = hits[np.searchsorted(hits, starts)]  # the leftmost of equal pairs
            ids[at] = self.merged[best]
            ranks[at] = ranks[at + 1]  # whether the merged symbol is the last one
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            ids, ranks = ids[left], ranks[left]
            at -= np.arange(len(at))
            sizes = sizes - 1
            ends = np.cumsum(sizes)
            followed, led = at[at < ends - 1], at[at > ends - sizes]
            ranks[followed] = self._rank(ids[followed], ids[followed + 1])
            ranks[led - 1] = self._rank(ids[led - 1], ids[led])
        order, done = np.concatenate(done_words), np.concatenate(done_sizes)
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[order], sizes[order] = np.cumsum(done) - done, done
        return np.concatenate(done_ids).astype("<u4"), starts, sizes
