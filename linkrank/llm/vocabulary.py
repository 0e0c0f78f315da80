"""Byte-pair vocabularies stored as ranks, and the pattern that splits texts for them."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex

#: Contractions, words, numbers, punctuation and blanks, each but the first and last
#: kind with one leading space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
split = regex.compile(SPLIT).findall


@lru_cache(maxsize=4)
def ranks(path: str) -> dict[bytes, int]:
    """Rank of every token in a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Lookup:
    """A hash table from 64-bit integers to numbers that answers whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float) -> None:
        self.slots = 8 << len(keys).bit_length()
        self.keys = np.zeros(self.slots, np.int64)
        self.used = np.zeros(self.slots, bool)
        self.values = np.full(self.slots, missing, values.dtype)
        at, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            _, first = np.unique(at[left], return_index=True)
            free = left[first][~self.used[at[left[first]]]]
            self.keys[at[free]], self.values[at[free]], self.used[at[free]] = keys[free], values[free], True
            left = np.setdiff1d(left, free)
            at[left] = (at[left] + 1) % self.slots
        self.missing = missing

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(-7046029254386353131) >> np.int64(32)) & np.int64(self.slots - 1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self._slot(keys)
        same = self.keys[at] == keys
        found = np.where(same & self.used[at], self.values[at], self.missing)
        seeking = np.flatnonzero(~same & self.used[at])
        while len(seeking):
            at[seeking] = (at[seeking] + 1) % self.slots
            here = at[seeking]
            same = self.keys[here] == keys[seeking]
            hit = same & self.used[here]
            found[seeking[hit]] = self.values[here[hit]]
            seeking = seeking[~same & self.used[here]]
        return found
