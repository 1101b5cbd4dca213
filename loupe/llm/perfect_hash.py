"""Minimal perfect hashing: each key of a fixed set gets a number of its own, from 0 to the number of keys less one."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

ROOM = 2  # bits of a level for each key that it may place


def key_hashes(keys: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Levels of bits: a key belongs to the first level where its bit is set, and the bits before it are its number.

    The keys themselves are stored in the order of their numbers, so that a foreign key is told from a member.
    """

    seed: int
    sizes: list[int]
    bits: np.ndarray
    before: np.ndarray  # bits set before each word of bits
    keys: bytes
    ends: np.ndarray

    @classmethod
    def build(cls, keys: list[bytes]) -> PerfectHash:
        """Place the keys, which must be different. Those that share a bit go on to the next level."""
        seed, hashes = 0, key_hashes(keys, 0)
        while len(np.unique(hashes)) < len(keys):
            seed += 1
            hashes = key_hashes(keys, seed)
        sizes, levels, order, left = [], [], [], np.arange(len(keys))
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            places = _places(hashes[left], len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            placed = alone[places]
            order.append(left[placed][np.argsort(places[placed])])
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~placed]
        stored = [keys[i] for i in np.concatenate([*order, np.array([], np.int64)]).tolist()]
        bits = np.concatenate([*levels, np.array([], np.uint64)])
        before = np.cumsum(np.append(0, np.bitwise_count(bits)), dtype=np.int64)
        return cls(seed, sizes, bits, before, b"".join(stored), np.cumsum([0, *map(len, stored)], dtype=np.int64))

    def __len__(self) -> int:
        return len(self.ends) - 1

    def key(self, number: int) -> bytes:
        return self.keys[self.ends[number] : self.ends[number + 1]]

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, and -1 for those that are not in the set."""
        found, hashes = np.full(len(keys), -1), key_hashes(keys, self.seed)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = _places(hashes[left], level, size) + start
            words, shifts = self.bits[places >> 6], (places & 63).astype(np.uint64)
            there = (words >> shifts) & np.uint64(1) == 1
            lower = np.bitwise_count(words & ((np.uint64(1) << shifts) - np.uint64(1)))
            found[left[there]] = (self.before[places >> 6] + lower)[there]
            left, start = left[~there], start + size
        for at in np.flatnonzero(found >= 0).tolist():
            if self.key(found[at]) != keys[at]:
                found[at] = -1
        return found
