"""Hashes of words and of word shingles, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE = 5
#: A-Z to lower case, white space to 0; all other bytes belong to words.
FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else 0 if b == 0x20 or 0x09 <= b <= 0x0D else b for b in range(256))
ODD = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Hashes texts; keeps the powers that the hash needs between batches."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))

    def _reach(self, length: int) -> None:
        """Powers of an odd number and of its inverse, modulo 2 ** 64, for texts of this length."""
        if length > len(self.up):
            fill = lambda base: np.cumprod(np.concatenate([self.up[:1], np.full(2 * length, base, np.uint64)]), dtype=np.uint64)
            self.up, self.down = fill(ODD), fill(pow(ODD, -1, 1 << 64))

    def words(self, text: bytes) -> np.ndarray:
        """A 64-bit hash of each word, in order: a sum of byte values times powers of their place."""
        data = np.frombuffer(text.translate(FOLDED), np.uint8)
        self._reach(len(data))
        inside = np.concatenate([[False], data != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.up[:len(data)], dtype=np.uint64)])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def sets(self, texts: list[bytes | None], chunk_bytes: int = 2 << 20) -> Iterator[np.ndarray]:
        """Each text's distinct five-word shingles as sorted hashes.

        A text of fewer words is one shingle; one without words has none.
        """
        end_word = self.words(b"\xff")[0]
        weights = np.array([pow(ODD, 2 * k + 3, 1 << 64) for k in range(SHINGLE)], np.uint64)
        at = 0
        while at < len(texts):
            stop, size = at, 0
            while stop < len(texts) and (stop == at or size + len(texts[stop] or b"") <= chunk_bytes):
                size += len(texts[stop] or b"") + 3
                stop += 1
            # The byte 0xFF is in no text, so as a word it marks where each one ends.
            words = self.words(b" \xff ".join([*(t or b"" for t in texts[at:stop]), b""]))
            full = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
            for k, w in enumerate(weights):
                full += words[k:k + len(full)] * w
            full, start = mixed(full), 0
            for end in np.flatnonzero(words == end_word):
                n = end - start
                if n >= SHINGLE:
                    yield np.unique(full[start:end - SHINGLE + 1])
                else:
                    few = (words[start:end] * weights[:n]).sum(keepdims=True) + np.uint64(n)
                    yield mixed(few[:min(n, 1)])
                start = end + 1
            at = stop
