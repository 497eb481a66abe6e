"""A wavelet matrix: a sequence of ids as bit-planes that answer access, rank and select.

Plane 0 holds the highest bit of every id in text order. Each further plane holds the next bit,
with the ids whose last bit was 0 moved before those whose last bit was 1, both in order. So equal
ids end up side by side, and any id can be followed down or up with counts of ones alone.
"""

from __future__ import annotations

import numpy as np

#: Bits for which one count of ones is kept.
STEP = 4096


class WaveletMatrix:
    """Packed bit-planes of n ids, with the ones before every STEP bits of each plane."""

    def __init__(self, n: int, planes: np.ndarray, ones: np.ndarray):
        self.n, self.planes, self.ones = n, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        kind = np.uint16 if depth <= 16 else np.uint32
        left, planes = ids.astype(kind), np.zeros((depth, -(-len(ids) // 8)), np.uint8)
        for level in range(depth):
            bit = (left & kind(1 << (depth - 1 - level))).astype(bool)
            planes[level] = np.packbits(bit)
            left = np.concatenate([left[np.flatnonzero(~bit)], left[np.flatnonzero(bit)]])
        return cls(len(ids), planes, _counts(planes))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.planes.tobytes(), self.ones.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, n: int, depth: int, planes: bytes, ones: bytes) -> WaveletMatrix:
        return cls(n, np.frombuffer(planes, np.uint8).reshape(depth, -1), np.frombuffer(ones, "<u4").reshape(depth, -1))

    def ids(self) -> np.ndarray:
        """All ids in text order."""
        depth = len(self.planes)
        kind = np.uint16 if depth <= 16 else np.uint32
        found = np.zeros(self.n, kind)
        for level in reversed(range(depth)):
            bit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            one = np.flatnonzero(bit)
            zeros, above = self.n - len(one), np.empty(self.n, kind)
            above[np.flatnonzero(~bit)] = found[:zeros]
            above[one] = found[zeros:] | kind(1 << (depth - 1 - level))
            found = above
        return found

    def _rank1(self, level: int, at: int) -> int:
        """Ones of a plane before position at."""
        block = at // STEP
        row, first = self.planes[level], block * STEP // 8
        count = int(self.ones[level][block]) + int(np.bitwise_count(row[first : at // 8]).sum())
        return count + (int(row[at // 8]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def _zeros(self, level: int) -> int:
        return self.n - self._rank1(level, self.n)

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at // 8]) >> (7 - at % 8) & 1
            ones = self._rank1(level, at)
            at = self._zeros(level) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's copies before position end lie below the last plane."""
        low, depth = 0, len(self.planes)
        if token >> depth:
            return 0, 0
        for level in range(depth):
            below, above = self._rank1(level, low), self._rank1(level, end)
            if token >> (depth - 1 - level) & 1:
                zeros = self._zeros(level)
                low, end = zeros + below, zeros + above
            else:
                low, end = low - below, end - above
        return low, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before position end."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The position of the token's copy number k, counted from 0."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(f"token {token} has {high - low} copies")
        at = low + k
        for level in reversed(range(len(self.planes))):
            at = self._select(level, at - self._zeros(level), 1) if token >> (len(self.planes) - 1 - level) & 1 else self._select(level, at, 0)
        return at

    def _select(self, level: int, k: int, bit: int) -> int:
        """The position of a plane's one or zero number k."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * STEP - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        first = block * STEP // 8
        bits = np.unpackbits(self.planes[level][first : first + STEP // 8], count=min(STEP, self.n - block * STEP))
        return block * STEP + int(np.flatnonzero(bits == bit)[k - before[block]])


def _counts(planes: np.ndarray) -> np.ndarray:
    """Ones of each plane before every STEP bits."""
    size = STEP // 8
    blocks = planes.shape[1] // size + 1
    padded = np.zeros((len(planes), blocks * size), np.uint8)
    padded[:, : planes.shape[1]] = planes
    ones = np.cumsum(np.bitwise_count(padded).reshape(len(planes), blocks, size).sum(axis=2, dtype=np.uint32), axis=1, dtype=np.uint32)
    return np.concatenate([np.zeros((len(planes), 1), np.uint32), ones[:, :-1]], axis=1)
