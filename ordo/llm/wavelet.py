"""A compressed file of token ids that can be read, counted and searched without unpacking it into a list."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

HEADER = struct.Struct("<4sIQ")  # magic, bit-planes, ids
MAGIC = b"WVM1"
#: Ones are added up ahead for blocks of this many bits.
BLOCK = 512


class WaveletMatrix:
    """Token ids as bit-planes, from the highest bit down.

    Each plane holds one bit of every id. The next plane has the ids with a 0
    first, then those with a 1, each in their order. Following an id through
    the planes takes one count of ones (``rank``) for each, so access, counting
    and search cost the same at any length.
    """

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n = n
        self.planes = planes  # bytes of bits, lowest bit first, padded to whole blocks
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64))]) for p in planes]
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n = len(ids)
        width = max(1, int(ids.max()).bit_length()) if n else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for level in reversed(range(width)):
            bits = np.zeros(-(-n // BLOCK) * BLOCK, bool)
            bits[:n] = ids & ids.dtype.type(1 << level)
            planes.append(np.packbits(bits, bitorder="little"))
            ids = np.concatenate([ids.take(np.flatnonzero(~bits[:n])), ids.take(np.flatnonzero(bits))])
        return cls(n, planes)

    def to_bytes(self) -> bytes:
        packed = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        return b"".join([HEADER.pack(MAGIC, len(packed), self.n), struct.pack(f"<{len(packed)}Q", *map(len, packed)), *packed])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, count, n = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        at, planes = HEADER.size + 8 * count, []
        for size in struct.unpack_from(f"<{count}Q", data, HEADER.size):
            planes.append(np.frombuffer(zstandard.decompress(data[at : at + size]), np.uint8))
            at += size
        return cls(n, planes)

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK
        part = self.planes[level][block * BLOCK // 8 : -(-i // 8)]
        over = int(part[-1] >> (i % 8)).bit_count() if i % 8 else 0
        return int(self.ones[level][block]) + int(np.bitwise_count(part).sum()) - over

    def _select(self, level: int, k: int, bit: int) -> int:
        """Place of the ``k``-th bit (from 0) that equals ``bit``."""
        ahead = self.ones[level] if bit else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        block = int(np.searchsorted(ahead, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(ahead[block])])

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, i)
            bit = self._rank(level, i + 1) - before
            value = value << 1 | bit
            i = zeros + before if bit else i - before
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from place ``start`` up to ``end``."""
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def find(self, token: int, k: int = 0) -> int:
        """Place of the ``k``-th occurrence (from 0) of ``token``; -1 if there are fewer."""
        a, b = self._range(token, 0, self.n)
        i = a + k
        if not a <= i < b:
            return -1
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, i - self.zeros[level] if bit else i, bit)
        return i

    def to_array(self) -> np.ndarray:
        """All ids in order, put together from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            merged = np.empty_like(ids)
            merged[np.flatnonzero(~bits)] = ids[: self.zeros[level]]
            merged[np.flatnonzero(bits)] = ids[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            ids = merged
        return ids.astype(np.uint32)
