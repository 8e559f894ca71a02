"""A wavelet matrix of token ids: one compact file that can be read, counted and searched in place."""

from __future__ import annotations

import io

import numpy as np

MAGIC = b"TOKWAVE1"
#: Bits between two entries of a plane's rank directory.
STRIDE = 512


class WaveletMatrix:
    """Token ids stored as bit planes, from the highest bit to the lowest.

    Each plane holds one bit of every id. The next plane lists the ids with a 0 here first, then
    those with a 1, each in their order. A directory of running counts makes rank a short look-up.

    File: the magic text; ids, documents, planes (3 x uint64); doc_ids (int64); document ends
    (int64); and for each plane its number of zeros (uint64), its directory (uint64) and its bits.
    """

    def __init__(self, size: int, planes: list[tuple[int, np.ndarray, np.ndarray]], doc_ids: np.ndarray, ends: np.ndarray):
        self.size, self.planes, self.doc_ids, self.ends = size, planes, doc_ids, ends

    @classmethod
    def build(cls, ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> WaveletMatrix:
        planes, depth = [], int(ids.max(initial=0)).bit_length()
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for bit in reversed(range(depth)):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            bits = np.packbits(np.append(ones, np.zeros(-len(ids) % STRIDE, bool)), bitorder="little")
            counts = np.bitwise_count(bits.view(np.uint64)).reshape(-1, STRIDE // 64).sum(axis=1, dtype=np.uint64)
            planes.append((int(len(ids) - ones.sum()), np.concatenate([np.zeros(1, np.uint64), np.cumsum(counts, dtype=np.uint64)]), bits))
            if bit:
                ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return cls(len(ids), planes, doc_ids, ends)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        out.write(MAGIC + np.array([self.size, len(self.doc_ids), len(self.planes)], "<u8").tobytes())
        out.write(self.doc_ids.astype("<i8").tobytes() + self.ends.astype("<i8").tobytes())
        for zeros, directory, bits in self.planes:
            out.write(np.uint64(zeros).tobytes() + directory.astype("<u8").tobytes() + bits.tobytes())
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = len(MAGIC)

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        size, docs, count = map(int, take("<u8", 3))
        doc_ids, ends = take("<i8", docs), take("<i8", docs)
        blocks = -(-size // STRIDE)
        planes = [(int(take("<u8", 1)[0]), take("<u8", blocks + 1), take("u1", blocks * STRIDE // 8)) for _ in range(count)]
        return cls(size, planes, doc_ids, ends)

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for bit, (zeros, _, bits) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(bits, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)], above[np.flatnonzero(ones)] = ids[:zeros], ids[zeros:] | kind(1 << bit)
            ids = above
        return ids

    @staticmethod
    def _ones(directory: np.ndarray, bits: np.ndarray, i: int) -> int:
        """Set bits before position i."""
        block = i // STRIDE
        rest = np.unpackbits(bits[block * STRIDE // 8:-(-i // 8)], bitorder="little")[:i % STRIDE]
        return int(directory[block]) + int(rest.sum())

    def access(self, i: int) -> int:
        """The id at position i."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        found = 0
        for zeros, directory, bits in self.planes:
            one, ones = bits[i // 8] >> (i % 8) & 1, self._ones(directory, bits, i)
            found, i = found << 1 | int(one), zeros + ones if one else i - ones
        return found

    def rank(self, token: int, i: int) -> int:
        """How often `token` stands before position i."""
        first, last = self._range(token, i)
        return last - first

    def _range(self, token: int, i: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        first, last = 0, i
        for bit, (zeros, directory, bits) in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            a, b = self._ones(directory, bits, first), self._ones(directory, bits, last)
            first, last = (zeros + a, zeros + b) if token >> bit & 1 else (first - a, last - b)
        return first, last

    def select(self, token: int, k: int) -> int:
        """The position of occurrence k of `token`, counted from 0."""
        first, last = self._range(token, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        i = first + k
        for bit, (zeros, directory, bits) in enumerate(reversed(self.planes)):
            one = token >> bit & 1
            wanted = i - zeros + 1 if one else i + 1
            before = directory.astype(np.int64) if one else np.arange(len(directory)) * STRIDE - directory.astype(np.int64)
            block = int(np.searchsorted(before, wanted)) - 1
            part = np.unpackbits(bits[block * STRIDE // 8:(block + 1) * STRIDE // 8], bitorder="little") == one
            i = block * STRIDE + int(np.flatnonzero(part)[wanted - int(before[block]) - 1])
        return i
