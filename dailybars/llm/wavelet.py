"""A wavelet matrix: a token sequence as one plane of bits per binary digit, with rank and select.

The first plane holds every token's highest bit. Each next plane holds the next bit, after a stable
move of the tokens whose bit was 0 before those whose bit was 1. Following a token through the planes
takes one rank per plane, so single tokens, counts and occurrences need no decoding of the rest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

MAGIC = b"WMTOKENS"
BLOCK = 64  # bytes between stored ranks


@dataclass
class WaveletMatrix:
    """``planes[level]`` packed bits, highest first; ``zeros[level]`` how many are 0; ``size`` tokens."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]
    _ranks: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        for level in range(bits - 1, -1, -1):
            one = (tokens >> tokens.dtype.type(level)) & tokens.dtype.type(1) != 0
            planes.append(np.packbits(one))
            low = tokens[~one]
            zeros.append(len(low))
            tokens = np.concatenate([low, tokens[one]])
        return cls(len(tokens), planes, zeros)

    def tokens(self) -> np.ndarray:
        """The whole sequence: the planes' moves undone from the last to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            one = np.unpackbits(plane, count=self.size).view(bool)
            before = np.empty_like(out)
            before[~one] = out[:zeros]
            before[one] = out[zeros:] | kind(1 << level)
            out = before
        return out

    def _ones(self, level: int, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits of a plane are 1."""
        plane = self.planes[level]
        if level not in self._ranks:
            padded = np.concatenate([plane, np.zeros(-len(plane) % BLOCK, np.uint8)])
            sums = np.bitwise_count(padded).reshape(-1, BLOCK).sum(axis=1, dtype=np.int64)
            self._ranks[level] = np.concatenate([[0], np.cumsum(sums)])
        block = end // (8 * BLOCK)
        padded = np.concatenate([plane, np.zeros(2 * BLOCK, np.uint8)])
        rest = np.unpackbits(padded[block[:, None] * BLOCK + np.arange(BLOCK)], axis=1)
        return self._ranks[level][block] + (rest * (np.arange(8 * BLOCK) < (end % (8 * BLOCK))[:, None])).sum(axis=1, dtype=np.int64)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The tokens at ``positions``."""
        at, out = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            one = (plane[at // 8] >> (7 - at % 8)) & 1
            ones = self._ones(level, at)
            out = out << 1 | one
            at = np.where(one == 1, zeros + ones, at - ones)
        return out

    def _run(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the tokens equal to ``token`` among [start, end) stand after the last move."""
        ends = np.array([start, end], np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, ends)
            ends = zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in [start, end)."""
        if token >> len(self.planes):
            return 0
        low, high = self._run(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Every position of ``token``, ascending: its run is traced back through the planes by select."""
        if token >> len(self.planes) or not self.size:
            return np.zeros(0, np.int64)
        at = np.arange(*self._run(token, 0, self.size))
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            places = np.flatnonzero(np.unpackbits(self.planes[level], count=self.size) == one)
            at = places[at - self.zeros[level] * one]
        return at

    def to_bytes(self, extra: dict[str, np.ndarray] | None = None) -> bytes:
        """One file: the magic, the header's length, a JSON header, then the compressed planes and ``extra`` int64 arrays."""
        parts, sizes = [], []
        for part in [*self.planes, *[np.asarray(a, "<i8").view(np.uint8) for a in (extra or {}).values()]]:
            parts.append(pa.compress(part.tobytes(), codec="zstd", asbytes=True))
            sizes.append([len(part), len(parts[-1])])
        head = json.dumps({"size": self.size, "zeros": self.zeros, "extra": list(extra or {}), "parts": sizes}).encode()
        return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *parts])

    @classmethod
    def from_bytes(cls, content: bytes) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
        """The matrix and the extra arrays of a file made by :meth:`to_bytes`."""
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        at = 12 + int.from_bytes(content[8:12], "little")
        head, parts = json.loads(content[12:at]), []
        for full, packed in head["parts"]:
            parts.append(np.frombuffer(pa.decompress(content[at:at + packed], full, codec="zstd", asbytes=True), np.uint8))
            at += packed
        planes = parts[:len(head["zeros"])]
        extra = {name: part.view("<i8") for name, part in zip(head["extra"], parts[len(planes):], strict=True)}
        return cls(head["size"], planes, head["zeros"]), extra
