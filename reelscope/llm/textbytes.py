"""Words of many texts at once: byte arrays, word borders and word hashes in numpy.

Words are runs of bytes other than the six ASCII white-space characters. Texts
of an Arrow column already lie one after the other in one buffer, so whole
batches are scanned without a Python loop over words. Batches are taken in
pieces of bounded size; only a single text longer than that makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Random but fixed 64-bit values for bytes, and an odd base for the rolling sum.
_BYTE = np.random.default_rng(20011).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, kept as long as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def powers(base: int) -> np.ndarray:
                steps = np.full(n, base % 2**64, dtype=np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 2**64))
        return self.up, self.down


_POWERS = _Powers()


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)


def range_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``range_hash`` takes the hash of any range of bytes."""
    up, _ = _POWERS.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _BYTE)[data] * up[:len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``start`` to ``end``; equal ranges have equal hashes anywhere."""
    _, down = _POWERS.to(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Piece:
    """Some rows of a batch: their bytes, where each text starts, and its words."""

    first: int  # row of the batch with which the piece begins
    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]

    def words(self, letters: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the number of the first word of each text.

        ``letters`` tells for each byte whether it belongs to words.
        """
        inside = letters[self.data]
        edges = np.zeros(len(self.data) + 1, dtype=bool)
        edges[self.bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edges[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edges[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a column of texts (nulls count as empty) into pieces of about ``piece_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + piece_bytes, side="right")) - 1)
        yield Piece(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of sorted rows that never split a group of equal ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
