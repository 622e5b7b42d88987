"""Forward filtering and backward sampling over piece lattices, vectorised across words.

All pieces that end at a given byte are suffixes of the longest one. A lattice therefore stores one
piece id per byte, and the vocabulary links each piece to its next shorter suffix.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd

from stallbook.llm.batches import splitmix64

SHARED_STEPS = 64
"""Number of steps vectorised across words. The few longer words are finished individually."""


class PieceTables(NamedTuple):
    """Array-backed lookup tables for a vocabulary. A piece id of -1 means no piece."""

    edges: pd.Index
    """A trie of reversed pieces: entry ``n`` is ``256 * parent + byte`` for node ``n + 1``."""
    node_piece: np.ndarray
    byte_piece: np.ndarray
    shorter: np.ndarray
    length: np.ndarray
    log_probability: np.ndarray


class Lattice:
    """All segmentations of the words in ``data``, which are delimited by ``offsets``.

    A position is a boundary between bytes. Each word has its own start position before its first
    byte.
    """

    def __init__(
        self, tables: PieceTables, alpha: float, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.shorter = tables.shorter
        self.length = tables.length
        self.weight = alpha * tables.log_probability
        self.sizes = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self.sizes))
        # Byte 255 never occurs in UTF-8, so as a separator it stops pieces from spanning words.
        self.longest = _find_longest_pieces(tables, np.insert(data, offsets[:-1], 255))
        self.forward = np.zeros(len(self.longest))
        self._filter_forward()

    def sample(
        self, words: np.ndarray, ends: np.ndarray, streams: np.ndarray, out: np.ndarray
    ) -> None:
        """Sample a segmentation for each word occurrence, from its last piece to its first.

        ``ends`` holds each occurrence's exclusive end offset in the text. Each piece id is written
        to ``out`` at the index of its last byte. The RNG counter for a piece is its end offset
        plus the occurrence's entry in ``streams``.
        """
        remaining = self.sizes[words]
        positions = self.starts[words] + remaining
        for _ in range(SHARED_STEPS):
            pieces = self._draw(positions, streams + ends.view(np.uint64))
            out[ends - 1] = pieces
            step = self.length[pieces]
            active = np.flatnonzero(remaining > step)
            if not len(active):
                return
            step, streams = step[active], streams[active]
            remaining = remaining[active] - step
            positions = positions[active] - step
            ends = ends[active] - step
        for size, position, end, stream in zip(remaining, positions, ends, streams):
            lookback = np.arange(size)
            pieces = self._draw(
                position - lookback, stream + (end - lookback).view(np.uint64)
            )
            steps = self.length[pieces].tolist()
            selected = []
            cursor = 0
            while cursor < size:
                selected.append(cursor)
                cursor += steps[cursor]
            out[end - 1 - lookback[selected]] = pieces[selected]

    def _filter_forward(self) -> None:
        """Set ``forward`` to the log of the total weight of all paths up to each position."""
        words = np.arange(len(self.sizes))
        for step in range(1, min(SHARED_STEPS, self.sizes.max(initial=0)) + 1):
            words = words[self.sizes[words] >= step]
            positions = self.starts[words] + step
            pieces = self.longest[positions]
            self.forward[positions] = self._through(pieces, positions)
            while len(active := np.flatnonzero(self.shorter[pieces] >= 0)):
                pieces = self.shorter[pieces[active]]
                positions = positions[active]
                log_weights = self._through(pieces, positions)
                self.forward[positions] = np.logaddexp(
                    self.forward[positions], log_weights
                )
        for word in np.flatnonzero(self.sizes > SHARED_STEPS):
            start = self.starts[word]
            self._filter_alone(
                range(start + SHARED_STEPS + 1, start + self.sizes[word] + 1)
            )

    def _filter_alone(self, positions: range) -> None:
        arrays = (self.forward, self.longest, self.shorter, self.length, self.weight)
        forward, longest, shorter, length, weight = map(memoryview, arrays)
        for position in positions:
            piece, total = longest[position], -math.inf
            while piece >= 0:
                log_weight = forward[position - length[piece]] + weight[piece]
                total = max(total, log_weight) + math.log1p(
                    math.exp(-abs(total - log_weight))
                )
                piece = shorter[piece]
            forward[position] = total

    def _through(self, pieces: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the log weight of all paths that end at each position with the given piece."""
        return self.forward[positions - self.length[pieces]] + self.weight[pieces]

    def _draw(self, positions: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Sample the piece that ends at each position, in proportion to the weight of its paths."""
        residual = (splitmix64(counters) >> np.uint64(11)).view(np.int64) * 2.0**-53
        pieces = self.longest[positions]
        sampled = pieces.copy()
        rows = np.arange(len(positions))
        while len(rows):
            residual -= np.exp(
                self._through(pieces, positions) - self.forward[positions]
            )
            pieces = self.shorter[pieces]
            active = np.flatnonzero((residual >= 0) & (pieces >= 0))
            rows, pieces = rows[active], pieces[active]
            positions = positions[active]
            residual = residual[active]
            sampled[rows] = pieces
        return sampled


def _find_longest_pieces(tables: PieceTables, data: np.ndarray) -> np.ndarray:
    """Return the longest piece ending at each byte, or its byte fallback piece if none matches."""
    longest = tables.byte_piece[data]
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    depth = 0
    while len(ends):
        nodes = tables.edges.get_indexer(nodes * 256 + data[ends - depth]) + 1
        active = np.flatnonzero(nodes)
        ends = ends[active]
        nodes = nodes[active]
        depth = depth + 1
        pieces = tables.node_piece[nodes]
        matched = np.flatnonzero(pieces >= 0)
        longest[ends[matched]] = pieces[matched]
    return longest
