"""Index vectors by their nearest pivots and compare the vectors within each posting list."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.batches import flatten_bytes

NUM_HYPERPLANES = 256
"""Number of bits in a descriptor's random hyperplane signature, ``sides``."""
MISS_PROBABILITY = 1e-6
"""False negative rate of the signature filter for a pair exactly at the cosine threshold."""
DESCRIPTOR_SCHEMA = "length int, nearest array<int>, sides binary"
MAX_BLOCK_ROWS = 8_192
"""Upper limit on the block size, which scales with the table. A task holds at most two blocks."""
ROWS_PER_BATCH = 512
"""Maximum rows on each side of a pairwise comparison batch, regardless of block size."""

_VALUES_PER_BATCH = 1 << 20
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "links": pa.int64(), "root": pa.int64()})


class SimilarityThreshold(NamedTuple):
    """The minimum cosine similarity and maximum signature Hamming distance for a match."""

    cosine: float
    planes: int

    @classmethod
    def at(cls, cosine: float) -> SimilarityThreshold:
        """Build the threshold for a given cosine similarity.

        A random hyperplane separates two vectors with probability angle / pi (Charikar 2002).
        """
        prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        binomial_pmf = [
            math.comb(NUM_HYPERPLANES, count)
            * prob**count
            * (1 - prob) ** (NUM_HYPERPLANES - count)
            for count in range(NUM_HYPERPLANES + 1)
        ]
        return cls(
            cosine,
            int(np.searchsorted(np.cumsum(binomial_pmf), 1 - MISS_PROBABILITY)) + 1,
        )


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-permutation index (Chávez et al. 2008; Amato and Savino 2008).

    Each vector is represented by its ``prefix`` nearest ``pivots``, nearest first. Two vectors are
    a candidate pair if they share at least ``min_shared`` of them. Pivots are random directions
    generated from ``seed`` rather than sampled rows, so recall for a pair depends only on its
    angle, and a large cluster of near-duplicates can't skew the pivots. Each pivot's posting list
    is partitioned into ``sublists`` by the vectors' other pivots, and each sublist into blocks of
    about ``block_rows`` rows; neither step affects recall.
    """

    pivots: int
    sublists: int = 1
    prefix: int = 12
    min_shared: int = 3
    block_rows: int = 512
    seed: int = 0
    _drawn: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not 2 <= self.min_shared <= self.prefix <= min(self.pivots, 255):
            raise ValueError(
                "2 <= min_shared <= prefix <= pivots must hold, and prefix <= 255"
            )

    @classmethod
    def sized_for(cls, num_vectors: int) -> PivotIndex:
        """Size an index for over 95% recall at a cosine similarity of 0.9, with a small shuffle.

        A posting list that fits in one block needs no replication. Otherwise, each posting is
        replicated once per block, or about ``prefix / 2`` times for any number of sublists, and
        the cheaper partitioning is chosen.
        """
        pivots = min(max(8 * math.isqrt(num_vectors), 64), 16_384)
        prefix = max(cls.prefix, pivots.bit_length())
        list_rows = num_vectors * prefix // pivots
        block_rows = min(max(2 * list_rows, cls.block_rows), MAX_BLOCK_ROWS)
        num_blocks = list_rows // block_rows
        sublists = min(num_blocks * prefix, pivots) if 2 * num_blocks > prefix else 1
        return cls(pivots, sublists, prefix, block_rows=block_rows)

    def describe(self, vectors: pa.Array) -> pa.Array:
        """Return a ``DESCRIPTOR_SCHEMA`` struct per vector. Each vector length has its own pivots."""
        lengths = pc.list_value_length(vectors).to_numpy().astype(np.int32)
        nearest = np.empty((len(vectors), self.prefix), np.int32)
        signatures = np.empty((len(vectors), NUM_HYPERPLANES // 8), np.uint8)
        for length in np.unique(lengths):
            pivots, planes = self._directions(length)
            indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                indices, -(-len(indices) * self.pivots // _VALUES_PER_BATCH)
            ):
                matrix = _to_scaled_matrix(vectors.take(rows)).astype(np.float32)
                scores = matrix @ pivots
                top_k = np.argpartition(scores, -self.prefix)[:, -self.prefix :]
                order = np.argsort(-np.take_along_axis(scores, top_k, axis=1))
                nearest[rows] = np.take_along_axis(top_k, order, axis=1)
                signatures[rows] = np.packbits(matrix @ planes > 0, axis=1)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * self.prefix
        fields = {
            "length": pa.array(lengths),
            "nearest": pa.ListArray.from_arrays(offsets, nearest.ravel()),
            "sides": pa.array(map(bytes, signatures), pa.binary()),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def shortlist_tile(
        self, tile: pa.Table, threshold: SimilarityThreshold
    ) -> pa.Table:
        """Filter a tile (one or two blocks of a posting list) to the rows in a candidate pair."""
        has_candidate = np.zeros(len(tile), bool)
        for pairs in self._candidates(tile, threshold):
            has_candidate[pairs] = True
        return tile.filter(has_candidate)

    def link_tile(self, tile: pa.Table, threshold: SimilarityThreshold) -> pa.Table:
        """Verify the candidate pairs among a tile's shortlisted rows, which must include vectors.

        Each batch of candidates yields one row per matched ``node``, with its number of ``links``
        in that batch (including duplicates) and the ``root`` of its connected component in that
        batch. The pairs themselves never leave the task.
        """
        batches = (
            _verify_pairs(tile, pairs, threshold)
            for pairs in self._candidates(tile, threshold)
        )
        return pa.Table.from_batches(batches, _EDGES_SCHEMA)

    def _directions(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return pivots and hyperplane normals as columns, cached for the latest length only."""
        if length not in self._drawn:
            rng = np.random.default_rng(self.seed)
            pivots = rng.standard_normal((length, self.pivots), np.float32)
            pivots /= np.linalg.norm(pivots, axis=0)
            self._drawn.clear()
            self._drawn[length] = pivots, rng.standard_normal(
                (length, NUM_HYPERPLANES), np.float32
            )
        return self._drawn[length]

    def _candidates(
        self, tile: pa.Table, threshold: SimilarityThreshold
    ) -> Iterator[np.ndarray]:
        """Yield batches of row pairs that share enough pivots and pass the signature filter.

        Each batch is a ``(2, n)`` array of left and right row indices. A pair is emitted only by
        the sublist determined by its two lowest shared pivots.
        """
        pivot, sublist, low_block, high_block = (
            tile[name][0].as_py()
            for name in ("pivot", "sublist", "low_block", "high_block")
        )
        prefixes = (
            pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), self.prefix)
        )
        pivots, pivot_indices = np.unique(np.sort(prefixes), return_inverse=True)
        pivot_indices = pivot_indices.reshape(prefixes.shape)
        signatures = (
            flatten_bytes(tile["sides"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(tile), -1)
        )

        for low_rows, high_rows in _meetings(
            tile["block"].to_numpy(), low_block, high_block
        ):
            postings = np.zeros((len(pivots), len(high_rows)), np.uint8)
            postings[pivot_indices[high_rows], np.arange(len(high_rows))[:, None]] = 1
            is_candidate = (
                sum(postings[column] for column in pivot_indices[low_rows].T)
                >= self.min_shared
            )
            if low_rows[0] == high_rows[0]:
                is_candidate = np.triu(is_candidate, 1)
            left, right = np.divmod(np.flatnonzero(is_candidate), len(high_rows))

            distances = np.bitwise_count(
                signatures[low_rows[left]] ^ signatures[high_rows[right]]
            ).sum(axis=1)
            left = left[distances <= threshold.planes]
            right = right[distances <= threshold.planes]

            left_pivots = pivot_indices[low_rows[left]]
            shared_cumsum = postings[left_pivots, right[:, None]].cumsum(
                axis=1, dtype=np.uint8
            )
            lowest, second_lowest = (
                pivots[
                    left_pivots[
                        np.arange(len(left_pivots)),
                        (shared_cumsum == count).argmax(axis=1),
                    ]
                ]
                for count in (1, 2)
            )
            in_sublist = (lowest == pivot) & (second_lowest % self.sublists == sublist)
            if in_sublist.any():
                yield np.stack(
                    [low_rows[left[in_sublist]], high_rows[right[in_sublist]]]
                )


def _meetings(
    blocks: np.ndarray, low_block: int, high_block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return pairs of row index batches that cover each row pair across the two blocks once."""
    low_batches, high_batches = (
        [
            rows[start : start + ROWS_PER_BATCH]
            for start in range(0, len(rows), ROWS_PER_BATCH)
        ]
        for rows in (
            np.flatnonzero(blocks == low_block),
            np.flatnonzero(blocks == high_block),
        )
    )
    return (
        combinations_with_replacement(low_batches, 2)
        if low_block == high_block
        else product(low_batches, high_batches)
    )


def _verify_pairs(
    tile: pa.Table, pairs: np.ndarray, threshold: SimilarityThreshold
) -> pa.RecordBatch:
    rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
    candidates = tile.select(["node", "copies", "vector"]).take(rows)
    pairs = inverse.reshape(2, -1)
    nodes = candidates["node"].to_numpy()
    copies = candidates["copies"].to_numpy()
    similarities = _cosine_similarities(
        _to_scaled_matrix(candidates["vector"].combine_chunks()), *pairs
    )
    edges = pairs[:, similarities >= threshold.cosine]
    src, dst = edges.ravel(), edges[::-1].ravel()
    degrees = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = _find_component_roots(nodes, src, dst)
    return pa.record_batch([nodes, degrees, roots], schema=_EDGES_SCHEMA).filter(
        degrees > 0
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = matrix @ matrix.T
    return products[left, right] / np.sqrt(
        products[left, left] * products[right, right]
    )


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = nodes.copy()
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, src, roots[dst])
    return roots
