"""Hamming distance self-join of 64-bit fingerprints using anchor points (Afrati et al., ICDE 2012).

The anchors are the codewords of a Hamming code, a perfect covering code of radius 1: every bit
string is within one bit of exactly one anchor, its home anchor. Two strings that differ in at most
``d`` bits are therefore both within ``1 + d`` bits of either one's home anchor. Each fingerprint is
replicated to the anchors within that radius, and compared with the fingerprints assigned to them.

Fingerprints are first XOR-folded to the code length. Folding never increases the Hamming distance,
so no pair is missed, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.session import create_local_df

COVERING_RADIUS = 1
MAX_PROBE_MASKS = 1_000_000
"""Row limit for the broadcast table of probe masks, whose size depends on the code and radius."""
FINGERPRINTS_PER_ANCHOR = 4
"""Above this average, comparisons at an anchor cost more than a longer code's extra replication."""


@dataclass(frozen=True)
class HammingCode:
    """A covering code. Longer codes need fewer comparisons per anchor but more replication.

    For a distance of 2, 4 check bits give 2,048 anchors with 36 in the search radius, 5 give 67
    million and 156, and 6 give 2**57 and 652. Each of the ``free_bits``, which no parity check
    covers, doubles the anchor count and leaves the covering radius at 1. The choice of code doesn't
    affect which pairs are found.
    """

    check_bits: int = 5
    free_bits: int = 0

    def __post_init__(self) -> None:
        if self.check_bits < 2 or not self.checked_length <= self.length < 64:
            raise ValueError(
                "a code needs 2 or more check bits, and must be shorter than 64 bits"
            )

    @classmethod
    def sized_for(cls, num_fingerprints: int) -> HammingCode:
        """Return a code with enough anchors to bound comparisons per replica as the table grows."""
        anchor_bits = (num_fingerprints // FINGERPRINTS_PER_ANCHOR).bit_length()
        return cls(free_bits=max(anchor_bits - (cls().length - cls.check_bits), 0))

    @property
    def checked_length(self) -> int:
        return 2**self.check_bits - 1

    @property
    def length(self) -> int:
        return self.checked_length + self.free_bits

    def fold(self, fingerprint: Column) -> Column:
        parts = (
            F.shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of the set checked bits; 0 for an anchor."""
        masks = [
            sum(
                1 << bit
                for bit in range(self.checked_length)
                if (bit + 1) >> check_bit & 1
            )
            for check_bit in range(self.check_bits)
        ]
        parities = (F.bit_count(word.bitwiseAND(mask)) % 2 for mask in masks)
        return sum(
            F.shiftleft(parity, check_bit) for check_bit, parity in enumerate(parities)
        )

    def moves(self, radius: int) -> list[tuple[int, int]]:
        """Return ``(syndrome, mask)`` pairs for the probe masks that flip up to ``radius`` bits.

        Each mask maps a word with that syndrome to an anchor. A word and its home anchor have the
        same free bits, so at most ``radius - COVERING_RADIUS`` free bits are flipped.
        """
        if (
            sum(comb(self.length, num_flips) for num_flips in range(radius + 1))
            > MAX_PROBE_MASKS
        ):
            raise ValueError(
                f"a reach of {radius} bits needs fewer check bits or free bits"
            )
        probes = []
        for num_flips in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), num_flips):
                checked_positions = [
                    pos for pos in positions if pos <= self.checked_length
                ]
                if num_flips - len(checked_positions) <= radius - COVERING_RADIUS:
                    mask = sum(1 << (pos - 1) for pos in positions)
                    probes.append((reduce(xor, checked_positions, 0), mask))
        return probes


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return the unique pairs of ``fingerprint`` values within Hamming distance ``max_distance``.

    The values must be distinct and non-null, which bounds the pairs per fingerprint. The comparison
    is an equi-join on the anchor, so adaptive query execution splits skewed anchors across tasks.
    """
    home_assignments = _assign_to_anchors(
        fingerprints, code, COVERING_RADIUS
    ).selectExpr("anchor", "fingerprint AS resident")
    # A pair would match at both home anchors. Probing only the greater one halves the shuffle.
    probes = _assign_to_anchors(fingerprints, code, COVERING_RADIUS + max_distance)
    probes = probes.filter("anchor >= home").selectExpr(
        "anchor", "fingerprint AS visitor", "anchor = home AS is_home"
    )
    return (
        probes.join(home_assignments, "anchor")
        .filter(f"bit_count(visitor ^ resident) <= {max_distance}")
        .filter("NOT is_home OR visitor < resident")
        .select("visitor", "resident")
    )


def _assign_to_anchors(
    fingerprints: DataFrame, code: HammingCode, radius: int
) -> DataFrame:
    probe_masks = create_local_df(
        fingerprints.sparkSession, code.moves(radius), "syndrome long, flips long"
    )
    return (
        fingerprints.select(
            "fingerprint", code.fold(F.col("fingerprint")).alias("word")
        )
        .withColumn("syndrome", code.syndrome(F.col("word")))
        .withColumn(
            "home", F.expr("word ^ shiftrightunsigned(shiftleft(1L, syndrome), 1)")
        )
        .join(F.broadcast(probe_masks), "syndrome")
        .selectExpr("fingerprint", "home", "word ^ flips AS anchor")
    )
