"""Fuzzy document fingerprints by context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash of the last seven bytes decides where a text is cut, so an edit moves only the cuts
beside it. Each piece becomes one character of a signature, and similar texts get signatures at a
small edit distance. A fingerprint reads ``block size:signature:signature at twice that size``.

Both functions work row by row and need no shuffle.
"""

from __future__ import annotations

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    make_arrow_udf,
    splitmix64,
    trailing_windows,
    utf8_rows,
)
from stallbook.llm.columns import as_string

WINDOW = 7
MIN_BLOCK_SIZE = 3
EXPECTED_CHUNKS = 64
"""The block size is doubled until a text of that length is expected to have no more pieces."""
FEWEST_PIECES, MOST_PIECES = 16, 128
"""A repetitive text can have far fewer or more, and then gets a block size that suits it."""
MIN_COMMON_SUBSTRING = 5
"""Signatures without this many consecutive pieces in common are only alike by chance."""
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each whole text as column ``name``, replacing one of that name.

    Equal texts, and so repeated rows, get equal fingerprints. Null counts as empty, which gives
    ``3::``. A text of any length gives at most 128 characters per signature.
    """
    return docs.withColumn(
        name, make_arrow_udf(_fingerprints, "string")(as_string(text_col))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is null.

    Equal fingerprints score 1. Others are compared at the block sizes that both have, by the share
    of characters that needn't be inserted or deleted; without such a block size they score 0.
    """
    return F.arrow_udf(_similarity_batch, "double")(left, right)


def compute_fingerprint(text: bytes) -> str:
    """The fingerprint of one text."""
    rolling = splitmix64(trailing_windows(text, WINDOW))
    block = MIN_BLOCK_SIZE
    while block * EXPECTED_CHUNKS < len(text):
        block *= 2
    while (
        block > MIN_BLOCK_SIZE
        and np.count_nonzero(rolling < _boundary_threshold(block)) < FEWEST_PIECES
    ):
        block //= 2
    while np.count_nonzero(rolling < _boundary_threshold(block)) >= MOST_PIECES:
        block *= 2
    return f"{block}:{_compute_signature(text, rolling, block)}:{_compute_signature(text, rolling, 2 * block)}"


def compute_similarity(left: str, right: str) -> float:
    """The likeness of two fingerprints."""
    if left == right:
        return 1.0
    ours = _parse_signatures(left)
    theirs = _parse_signatures(right)
    scores = (
        1
        - edit_distance(ours[block], theirs[block])
        / (len(ours[block]) + len(theirs[block]))
        for block in ours.keys() & theirs.keys()
        if _has_common_substring(ours[block], theirs[block])
    )
    return max(scores, default=0.0)


def edit_distance(left: str, right: str) -> int:
    """The fewest insertions and deletions between two strings, a row of the table per integer."""
    places: dict[str, int] = {}
    for index, character in enumerate(left):
        places[character] = places.get(character, 0) | 1 << index
    unmatched = everything = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & places.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & everything
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _boundary_threshold(block: int) -> int:
    """Rolling hashes below this end a piece, which happens once in ``block`` bytes on average."""
    return (1 << 64) // block


def _compute_signature(text: bytes, rolling: np.ndarray, block: int) -> str:
    ends = (np.flatnonzero(rolling < _boundary_threshold(block)) + 1).tolist()
    seed = block.bit_length()
    return "".join(
        [
            ALPHABET[zlib.crc32(text[start:end], seed) % 64]
            for start, end in pairwise([0, *ends, len(text)])
            if start < end
        ]
    )


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block, fine, coarse = fingerprint.split(":")
    return {int(block): fine, 2 * int(block): coarse}


def _has_common_substring(left: str, right: str) -> bool:
    starts = range(len(left) - MIN_COMMON_SUBSTRING + 1)
    return any(left[start : start + MIN_COMMON_SUBSTRING] in right for start in starts)


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_fingerprint(text) for text in utf8_rows(texts)], pa.string()
    )


def _similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist())
    return pa.array(
        [None if None in pair else compute_similarity(*pair) for pair in pairs],
        pa.float64(),
    )
