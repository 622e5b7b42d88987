"""Code lengths under prediction by partial matching (PPM), with escape method C and exclusion.

A byte is encoded in the longest context in which it was observed. Each longer context in the
language's model first costs an escape, whose count is the number of distinct bytes observed there.
Those bytes are then excluded from the shorter contexts (Cleary and Witten 1984; Moffat 1990).

Because the model is static, the saving from exclusion depends only on the context and is included
in its escape cost. The context trees of several languages are stored together by level, so one
lookup per byte and visited level serves all languages. A gram is a context plus the next byte,
packed into an integer with the oldest byte in the least significant position.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

Costs = tuple[pd.Index, np.ndarray]
"""A key index and a (language, key) matrix of bit costs. Missing keys use a final zero column."""
Level = tuple[Costs, Costs]
"""The gram costs and context escape costs for one context length."""


def build_context_trees(
    languages: np.ndarray,
    grams: np.ndarray,
    counts: np.ndarray,
    order: int,
    lengths: np.ndarray | None = None,
) -> list[Level]:
    """Build levels 0 to ``order`` from highest-order gram counts per zero-based language id.

    If ``lengths`` is given, each count applies only to that level, and its gram's context is
    truncated to that length. A language that has a gram must then also have it at all lower levels.
    """
    num_languages = languages.max() + 1
    # Order -1 is a single uniform context in which every byte has a count of one.
    lower_counts = np.ones((1, num_languages))
    lower_cost = np.full((1, num_languages), 8.0)
    lower_grams = np.zeros(1, np.int64)
    lower_total = np.full((1, num_languages), 256.0)
    levels = []
    for length in range(order + 1):
        rows = slice(None) if lengths is None else lengths == length
        level_grams, gram_idx = np.unique(
            grams[rows] >> 8 * (order - length), return_inverse=True
        )
        contexts, first_gram, context_idx = np.unique(
            _context(level_grams, length), return_index=True, return_inverse=True
        )
        gram_counts = np.zeros((len(level_grams), num_languages))
        np.add.at(gram_counts, (gram_idx, languages[rows]), counts[rows])
        lower_idx = np.searchsorted(lower_grams, level_grams >> 8)

        escapes = _sum_by(context_idx, gram_counts > 0)
        total = _sum_by(context_idx, gram_counts) + escapes
        excluded = _sum_by(context_idx, lower_counts[lower_idx] * (gram_counts > 0))
        before_exclusion = lower_total[lower_idx[first_gram]]
        escape_cost = _cost_in_bits(escapes, total) - _cost_in_bits(
            before_exclusion - excluded, before_exclusion
        )
        cost = np.where(
            gram_counts > 0,
            _cost_in_bits(gram_counts, total[context_idx]),
            escape_cost[context_idx] + lower_cost[lower_idx],
        )
        levels.append(
            (
                _build_cost_table(level_grams, cost),
                _build_cost_table(contexts, escape_cost),
            )
        )
        lower_grams = level_grams
        lower_counts = gram_counts
        lower_cost = cost
        lower_total = total[context_idx]
    return levels


def compute_code_lengths(
    levels: list[Level], grams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return code lengths in bits by text and language. ``offsets`` delimits each text's grams."""
    bits = 0.0
    for length in reversed(range(len(levels))):
        (known_grams, cost), (known_contexts, escape_cost) = levels[length]
        gram_idx = known_grams.get_indexer(grams)
        bits += _sum_per_text(cost, gram_idx, offsets)
        unseen = np.flatnonzero(gram_idx < 0)
        grams = grams[unseen]
        offsets = np.searchsorted(unseen, offsets)
        context_idx = known_contexts.get_indexer(_context(grams, length))
        bits += _sum_per_text(escape_cost, context_idx, offsets)
        grams = grams >> 8
    return bits + 8.0 * np.diff(offsets)[:, None]


def _context(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1)


def _cost_in_bits(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return ``log2(total / count)``, or 0 where the count is zero."""
    return np.log2(np.divide(total, count, out=np.ones(total.shape), where=count > 0))


def _sum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(groups, column) for column in values.T], axis=1)


def _build_cost_table(keys: np.ndarray, bits: np.ndarray) -> Costs:
    return pd.Index(keys), np.ascontiguousarray(np.pad(bits, ((0, 1), (0, 0))).T)


def _sum_per_text(
    costs: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, len(costs)))
    non_empty = np.flatnonzero(np.diff(offsets))
    for language, cost in enumerate(costs):
        sums[non_empty, language] = np.add.reduceat(cost[keys], offsets[non_empty])
    return sums
