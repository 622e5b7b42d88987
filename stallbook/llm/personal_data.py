"""Personal data detection by bootstrapping from seeds (Brin 1998; Agichtein and Gravano 2000).

The seeds are e-mail addresses, IP addresses, card numbers and phone numbers that pass validation.
Their surrounding words become patterns, such as ``call me on _``. Patterns and the values they
match form a bipartite graph, in which confidence propagates from seeds to patterns, then to
unlabelled values and back. A discovered value is tagged wherever it occurs, regardless of context.

The texts are scanned once. The graph has one edge per distinct (pattern, value) pair, so duplicate
documents add no evidence, and it stores hashes instead of the raw values.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.llm.batches import make_arrow_udf
from stallbook.llm.columns import document_key, as_string
from stallbook.llm.mentions import find_mentions
from stallbook.operators.joins import lookup
from stallbook.scratch import Workspace, materialize, temporary_workspace

DISCOVERED_KIND = "identifier"
"""The ``kind`` assigned to spans discovered through patterns."""

_MENTIONS_SCHEMA = "array<struct<kind string, start int, end int, value binary, patterns array<string>>>"
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation.

    A pattern's confidence is the total confidence of the personal data it matches, divided by its
    number of distinct values plus the smoothing term ``doubt``. All kinds are pooled, since
    ``contact _`` may match both addresses and numbers. A pattern is trusted if it matches at least
    ``min_support`` personal data values and reaches ``min_confidence``. A value's confidence is
    ``decay`` times the probability that at least one of its trusted patterns is correct, so each
    of the ``passes`` contributes less than the previous one.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    doubt: float = 2.0
    decay: float = 0.9

    def __post_init__(self) -> None:
        if self.passes < 1 or self.doubt <= 0:
            raise ValueError("bootstrapping needs at least one pass and some doubt")


class Findings(NamedTuple):
    """Each row's id and ``spans``, and each trusted ``pattern`` with its kind and confidence."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Findings:
    """Find personal data spans in the full text of each document.

    A span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Seed spans come
    first, ordered by kind and start, and may overlap seeds of another kind. Discovered spans
    follow, ordered by start; they have at least six characters, contain a digit or ``@``, and
    never overlap another span.

    Null or empty texts have no spans. Duplicate rows are preserved, and rows with a duplicate or
    null id each get the spans of their own text. Other columns are ignored.
    """
    text = as_string(text_col)
    # Every mention contains a digit or an at sign, so other texts don't need to leave the JVM.
    mentions = make_arrow_udf(_mentions, _MENTIONS_SCHEMA)(
        F.when(text.rlike("[0-9@]"), text)
    )
    doc_mentions = docs.select(
        document_key(id_col, text_col).alias("doc"), mentions.alias("mentions")
    )
    doc_mentions = materialize(doc_mentions, "mentions")
    exploded = doc_mentions.selectExpr("doc", "inline(mentions)")
    with temporary_workspace(docs.sparkSession) as workspace:
        edges = exploded.selectExpr(
            "explode(patterns) AS pattern", "value", "kind AS seed_kind"
        )
        edges = edges.groupBy("pattern", "value").agg(
            *aliased_exprs(seed_kind="min(seed_kind)")
        )
        patterns, values = _propagate_confidence(
            workspace, workspace.store(edges, "edges"), config
        )
        discovered = (
            lookup(exploded.filter("kind IS NULL"), values.select("value"), "value")
            .groupBy("doc")
            .agg(
                *aliased_exprs(
                    added=f"collect_set(struct('{DISCOVERED_KIND}' AS kind, start, end))"
                )
            )
        )
        discovered, patterns = materialize(discovered, "identifiers"), materialize(
            patterns, "patterns"
        )
    spans_sql = """
        concat(
            transform(
                filter(mentions, m -> m.kind IS NOT NULL),
                m -> struct(m.kind AS kind, m.start AS start, m.end AS end)
            ),
            coalesce(sort_array(added), array())
        )
    """
    annotated = lookup(doc_mentions, discovered, "doc", how="left")
    return Findings(
        annotated.select(
            F.col("doc.id").alias(id_col), *aliased_exprs(spans=spans_sql)
        ),
        patterns,
    )


def _propagate_confidence(
    workspace: Workspace, edges: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return trusted patterns and discovered values, stopping early if a pass adds no values."""
    value_counts = edges.groupBy("pattern").agg(*aliased_exprs(fillers="count(*)"))
    edges = lookup(
        edges, value_counts.filter(F.col("fillers") >= config.min_support), "pattern"
    )
    edges = workspace.store(edges, "supported-edges")
    seeds = edges.filter("seed_kind IS NOT NULL").selectExpr(
        "pattern", "fillers", "seed_kind AS kind", "1D AS confidence"
    )
    unlabelled = edges.filter("seed_kind IS NULL")
    evidence, num_values = seeds, 0
    for _ in range(config.passes):
        patterns = workspace.store(_find_trusted_patterns(evidence, config), "patterns")
        values = workspace.store(
            _discover_values(unlabelled, patterns, config), "values"
        )
        num_values, prev_num_values = values.count(), num_values
        if num_values == prev_num_values:
            break
        evidence = seeds.union(
            lookup(unlabelled, values, "value").select(*seeds.columns)
        )
    return patterns, values


def _find_trusted_patterns(evidence: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    Each pattern gets the most frequent kind among its values, with ties broken alphabetically.
    """
    confidence = F.round(F.sum("confidence") / (F.max("fillers") + config.doubt), 9)
    kind = F.mode("kind", deterministic=True)
    return (
        evidence.groupBy("pattern")
        .agg(
            kind.alias("kind"),
            confidence.alias("confidence"),
            F.count("*").alias("support"),
        )
        .filter(F.col("support") >= config.min_support)
        .filter(F.col("confidence") >= config.min_confidence)
    )


def _discover_values(
    unlabelled: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score each matched value and assign it the kind of its highest-confidence pattern."""
    confidence = config.decay * (1 - F.product(1 - F.col("confidence")))
    return (
        unlabelled.join(patterns, "pattern")
        .groupBy("value")
        .agg(
            *aliased_exprs(kind="max(struct(confidence, kind)).kind"),
            confidence.alias("confidence"),
        )
    )


def _mentions(texts: pa.Array) -> pa.Array:
    mentions = [
        [
            (
                kind,
                start,
                end,
                hashlib.blake2b(value.encode(), digest_size=16).digest(),
                patterns,
            )
            for kind, start, end, value, patterns in (
                find_mentions(text) if text else ()
            )
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))
