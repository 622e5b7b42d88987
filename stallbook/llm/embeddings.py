"""Near-duplicate vector detection using an inverted pivot index and cosine verification.

Identical vectors are deduplicated first. A compact descriptor of each distinct vector is added to
the posting lists of its nearest pivots, and a task counts the pivots shared by members of a list.
Only vectors with a candidate match are then fetched and verified, so posting list size doesn't
depend on the vector dimension. Oversized lists, such as those from a cluster of near duplicates,
are split into blocks. Each pair of blocks is a tile: a unit of work of bounded size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.llm.batches import make_arrow_udf
from stallbook.llm.columns import with_struct_fields
from stallbook.llm.groups import with_group_representative
from stallbook.llm.pivots import DESCRIPTOR_SCHEMA, PivotIndex, SimilarityThreshold
from stallbook.operators.joins import lookup
from stallbook.scratch import Workspace, materialize, temporary_workspace

_POSTING_LIST_KEY = ("length", "pivot", "sublist")
_TILE_KEY = (*_POSTING_LIST_KEY, "low_block", "high_block")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    index: PivotIndex | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a cosine similarity of at least ``min_cosine``, in
    double precision. ``component_id`` is the smallest id in the connected component, and the row
    with that id is marked ``kept``. There are no false positives. The default index is sized to the
    table and intended for thresholds of 0.9 or more; for lower ones, pass an index with a longer
    prefix.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match.
    Vectors of different lengths never match each other. Duplicate rows are preserved in the result
    and match each other. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored.
    """
    is_float32 = vectors.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(F.col(id_col).alias("member"), vector.alias("vector"))
    df = df.withColumn("digest", _digest(F.col("vector")))
    with temporary_workspace(vectors.sparkSession) as workspace:
        groups = materialize(
            _find_duplicate_groups(workspace, df, min_cosine, index), "vector-groups"
        )
    component_id = F.coalesce("leader", "member")
    return lookup(df.drop("vector"), groups, "digest", how="left").select(
        F.col("member").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("member")).alias("kept"),
    )


def _digest(vector: Column) -> Column:
    """Return a 96-bit hash of a valid vector, or null for an invalid one."""
    # Spark orders NaN above all other numbers, so it fails the upper bound like infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls
    return F.when(
        is_valid, F.struct(F.xxhash64(vector).alias("a"), F.hash(vector).alias("b"))
    )


def _find_duplicate_groups(
    workspace: Workspace, df: DataFrame, min_cosine: float, index: PivotIndex | None
) -> DataFrame:
    """Return ``n_links`` and ``leader`` for each distinct vector with at least one match."""
    nodes = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(*aliased_exprs(first="min(member)", copies="count(*)"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = workspace.store(nodes, "distinct-vectors")
    index = index or PivotIndex.sized_for(nodes.count())
    edges = _find_verified_edges(
        workspace, nodes, index, SimilarityThreshold.at(min_cosine)
    )
    link_counts = edges.groupBy("node").agg(*aliased_exprs(links="sum(links)"))
    node_degrees = nodes.join(link_counts, "node", "left").selectExpr(
        "node", "digest", "first", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    groups = with_group_representative(
        workspace, node_degrees.filter("n_links > 0"), edges.select("node", "root")
    )
    return groups.select("digest", "n_links", "leader")


def _find_verified_edges(
    workspace: Workspace,
    nodes: DataFrame,
    index: PivotIndex,
    threshold: SimilarityThreshold,
) -> DataFrame:
    """Return, per tile, each matched ``node`` with its ``links`` count and a connected ``root``."""

    def shortlist_tile(tile: pa.Table) -> pa.Table:
        return index.shortlist_tile(tile, threshold)

    def link_tile(tile: pa.Table) -> pa.Table:
        return index.link_tile(tile, threshold)

    descriptor = make_arrow_udf(index.describe, DESCRIPTOR_SCHEMA)("vector")
    descriptors = with_struct_fields(nodes.select("node", "vector"), descriptor).drop(
        "vector"
    )
    tiles = _assign_to_tiles(
        workspace, workspace.store(descriptors, "descriptions"), index
    )
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(shortlist_tile, tiles.schema)
    candidates = workspace.store(candidates, "shortlist")
    candidate_vectors = candidates.join(
        nodes.select("node", "copies", "vector"), "node"
    )
    edges = candidate_vectors.groupBy(*_TILE_KEY).applyInArrow(
        link_tile, "node long, links long, root long"
    )
    return workspace.store(edges, "vector-links")


def _assign_to_tiles(
    workspace: Workspace, descriptors: DataFrame, index: PivotIndex
) -> DataFrame:
    """Add each descriptor to its posting lists, replicated to every tile that includes its block.

    A pair is compared in the posting list of its lowest shared pivot, so a vector is only indexed
    under pivots that are followed by enough higher pivots to reach ``min_shared``.
    """
    num_indexed_pivots = index.prefix - index.min_shared + 1
    postings = (
        descriptors.withColumn("sorted", F.sort_array("nearest"))
        .selectExpr(
            "*", f"posexplode(slice(sorted, 1, {num_indexed_pivots})) AS (place, pivot)"
        )
        .withColumn("higher", F.slice("sorted", F.col("place") + 2, index.prefix))
        .withColumn(
            "sublist",
            F.explode(
                F.array_distinct(F.transform("higher", lambda n: n % index.sublists))
            ),
        )
        .select(*_POSTING_LIST_KEY, "node", "nearest", "sides")
    )
    block_counts = postings.groupBy(*_POSTING_LIST_KEY).agg(
        *aliased_exprs(blocks=f"ceil(count(*) / {index.block_rows})")
    )
    oversized_lists = workspace.store(block_counts.filter("blocks > 1"), "long-lists")
    return (
        lookup(postings, oversized_lists, *_POSTING_LIST_KEY, how="left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .selectExpr(
            *postings.columns,
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )
