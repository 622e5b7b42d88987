"""Weighted source mixing by hash-threshold sampling, without sorting documents.

Each document has a deterministic sampling hash of its id (``ticket``). A source meets its target
with a number of full epochs plus the documents whose hash is below a threshold. The threshold comes
from a histogram of sizes bucketed by hash prefix, refining only the bucket containing the target.
Because the hashes are stable, the mix for a budget is a subset of the mix for any larger budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.llm.columns import unused_column_name, as_string, with_struct_fields
from stallbook.operators.joins import lookup
from stallbook.operators.ranking import compute_value_positions
from stallbook.operators.sets import union_all
from stallbook.scratch import Workspace, materialize, temporary_workspace

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12
"""Each histogram has at most 4,096 buckets per source and budget, regardless of source size."""


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(as_string(text_col), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source = F.col(source_col)
    sources = docs.select(
        F.struct(source.isNull(), source.alias("source")).alias("place")
    )
    weight_index = (F.col("rows_below") % len(weights)).cast("int")
    return compute_value_positions(sources.distinct(), "place").select(
        "place.source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan with the epoch count and hash threshold for each source and budget."""

    thresholds: DataFrame
    budgets: tuple[float, ...]
    source: Column
    ticket: Column

    def with_copies(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Add ``source_size``, the source's ``target``, and the number of ``copies`` to sample.

        Documents whose source is not in the plan get null, null and 0.
        """
        key_col = unused_column_name(docs, "source_key")
        plan_col = unused_column_name(docs, "plan")
        source_plans = self.thresholds.filter(
            F.col("budget") == self.budgets.index(budget)
        ).select(F.col("source").alias(key_col), F.struct("*").alias(plan_col))
        plan = F.col(plan_col)
        copies = F.coalesce(
            plan.epochs + (self.ticket < plan.threshold).cast("long"), F.lit(0)
        )
        fields = F.struct(
            plan.source_size.alias("source_size"),
            plan.target.alias("target"),
            copies.alias("copies"),
        )
        docs_with_plan = lookup(
            docs.withColumn(key_col, self.source), source_plans, key_col, how="left"
        )
        return with_struct_fields(docs_with_plan, fields).drop(key_col, plan_col)

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed dataset, with each row emitted unchanged once per sampled copy."""
        row_col = unused_column_name(docs, "row")
        docs_with_copies = self.with_copies(
            docs.withColumn(row_col, F.struct("*")), budget
        )
        return docs_with_copies.select(
            F.inline(F.array_repeat(row_col, F.col("copies").cast("int")))
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> Mix:
    """Plan a mix for each budget, expressed as a multiple of the total ``size`` of all documents.

    ``weights`` has ``source`` and ``weight`` columns. Each budget is allocated by weight, with
    every source capped at ``max_epochs`` and any shortfall redistributed to the others by weight.
    A source's sampled size is within half a document of its rounded target.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null or negative sizes count as 0. Rows in a source
    with the same id, including null, count as one document and are sampled together. The text is
    scanned once, to compute its size.
    """
    if max_epochs < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "a mix needs at least one epoch, and budgets that aren't negative"
        )
    source_key = F.struct(as_string(source_col).alias("name"))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col), 64 - SAMPLE_HASH_BITS
    )
    size = F.greatest(size.cast("long"), F.lit(0))
    with temporary_workspace(docs.sparkSession) as workspace:
        doc_hashes = docs.select(
            source_key.alias("source"), sample_hash.alias("ticket"), size.alias("size")
        )
        doc_hashes = workspace.store(doc_hashes, "tickets")
        sources = workspace.store(
            _weighted_sources(doc_hashes, weights, max_epochs), "sources"
        )
        targets = union_all(
            _compute_targets(sources, budget).withColumn("budget", F.lit(budget_index))
            for budget_index, budget in enumerate(budgets)
        )
        partial_epoch_thresholds = _find_thresholds(
            workspace, doc_hashes, targets.filter("wanted > 0")
        )
        thresholds = targets.join(
            partial_epoch_thresholds, ["budget", "source"], "left"
        ).fillna({"threshold": 0})
        return Mix(
            materialize(thresholds.drop("wanted"), "mix"),
            tuple(budgets),
            source_key,
            sample_hash,
        )


def _weighted_sources(
    doc_hashes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    weights = weights.select(
        F.struct(as_string("source").alias("name")).alias("source"), "weight"
    )
    return (
        union_all([doc_hashes, weights])
        .groupBy("source")
        .agg(
            *aliased_exprs(
                source_size="sum(size)", weight="greatest(DOUBLE(sum(weight)), 0D)"
            )
        )
        .filter("source_size IS NOT NULL")
        .withColumn("supply", F.col("source_size") * max_epochs)
    )


def _compute_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``wanted``)."""
    size_per_weight = 0.0
    while True:
        is_exhausted = F.col("supply") < F.col("weight") * size_per_weight
        total_size, exhausted_supply, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, F.col("supply")).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_size_per_weight = (
            (budget * total_size - exhausted_supply) / remaining_weight
            if remaining_weight
            else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    return sources.withColumn(
        "target", F.least("supply", F.col("weight") * size_per_weight)
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "BIGINT(round(target)) DIV greatest(source_size, 1) AS epochs",
        "BIGINT(round(target)) % greatest(source_size, 1) AS wanted",
    )


def _find_thresholds(
    workspace: Workspace, doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold for each target by iteratively refining its boundary bucket."""
    boundaries = targets.selectExpr("budget", "source", "0L AS bucket", "wanted")
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        doc_hashes = doc_hashes.withColumn("bucket", F.shiftright("ticket", shift))
        boundaries = workspace.store(
            _find_boundary_buckets(doc_hashes, boundaries), "boundaries"
        )
        if boundaries.filter("has_several").isEmpty():
            break
        buckets = boundaries.select("source", "bucket")
        doc_hashes = lookup(doc_hashes, buckets, "source", "bucket", how="left_semi")
        doc_hashes = workspace.store(doc_hashes, "boundary-tickets")
    return boundaries.selectExpr(
        "budget",
        "source",
        f"shiftleft(bucket + INT(2 * wanted >= size), {shift}) AS threshold",
    )


def _find_boundary_buckets(
    doc_hashes: DataFrame, parent_buckets: DataFrame
) -> DataFrame:
    """Find each parent's sub-bucket where the cumulative size first exceeds the remaining target."""
    histogram = (
        doc_hashes.groupBy("source", "bucket")
        .agg(*aliased_exprs(size="sum(size)", has_several="min(ticket) < max(ticket)"))
        .withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    return (
        histogram.join(
            parent_buckets.selectExpr("budget", "source", "bucket AS parent", "wanted"),
            ["source", "parent"],
        )
        .withColumn("wanted", F.col("wanted") - cumulative_size + F.col("size"))
        .filter("wanted >= 0 AND wanted < size")
    )
