"""Find items that co-occur in at least two baskets, with exact counts for any basket size.

Item pairs are enumerated only for small baskets. Items that belong to the same set of large baskets
form an equivalence class, and those baskets are paired and counted at class level. At least one of
two shared baskets is not a class's largest, so the largest is skipped during candidate generation
and only probed for candidates found elsewhere. Rows stay narrow, with nothing collected into arrays.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.joins import lookup
from stallbook.operators.sets import union_all
from stallbook.scratch import Workspace, materialize, temporary_workspace

MAX_ENUMERATED_BASKET_SIZE = 64
"""Larger baskets use equivalence classes. Both methods are exact, so this only affects performance."""

CLASSES_PER_SLICE = 1024
"""Approximate number of classes per salt bucket when self-joining a large basket."""


class CooccurrenceGraph(NamedTuple):
    """Each ``item``'s exact degree (``links``), and enough edges to preserve connectivity."""

    counts: DataFrame
    spanning_pairs: DataFrame


def find_cooccurring_items(
    basket_items: DataFrame, size_threshold: int = MAX_ENUMERATED_BASKET_SIZE
) -> CooccurrenceGraph:
    """Link items that share two or more baskets, given string columns ``basket`` and ``item``."""
    with temporary_workspace(basket_items.sparkSession) as workspace:
        basket_items = _with_basket_sizes(workspace, basket_items)
        is_large = F.col("basket_size") > size_threshold
        large_baskets = _LargeBaskets(workspace, basket_items.filter(is_large))
        pairs = large_baskets.with_shared_count(
            _enumerate_pairs(basket_items.filter(~is_large))
        )
        pairs = pairs.filter("shared < 2 AND shared + listed >= 2").select(
            "item", "partner"
        )
        pairs = workspace.store(pairs, "pairs")

        endpoints = pairs.selectExpr(
            "explode(array(item, partner)) AS item", "1L AS links"
        )
        degrees = (
            endpoints.union(large_baskets.link_counts())
            .groupBy("item")
            .agg(*aliased_exprs(links="sum(links)"))
        )
        spanning_pairs = pairs.union(large_baskets.spanning_pairs())
        return CooccurrenceGraph(
            materialize(degrees, "partners"),
            materialize(spanning_pairs, "spanning-pairs"),
        )


def _with_basket_sizes(workspace: Workspace, basket_items: DataFrame) -> DataFrame:
    """Deduplicate, drop single-basket items and then single-item baskets, and add ``basket_size``."""
    basket_items = workspace.store(
        basket_items.select("basket", "item").distinct(), "contents"
    )
    repeated_items = (
        basket_items.groupBy("item").count().filter("count >= 2").select("item")
    )
    basket_items = lookup(basket_items, repeated_items, "item")
    sizes = basket_items.groupBy("basket").agg(*aliased_exprs(basket_size="count(*)"))
    return workspace.store(
        lookup(basket_items, sizes.filter("basket_size >= 2"), "basket"), "baskets"
    )


def _enumerate_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.join(
            basket_items.selectExpr("basket", "item AS partner"), "basket"
        )
        .filter("item < partner")
        .groupBy("item", "partner")
        .agg(*aliased_exprs(listed="count(*)"))
    )


class _LargeBaskets:
    """Equivalence classes of items in large baskets, keyed by a 64-bit hash of their basket set."""

    def __init__(self, workspace: Workspace, basket_items: DataFrame) -> None:
        class_hash = "bit_xor(xxhash64(basket))"
        largest_basket = "max(struct(basket_size, basket)).basket"
        items = basket_items.groupBy("item").agg(
            *aliased_exprs(own=class_hash, basket=largest_basket)
        )
        self.items = workspace.store(items, "item-classes")
        classes = self.items.groupBy("own", "basket").agg(
            *aliased_exprs(size="count(*)", item="min(item)")
        )
        self.classes = workspace.store(classes, "classes")
        memberships = lookup(
            basket_items, self.classes.toDF("own", "largest", "size", "item"), "item"
        )
        self.places = workspace.store(
            memberships.select("basket", "own", "largest"), "places"
        )
        self.met = workspace.store(self._meetings(), "class-pairs")
        class_pairs = lookup(self.met, self.classes.select("own", "basket"), "own")
        class_edges = (
            self._adding_largest(class_pairs)
            .filter("shared >= 2")
            .select("own", "other")
        )
        self.linked = workspace.store(class_edges, "class-links")

    def with_shared_count(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of large baskets containing both ``item`` and ``partner``."""
        for side in ("item", "partner"):
            classes = self.items.selectExpr(
                f"item AS {side}", f"struct(own, basket) AS {side}_class"
            )
            pairs = lookup(pairs, classes, side, how="left")
        pairs = pairs.selectExpr(
            "item",
            "partner",
            "listed",
            "inline(array(least(item_class, partner_class)))",
            "if(item_class IS NULL OR partner_class IS NULL, NULL, "
            "greatest(item_class.own, partner_class.own)) AS other",
        )
        return self._adding_largest(lookup(pairs, self.met, "own", "other", how="left"))

    def link_counts(self) -> DataFrame:
        """Return each ``item``'s degree (``links``) from sharing two or more large baskets."""
        reversed_edges = self.linked.filter("own <> other").select("other", "own")
        degrees = (
            lookup(self.linked.union(reversed_edges), self._as_other("size"), "other")
            .groupBy("own")
            .agg(*aliased_exprs(links="sum(size) - 1"))
        )
        return lookup(self.items, degrees.filter("links > 0"), "own").select(
            "item", "links"
        )

    def spanning_pairs(self) -> DataFrame:
        """Return edges within and between linked classes, each represented by its smallest item."""
        class_edges = lookup(self.linked, self._as_other("item AS partner"), "other")
        intra_class = lookup(self.items, class_edges.filter("own = other"), "own")
        inter_class = lookup(class_edges, self.classes, "own")
        pairs = union_all(
            df.select("item", "partner") for df in (intra_class, inter_class)
        )
        return pairs.filter("item <> partner")

    def _as_other(self, column: str) -> DataFrame:
        return self.classes.selectExpr("own AS other", column)

    def _meetings(self) -> DataFrame:
        """Count shared baskets (``met``) for classes ``own <= other``, except ``own``'s largest.

        Spark can't infer this join's fan-out from its input, so it is salted and repartitioned.
        """
        num_salts = f"ceil(count(*) / {CLASSES_PER_SLICE})"
        memberships = lookup(
            self.places,
            self.places.groupBy("basket").agg(*aliased_exprs(n=num_salts)),
            "basket",
        )
        num_partitions = int(
            memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        replicated = memberships.selectExpr(
            "basket", "explode(sequence(0, n - 1)) AS slice", "own AS other"
        )
        return (
            memberships.filter("basket <> largest")
            .selectExpr("basket", "pmod(own, n) AS slice", "own")
            .repartition(num_partitions, "basket", "slice")
            .join(replicated, ["basket", "slice"])
            .filter("own <= other")
            .groupBy("own", "other")
            .agg(*aliased_exprs(met="count(*)"))
        )

    def _adding_largest(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``: ``met``, plus one if ``other`` is also in the largest ``basket``."""
        memberships = self.places.selectExpr("basket", "own AS other", "1 AS present")
        return lookup(pairs, memberships, "basket", "other", how="left").withColumn(
            "shared", F.expr("coalesce(met, 0) + coalesce(present, 0)")
        )
