"""Next-product recommendations for each customer.

A customer's next new product is modelled as a mixture of three probabilities: transitions from
products they own, popularity within categories they buy from, and overall popularity. The weights
are tuned by holding out the latest 25% of purchases and predicting them from the earlier ones.
Without any personal signal, the recommendations therefore fall back to the best sellers.

Candidates come from ranked lists, which avoids a cross join of customers and products. If a customer
owns n products in a list, its first n + k entries contain their top k unpurchased products.
Transition shares are summed across lists, so the search depth increases for a customer until no
unscanned product can reach their k-th score.

Customers and products use numeric surrogate keys internally. Original IDs are restored in the result.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators import sieves
from stallbook.operators.joins import lookup, semi_join, anti_join
from stallbook.operators.ranking import compute_value_positions, with_descending_rank
from stallbook.operators.sets import union_all
from stallbook.plans.sales import Sales
from stallbook.scratch import Workspace, materialize, temporary_workspace

REASONS = ("best_seller", "same_category", "bought_next")
"""The three mixture components, in the same order as their weights."""

MIN_TRANSITION_BUYERS = 2
"""Minimum number of distinct customers required to keep a product-to-product transition."""

_WEIGHT_GRID = [
    [popularity / 10, category / 10, (10 - popularity - category) / 10]
    for popularity in range(1, 11)
    for category in range(11 - popularity)
]
_CUSTOMER_KEY = "customer_unique_id"
_PURCHASE_SORT_KEY = ("order_purchase_ts", "order_id", "order_item_id")
_PRODUCT_COLUMNS = ("product_id", "category", "buyers")
_GLOBAL_CONTEXT = "CAST(array() AS ARRAY<STRING>)"
_CATEGORY_CONTEXT = "array(category)"
_PREVIOUS_PRODUCT_CONTEXT = "array('after', STRING(leader))"
_POSITIONS_PER_RUN = 1024
_DEPTH_GROWTH_FACTOR = 8
_ROUNDING_TOLERANCE = 1e-12


def recommend(sales: Sales, per_buyer: int = 5) -> DataFrame:
    """Return each customer's top products with their ``score`` and top contributing ``reason``."""
    history = sales.items(
        _CUSTOMER_KEY, "purchase_date", *_PURCHASE_SORT_KEY, "product_id", "category"
    )
    with temporary_workspace(history.sparkSession) as workspace:
        history = workspace.store(
            history.filter(f"{_CUSTOMER_KEY} IS NOT NULL"), "history"
        )
        purchases = _PurchaseHistory(workspace, history)
        weights = learn_weights(workspace, history, purchases)
        suggestions = _Preferences(workspace, purchases, F.lit(True)).suggestions(
            weights, per_buyer
        )
        return materialize(purchases.with_ids(suggestions), "suggestions")


def learn_weights(
    workspace: Workspace, history: DataFrame, purchases: _PurchaseHistory | None = None
) -> list[float]:
    """Grid-search the mixture weights in steps of 0.1 to maximise holdout log-likelihood.

    The holdout set is returning customers' latest purchases of new products. If it is empty, or
    if weights tie, the highest popularity weight is preferred.
    """
    (cutoff,) = history.selectExpr("percentile(unix_date(purchase_date), 0.75)").first()
    is_training = F.unix_date("purchase_date") < (cutoff or 0)
    purchases = purchases or _PurchaseHistory(workspace, history)
    preferences = _Preferences(workspace, purchases, is_training)
    holdout = purchases.owned.filter(~is_training).select(_CUSTOMER_KEY, "product_id")
    likelihood = " + ".join(
        f"weights[{i}] * {reason}" for i, reason in enumerate(REASONS)
    )
    best_fit = (
        preferences.with_chances(lookup(holdout, preferences.products, "product_id"))
        .withColumn("weights", F.explode(F.lit(_WEIGHT_GRID)))
        .groupBy("weights")
        .agg(*aliased_exprs(fit=f"round(avg(ln({likelihood})), 9)"))
        .orderBy(F.desc("fit"), F.desc("weights"))
        .first()
    )
    return best_fit.weights if best_fit else max(_WEIGHT_GRID)


class _PurchaseHistory:
    """Each customer's purchased products (``owned``) and product transitions (``steps``).

    Both carry ``purchase_date`` as their effective date. Product surrogate keys preserve the
    order of the original IDs, so tie-breaking is unchanged.
    """

    def __init__(self, workspace: Workspace, history: DataFrame) -> None:
        catalogue = compute_value_positions(history, "product_id").selectExpr(
            "rows_below AS product_id", "product_id AS given_id"
        )
        customers = history.selectExpr(f"{_CUSTOMER_KEY} AS given_id").distinct()
        stored = workspace.store_each({"catalogue": catalogue, "persons": customers})
        self.catalogue, customers = stored.values()
        seed = next(
            seed
            for seed in count()
            if _is_collision_free(customers, _seeded_hash("given_id", seed))
        )
        self.persons = customers.withColumn(
            _CUSTOMER_KEY, _seeded_hash("given_id", seed)
        )

        history = history.withColumn(_CUSTOMER_KEY, _seeded_hash(_CUSTOMER_KEY, seed))
        history = history.withColumnRenamed("product_id", "given_id")
        history = lookup(history, self.catalogue, "given_id").drop("given_id")
        history = workspace.store(_with_purchase_sequence(history), "visits")
        owned = history.groupBy(_CUSTOMER_KEY, "product_id", "category").agg(
            *aliased_exprs(purchase_date="min(purchase_date)")
        )
        stored = workspace.store_each(
            {"owned": owned, "steps": _extract_transitions(history)}
        )
        self.owned, self.steps = stored.values()

    def with_ids(self, rows: DataFrame) -> DataFrame:
        """Replace the customer and product surrogate keys with their original IDs."""
        for column, id_mapping in (
            ("product_id", self.catalogue),
            (_CUSTOMER_KEY, self.persons),
        ):
            joined = lookup(rows, id_mapping, column)
            rows = joined.withColumn(column, F.col("given_id")).select(rows.columns)
        return rows


class _Preferences:
    """Popularity and transition statistics for a period, used to score customers' next products."""

    def __init__(
        self, workspace: Workspace, purchases: _PurchaseHistory, period_filter: Column
    ) -> None:
        self.workspace = workspace
        self.catalogue = purchases.catalogue
        self.owned = owned = purchases.owned.filter(period_filter).drop("purchase_date")
        # Materializing this side forces a new shuffle, so joins skewed by best sellers can be split.
        self.steps = workspace.store(
            _compute_transition_shares(purchases.steps.filter(period_filter)),
            "followers",
        )
        successor_counts = self.steps.groupBy("leader").agg(
            *aliased_exprs(length="count(*)")
        )
        predecessors = owned.selectExpr(_CUSTOMER_KEY, "product_id AS leader")
        stored = workspace.store_each(
            {
                "products": owned.groupBy("product_id", "category").agg(
                    *aliased_exprs(buyers="count(*)")
                ),
                "leaders": lookup(predecessors, successor_counts, "leader"),
            }
        )
        self.products, self.leaders = stored.values()

    def with_chances(self, pairs: DataFrame) -> DataFrame:
        """Compute the three probabilities per distinct known customer and unpurchased product.

        ``pairs`` must include each product's category and buyer count. Rows are repartitioned by
        customer and counted with windows, since each join to those counts would reshuffle all pairs.
        """
        category_totals = self.products.groupBy("category").agg(
            *aliased_exprs(sold_here="sum(buyers)", sold="sum(sum(buyers)) OVER ()")
        )
        category_totals = self.workspace.store(category_totals, "categories")
        key_columns = [_CUSTOMER_KEY, "product_id"]
        transition_scores = self._follows(pairs.select(key_columns))
        transition_scores = lookup(
            transition_scores, self.products.drop("buyers"), "product_id"
        )
        # Set the partition count: these rows compress so well that Spark would put too many in a task.
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pairs = (
            union_all(
                [pairs, transition_scores, self.owned.withColumn("own", F.lit(1))]
            )
            .repartition(num_partitions, _CUSTOMER_KEY)
            .groupBy(*key_columns, "category")
            .agg(
                *aliased_exprs(
                    buyers="max(buyers)", follows="max(follows)", own="max(own)"
                )
            )
            .withColumn(
                "owns_here",
                F.count("own").over(Window.partitionBy(_CUSTOMER_KEY, "category")),
            )
            .withColumn("owns", F.count("own").over(Window.partitionBy(_CUSTOMER_KEY)))
            .filter("buyers IS NOT NULL AND own IS NULL AND owns > 0")
        )
        return lookup(pairs, category_totals, "category").select(
            *key_columns,
            *aliased_exprs(
                best_seller="buyers / sold",
                same_category="owns_here / owns * buyers / sold_here",
                bought_next="coalesce(follows, 0) / owns",
            ),
        )

    def suggestions(self, weights: list[float], per_buyer: int) -> DataFrame:
        """Return each customer's highest-scoring unpurchased products."""
        interests = self.owned.groupBy(_CUSTOMER_KEY, "category").agg(
            *aliased_exprs(owns_here="count(*)")
        )
        customers = self.owned.groupBy(_CUSTOMER_KEY).agg(
            *aliased_exprs(owns="count(*)")
        )
        lists, interests, pending = self.workspace.store_each(
            {"lists": self._lists(), "interests": interests, "readers": customers}
        ).values()
        search_depth, results = per_buyer, []
        while True:
            candidates = self._candidates(lists, interests, pending, search_depth)
            ranked = self._ranked(candidates, weights, search_depth)
            top_k = self.workspace.store(
                ranked.filter(F.col("suggestion_rank") <= per_buyer), "best"
            )
            kth_best = top_k.filter(F.col("suggestion_rank") == per_buyer)
            max_gain = weights[-1] * F.col("unread") / F.col("owns")
            unresolved = (
                self._unread(lists, pending, search_depth)
                .join(kth_best, _CUSTOMER_KEY)
                .filter(
                    (max_gain > 0)
                    & (
                        F.col("unread_base") + max_gain + _ROUNDING_TOLERANCE
                        >= F.col("score")
                    )
                )
            )
            pending = self.workspace.store(
                unresolved.select(_CUSTOMER_KEY, "owns"), "readers"
            )
            results.append(anti_join(top_k, pending, _CUSTOMER_KEY, unique=True))
            if pending.isEmpty():
                return reduce(DataFrame.union, results).drop("unread_base")
            interests = semi_join(interests, pending, _CUSTOMER_KEY, unique=True)
            search_depth *= _DEPTH_GROWTH_FACTOR

    def _follows(self, pairs: DataFrame) -> DataFrame:
        """Sum transition shares from each customer's purchases, for at least the given pairs.

        A successor list is fully scanned or probed for the customer's pairs, whichever is cheaper.
        """
        pair_counts = pairs.groupBy(_CUSTOMER_KEY).agg(*aliased_exprs(asked="count(*)"))
        predecessors = self.workspace.store(
            lookup(self.leaders, pair_counts, _CUSTOMER_KEY), "asked"
        )
        scanned = predecessors.filter("length <= asked").join(self.steps, "leader")
        long_lists = predecessors.filter("length > asked")
        probes = long_lists.join(
            sieves.prefilter_by_keys(pairs, long_lists, _CUSTOMER_KEY), _CUSTOMER_KEY
        )
        return (
            scanned.unionByName(
                probes.join(self.steps, ["leader", "product_id"]).distinct()
            )
            .groupBy(_CUSTOMER_KEY, "product_id")
            .agg(*aliased_exprs(follows="round(sum(share), 12)"))
        )

    def _lists(self) -> DataFrame:
        """Compute each product's rank (``position``) overall, by category and by predecessor."""
        tiebreaker_expr = "pmod(xxhash64(given_id), 1000000000) / 1e9 AS luck"
        tiebreakers = self.catalogue.selectExpr("product_id", tiebreaker_expr)
        products = lookup(self.products, tiebreakers, "product_id")
        transitions = lookup(
            self.steps.withColumnRenamed("buyers", "followed"), products, "product_id"
        )
        contexts = f"explode(array({_CATEGORY_CONTEXT}, {_GLOBAL_CONTEXT})) AS topic"
        entries = products.selectExpr(
            contexts, *_PRODUCT_COLUMNS, "buyers + luck AS strength", "0D AS share"
        )
        successors = transitions.selectExpr(
            _PREVIOUS_PRODUCT_CONTEXT, *_PRODUCT_COLUMNS, "followed + luck", "share"
        )
        entries = self.workspace.store(entries.union(successors), "entries")
        return with_descending_rank(entries, "strength", "position", ["topic"]).drop(
            "strength"
        )

    def _candidates(
        self,
        lists: DataFrame,
        interests: DataFrame,
        readers: DataFrame,
        search_depth: int,
    ) -> DataFrame:
        """Select enough top entries per customer and list for ``search_depth`` unpurchased products."""
        overall = readers.selectExpr(
            _CUSTOMER_KEY,
            f"{_GLOBAL_CONTEXT} AS topic",
            f"owns + {search_depth} AS depth",
        )
        by_category = interests.selectExpr(
            _CUSTOMER_KEY, _CATEGORY_CONTEXT, f"owns_here + {search_depth}"
        )
        by_predecessor = lookup(self.leaders, readers, _CUSTOMER_KEY).selectExpr(
            _CUSTOMER_KEY,
            f"{_PREVIOUS_PRODUCT_CONTEXT} AS topic",
            f"least(owns + {search_depth}, length) AS depth",
        )
        best_sellers = self._heads(
            lists.filter("share = 0"), overall.union(by_category)
        )
        return best_sellers.union(
            self._heads(lists.filter("share > 0"), by_predecessor).distinct()
        )

    def _heads(self, lists: DataFrame, requests: DataFrame) -> DataFrame:
        """Return the top ``depth`` entries for each requested customer and ``topic``.

        Lists are first truncated to the maximum requested depth, often making them small enough to
        broadcast. Long position ranges are chunked and repartitioned before being exploded.
        """
        max_depths = requests.groupBy("topic").agg(*aliased_exprs(depth="max(depth)"))
        top_entries = lookup(lists, max_depths, "topic").filter("position <= depth")
        top_entries = self.workspace.store(
            top_entries.select("topic", "position", *_PRODUCT_COLUMNS), "heads"
        )
        chunk_positions = (
            f"sequence(run_start, least(run_start + {_POSITIONS_PER_RUN - 1}, depth))"
        )
        chunk_starts = F.expr(f"explode(sequence(1, depth, {_POSITIONS_PER_RUN}))")
        return (
            requests.withColumn("run_start", chunk_starts)
            .repartition(_CUSTOMER_KEY, "topic", "run_start")
            .selectExpr(
                _CUSTOMER_KEY, "topic", f"explode({chunk_positions}) AS position"
            )
            .join(top_entries, ["topic", "position"])
            .select(_CUSTOMER_KEY, *_PRODUCT_COLUMNS)
        )

    def _ranked(
        self, candidates: DataFrame, weights: list[float], search_depth: int
    ) -> DataFrame:
        """Score and rank the candidates.

        ``unread_base`` is an upper bound on any non-candidate's score, excluding its transition
        component, because ``search_depth`` candidates outrank it in a list. It is null if there
        are no other products.
        """
        components = {
            reason: weight * F.col(reason) for reason, weight in zip(REASONS, weights)
        }
        reasons = (
            F.struct(component, F.lit(reason).alias("name"))
            for reason, component in components.items()
        )
        score_window = Window.partitionBy(_CUSTOMER_KEY).orderBy(
            F.desc("score"), "product_id"
        )
        base_window = Window.partitionBy(_CUSTOMER_KEY).orderBy(F.desc("base"))
        base_window = base_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.with_chances(candidates)
            .withColumns(
                {
                    "score": sum(components.values()),
                    "reason": F.greatest(*reasons)["name"],
                }
            )
            .withColumn("base", components["best_seller"] + components["same_category"])
            .withColumn(
                "unread_base",
                F.nth_value("base", max(search_depth, 1)).over(base_window),
            )
            .withColumn("suggestion_rank", F.row_number().over(score_window))
            .select(
                _CUSTOMER_KEY,
                "suggestion_rank",
                "product_id",
                "reason",
                "score",
                "unread_base",
            )
        )

    def _unread(
        self, lists: DataFrame, readers: DataFrame, search_depth: int
    ) -> DataFrame:
        """Return a per-customer upper bound on any unscanned product's total transition share."""
        # Tied entries share a rank, so expand them to fill the gaps in the ranking.
        shares = (
            lists.filter("share > 0")
            .groupBy("topic", "position", "share")
            .agg(*aliased_exprs(filled="sequence(position, position + count(*) - 1)"))
            .selectExpr("topic", "explode(filled) AS position", "share")
        )
        first_unscanned = lookup(self.leaders, readers, _CUSTOMER_KEY).selectExpr(
            _CUSTOMER_KEY,
            "owns",
            f"{_PREVIOUS_PRODUCT_CONTEXT} AS topic",
            f"owns + {search_depth + 1} AS position",
        )
        return (
            lookup(first_unscanned, shares, "topic", "position")
            .groupBy(_CUSTOMER_KEY, "owns")
            .agg(*aliased_exprs(unread="sum(share)"))
        )


def _seeded_hash(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _is_collision_free(rows: DataFrame, hash_expr: Column) -> bool:
    return rows.groupBy(hash_expr).count().filter("count > 1").isEmpty()


def _with_purchase_sequence(history: DataFrame) -> DataFrame:
    """Add the order's previous product (``leader``) and first/last flags per customer and day."""
    day_window = f"OVER (PARTITION BY {_CUSTOMER_KEY}, purchase_date ORDER BY {', '.join(_PURCHASE_SORT_KEY)})"
    is_consecutive = f"""
        lag(order_id) {day_window} = order_id AND BIGINT(lag(order_item_id) {day_window}) + 1 = order_item_id
    """
    return history.selectExpr(
        _CUSTOMER_KEY,
        "purchase_date",
        "product_id",
        "category",
        f"if({is_consecutive}, lag(product_id) {day_window}, NULL) AS leader",
        f"lag(product_id) {day_window} IS NULL AS is_first",
        f"lead(product_id) {day_window} IS NULL AS is_last",
    )


def _extract_transitions(items: DataFrame) -> DataFrame:
    """Return one row per customer transition from one product (``leader``) to a different one.

    A transition links consecutive items in an order, or the last item of one purchase date to the
    first item of the next.
    """
    boundary_exprs = {
        end: f"max(product_id) FILTER (WHERE is_{end})" for end in ("first", "last")
    }
    purchase_days = items.groupBy(_CUSTOMER_KEY, "purchase_date").agg(
        *aliased_exprs(**boundary_exprs)
    )
    previous_product = (
        f"lag(last) OVER (PARTITION BY {_CUSTOMER_KEY} ORDER BY purchase_date)"
    )
    return (
        items.select(_CUSTOMER_KEY, "purchase_date", "leader", "product_id")
        .union(
            purchase_days.selectExpr(
                _CUSTOMER_KEY, "purchase_date", previous_product, "first"
            )
        )
        .filter("leader <> product_id")
    )


def _compute_transition_shares(steps: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of transitions from ``leader``, by distinct customers."""
    steps = steps.groupBy("leader", "product_id").agg(
        *aliased_exprs(buyers=f"count(DISTINCT {_CUSTOMER_KEY})")
    )
    frequent = steps.filter(F.col("buyers") >= MIN_TRANSITION_BUYERS)
    totals = steps.groupBy("leader").agg(*aliased_exprs(total="sum(buyers)"))
    return lookup(frequent, totals, "leader").selectExpr(
        "leader", "product_id", "buyers", "buyers / total AS share"
    )
