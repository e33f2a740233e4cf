"""Product centrality, computed as weighted PageRank on the co-purchase graph.

The edge weight between two products is the number of baskets containing both. A product's `strength` is
its weighted degree, and its `share` is its score divided by that strength.

The iterations never materialize the edges. Instead, shares are summed per basket, and each product receives
the basket total minus its own share. The result is the same, at a cost linear in the number of order lines.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, zeroifnull

from salesmart.operators.baskets import SMALL_BASKET_LINES, Baskets
from salesmart.operators.joins import lookup_join, repeated_lookup
from salesmart.session import LoopState, materialize

_ITERATIONS_PER_PLAN = 4

# Maps per-product `share` values to (`product_id`, `amount`) rows that sum to each product's incoming contribution.
_Propagator = Callable[[DataFrame], DataFrame]


def copurchase_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's number of `neighbours` and its PageRank `score`. The scores sum to 1.

    The score of a product with no edges (a dangling node) is redistributed evenly across all products.
    """
    basket_sizes = materialize(
        baskets.items().groupBy("order_id").agg(count("*").alias("size"))
    )
    items = materialize(lookup_join(baskets.items(), basket_sizes, "order_id"))
    products = materialize(
        items.groupBy("product_id").agg(expr("sum(size - 1) AS strength"))
    )
    num_products, num_dangling = products.selectExpr(
        "greatest(count(*), 1)", "count_if(strength = 0)"
    ).first()
    connected = products.filter("strength > 0")
    small_basket_items = items.filter(col("size").between(2, SMALL_BASKET_LINES)).drop(
        "size"
    )
    large_basket_items = items.filter(col("size") > SMALL_BASKET_LINES).drop("size")

    # Every product receives the baseline regardless of its edges. For dangling nodes it is the entire score.
    baseline = 1 / num_products
    shares, state = (
        connected.select("product_id", (baseline / col("strength")).alias("share")),
        LoopState(),
    )
    with ExitStack() as stack:
        propagators = [
            stack.enter_context(_small_basket_propagator(small_basket_items, shares))
        ]
        if not large_basket_items.isEmpty():
            propagators.append(
                stack.enter_context(
                    _large_basket_propagator(large_basket_items, shares)
                )
            )
        for remaining in reversed(range(iterations)):
            baseline = (1 - damping + damping * num_dangling * baseline) / num_products
            contribs = reduce(
                DataFrame.unionByName, (propagate(shares) for propagate in propagators)
            )
            share = (baseline + damping * F.sum("amount")) / F.max("strength")
            shares = (
                contribs.unionByName(connected, allowMissingColumns=True)
                .groupBy("product_id")
                .agg(share.alias("share"))
            )
            # With both propagators, each iteration reads the shares several times, so always materialize them.
            if len(propagators) > 1 or remaining % _ITERATIONS_PER_PLAN == 0:
                shares = state.replace_with(shares)

    scored = products.join(shares, "product_id", "left").join(
        baskets.neighbour_counts(), "product_id", "left"
    )
    score = coalesce(col("share") * col("strength"), lit(baseline))
    return scored.select(
        "product_id", zeroifnull("neighbours").alias("neighbours"), score.alias("score")
    )


@contextmanager
def _small_basket_propagator(
    items: DataFrame, first_shares: DataFrame
) -> Iterator[_Propagator]:
    """Yield a propagator that sums each basket within its partition.

    If the shares can be broadcast, baskets are not shuffled between iterations.
    """
    neighbour_sum = F.sum("share").over(Window.partitionBy("order_id")) - col("share")
    with repeated_lookup(
        items, first_shares, "product_id", then_by="order_id"
    ) as join_shares:
        yield lambda shares: join_shares(shares).select(
            "product_id", neighbour_sum.alias("amount")
        )


@contextmanager
def _large_basket_propagator(
    items: DataFrame, first_shares: DataFrame
) -> Iterator[_Propagator]:
    """Yield a propagator for baskets that may be too large for one task.

    Basket totals are aggregated across tasks and then joined back to the items.
    """
    initial_totals = materialize(items.select("order_id").distinct()).withColumn(
        "amount", lit(0.0)
    )
    with (
        repeated_lookup(items, first_shares, "product_id") as join_shares,
        repeated_lookup(items, initial_totals, "order_id") as join_totals,
    ):

        def propagate(shares: DataFrame) -> DataFrame:
            item_shares = join_shares(shares)
            contribs = join_totals(
                item_shares.groupBy("order_id").agg(F.sum("share").alias("amount"))
            ).drop("order_id")
            return contribs.unionByName(
                item_shares.selectExpr("product_id", "-share AS amount")
            )

        yield propagate
