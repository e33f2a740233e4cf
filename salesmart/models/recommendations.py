"""Product recommendations from association rules, with best sellers as a fallback."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, lit, row_number

from salesmart.operators.joins import lookup_join, lookup_join_each, with_accurate_size
from salesmart.operators.partitioning import repartition_by_key
from salesmart.operators.ranking import with_running_totals
from salesmart.reports.sales import find_product_pairs
from salesmart.session import materialize

_RANKS_PER_BLOCK = 1000


@dataclass(frozen=True)
class RuleThresholds:
    """Support, confidence and lift thresholds for accepting an association rule A -> B.

    `min_confidence` also bounds the number of rules per product to its average basket size divided by
    that threshold. `weight` scales the customer's purchase history relative to overall popularity.
    """

    min_baskets: int = 2
    min_confidence: float = 0.03
    min_lift: float = 3
    weight: float = 0.25


def recommend(
    history: DataFrame, top_n: int = 10, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return each customer's `top_n` highest-scoring unpurchased products, ranked by `position`.

    A product's score is its share of all purchases, plus the weighted confidence of the rules that have it
    as their consequent, averaged over the customer's order lines.

    The ranking is exact even though only a few candidates are scored per customer: a product with no
    applicable rule can only qualify if it is among the customer's `top_n` most popular unpurchased products.
    """
    purchases = materialize(
        history.groupBy("customer_id", "product_id").agg(count("*").alias("lines"))
    )
    customers = with_accurate_size(
        purchases.groupBy("customer_id").agg(
            count("*").alias("products"), F.sum("lines").alias("lines")
        )
    )
    popularity = materialize(_popularity(purchases))
    candidates = _candidates(
        purchases,
        _mine_association_rules(history, thresholds),
        _best_seller_candidates(customers, popularity, top_n),
    )

    enriched = lookup_join_each(
        candidates, customer_id=customers, product_id=popularity
    )
    scored = enriched.withColumn(
        "score", col("share") + thresholds.weight * col("evidence") / col("lines")
    )
    # Spark applies the limit within each task first, so no single task ranks every candidate of a shared account.
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    ranked = scored.select(
        "customer_id",
        row_number().over(rank_window).alias("position"),
        "product_id",
        "score",
    )
    return ranked.filter(col("position") <= top_n)


def _candidates(
    purchases: DataFrame, rules: DataFrame, best_sellers: DataFrame
) -> DataFrame:
    """Return each customer's unpurchased candidate products, with the total `evidence` from association rules."""
    matched_rules = lookup_join(
        purchases, materialize(rules), "product_id", "inner"
    ).select("*", inline("rules"))
    rule_candidates = matched_rules.selectExpr(
        "customer_id", "leads_to AS product_id", "lines * confidence AS evidence"
    )
    # Union in the purchased products so they can be excluded without an extra shuffle.
    owned = purchases.selectExpr("customer_id", "product_id", "true AS owned")
    combined = rule_candidates.unionByName(
        best_sellers, allowMissingColumns=True
    ).unionByName(owned, allowMissingColumns=True)
    key_cols = ["customer_id", "product_id"]
    # Rules fan purchases out into mostly distinct keys. Repartition first, as map-side aggregation would hold them all.
    return (
        repartition_by_key(combined, key_cols, combined.count())
        .groupBy(*key_cols)
        .agg(
            expr("coalesce(sum(evidence), 0) AS evidence"),
            count("owned").alias("owned"),
        )
        .filter("owned = 0")
        .drop("owned")
    )


def _popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `rank` by number of buyers and its `share` of all distinct customer-product pairs."""
    buyer_counts = purchases.groupBy("product_id").count()
    ranked = with_running_totals(
        buyer_counts,
        [desc("count"), "product_id"],
        {"rank": lit(1), "buyers": col("count")},
    )
    return ranked.selectExpr("product_id", "rank", "count / total_buyers AS share")


def _mine_association_rules(
    history: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Return the `rules` for each antecedent product. Confidences are decimals so their sums are order-independent."""
    both_directions = """stack(2, product_a, product_b, confidence_a_to_b,
                            product_b, product_a, confidence_b_to_a) AS (product_id, leads_to, confidence)"""
    return (
        find_product_pairs(history, thresholds.min_baskets)
        .filter(f"lift > {thresholds.min_lift}")
        .selectExpr(both_directions)
        .filter(f"confidence >= {thresholds.min_confidence}")
        .groupBy("product_id")
        .agg(
            expr(
                "collect_list(struct(leads_to, cast(confidence AS decimal(7,6)) AS confidence)) AS rules"
            )
        )
    )


def _best_seller_candidates(
    customers: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough best sellers per customer that `top_n` remain after excluding their purchases.

    Ranks are generated in blocks to avoid skew from accounts that have bought the entire catalogue.
    """
    blocks = customers.selectExpr(
        "customer_id", f"products + {top_n} AS depth"
    ).selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_BLOCK})) AS start")
    ranks = blocks.repartition("customer_id", "start").selectExpr(
        "customer_id",
        f"explode(sequence(start, least(start + {_RANKS_PER_BLOCK - 1}, depth))) AS rank",
    )
    return lookup_join(
        ranks, popularity.select("rank", "product_id"), "rank", "inner"
    ).drop("rank")
