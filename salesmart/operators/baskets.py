"""Product co-occurrence within orders. Results are exact regardless of order size.

A basket is the set of products in one order.

- A small basket is stored as one row with a bounded array, and its pairs are counted within that row's partition.
- A large basket (e.g. a trade customer or a default order ID) could contain the whole catalogue, so its pairs are not
  enumerated. Its products are grouped by the set of larger baskets that also contain them, and the groups are compared.
  Two products first co-occur in the basket where those sets are disjoint, and for the k-th time where the sets share
  k - 1 baskets. The n-th largest basket has at most 2 ** (n - 1) groups, or just one if it overlaps no larger basket.
- Grouping becomes inefficient when a basket has a product that appears in dozens of larger baskets. Such baskets fall
  back to pair enumeration, using a tiled self-join to distribute the work across tasks.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from salesmart.operators.joins import fits_broadcast, lookup_join, lookup_join_each
from salesmart.operators.ranking import with_running_totals
from salesmart.session import materialize

SMALL_BASKET_LINES = 256
# Maximum number of grouped baskets per product. Bounds the size of its `orders` array without affecting results.
GROUPED_PER_PRODUCT = 64
_PAIR_KEY = ("product_a", "product_b")
_GROUP_KEY = ("order_id", "larger")


@dataclass(frozen=True)
class _LargeBaskets:
    # One row per `product_id` in the grouped baskets, with the grouped `orders` that contain it, largest first.
    lists: DataFrame
    # (`order_id`, `product_id`) rows for the remaining large baskets.
    ungrouped: DataFrame

    def members(self) -> DataFrame:
        """Return each `product_id` in each grouped `order_id`, with the `larger` baskets that also contain it."""
        exploded = self.lists.select(
            "*", posexplode("orders").alias("index", "order_id")
        )
        return exploded.selectExpr(
            "order_id", "slice(orders, 1, index) AS larger", "product_id"
        )

    def group_pairs(self, sharing: int) -> DataFrame:
        """Return the group pairs (`one`, `other`) per `order_id` with exactly `sharing` larger baskets in common."""
        groups = (
            self.members()
            .filter(size("larger") >= sharing)
            .groupBy(*_GROUP_KEY)
            .count()
        )
        pairs = _tiled_self_join(
            materialize(groups.selectExpr("order_id", "struct(larger, count) AS one"))
        )
        return pairs.filter(
            size(array_intersect("one.larger", "other.larger")) == sharing
        )

    def with_shared_count(self, pairs: DataFrame) -> DataFrame:
        """Add `shared`, the number of grouped baskets that contain both products of the pair."""
        lookups = {
            key_col: self.lists.toDF(key_col, f"orders_of_{key_col}")
            for key_col in _PAIR_KEY
        }
        shared_expr = "coalesce(array_size(array_intersect(orders_of_product_a, orders_of_product_b)), 0) AS shared"
        return lookup_join_each(pairs, **lookups).selectExpr(
            *pairs.columns, shared_expr
        )


@dataclass(frozen=True)
class Baskets:
    # One row per small order: its `order_id` and its distinct `products`, sorted ascending.
    small: DataFrame
    # Distinct (`order_id`, `product_id`) rows for the large orders, and the number of large orders.
    large: DataFrame
    large_count: int
    grouped_per_product: int

    @classmethod
    def of(
        cls,
        order_lines: DataFrame,
        max_small_lines: int = SMALL_BASKET_LINES,
        min_lines: int = 1,
        grouped_per_product: int = GROUPED_PER_PRODUCT,
    ) -> "Baskets":
        """Build baskets from order lines, treating orders with more than `max_small_lines` lines as large.

        Products that appear on fewer than `min_lines` lines are excluded from all baskets.
        """
        items = order_lines.select("order_id", "product_id")
        large_orders = materialize(
            items.groupBy("order_id")
            .count()
            .filter(col("count") > max_small_lines)
            .drop("count")
        )
        rare_products = (
            items.groupBy("product_id").count().filter(col("count") < min_lines)
        )
        rare_products = (
            materialize(rare_products) if min_lines > 1 else rare_products.limit(0)
        )
        if not (fits_broadcast(large_orders) and fits_broadcast(rare_products)):
            # Deduplicate first, since salting cannot spread identical rows across partitions.
            items = materialize(items.distinct())
        null_if_rare = "if(count IS NULL, product_id, NULL) AS product_id"
        masked = lookup_join(items, rare_products, "product_id").selectExpr(
            "order_id", null_if_rare
        )

        small_items = lookup_join(
            masked, large_orders, "order_id", "anti", keys_from=items
        )
        small = small_items.groupBy("order_id").agg(
            sort_array(collect_set("product_id")).alias("products")
        )
        large_count = large_orders.count()
        large = items.limit(0)
        if large_count:
            large = materialize(
                lookup_join(
                    masked.dropna(), large_orders, "order_id", "semi", keys_from=items
                ).distinct()
            )
        return cls(materialize(small), large, large_count, grouped_per_product)

    def count(self) -> int:
        return self.small.count() + self.large_count

    def items(self) -> DataFrame:
        """Return one (`order_id`, `product_id`) row for each product in each basket."""
        return self.small.select(
            "order_id", explode("products").alias("product_id")
        ).unionByName(self.large)

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs (`product_a` < `product_b`) that co-occur in at least `min_baskets` baskets, with counts."""
        pairs = self._listed_pairs().withColumn("pair_orders", lit(1))
        if self.large_count:
            pairs = pairs.unionByName(
                self._frequent_in_groups(min_baskets).withColumn("pair_orders", lit(0))
            )
        pair_counts = pairs.groupBy(*_PAIR_KEY).agg(
            F.sum("pair_orders").alias("pair_orders")
        )
        if self.large_count:
            pair_counts = self._large.with_shared_count(pair_counts).selectExpr(
                *_PAIR_KEY, "pair_orders + shared AS pair_orders"
            )
        return pair_counts.filter(col("pair_orders") >= min_baskets)

    def neighbour_counts(self) -> DataFrame:
        """Count distinct co-purchased products (`neighbours`) per `product_id`. Products with none may be omitted."""
        pairs = self._listed_pairs().distinct()
        endpoint_cols = (
            explode(array(*_PAIR_KEY)).alias("product_id"),
            lit(1).alias("neighbours"),
        )
        if self.large_count:
            ungrouped_only_pairs = self._large.with_shared_count(pairs).filter(
                "shared = 0"
            )
            counts = ungrouped_only_pairs.select(*endpoint_cols).unionByName(
                self._first_met_in_groups()
            )
        else:
            counts = pairs.select(*endpoint_cols)
        return counts.groupBy("product_id").agg(F.sum("neighbours").alias("neighbours"))

    @cached_property
    def _large(self) -> _LargeBaskets:
        sizes = materialize(self.large.groupBy("order_id").count())
        ranked = (
            lookup_join(self.large, sizes, "order_id")
            .selectExpr("*", "struct(-count, order_id) AS rank")
            .drop("count")
        )
        running_counts = with_running_totals(
            materialize(ranked), ["rank"], {"held_by": lit(1)}, per=["product_id"]
        )
        ungrouped_orders = materialize(
            running_counts.filter(col("held_by") > self.grouped_per_product)
            .select("order_id")
            .distinct()
        )
        grouped_items = lookup_join(
            ranked, ungrouped_orders, "order_id", "anti", keys_from=self.large
        )
        product_orders = grouped_items.groupBy("product_id").agg(
            sort_array(collect_list("rank"))["order_id"].alias("orders")
        )
        return _LargeBaskets(
            materialize(product_orders),
            materialize(lookup_join(self.large, ungrouped_orders, "order_id", "semi")),
        )

    def _listed_pairs(self) -> DataFrame:
        """Return one row for each product pair in each small or ungrouped large basket."""
        exploded = self.small.select(
            "products", posexplode("products").alias("index", "product_a")
        )
        pairs = exploded.selectExpr(
            "product_a",
            "explode(slice(products, index + 2, size(products))) AS product_b",
        )
        if not self.large_count:
            return pairs
        tiled_pairs = _tiled_self_join(
            self._large.ungrouped.withColumnRenamed("product_id", "one")
        )
        return pairs.union(tiled_pairs.filter("one < other").select("one", "other"))

    def _frequent_in_groups(self, min_baskets: int) -> DataFrame:
        """Return the pairs that reach `min_baskets` in grouped baskets alone, without enumerating other pairs."""
        pairs = self._large.group_pairs(sharing=min_baskets - 1)
        for key_col, group_col in zip(_PAIR_KEY, ("one", "other")):
            members = self._large.members().withColumnRenamed("product_id", key_col)
            pairs = pairs.withColumn("larger", col(f"{group_col}.larger")).join(
                members, list(_GROUP_KEY)
            )
        return pairs.filter("product_a < product_b").select(*_PAIR_KEY)

    def _first_met_in_groups(self) -> DataFrame:
        """Count each product's `neighbours` per grouped basket, excluding those already counted in a larger one."""
        disjoint_groups = self._large.group_pairs(sharing=0).groupBy(
            "order_id", "one.larger"
        )
        group_counts = materialize(
            disjoint_groups.agg(F.sum("other.count").alias("met"))
        )
        # A product is counted as its own neighbour in its largest basket, so subtract one there.
        neighbours_expr = "met - int(size(larger) = 0) AS neighbours"
        return lookup_join(
            self._large.members(), group_counts, _GROUP_KEY, "inner"
        ).selectExpr("product_id", neighbours_expr)


def _tiled_self_join(members: DataFrame) -> DataFrame:
    """Self-join on `order_id` to return all (`one`, `other`) pairs, including self-pairs.

    Large orders are split into tiles to distribute their pairs across tasks.
    """
    tile_counts = members.groupBy("order_id").agg(
        ceil(F.count("*") / SMALL_BASKET_LINES).alias("tiles")
    )
    members = lookup_join(members, materialize(tile_counts), "order_id", "inner")
    tiles = members.groupBy("order_id", pmod(xxhash64("one"), "tiles").alias("tile"))
    replicated = members.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    joined = replicated.join(
        tiles.agg(collect_list("one").alias("mates")), ["order_id", "tile"]
    )
    return joined.select("order_id", "one", explode("mates").alias("other"))
