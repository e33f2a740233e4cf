"""Entity resolution for orders and customer accounts using connected components."""

from pyspark.sql import DataFrame

from salesmart.functions.text import comparison_key
from salesmart.operators.cleaning import valid_deliveries
from salesmart.operators.components import connected_components, star_edges
from salesmart.operators.joins import lookup_join
from salesmart.session import materialize


def find_reissued_orders(raw_feed: DataFrame) -> DataFrame:
    """Group order IDs that are linked by a shared `order_item_id` in the feed."""
    deliveries = materialize(
        valid_deliveries(raw_feed).select("order_id", "order_item_id")
    )
    components = connected_components(
        star_edges(deliveries, "order_id", "order_item_id")
    )
    return components.selectExpr(
        "node AS order_id", "group_id", "highest_id AS latest_order_id", "group_size"
    )


def find_linked_customers(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Assign each customer to a group of accounts linked by a shared email or order.

    IDs that are no longer in the customers table do not create links.
    """
    customer_ids = customers.select("customer_id")
    emails = customers.select("customer_id", comparison_key("email").alias("email"))
    customer_orders = fact.select("customer_id", "order_id").distinct()
    matched_orders = materialize(
        lookup_join(
            customer_orders, customer_ids, "customer_id", "semi", keys_from=fact
        )
    )
    edges = star_edges(emails, "customer_id", "email").unionByName(
        star_edges(matched_orders, "customer_id", "order_id")
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customer_ids.join(components, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
