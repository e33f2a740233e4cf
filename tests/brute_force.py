"""Brute-force reference implementations of the graph algorithms."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable


def find_connected_components(
    id_value_pairs: Iterable[tuple[int, Hashable]],
) -> dict[int, set[int]]:
    """Map each id to its connected component (including itself), where ids that share a value are connected."""
    ids_by_value, component_by_id = defaultdict(set), {}
    for id_, value in id_value_pairs:
        ids_by_value[value].add(id_)
    for ids in ids_by_value.values():
        merged = ids.union(*(component_by_id.get(id_, ()) for id_ in ids))
        component_by_id |= dict.fromkeys(merged, merged)
    return component_by_id


def count_product_pairs(items: Iterable[tuple[int, int]]) -> Counter:
    """Count the orders containing each sorted product pair, given (order, product) tuples."""
    baskets = defaultdict(set)
    for order, product in items:
        baskets[order].add(product)
    return Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.combinations(sorted(basket), 2)
    )


def page_rank(
    items: list[tuple[int, int]], iterations: int = 20
) -> list[tuple[int, int, float]]:
    """Return (product, degree, PageRank score) for each product in the co-purchase graph."""
    adjacency = {product: {} for _, product in items}
    for (a, b), weight in count_product_pairs(items).items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = {product: 1 / len(adjacency) for product in adjacency}
    for _ in range(iterations):
        contributions = dict.fromkeys(adjacency, 0.0)
        for product, weights in adjacency.items():
            weights = weights or dict.fromkeys(adjacency, 1)
            total_weight = sum(weights.values())
            for neighbor, weight in weights.items():
                contributions[neighbor] += scores[product] * weight / total_weight
        scores = {
            product: 0.15 / len(adjacency) + 0.85 * amount
            for product, amount in contributions.items()
        }
    return [
        (product, len(adjacency[product]), score) for product, score in scores.items()
    ]
