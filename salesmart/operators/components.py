"""Connected components: group ids that are linked directly or transitively."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from salesmart.operators.joins import fits_broadcast, lookup_join
from salesmart.session import LoopState, materialize

# Each iteration shortens every path to the root by a factor of (hops + 1). Broadcast join hops are nearly
# free. Without a broadcast each hop costs a shuffle, so an iteration makes only one.
_BROADCAST_HOPS = 4


def star_edges(df: DataFrame, node_column: str, link_column: str) -> DataFrame:
    """Build edges (`high`, `low`) that connect all nodes with the same `link_column` value.

    Each node links only to the lowest id, so a value shared by n nodes produces O(n) edges instead of O(n^2).
    """
    nodes = df.selectExpr(f"{node_column} AS high", f"{link_column} AS shared").dropna()
    id_bounds = nodes.groupBy("shared").agg(
        F.min("high").alias("low"), F.max("high").alias("highest")
    )
    hubs = materialize(id_bounds.filter("low < highest").drop("highest"))
    # Salting cannot separate exact duplicates, so deduplicate if the join has to shuffle.
    join_input = nodes if fits_broadcast(hubs) else nodes.distinct()
    return (
        lookup_join(join_input, hubs, "shared", "inner", keys_from=nodes)
        .filter("low < high")
        .select("high", "low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its component's `group_id` (lowest id), `highest_id` and `group_size`.

    Each iteration attaches every node to its lowest neighbour and contracts the resulting trees to their
    roots. At least every second iteration removes a constant fraction of the nodes, so the iteration count
    is logarithmic in component size rather than proportional to its diameter.
    """
    edge_state = LoopState()
    edges = edge_state.replace_with(edges.distinct())
    root_mappings = [edges.selectExpr("high AS node", "low AS parent").limit(0)]
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("parent"))
        )
        root_mappings.append(roots)
        edges = edge_state.replace_with(_contract_edges(edges, roots))

    members = _compress_paths(
        reduce(DataFrame.unionByName, root_mappings)
    ).withColumnRenamed("parent", "group_id")
    components = materialize(
        members.groupBy("group_id").agg(
            expr("max(node) AS highest_id"), expr("count(*) + 1 AS group_size")
        )
    )
    return lookup_join(members, components, "group_id").unionByName(
        components.withColumn("node", col("group_id"))
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every `node` of a forest directly to its root using pointer jumping."""
    forest_state = LoopState()
    pointers = forest_state.replace_with(parents)
    while True:
        grandparents = pointers.selectExpr("node AS parent", "parent AS further")
        compressed = pointers
        for _ in range(_BROADCAST_HOPS if fits_broadcast(grandparents) else 1):
            compressed = lookup_join(compressed, grandparents, "parent").selectExpr(
                "node",
                "coalesce(further, parent) AS parent",
                "further IS NULL AS at_root",
            )
        compressed = forest_state.replace_with(compressed)
        pointers = compressed.drop("at_root")
        if compressed.filter("NOT at_root").isEmpty():
            return pointers


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their roots, dropping self-loops and duplicate edges."""
    joined = edges
    for endpoint in ("high", "low"):
        endpoint_roots = roots.selectExpr(
            f"node AS {endpoint}", f"parent AS {endpoint}_root"
        )
        joined = lookup_join(joined, endpoint_roots, endpoint, keys_from=edges)
    ends = "coalesce(high_root, high), coalesce(low_root, low)"
    return (
        joined.selectExpr(f"greatest({ends}) AS high", f"least({ends}) AS low")
        .filter("low < high")
        .distinct()
    )
