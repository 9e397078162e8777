"""Graph algorithms whose iteration count is logarithmic in the length of the longest chain.

Each iteration writes a working table and drops the previous one, which truncates lineage and
tolerates executor loss. Neighbours are only aggregated or joined, never collected into a list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.prefilter import KeyFilter
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.sizes import fits_broadcast, materialize_if_large
from cardsieve.sources.scratch import (
    WorkingTable,
    materialize,
    read_materialized_tables,
)

# Breadth-first search continues while the frontier has more than one node per this many edges.
# Each node is reached by a distinct edge, so this also bounds the number of BFS iterations.
EDGES_PER_FRONTIER_NODE = 32


def find_connected_components(
    edges: DataFrame, expected: int | None = None
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Edges must satisfy `high` > `low`. Roots have no output row. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014);
    neither increases the edge count. `expected` is the estimated number of edges, if known.
    """
    current = WorkingTable(
        edges.select("high", "low").distinct(), "edges", expected=expected
    )
    while current.count:
        previous = current
        stars = _small_star(
            _large_star(previous.rows), HotKeys(previous.rows, ["high"])
        )
        current = WorkingTable(
            stars, "stars", counted=F.col("moved"), expected=previous.count
        )
        previous.drop()
    return current.rows.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_unchanged = F.col("low") == F.col("lowest")
    return (
        skew_safe_join(edges, min_neighbours, ["high"], hot=hot)
        .select(
            F.when(is_unchanged, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | ~is_unchanged).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.some("moved").alias("moved"))
    )


def find_two_core(edges: DataFrame) -> DataFrame:
    """Return the 2-core of distinct (`tail`, `head`) edges by repeatedly pruning leaf nodes.

    Each remaining edge is returned in both directions. Pruning one node per iteration would be
    linear in the chain length. Since a chain's edges are either all kept or all pruned, this uses
    pointer jumping: each arc points to an arc further along its chain, at a distance that doubles
    every iteration, and is pruned as soon as its target is.
    """
    arcs = edges.select("tail", "head").union(edges.select("head", "tail"))
    self_pointers = {"far_tail": F.col("tail"), "far_head": F.col("head")}
    current = WorkingTable(arcs.withColumns(self_pointers), "arcs")
    while True:
        previous = current
        advanced = WorkingTable(_prune_and_advance_arcs(previous.rows), "advanced-arcs")
        current = WorkingTable(_leap(advanced.rows), "arcs")
        previous.drop()
        advanced.drop()
        if current.count == previous.count:
            return current.rows.select("tail", "head")


def _prune_and_advance_arcs(arcs: DataFrame) -> DataFrame:
    """Drop arcs that point to a leaf, and advance pointers one edge where the chain continues."""
    nodes = arcs.groupBy(F.col("tail").alias("far_head")).agg(
        F.count("*").alias("degree"),
        F.min("head").alias("one"),
        F.max("head").alias("other"),
    )
    far_tail = F.col("far_tail")
    min_head = F.col("one")
    max_head = F.col("other")
    next_node = F.when(
        F.col("degree") == 2,
        F.when(far_tail == min_head, max_head).when(far_tail == max_head, min_head),
    )
    return skew_safe_join(arcs, nodes.filter(F.col("degree") > 1), ["far_head"]).select(
        "tail",
        "head",
        F.when(F.isnull(next_node), far_tail)
        .otherwise(F.col("far_head"))
        .alias("far_tail"),
        F.coalesce(next_node, "far_head").alias("far_head"),
    )


def _leap(arcs: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, dropping edges whose target in either direction was pruned."""
    targets = arcs.toDF("far_tail", "far_head", "next_tail", "next_head")
    jumped = skew_safe_join(arcs, targets, ["far_tail", "far_head"])
    edge_window = Window.partitionBy(
        F.least("tail", "head"), F.greatest("tail", "head")
    )
    bidirectional = jumped.withColumn(
        "directions", F.count("*").over(edge_window)
    ).filter(F.col("directions") == 2)
    return bidirectional.select("tail", "head", "next_tail", "next_head").toDF(
        *arcs.columns
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its `distance` in edges for each reachable `node`.

    Ties go to the smallest source. `edges` must hold distinct (`tail`, `head`) pairs and `sources`
    distinct `node` values. Breadth-first search runs while the frontier is large, then chains are
    contracted in the remaining graph. Both phases mostly shuffle only rows adjacent to the frontier.
    """
    initial_best = F.struct(
        F.lit(0).cast("bigint").alias("distance"), F.col("node").alias("source")
    )
    levels = [
        WorkingTable(sources.select("node", initial_best.alias("best")), "reached")
    ]
    all_edges = WorkingTable(edges.select("tail", "head"), "edges")
    arcs = _to_bidirectional_arcs(all_edges.rows).withColumn("length", F.lit(1))
    hot = HotKeys(arcs, ["far"])
    while levels[-1].count * EDGES_PER_FRONTIER_NODE > all_edges.count:
        frontier = levels[-1].rows.toDF("far", "best")
        candidates = _relax_frontier_edges(
            _prefilter_for_join(arcs, frontier, ["far"]), frontier, hot
        )
        # An edge leads at most one level back, so only the last two levels need checking.
        unvisited = candidates.join(
            read_materialized_tables(levels[-2:]), "node", "anti"
        )
        levels.append(WorkingTable(unvisited.toDF("node", "best"), "reached"))

    nearest = read_materialized_tables(levels).filter(
        F.col("best.distance") < len(levels) - 1
    )
    if levels[-1].count:
        remaining_edges = _remove_nodes(all_edges.rows, nearest.select("node"))
        nearest = nearest.union(_search_by_shortcuts(remaining_edges, levels[-1]))
    all_edges.drop()
    return nearest.select("node", "best.*")


def _search_by_shortcuts(edges: DataFrame, start: WorkingTable) -> DataFrame:
    """Return the `best` distance and source for each `node` reachable from `start`.

    The values in `start` must be final. Each iteration relaxes the shortcuts leaving the nodes that
    just improved, so the iteration count depends on a shortest path's branch nodes, not its length.
    """
    updates = [start]
    shortcuts = _build_shortcuts(edges, start.rows)
    hot = HotKeys(shortcuts.rows, ["far"])
    while updates[-1].count:
        frontier = updates[-1].rows.toDF("far", "best")
        outgoing = materialize_if_large(
            _prefilter_for_join(shortcuts.rows, frontier, ["far"]), "arcs"
        )
        improved = (
            _relax_frontier_edges(outgoing, frontier, hot)
            .join(
                _prefilter_for_join(
                    read_materialized_tables(updates), outgoing, ["node"]
                ),
                "node",
                "left",
            )
            .groupBy("node", "offer")
            .agg(F.min("best").alias("best"))
            .filter(F.isnull("best") | (F.col("offer") < F.col("best")))
            .select("node", F.col("offer").alias("best"))
        )
        updates.append(WorkingTable(improved, "reached"))
    shortcuts.drop()
    return (
        read_materialized_tables(updates)
        .groupBy("node")
        .agg(F.min("best").alias("best"))
    )


def _relax_frontier_edges(
    arcs: DataFrame, frontier: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the best distance and source, as `offer`, for each `node` adjacent to the frontier."""
    candidate = F.col("best").withField(
        "distance", F.col("best.distance") + F.col("length")
    )
    frontier_arcs = skew_safe_join(arcs, frontier, ["far"], hot=hot)
    return frontier_arcs.groupBy("node").agg(F.min(candidate).alias("offer"))


def _prefilter_for_join(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Drop most rows of `df` that have no join key match in `other`, without shuffling `df`."""
    if fits_broadcast(df):
        return df
    if fits_broadcast(other):
        return df.join(F.broadcast(other), keys, "semi")
    key_filter = KeyFilter.build_for_broadcast(other, keys)
    return key_filter.keep_suspects(df) if key_filter else df


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with neither endpoint in `nodes`."""
    remaining = edges
    for endpoint in ("tail", "head"):
        remaining = skew_safe_join(
            remaining,
            nodes.toDF(endpoint),
            [endpoint],
            "anti",
            HotKeys(edges, [endpoint]),
        )
    return remaining


def _to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two (`node`, `far`) arcs, one per direction."""
    forward = F.struct(F.col("tail").alias("node"), F.col("head").alias("far"))
    reverse = F.struct(F.col("head").alias("node"), F.col("tail").alias("far"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _build_shortcuts(edges: DataFrame, sources: DataFrame) -> WorkingTable:
    """Find the `far` endpoint and `length` of every degree-2 chain leaving each `node`.

    Uses pointer jumping: an unresolved arc stores the chain's next node in `onward` and is extended
    by the arc that continues through that node, which doubles its length every iteration.
    """
    is_unresolved = F.isnotnull("onward")
    tables = [
        WorkingTable(_build_initial_arcs(edges, sources), "arcs", counted=is_unresolved)
    ]
    # Arcs that never resolve lie on a cycle with no branch node or source, which is unreachable.
    while tables[-1].count and (
        len(tables) == 1 or tables[-1].count < tables[-2].count
    ):
        unresolved = tables[-1].rows.filter(is_unresolved)
        current = (
            read_materialized_tables(tables).filter(~is_unresolved).union(unresolved)
        )
        next_arcs = current.toDF(
            "far", "onward", "next_far", "next_onward", "next_length"
        )
        next_arcs = _prefilter_for_join(next_arcs, unresolved, ["far", "onward"])
        jumped = unresolved.join(next_arcs, ["far", "onward"]).select(
            "node",
            "via",
            "next_far",
            "next_onward",
            F.col("length") + F.col("next_length"),
        )
        tables.append(
            WorkingTable(jumped.toDF(*current.columns), "arcs", counted=is_unresolved)
        )

    resolved = (
        read_materialized_tables(tables)
        .filter(~is_unresolved)
        .select("node", "far", "length")
    )
    shortcuts = WorkingTable(
        skew_safe_join(resolved, sources, ["node"], "anti"), "shortcuts"
    )
    for table in tables:
        table.drop()
    return shortcuts


def _build_initial_arcs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return both directions of each edge, excluding arcs into a leaf that is not a source."""
    arcs = materialize(_to_bidirectional_arcs(edges), "arcs")
    hot = HotKeys(arcs, ["far"])
    source_nodes = sources.select(F.col("node").alias("far"))
    leaves = (
        arcs.groupBy("far")
        .count()
        .filter("count = 1")
        .join(source_nodes, "far", "anti")
    )
    arcs = materialize(skew_safe_join(arcs, leaves, ["far"], "anti", hot), "arcs")

    node = F.col("node")
    min_neighbour = F.col("one")
    max_neighbour = F.col("other")
    out_degrees = arcs.groupBy("node").agg(F.count("*"), F.min("far"), F.max("far"))
    chain_nodes = (
        out_degrees.toDF("far", "ways", "one", "other")
        .filter("ways = 2")
        .join(source_nodes, "far", "anti")
    )
    return skew_safe_join(arcs, chain_nodes, ["far"], "left", hot).select(
        node,
        F.col("far").alias("via"),
        "far",
        F.when(node == min_neighbour, max_neighbour)
        .when(node == max_neighbour, min_neighbour)
        .alias("onward"),
        F.lit(1).cast("bigint").alias("length"),
    )
