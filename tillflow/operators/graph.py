"""Graph algorithms implemented as iterative joins and aggregations, each run to convergence.

Bipartite graphs are represented as distinct edges with string columns ``owner`` and ``element``.
K-core pruning and breadth-first search (BFS) advance one step per pass. Edges are materialized once, and each pass
writes only the degrees or the frontier. That is still slow on long chains, so after the first few passes, and again
whenever the graph has halved, small components are solved locally within tasks and only large ones keep iterating.
"""

import math
from itertools import count, permutations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillflow.operators import graph_tasks
from tillflow.operators.keyed import skew_aware_join, union_by_name, anti_join
from tillflow.session import materialize

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)

EDGES_PER_TASK = 200_000
_SIDES = ("owner", "element")
_PRUNE_PASSES_BEFORE_FIRST_SPLIT = 2
_HOPS_BEFORE_FIRST_SPLIT = 6
_ITERATIONS_PER_CHECK = 5


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def _relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without a leader unchanged."""
    joined_df = skew_aware_join(rows, leaders.toDF(column, "_leader"), [column], "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` connected to another by the edges (``a``, ``b``) to its component's representative, ``leader``.

    In each pass, every node uses a reseeded hash to pick a leader among the nodes it is known to reach, and
    nodes with the same leader are merged. This removes a constant fraction of the nodes regardless of graph
    topology, so the number of passes is logarithmic (randomized contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges, edge_count = _materialize_and_count(
        edges.where(col("a") != col("b")).distinct()
    )
    contractions = []
    node_type = edges.schema["a"].dataType.simpleString()
    while edge_count:
        ranked_edges = edges.withColumns(
            {
                f"rank_{endpoint}": xxhash64(endpoint, lit(len(contractions)))
                for endpoint in "ab"
            }
        )
        # Larger partitions let each task merge more nodes per pass.
        coalesced_edges = ranked_edges.coalesce(edge_count // edges_per_task + 1)
        proposals = coalesced_edges.mapInPandas(
            graph_tasks.propose_leaders,
            f"node {node_type}, rank BIGINT, leader {node_type}",
        )
        min_rank_leader = F.min(struct("rank", "leader"))["leader"]
        contractions.append(
            materialize(proposals.groupBy("node").agg(min_rank_leader.alias("leader")))
        )
        contracted_edges = _relabel(
            _relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        ).where(col("a") != col("b"))
        undirected_edges = contracted_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, edge_count = _materialize_and_count(undirected_edges.distinct())

    leaders = edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        leaders = _relabel(contraction, "leader", leaders)
    return leaders


def with_component(edges: DataFrame) -> DataFrame:
    """Add ``component``, a representative owner of each edge's connected component. Null elements connect nothing."""
    non_null_edges = edges.where(col("element").isNotNull())
    min_owners = non_null_edges.groupBy("element").agg(F.min("owner").alias("b"))
    owner_edges = skew_aware_join(non_null_edges, min_owners, ["element"]).select(
        col("owner").alias("a"), "b"
    )
    return _relabel(
        edges.withColumn("component", col("owner")),
        "component",
        connected_components(owner_edges),
    )


def _split_by_component_size(
    edges: DataFrame, edges_per_task: int
) -> tuple[GroupedData, DataFrame | None]:
    """Return small components grouped into task-sized buckets, and the edges of large ones (None if there are none)."""
    labeled_edges, edge_count = _materialize_and_count(with_component(edges))
    component_sizes = labeled_edges.groupBy("component").count()
    large_components, large_count = _materialize_and_count(
        component_sizes.where(col("count") > edges_per_task)
    )
    bucket = pmod(xxhash64("component"), lit(edge_count // edges_per_task + 1))
    small_components = (
        skew_aware_join(labeled_edges, large_components, ["component"], "left_anti")
        .withColumn("share", bucket)
        .groupBy("share")
    )
    return small_components, (
        skew_aware_join(
            labeled_edges, large_components, ["component"], "left_semi"
        ).drop("component")
        if large_count
        else None
    )


def _edge_endpoints(edges: DataFrame, side: str, degree: int) -> DataFrame:
    return edges.select(
        lit(side).alias("side"), col(side).alias("node"), lit(degree).alias("degree")
    )


def _incident_edges(edges: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    return skew_aware_join(
        edges,
        nodes.where(col("side") == side).select("node").toDF(side),
        [side],
        "left_semi",
    )


def _prune_low_degree_nodes(
    edges: DataFrame, min_degree: dict[str, int], max_passes: int | None
) -> tuple[DataFrame, bool]:
    """Prune nodes below ``min_degree`` until none remain, half the edges are gone, or ``max_passes`` is reached.

    Return the remaining edges and whether pruning converged.
    """
    degree = F.sum("degree").alias("degree")
    degrees = materialize(
        union_by_name(*(_edge_endpoints(edges, side, 1) for side in _SIDES))
        .groupBy("side", "node")
        .agg(degree)
    )
    is_low_degree = col("degree") < coalesce(
        *(when(col("side") == side, min_degree[side]) for side in _SIDES)
    )
    initial_edge_count = edges.count()
    for passes in count():
        low_degree_count, degree_sum = degrees.agg(
            count_if(is_low_degree), F.sum("degree")
        ).first()
        if (
            not low_degree_count
            or passes == max_passes
            or degree_sum <= initial_edge_count
        ):
            return (
                _incident_edges(
                    _incident_edges(edges, degrees, "owner"), degrees, "element"
                ),
                not low_degree_count,
            )
        decrements = (
            _edge_endpoints(
                _incident_edges(edges, degrees.where(is_low_degree), side),
                other_side,
                -1,
            )
            for side, other_side in permutations(_SIDES)
        )
        updated_degrees = (
            union_by_name(degrees.where(~is_low_degree), *decrements)
            .groupBy("side", "node")
            .agg(degree)
        )
        degrees = materialize(updated_degrees.where(col("degree") > 0))


def k_core(
    edges: DataFrame, min_degree: dict[str, int], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the edges of the maximal subgraph where each ``owner`` and ``element`` meets its side's ``min_degree``."""
    core_dfs, schema = [], edges.schema
    while edges is not None:
        edges, converged = _prune_low_degree_nodes(
            materialize(edges),
            min_degree,
            None if core_dfs else _PRUNE_PASSES_BEFORE_FIRST_SPLIT,
        )
        if converged:
            return union_by_name(*core_dfs, edges)
        small_components, edges = _split_by_component_size(
            materialize(edges), edges_per_task
        )
        core_dfs.append(
            small_components.applyInPandas(
                lambda rows: graph_tasks.local_k_core(rows, min_degree), schema
            )
        )
    return union_by_name(*core_dfs)


def seed_distances(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run a multi-source BFS to find each reachable ``owner``, its ``nearest`` seed and the distance in ``hops``.

    Owners that share an element are one hop apart. Ties are broken by the smallest seed.
    """
    edges = materialize(edges)
    nearest_seed = F.min("nearest").alias("nearest")
    layers = [materialize(seeds.select("owner", col("owner").alias("nearest")))]
    distance_dfs = [layers[0].withColumn("hops", lit(0))]
    owners_until_split = math.inf
    for hops in count(1):
        frontier_elements = (
            skew_aware_join(edges, layers[-1], ["owner"])
            .groupBy("element")
            .agg(nearest_seed)
        )
        neighbours = (
            skew_aware_join(edges, frontier_elements, ["element"])
            .groupBy("owner")
            .agg(nearest_seed)
        )
        # A neighbour of the frontier is unvisited unless it is in one of the last two layers.
        frontier, frontier_size = _materialize_and_count(
            anti_join(neighbours, union_by_name(*layers[-2:]).select("owner"))
        )
        if not frontier_size:
            break
        distance_dfs.append(frontier.withColumn("hops", lit(hops)))
        owners_until_split -= frontier_size
        if hops == _HOPS_BEFORE_FIRST_SPLIT or owners_until_split <= 0:
            remaining_edges = skew_aware_join(
                anti_join(edges, union_by_name(*layers).select("owner")),
                frontier,
                ["owner"],
                "left",
            )
            small_components, large_component_edges = _split_by_component_size(
                materialize(remaining_edges), edges_per_task
            )
            distance_dfs.append(_run_local_bfs(small_components, hops))
            if large_component_edges is None:
                break
            edges = materialize(large_component_edges.drop("nearest"))
            layers = []
            owners_until_split = edges.select("owner").distinct().count() / 2
        layers.append(frontier)
    return union_by_name(*distance_dfs)


def _run_local_bfs(components: GroupedData, hops: int) -> DataFrame:
    return components.applyInPandas(
        lambda rows: graph_tasks.local_bfs(rows, hops),
        "owner STRING, hops INT, nearest STRING",
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` by following ``parent`` to ``id``; both are null if the path hits a cycle.

    A node with an unknown parent is a root. Pointer jumping doubles the distance covered in each pass. Depths are
    contiguous, so once a pass resolves no new nodes, all remaining paths lead into cycles.
    """
    nodes = materialize(nodes)
    children = skew_aware_join(
        nodes.dropna(subset="parent"),
        nodes.select(col("id").alias("parent")),
        ["parent"],
    )
    paths = children.select(
        "id", col("parent").alias("root"), lit(1).cast("long").alias("depth")
    )
    paths = materialize(paths.withColumn("ended", lit(False)))
    unresolved_count = None
    while True:
        ancestor_paths = paths.select(
            struct("root", "depth", "ended").alias("onward"), col("id").alias("root")
        )
        extended_paths = skew_aware_join(
            paths, ancestor_paths, ["root"], "left"
        ).select(
            "id",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        paths = materialize(extended_paths)
        previous_unresolved_count = unresolved_count
        unresolved_count = paths.where(~col("ended")).count()
        if unresolved_count in (0, previous_unresolved_count):
            break

    is_root = col("ended").isNull()
    return nodes.join(paths, "id", "left").select(
        *nodes.columns,
        when(is_root, col("id")).when(col("ended"), col("root")).alias("root"),
        when(is_root, 0).when(col("ended"), col("depth")).cast("int").alias("depth"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from weighted edges (``source``, ``target``, ``weight``).

    Iteration stops once the relative L1 change in scores is below ``tolerance``. The mass that dangling nodes
    redistribute uniformly is only recomputed every few iterations, as it affects scores only by a constant factor.
    """
    endpoints = union_by_name(
        edges.select(col("source").alias("node"), "weight"),
        edges.select(col("target").alias("node")),
    )
    nodes = endpoints.groupBy(col("node").alias("source")).agg(
        F.sum("weight").alias("total")
    )
    # Add a zero-probability self-loop to each node to keep it in the result and carry over its previous score.
    transitions = materialize(
        union_by_name(
            skew_aware_join(edges, nodes, ["source"]).select(
                "source", "target", expr("weight / total AS chance")
            ),
            nodes.select(
                "source",
                col("source").alias("target"),
                col("total").isNull().alias("dead_end"),
            ),
        ).fillna(0.0, ["chance"])
    )
    is_synthetic_loop = col("dead_end").isNotNull()
    scores = transitions.where(is_synthetic_loop).select(
        "source", "dead_end", lit(0.0).alias("before"), lit(1.0).alias("score")
    )
    while True:
        node_count, total_score, dangling_mass, l1_delta = scores.agg(
            F.count("*"),
            F.sum("score"),
            F.sum(col("score") * col("dead_end").cast("int")),
            F.sum(F.abs(col("score") - col("before"))),
        ).first()
        if not node_count or l1_delta < tolerance * total_score:
            return scores.select(
                col("source").alias("node"), (col("score") / total_score).alias("score")
            )
        teleport_score = (
            (1 - damping) * total_score + damping * dangling_mass
        ) / node_count
        update_exprs = (
            F.max("dead_end").alias("dead_end"),
            F.max(when(is_synthetic_loop, col("score"))).alias("before"),
            (teleport_score + damping * F.sum(col("score") * col("chance"))).alias(
                "score"
            ),
        )
        for _ in range(_ITERATIONS_PER_CHECK):
            contributions = skew_aware_join(
                transitions, scores.select("source", "score"), ["source"]
            )
            scores = contributions.groupBy(col("target").alias("source")).agg(
                *update_exprs
            )
        scores = materialize(scores)
