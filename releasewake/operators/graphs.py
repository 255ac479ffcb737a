"""Iterative algorithms on graphs given as edge tables with the columns ``src`` and ``dst``.

State is written to the shared checkpoint directory every few iterations, which truncates lineage
and makes recovery from executor loss cheap. The edges of a high-degree node never land in a single
task: they are partially aggregated before each shuffle and salted in each join. If a table holds
multiple networks, ``keys`` identify each one.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.operators.joins import lookup, repeated_lookup
from releasewake.sources.scratch import Checkpoint, materialize

_ITERATIONS_PER_CHECKPOINT = 5
_PEELS_PER_CHECKPOINT = 4
_SKIP_UPDATE_MODULUS = 8
# The ID of a virtual node representing all nodes without outgoing edges. Real IDs start at 0.
_DANGLING_NODES_KEY = -1


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    endpoints = F.inline(F.array(F.struct("src", "dst"), reversed_edge))
    return edges.select(*edges.drop("src", "dst").columns, endpoints)


def join_edge_endpoints(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep edges between the given nodes, adding node attributes as ``source`` and ``target``."""
    attributes = F.struct(*nodes.drop(*keys, "node").columns)
    joined = edges
    for endpoint, alias in {"src": "source", "dst": "target"}.items():
        lookup_df = nodes.select(
            *keys, F.col("node").alias(endpoint), attributes.alias(alias)
        )
        joined = lookup(joined, lookup_df, [*keys, endpoint], skewed_like=edges)
    return joined


def _index_nodes(edges: DataFrame, keys: Sequence[str] = ()) -> Checkpoint:
    """Checkpoint each ``node`` with its degrees and ``number``, an ID far cheaper to shuffle."""
    return Checkpoint(
        edges.select(*keys, F.posexplode(F.array("dst", "src")).alias("is_out", "node"))
        .groupBy(*keys, "node")
        .agg(
            F.sum(1 - F.col("is_out")).alias("in_degree"),
            F.sum("is_out").alias("out_degree"),
        )
        .withColumn("number", F.monotonically_increasing_id()),
        n_nodes=F.count("*"),
        n_dead_ends=F.count(F.when(F.col("out_degree") == 0, 1)),
    )


def _iterate_with_checkpoints(
    initial: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Iterate a step that reads its input only once, checkpointing periodically and at the end."""
    state, checkpoint = initial, None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            checkpoint = checkpoint.advance(state) if checkpoint else Checkpoint(state)
            state = checkpoint.rows
    return state


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct directed edges.

    Ranks start uniform and always sum to 1, because the rank of dangling nodes is redistributed to
    all nodes. One virtual node receives a copy of every contribution to a dangling node and
    redistributes it (Ipsen and Selee, 2007), so each iteration is a single join and aggregation.

    Returns ``node``, ``in_degree``, ``out_degree`` and ``rank``.
    """
    edges = materialize(edges)
    nodes = _index_nodes(edges)
    virtual_id = F.lit(_DANGLING_NODES_KEY).cast("long")

    def uniform_share(id_col: str) -> Column:
        n_represented = F.when(
            F.col(id_col) == virtual_id, nodes.totals["n_dead_ends"]
        ).otherwise(1)
        return n_represented / max(nodes.totals["n_nodes"], 1)

    dst_ids = F.array(
        F.col("target.number"), F.when(F.col("target.out_degree") == 0, virtual_id)
    )
    transitions = join_edge_endpoints(edges, nodes.rows.drop("in_degree")).select(
        F.col("source.number").alias("src"),
        F.explode(dst_ids).alias("dst"),
        (1 / F.col("source.out_degree")).alias("share"),
    )
    node_ids = nodes.rows.select("number").union(
        edges.sparkSession.range(1).select(virtual_id)
    )
    dangling_transitions = node_ids.select(
        virtual_id, "number", uniform_share("number")
    )

    with repeated_lookup(
        transitions.dropna().union(dangling_transitions), "src"
    ) as join_edges:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            incoming_rank = F.sum(F.col("rank") * F.col("share"))
            rank = damping * incoming_rank + (1 - damping) * uniform_share("dst")
            return join_edges(ranks).groupBy("dst").agg(rank).toDF("src", "rank")

        initial_ranks = node_ids.select("number", uniform_share("number")).toDF(
            "src", "rank"
        )
        ranks = _iterate_with_checkpoints(initial_ranks, update_ranks, iterations)
    return nodes.rows.join(ranks.toDF("number", "rank"), "number").drop("number")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    The smallest node itself is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They never increase
    the edge count, and converge in about log(n) iterations even on a long chain.
    """
    src, dst = F.col("src"), F.col("dst")
    state = Checkpoint(edges.select(src, dst).filter(src != dst))
    while True:
        symmetric_edges = symmetrize_edges(state.rows)
        neighbourhoods = symmetric_edges.groupBy(src).agg(
            F.least(F.min(dst), src).alias("smallest"), F.count("*").alias("degree")
        )
        # At convergence the graph is a star forest: a node with a smaller neighbour has degree 1.
        is_unconverged = (F.col("smallest") < src) & (F.col("degree") > 1)
        centres = Checkpoint(
            neighbourhoods, n_unsettled=F.count(F.when(is_unconverged, 1))
        )
        if centres.totals["n_unsettled"] == 0:
            state.discard()
            leaves = centres.rows.filter(F.col("smallest") < src)
            return leaves.select(
                src.alias("node"), F.col("smallest").alias("component")
            )
        large_star = lookup(symmetric_edges.filter(dst > src), centres.rows, "src")
        state = state.advance(
            large_star.select(dst.alias("src"), F.col("smallest").alias("dst"))
        )
        centres.discard()
        state = state.advance(_small_star(state.rows))


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    centres = descending_edges.groupBy("src").agg(F.min("dst").alias("smallest"))
    new_src = F.when(F.col("dst") == F.col("smallest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return (
        lookup(descending_edges, centres, "src")
        .select(new_src.alias("src"), F.col("smallest").alias("dst"))
        .distinct()
    )


def k_core(edges: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Find each network's k-core, the maximal subgraph in which all degrees are at least ``k``.

    ``edges`` holds each undirected edge once. Nodes with degree below ``k`` are removed iteratively
    (peeling). A network is dropped from the loop as soon as it has no such node, so the many that
    converge early are not reprocessed while the slowest one finishes.

    Returns:
        The keys, ``node``, ``degree`` and ``core_degree``, the number of neighbours within the
        core, which is null for a node outside it.
    """
    edges = materialize(edges)
    degree = (F.col("in_degree") + F.col("out_degree")).alias("degree")
    nodes = _index_nodes(edges, keys).rows.select(*keys, "node", "number", degree)
    candidate_edges = (
        join_edge_endpoints(
            edges, nodes.filter(F.col("degree") >= k).drop("degree"), keys
        )
        .select(F.xxhash64(F.struct(*keys)), "source.number", "target.number")
        .toDF("network", "src", "dst")
    )
    return nodes.join(
        _peel_to_k_core(symmetrize_edges(candidate_edges), k), "number", "left"
    ).drop("number")


def _peel_to_k_core(symmetric_edges: DataFrame, k: int) -> DataFrame:
    """Return the ``number`` and ``core_degree`` of each node in a k-core."""
    is_below_k = F.col("count") < k
    state, cores = Checkpoint(symmetric_edges), []
    while True:
        degrees = Checkpoint(
            state.rows.groupBy("network", "src").count(),
            n_weak=F.count(F.when(is_below_k, 1)),
        )
        if degrees.totals["n_weak"] == 0:
            state.discard()
            return (
                Checkpoint.union([*cores, degrees])
                .drop("network")
                .toDF("number", "core_degree")
            )
        active_networks = degrees.rows.filter(is_below_k).select("network").distinct()
        cores.append(
            Checkpoint(lookup(degrees.rows, active_networks, "network", "left_anti"))
        )
        candidates = lookup(
            degrees.rows.filter(~is_below_k), active_networks, "network", "left_semi"
        )
        # Recomputing degrees only requires dropping a removed node's incoming edges. Its outgoing
        # edges are dropped only once per checkpoint.
        for _ in range(_PEELS_PER_CHECKPOINT):
            candidate_ids = candidates.select("src")
            remaining_edges = lookup(
                state.rows, candidate_ids.toDF("dst"), "dst", "left_semi"
            )
            candidates = remaining_edges.groupBy("src").count().filter(~is_below_k)
        state = state.advance(
            lookup(
                remaining_edges,
                candidate_ids,
                "src",
                "left_semi",
                skewed_like=state.rows,
            )
        )
        degrees.discard()


def propagate_labels(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster each network by label propagation (Raghavan, Albert and Kumara, 2007).

    ``edges`` holds each undirected edge once, with an integer ``weight``. In each iteration a node
    adopts the label with the highest total weight in its neighbourhood, breaking ties by largest
    label; its own label gets the weight of its heaviest edge. A fraction of the nodes skip each
    update, so that neighbours cannot swap labels forever. A network has converged, and is dropped
    from the loop, when no label would change. Labels and skipped updates are derived from hashes
    of node names, so the result is deterministic.

    Returns the keys, ``node`` and ``label``.
    """
    nodes = _index_nodes(edges, keys).rows.select(*keys, "node", "number")
    indexed_edges = join_edge_endpoints(edges, nodes, keys).select(
        "weight", "source.number", "target.number"
    )
    symmetric_edges = symmetrize_edges(
        materialize(indexed_edges.toDF("weight", "src", "dst"))
    )
    # A self-loop carries each node's own label, network and seed through every iteration.
    seeds = nodes.select("number", F.xxhash64(F.struct(*keys)), F.xxhash64("node"))
    seeds = seeds.toDF("src", "network", "seed")
    self_loops = (
        symmetric_edges.groupBy("src")
        .agg(F.max("weight").alias("weight"))
        .withColumn("dst", F.col("src"))
    )
    all_edges = symmetric_edges.unionByName(
        self_loops.join(seeds, "src"), allowMissingColumns=True
    )

    with repeated_lookup(all_edges, "src") as join_edges:

        def update_labels(labels: DataFrame, iteration: int) -> DataFrame:
            passthrough_cols = [F.max(name).alias(name) for name in ("network", "seed")]
            votes = (
                join_edges(labels.select("src", "label"))
                .groupBy("dst", "label")
                .agg(F.sum("weight").alias("votes"), *passthrough_cols)
            )
            # The scaled label adds less than a quarter of a vote, so it only breaks ties.
            best_label = F.max_by("label", F.col("votes") + F.col("label") / 2.0**65)
            current_label = F.max(F.when(F.col("seed").isNotNull(), F.col("label")))
            skip_update = (
                F.pmod(
                    F.xxhash64(F.max("seed"), F.lit(iteration)),
                    F.lit(_SKIP_UPDATE_MODULUS),
                )
                == 0
            )
            return votes.groupBy(F.col("dst").alias("src")).agg(
                F.when(skip_update, current_label).otherwise(best_label).alias("label"),
                (best_label != current_label).alias("is_restless"),
                F.max("network").alias("network"),
            )

        labels, state, converged = seeds.withColumnRenamed("seed", "label"), None, []
        for first_iteration in count(0, _ITERATIONS_PER_CHECKPOINT):
            for iteration in range(
                first_iteration, first_iteration + _ITERATIONS_PER_CHECKPOINT
            ):
                labels = update_labels(labels, iteration)
            save_checkpoint = state.advance if state else Checkpoint
            state = save_checkpoint(
                labels, n_restless=F.count(F.when(F.col("is_restless"), 1))
            )
            if state.totals["n_restless"] == 0:
                break
            active_networks = (
                state.rows.filter("is_restless").select("network").distinct()
            )
            converged.append(
                Checkpoint(lookup(state.rows, active_networks, "network", "left_anti"))
            )
            labels = lookup(state.rows, active_networks, "network", "left_semi")
    final_labels = Checkpoint.union([*converged, state]).select(
        F.col("src").alias("number"), "label"
    )
    return nodes.join(final_labels, "number").drop("number")
