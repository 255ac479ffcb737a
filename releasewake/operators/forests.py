"""Depths and subtree sizes in a forest given as unique ``id`` values with their ``parent``.

Both use pointer doubling: each iteration replaces a node's ancestor with that ancestor's ancestor,
so a chain of length d takes log2(d) iterations and no iteration has more rows than the forest.
Leaves, the majority in a reply tree, are excluded from the iterations. If no node reaches its root
in an iteration, all remaining nodes lead into cycles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.operators.joins import lookup, prefilter_by_broadcast
from releasewake.sources.scratch import Checkpoint, materialize


def node_depths(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``depth`` and ``root`` (the root's columns except ``parent``).

    A root is a node whose parent is null or not in the forest. Both results are null for a node
    that leads into a cycle.
    """
    forest = materialize(nodes)
    initial = forest.select(
        "id",
        F.struct(*nodes.drop("parent").columns).alias("root"),
        F.lit(0).cast("long").alias("depth"),
        F.col("parent").alias("ancestor"),
    )
    is_pending = F.col("ancestor").isNotNull()
    n_pending = F.count("ancestor")
    parent_ids = forest.select(F.col("parent").alias("id")).distinct()
    state = Checkpoint(initial.join(parent_ids, "id", "left_semi"), n_open=n_pending)
    # A node that has reached its root stays in that iteration's checkpoint and is not rewritten.
    checkpoints, prev_n_pending = [state], None
    while state.totals["n_open"] not in (0, prev_n_pending):
        prev_n_pending = state.totals["n_open"]
        pending = state.rows.filter(is_pending)
        paths = Checkpoint.union(checkpoints).filter(~is_pending).union(pending)
        ancestor_paths = prefilter_by_broadcast(
            paths, pending.select(F.col("ancestor").alias("id")), "id"
        )
        state = Checkpoint(
            _extend_ancestor_paths(pending, ancestor_paths), n_open=n_pending
        )
        checkpoints.append(state)

    resolved = Checkpoint.union(checkpoints).filter(~is_pending)
    children = _extend_ancestor_paths(
        initial.filter(is_pending), resolved.union(state.rows.filter(is_pending))
    )
    result_cols = (
        F.when(~is_pending, F.col(name)).alias(name) for name in ("root", "depth")
    )
    return initial.filter(~is_pending).union(children).select("id", *result_cols)


def subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Return ``n_children``, ``n_descendants`` and ``height`` for each ``id`` that has children.

    Nodes that lead into a cycle are excluded.
    """
    forest = materialize(nodes.select("id", F.col("parent").alias("ancestor")))
    parent_stats = forest.groupBy(F.col("ancestor").alias("id")).agg(
        F.count("*").alias("n_children"),
        F.count("*").alias("n_descendants"),
        F.lit(1).cast("long").alias("height"),
    )
    n_pending = F.count("ancestor")
    state = Checkpoint(forest.join(parent_stats, "id"), n_open=n_pending)
    stride, prev_n_pending = 1, None
    while state.totals["n_open"] not in (0, prev_n_pending):
        prev_n_pending = state.totals["n_open"]
        state = state.advance(
            _aggregate_descendants(state.rows, stride), n_open=n_pending
        )
        stride *= 2
    return state.rows.filter(F.col("ancestor").isNull()).drop("ancestor")


def _with_ancestor_row(
    state: DataFrame, ancestors: DataFrame, *columns: str
) -> DataFrame:
    lookup_df = ancestors.select(
        F.col("id").alias("ancestor"), F.struct(*columns).alias("above")
    )
    return lookup(state, lookup_df, "ancestor", "left")


def _extend_ancestor_paths(state: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each node's path, which ends just below ``ancestor``, by that ancestor's path."""
    ancestor_row = F.col("above")
    return _with_ancestor_row(
        state, ancestor_paths, "root", "depth", "ancestor"
    ).select(
        "id",
        F.coalesce(ancestor_row["root"], "root").alias("root"),
        _increment_column("depth", ancestor_row["depth"] + 1),
        ancestor_row["ancestor"].alias("ancestor"),
    )


def _aggregate_descendants(state: DataFrame, stride: int) -> DataFrame:
    """Merge in the stats of nodes exactly ``stride`` levels down, doubling the levels covered."""
    descendant_stats = state.groupBy(F.col("ancestor").alias("id")).agg(
        F.sum("n_descendants").alias("n_deeper"),
        (F.max("height") + stride).alias("deepest"),
    )
    with_ancestors = _with_ancestor_row(
        state, state.dropna(subset=["ancestor"]), "ancestor"
    )
    return with_ancestors.join(descendant_stats, "id", "left").select(
        "id",
        "above.ancestor",
        "n_children",
        _increment_column("n_descendants", F.col("n_deeper")),
        F.greatest("height", "deepest").alias("height"),
    )


def _increment_column(name: str, increment: Column) -> Column:
    return (F.col(name) + F.coalesce(increment, F.lit(0))).alias(name)
