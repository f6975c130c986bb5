"""Flatten reply trees into linear conversations, treating every root-to-leaf path as a candidate.

Messages have the columns ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths are
resolved by pointer doubling, so a thread of n messages takes log2(n) self-joins. These joins carry only
ids and scores; the text is joined to the selected paths at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nanvl,
    nullif,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cupel.llm.frames import join_side, store
from cupel.operators.frames import MaterializedFrame, materialize, union_all
from cupel.operators.ordering import top_per_group

PATH = ("tree_id", "leaf_id", "path_score")


def conversations_to_trees(turns: DataFrame) -> DataFrame:
    """Convert conversations (``conv_id``, ``turn``, ``role``, ``text``) to trees, each turn the parent of the next.

    Every row becomes a message, including duplicates. Null turn numbers sort last, and ties are broken by role
    and then by a hash of the text. Rows with a null ``conv_id`` form one conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", xxhash64("text")
    )
    messages = turns.select(
        col("conv_id").alias("tree_id"),
        row_number().over(turn_window).alias("message_id"),
        "role",
        "text",
    )
    return messages.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def best_paths(messages: DataFrame, *, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``per_tree`` root-to-leaf paths, or on all paths if it is None.

    Returns ``tree_id``, ``leaf_id``, ``path_score``, ``depth`` (0 at the root), ``role`` and ``text``. Paths are
    ranked by mean message score, to avoid favoring longer paths, and then by ascending leaf id.

    A null or NaN score counts as 0. Null is a valid id, except as a parent id. A message whose parent is null,
    missing or itself is a root. Messages in or below a cycle are excluded. Rows with the same tree and message
    id are deduplicated by highest score, with ties broken by greatest parent id and then a hash of role and text.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    versions = messages.select(
        _node_key("message_id").alias("node"),
        struct(score.alias("score"), "parent_id").alias("version"),
        "tree_id",
        "role",
        "text",
    )
    nodes = store(versions.groupBy("node").agg(F.max("version").alias("version")))
    jump_tables = _build_jump_tables(nodes)
    path_nodes = store(
        _expand_paths(
            materialize(_select_best_leaves(jump_tables, per_tree)), jump_tables
        ).join(join_side(nodes), "node")
    )
    path_messages = versions.join(join_side(path_nodes), ["node", "version"]).select(
        *PATH, "depth", "role", "text"
    )
    path_window = Window.partitionBy(*PATH).orderBy("depth", xxhash64("role", "text"))
    is_duplicate = lag("depth").over(path_window).eqNullSafe(col("depth"))
    return (
        path_messages.withColumn("repeat", is_duplicate)
        .filter(~col("repeat"))
        .drop("repeat")
    )


def _node_key(id_col: str) -> Column:
    return struct(col("tree_id").alias("tree_id"), col(id_col).alias("message_id"))


def _build_jump_tables(nodes: MaterializedFrame) -> list[DataFrame]:
    """Build jump tables, where table k maps each node not yet resolved to a root to its ancestor 2^k levels ``up``.

    ``length`` and ``score`` are totals from the node up to, but excluding, that ancestor. Where ``up`` is null
    they cover the whole path from the root.
    """
    ancestor = col("up")
    parent_refs = nodes.rows.select("node", "node.tree_id", "version.*").withColumn(
        "claimed", _node_key("parent_id")
    )
    parents = join_side(nodes).select(col("node").alias("up"))
    replies = parent_refs.filter(isnotnull("parent_id")).join(
        parents, col("claimed") == ancestor, "left"
    )
    edges = union_all([parent_refs.filter(isnull("parent_id")), replies])
    base_table = edges.select(
        "node",
        when(ancestor != col("node"), ancestor).alias("up"),
        lit(1).alias("length"),
        "score",
    )
    jump_table, unresolved_count = store(base_table, counting=ancestor.isNotNull())
    jump_tables = [jump_table]
    while unresolved_count:
        lookup = union_all(
            [
                jump_table,
                *(table.filter(ancestor.isNull()) for table in jump_tables[:-1]),
            ]
        )
        unresolved = join_side(
            MaterializedFrame(jump_table.filter(ancestor.isNotNull()), unresolved_count)
        )
        next_table = unresolved.join(
            lookup.toDF("up", "further", "more_length", "more_score"), "up"
        ).select(
            "node",
            col("further").alias("up"),
            (col("length") + col("more_length")).alias("length"),
            (col("score") + col("more_score")).alias("score"),
        )
        jump_table, remaining_count = store(next_table, counting=ancestor.isNotNull())
        if (
            remaining_count == unresolved_count
        ):  # Only nodes in or below a cycle remain.
            break
        jump_tables.append(jump_table)
        unresolved_count = remaining_count
    return jump_tables


def _select_best_leaves(
    jump_tables: list[DataFrame], per_tree: int | None
) -> DataFrame:
    """Return the leaf ``node`` of each selected path. Each task keeps its top paths per tree before the shuffle."""
    resolved = union_all(table.filter(isnull("up")) for table in jump_tables)
    parents = jump_tables[0].select(col("up").alias("node")).distinct()
    leaves = resolved.join(parents, "node", "left_anti").select(
        "node",
        "node.tree_id",
        col("node.message_id").alias("leaf_id"),
        (col("score") / col("length")).alias("path_score"),
        (col("length") - 1).alias("depth"),
    )
    if per_tree is not None:
        leaves = top_per_group(
            leaves, ["tree_id"], [desc("path_score"), col("leaf_id")], per_tree, "rank"
        )
    return leaves.drop("tree_id", "rank")


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths by halving the jump distance. Each path skips jumps that exceed its depth."""
    path_nodes = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        new_leaves = leaves.filter(shiftright("depth", level) == 1)
        path_nodes = _with_ancestors(
            path_nodes.unionByName(new_leaves), jump_table, 1 << level
        )
    return path_nodes.unionByName(leaves.filter(col("depth") == 0))


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Extend each path with the ancestors ``distance`` levels above its known nodes."""
    current = struct("node", "depth")
    ancestor = struct(col("up").alias("node"), (col("depth") - distance).alias("depth"))
    ancestors = jump_table.filter(isnotnull("up")).select("node", "up")
    expanded = path_nodes.join(ancestors, "node", "left").select(
        "leaf_id", "path_score", inline(array(current, ancestor))
    )
    return expanded.filter(col("depth") >= 0)
