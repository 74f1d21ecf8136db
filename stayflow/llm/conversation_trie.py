"""A prefix trie of conversations, and totals over its subtrees.

Conversations that begin with the same turns share nodes, so a trainer that keeps
the state of a shared beginning computes it once. A node is known by the smallest
conversation that has it, and its depth.

Totals are rolled up by centroids, as a trie can be as deep as its longest
conversation and as wide as their number. The centroid of a component is the lowest
node with at least half of the component's rows below or at it. Taking it out leaves
components of at most half the size. What lay below it is summed, and that total is
added to all nodes on the path from the centroid to the component's top. So the number
of steps grows with the logarithm of the number of turns, whatever the shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.operators.ordering import in_blocks, running_totals
from stayflow.sources.storage import materialise

#: Rows of a component that is small enough to be summed along its conversations.
PIECE_ROWS = 20_000
_COMPONENT = ["top", "top_depth"]


def _rows_by_node(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, n_bytes``: each turn with the smallest conversation
    that has the same turns up to here."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("n_bytes"))
    blocks = in_blocks(said, ["conv_id"], "turn", "a", "b")
    placed = running_totals(blocks, ["conv_id"], {"depth": F.lit(1)})
    # 128 bits that stand for all turns so far, each with its place
    keyed = running_totals(placed, ["conv_id"], {"k": F.xxhash64("depth", "a"), "l": F.xxhash64("depth", "b")},
                           F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    chains = materialise(keyed.select("conv_id", "depth", "k", "l", "n_bytes"))
    nodes = chains.groupBy("depth", "k", "l").agg(F.min("conv_id").alias("node"))
    return materialise(chains.join(nodes, ["depth", "k", "l"]).select("conv_id", "depth", "node", "n_bytes"))


def _split(rows: DataFrame, piece_rows: int) -> tuple[DataFrame, DataFrame] | None:
    """Take the centroid out of each component of more than ``piece_rows`` rows. All
    rows with their component's centroid, and what to add to which node; nothing if no
    component is that large."""
    large = rows.groupBy(*_COMPONENT).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > piece_rows)
    weights = rows.join(large, _COMPONENT).groupBy(*_COMPONENT, "depth", "node").agg(
        F.sum(F.col("last") - F.col("depth") + 1).alias("weight"), F.max("size").alias("size"))
    centroids = materialise(weights.where("2 * weight >= size").groupBy(*_COMPONENT).agg(
        F.max(F.struct("depth", "node")).alias("centroid")))
    if centroids.isEmpty():
        return None
    near = rows.join(centroids, _COMPONENT).where("depth - centroid.depth in (0, 1)")
    through = near.groupBy(*_COMPONENT, "conv_id").agg(
        F.bool_or((F.col("depth") == F.col("centroid.depth")) & (F.col("node") == F.col("centroid.node"))).alias("passes"),
        F.max(F.when(F.col("depth") > F.col("centroid.depth"), F.col("node"))).alias("child")).where("passes")
    marked = materialise(rows.join(centroids, _COMPONENT, "left").join(through, [*_COMPONENT, "conv_id"], "left"))
    below = marked.where("passes and depth >= centroid.depth").groupBy(*_COMPONENT).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    path = marked.where("passes and conv_id = centroid.node and depth <= centroid.depth")
    return marked, path.select(*_COMPONENT, "node", "depth").join(below, _COMPONENT).select("node", "depth", "leaves", "saved")


def subtree_totals(rows: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Totals of ``leaves`` and ``saved`` over each node's subtree: ``node, depth,
    leaves, saved``. ``rows`` has one row for each turn of each conversation:
    ``conv_id, depth, node``, the component's ``top`` node and ``top_depth``, the
    ``last`` depth that the conversation has there, and the node's values on the row of
    its smallest conversation, 0 on others."""
    added, pieces = [], []
    while (split := _split(rows, piece_rows)) is not None:
        marked, more = split
        added.append(more)
        pieces.append(marked.where("centroid is null").select(rows.columns))
        depth, at = F.col("depth"), F.col("centroid.depth")
        under = F.col("passes") & (depth > at)
        rows = marked.where("centroid is not null and (passes is null or depth != centroid.depth)").select(
            "conv_id", "depth", "node", F.when(under, F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(under, at + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            F.when(F.col("passes") & (depth < at), at - 1).otherwise(F.col("last")).alias("last"), "leaves", "saved")
    onward = Window.partitionBy(*_COMPONENT, "conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    for piece in [*pieces, rows]:
        added.append(piece.select("node", "depth", *(F.sum(c).over(onward).alias(c) for c in ("leaves", "saved"))))
    every = added[0]
    for more in added[1:]:
        every = every.unionByName(more)
    return every.groupBy("node", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                piece_rows: int = PIECE_ROWS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow ``turn``, null first,
    and equal ones a fixed order by role and text; repeated rows are repeated turns.
    Null roles and texts are empty. ``conversations`` (``conv_id``) may name further
    conversations, which have no turns. Rows without a ``conv_id`` are left out, other
    columns are ignored, and without conversations there are no nodes.

    Nodes: ``conv_id`` (the smallest that begins like this), ``depth`` (the number of
    turns; 0 for the root), ``parent_conv_id`` (null for the root), ``n_convs`` that
    begin like this, ``n_children``, ``n_leaves`` (childless nodes in the subtree) and
    ``saved_tokens``: over the subtree, each node's last text in bytes times the
    conversations that needn't compute it again. Ends: ``member``, and the ``conv_id`` and
    ``depth`` of its last node.
    """
    rows = _rows_by_node(turns)
    chains = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"),
                                         F.max(F.when(F.col("depth") == 1, F.col("node"))).alias("top"))
    members = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        members = members.union(conversations.select(F.col("conv_id").cast("long")))
    members = materialise(members.where("conv_id is not null").distinct())
    root, n_members = members.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    root = F.lit(root).cast("long")

    nodes = rows.groupBy("node", "depth").agg(F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    parents = rows.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = materialise(nodes.join(parents, ["node", "depth"], "left"))
    children = nodes.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")).where("depth > 0")
    counted = nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"])
    values = counted.select(F.col("node").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                            ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    valued = rows.drop("n_bytes").join(values, ["conv_id", "depth"], "left")
    own = [F.when(F.col("conv_id") == F.col("node"), F.col(c)).otherwise(0).alias(c) for c in ("leaves", "saved")]
    started = valued.join(chains, "conv_id").select(
        "conv_id", "depth", "node", "top", F.lit(1).cast("long").alias("top_depth"), F.col("end.depth").alias("last"), *own)
    totals = subtree_totals(materialise(started), piece_rows)

    inner = counted.join(totals, ["node", "depth"]).select(
        F.col("node").alias("conv_id"), "depth", F.coalesce("parent", root).alias("parent_conv_id"),
        "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    whole = values.agg(F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"),
                       F.count_if(F.col("depth") == 1).alias("n_children"))
    top = whole.where(F.lit(n_members > 0)).select(
        root.alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(n_members).cast("long").alias("n_convs"), "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))
    ends = members.join(chains, "conv_id", "left").select(
        F.col("conv_id").alias("member"), F.coalesce("end.node", root).alias("conv_id"),
        F.coalesce("end.depth", F.lit(0)).cast("long").alias("depth"))
    return top.unionByName(inner), ends
