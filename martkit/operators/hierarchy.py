"""Parent-chain resolution: the top-level ancestor and depth of every node.

Pointer jumping: every node keeps a pointer to an ancestor and the number of links to it.
Each round replaces the pointer by the pointer's own pointer (a join on the ancestor id),
so path lengths double per round and a forest of depth d needs about log2(d) rounds.  A node
whose pointer reaches a root is finished; nodes on a loop (or leading into one) never
finish and are reported as unresolved.  The rounds are driven from the driver by a count
of unfinished nodes; the data itself never leaves the executors.  Lineage is cut every
round with ``checkpoint()`` in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.config import ensure_checkpoint_dir


def resolve_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """For each distinct node: ``root`` (its top-level ancestor) and ``depth`` (links to it).

    A parent link counts only when the parent is itself a node.  Nodes on a loop get a NULL
    root.  ``nodes`` must hold one row per node id (NULL ids are ignored).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    base = nodes.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent")) \
        .where(F.col("node").isNotNull())
    ids = base.select(F.col("node").alias("pid"))
    linked = base.join(ids, base["parent"] == ids["pid"], "left")
    state = linked.select(
        "node",
        F.when(F.col("pid").isNotNull(), F.col("pid")).otherwise(F.col("node")).alias("anc"),
        F.when(F.col("pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
        F.col("pid").isNull().alias("done"),
    ).checkpoint()

    finished, unfinished = state.where("done"), state.where("not done")
    pending = unfinished.count()
    while pending:
        # Finished rows are only looked up by their own id.  They are neither written again nor shuffled on
        # their root, which all nodes of a large tree share.
        hop = finished.unionByName(unfinished).select(
            F.col("node").alias("h_node"), F.col("anc").alias("h_anc"), F.col("depth").alias("h_depth"), F.col("done").alias("h_done"))
        stepped = unfinished.join(hop, F.col("anc") == F.col("h_node")).select(
            "node", F.col("h_anc").alias("anc"), (F.col("depth") + F.col("h_depth")).alias("depth"),
            F.col("h_done").alias("done")).checkpoint()
        finished, unfinished = finished.unionByName(stepped.where("done")), stepped.where("not done")
        now = unfinished.count()
        if now == pending:
            # Only loops are left: their pointers cycle without ever finishing.
            break
        pending = now
    state = finished.unionByName(unfinished)
    return state.select(
        "node",
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )
