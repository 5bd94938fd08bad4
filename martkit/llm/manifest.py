"""A Merkle manifest of a table: one digest for all rows, and a proof for each row that it belongs to it.

Rows are the leaves of one tree per group, and the roots of these trees are the leaves of a last tree.  In
each tree, runs of ``ARITY`` neighbouring nodes are hashed into their parent until one node remains.  A proof
holds the siblings on the way up, so that a row can be checked without any other row.

Trees are built in blocks of ``SPAN`` neighbouring nodes, so that a large group is spread over many tasks.
Proofs are found by pointer jumping: every inner node starts with a pointer to its parent and the siblings
met on the way.  Each self-join replaces the pointer by the one of the node it points to and appends that
node's siblings, which doubles the distance covered; after about log2(height) joins all point past the root.
Leaves, which are most of the nodes, take the path of their parent in the last join.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import new_folder, stored

ARITY = 3
LEVELS = 7
SPAN = ARITY**LEVELS
# A node that more rows look up is copied, and they are dealt over its copies.
LOOKUPS = 20000
# Marks, within a proof, where the group's tree ends and the tree of all groups begins.
CROSSING = b"\xff"

_NODE = "struct<tree: string, level: int, place: long>"
_NODES = (f"node {_NODE}, above {_NODE}, below long, above_below long, siblings binary, digest binary, is_top boolean, "
          "members long, doc_id {id}, claimed binary")


def row_digest(*values: Column) -> Column:
    """The hex SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``place`` in ``order`` within their ``tree``, from 0, and the tree's ``members``.

    Rows are sorted over all tasks; only one row per tree and task is needed to number them."""
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("number", F.monotonically_increasing_id())
                  .withColumn("task", F.shiftrightunsigned("number", 33)), folder)
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("n"))
              .select("tree", "task", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("first"),
                      F.sum("n").over(tree).alias("members")))
    return (rows.join(starts, ["tree", "task"]).withColumn("place", F.col("number") - F.col("first"))
            .drop("number", "task", "first"))


def _grow(level: int):
    """Builds the nodes above up to ``SPAN`` neighbours of one tree, which are on ``level``."""

    def grow(key, table):
        table = table.sort_by("place")
        tree, start, members = key[0].as_py(), table.column("place")[0].as_py(), table.column("members")[0].as_py()
        digests, below = table.column("digest").to_pylist(), table.column("below").to_pylist()
        out, at = {name: [] for name in ("node", "above", "below", "above_below", "siblings", "digest", "is_top")}, level

        def add(place, above, wide, siblings, digest, weight, is_top=False):
            for name, value in zip(out, ((tree, at, place), above, weight, wide, siblings, digest, is_top)):
                out[name].append(value)

        while members > 1 and at < level + LEVELS:
            digests_above, below_above = [], []
            for first in range(0, len(digests), ARITY):
                run, weights = digests[first:first + ARITY], below[first:first + ARITY]
                parent, wide = (tree, at + 1, (start + first) // ARITY), sum(weights)
                for k, digest in enumerate(run):
                    add(start + first + k, parent, wide, bytes([k, len(run) - 1 - k]) + b"".join(run[:k] + run[k + 1:]),
                        digest, weights[k])
                digests_above.append(hashlib.sha256("".join(d.hex() for d in run).encode()).digest())
                below_above.append(wide)
            digests, below, start, members, at = digests_above, below_above, start // ARITY, -(-members // ARITY), at + 1
        # The topmost node gets its siblings with the next block, or in the tree of all groups.
        add(start, None, None, None, digests[0], below[0], True)
        node = pa.struct([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64())])

        def nodes(values):
            return pa.array([v and dict(zip(("tree", "level", "place"), v)) for v in values], node)

        n = len(out["node"])
        kept = pa.array([i if i < table.num_rows else None for i in range(n)], pa.int64())
        return pa.table([
            nodes(out["node"]), nodes(out["above"]), pa.array(out["below"], pa.int64()), pa.array(out["above_below"], pa.int64()),
            pa.array(out["siblings"], pa.binary()), pa.array(out["digest"], pa.binary()), pa.array(out["is_top"]),
            pa.array([members] * n, pa.int64()), table.column("doc_id").take(kept), table.column("claimed").take(kept)],
            names=[*out, "members", "doc_id", "claimed"])

    return grow


def _trees(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes that have a parent, and the root of every tree."""
    schema = _NODES.format(id=leaves.schema["doc_id"].dataType.simpleString())
    level, found, tops = 0, [], []
    while True:
        block = F.floor(F.col("place") / SPAN).alias("block")
        built = stored(leaves.groupBy("tree", block).applyInArrow(_grow(level), schema), f"{folder}/{level}")
        found.append(built.where("not is_top"))
        tops.append(built.where("is_top and members = 1"))
        rest = built.where("is_top and members > 1")
        if rest.isEmpty():
            break
        leaves = rest.select("node.tree", "node.place", "members", "digest", "below", "doc_id", "claimed")
        level += LEVELS
    nodes, roots = found[0], tops[0]
    for more, top in zip(found[1:], tops[1:]):
        nodes, roots = nodes.unionAll(more), roots.unionAll(top)
    return nodes, roots


def _copies(below: Column) -> Column:
    return F.ceil(below / LOOKUPS).cast("int")


def _climb(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """Moves every node's pointer to where the node that it points to points, and joins their siblings."""
    targets = targets.select(
        F.col("node").alias("above"), F.explode(F.sequence(F.lit(1), _copies(F.col("below")))).alias("part"),
        F.struct("above", "above_below", "siblings", "subroot").alias("next"))
    part = F.pmod(F.xxhash64("node"), _copies(F.col("above_below"))).cast("int") + 1
    return nodes.withColumn("part", part).join(targets, ["above", "part"]).withColumns({
        "above": F.col("next.above"), "above_below": F.col("next.above_below"),
        "siblings": F.concat("siblings", "next.siblings"), "subroot": F.coalesce("subroot", "next.subroot"),
    }).drop("part", "next")


def prove(docs: DataFrame, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (of the rows with the same ``source``), ``root`` (of all rows), ``proof``
    and ``claimed`` for every row of ``docs``.

    ``leaf`` is the hex digest of a row (see ``row_digest``); ``claimed`` is one to be checked against the
    manifest later, else null.  Leaves are in the order of ``doc_id`` (null first), then of their digest, so that
    repeated rows have a place each.  Groups are in the order of ``source``, null first.  Digests are binary.
    An empty table gives no rows.  Other columns of ``docs`` are left out.
    """
    folder = new_folder(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    # "-" sorts before "=": rows without a source come first.
    leaves = stored(docs.select(
        tree.alias("tree"), "doc_id", F.unhex(leaf).alias("digest"),
        F.unhex(F.lit(None).cast("string") if claimed is None else claimed).alias("claimed")), f"{folder}/leaves")
    leaves = _placed(leaves, ["doc_id", "digest"], f"{folder}/order").withColumn("below", F.lit(1).cast("long"))
    nodes, roots = _trees(leaves, f"{folder}/groups")
    roots = stored(roots, f"{folder}/roots")

    # The roots of the groups are the leaves of one more tree, whose name no group can have.
    subroots = _placed(roots.select(F.lit("").alias("tree"), F.col("node.tree").alias("group"), "digest", "below"),
                       ["group"], f"{folder}/subroots")
    places = subroots.select("group", F.struct("tree", F.lit(0).alias("level"), "place").alias("above"))
    blank = {c: F.lit(None).cast(leaves.schema[c].dataType) for c in ("doc_id", "claimed")}
    upper, last = _trees(subroots.drop("group").withColumns(blank), f"{folder}/all")
    root = last.select("digest").first()
    crossing = (roots.drop("above", "above_below", "siblings").join(places, F.col("node.tree") == F.col("group"))
                .withColumns({"above_below": F.col("below"), "siblings": F.lit(CROSSING), "subroot": F.col("digest")}))
    last = last.withColumns({"siblings": F.lit(b""), "subroot": F.lit(None).cast("binary")})

    state = ["node", "above", "below", "above_below", "siblings", "subroot"]
    plain = nodes.unionAll(upper).withColumn("subroot", F.lit(None).cast("binary"))
    all_nodes = plain.select(*state, "digest", "doc_id", "claimed").unionByName(
        crossing.select(*state, "digest", "doc_id", "claimed"))
    is_leaf = (F.col("node.level") == 0) & (F.col("node.tree") != "")
    paths = stored(all_nodes.where(~is_leaf).select(state).unionAll(last.select(state)), f"{folder}/paths/0")
    turn = 0
    while not paths.where("above is not null").isEmpty():
        turn += 1
        moving = paths.where("above is not null")
        paths = stored(_climb(moving, paths).select(state).unionAll(paths.where("above is null")), f"{folder}/paths/{turn}")
    return _climb(all_nodes.where(is_leaf), paths).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(bytes(root.digest) if root else None).cast("binary").alias("root"),
        F.col("siblings").alias("proof"), "claimed")


def siblings(proof: bytes) -> list[tuple[list[bytes], list[bytes]]]:
    """The digests to the left and to the right on every level of a proof, from the leaf up."""
    out, at = [], 0
    while at < len(proof):
        if proof[at:at + 1] == CROSSING:
            at += 1
            continue
        left, right = proof[at], proof[at + 1]
        digests = [proof[at + 2 + 32 * k:at + 34 + 32 * k] for k in range(left + right)]
        out.append((digests[:left], digests[left:]))
        at += 2 + 32 * (left + right)
    return out


def check_proofs(proofs: DataFrame) -> DataFrame:
    """Adds to the rows of ``prove``: ``proof_digest``, the SHA-256 of all siblings in order, and ``folded``, the root
    that follows from the proof and the claimed digest, or from the leaf where none is claimed.  It equals
    ``root`` only if the claimed row is the one in the manifest."""

    def run(batches):
        for batch in batches:
            digests, folded = [], []
            for leaf, claimed, proof in zip(*(batch.column(c).to_pylist() for c in ("leaf", "claimed", "proof"))):
                steps, node = siblings(proof), leaf if claimed is None else claimed
                digests.append(hashlib.sha256("".join(d.hex() for step in steps for side in step for d in side).encode()).digest())
                for left, right in steps:
                    node = hashlib.sha256("".join(d.hex() for d in (*left, node, *right)).encode()).digest()
                folded.append(node)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary()), pa.array(folded, pa.binary())],
                                             [*batch.schema.names, "proof_digest", "folded"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in proofs.schema)
    return proofs.mapInArrow(run, f"{fields}, proof_digest binary, folded binary")
