"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is rotated at random and reduced to the signs of its components, one bit each, and a
correction factor: the inner product of the vector with its own code.  The code gives an unbiased
estimate of the cosine with any other vector, and the factor bounds its error.  Pairs whose bound
stays below the threshold are dropped; all others are computed again in double precision.

Signs of further rotations, taken a few at a time, are the keys under which vectors meet.  The number
of signs in a key follows the number of vectors, so that groups stay small, and the number of keys
follows from that, so that a pair just at the threshold is missed about once in 1,000.  Groups are found with the
keys alone.  Vectors then travel once for each group in which they have company, with the numbers that they
came with (four bytes each if these are floats) and their signs as single bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from martkit.llm.blocks import in_blocks, runs
from martkit.llm.components import connected_components
from martkit.llm.storage import new_folder, stored

THRESHOLD = 0.9
MISSED = 0.001
GROUP = 100
#: Width of the error bound in standard errors.
WIDTH = 5.0


def _rotation(dims: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([dims, number]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps the squares in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _keys(signs: np.ndarray, tables: int, bits: int) -> np.ndarray:
    return signs[:, :tables * bits].reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _codes(tables: int, bits: int):
    """Rows of ``node``, ``weight`` and ``vector`` with code, factor, signs and keys."""

    def encode(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dims))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, dims)
                units = _units(vectors)
                rotated = units @ _rotation(dims, 0)
                factor = np.abs(rotated).sum(1) / math.sqrt(dims)
                signs = np.hstack([units @ _rotation(dims, k + 1) > 0 for k in range(-(-tables * bits // dims))])
                yield pa.RecordBatch.from_arrays([
                    rows.column("node"), rows.column("weight"), _packed(vectors), _packed(np.packbits(rotated > 0, axis=1)),
                    pa.array(factor), _packed(np.packbits(signs[:, :tables * bits], axis=1)),
                    pa.array(list(_keys(signs, tables, bits) * 65536 + dims), pa.list_(pa.int64()))],
                    ["node", "weight", "vector", "code", "factor", "signs", "keys"])

    return encode


def _unpacked(column: pa.ChunkedArray, count: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return np.unpackbits(rows, axis=1, count=count)


def _count_links(threshold: float, tables: int, bits: int, kind: str):
    """For each run: every member's ``links`` to members that it meets here first, and ``root``, the
    smallest node that those links lead to."""

    def count(batches):
        for group in runs(batches):
            units = _units(np.frombuffer(b"".join(group.column("vector").to_pylist()), kind).reshape(group.num_rows, -1))
            n, dims = units.shape
            node, weight, block = (group.column(c).to_numpy() for c in ("node", "weight", "block"))
            code = _unpacked(group.column("code"), dims).astype(np.float32) * 2 - 1
            factor = group.column("factor").to_numpy()
            keys = _keys(_unpacked(group.column("signs"), tables * bits), tables, bits)
            table = group.column("table")[0].as_py()
            cross = group.column("i")[0].as_py() != group.column("j")[0].as_py()
            estimate = (units @ _rotation(dims, 0)).astype(np.float32) @ code.T / (math.sqrt(dims) * factor)
            error = WIDTH * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(dims - 1, 1))
            a, b = np.nonzero(np.triu(estimate + error >= threshold, 1))
            if cross:
                a, b = a[block[a] != block[b]], b[block[a] != block[b]]
            links, root = np.zeros(n, np.int64), node.copy()
            found = []
            for start in range(0, len(a), 1 << 16):
                x, y = a[start:start + (1 << 16)], b[start:start + (1 << 16)]
                first = ~(keys[x, :table] == keys[y, :table]).any(1)
                x, y = x[first], y[first]
                near = np.einsum("ij,ij->i", units[x], units[y]) >= threshold
                found.append((x[near], y[near]))
            a, b = map(np.concatenate, zip(*found)) if found else (a, b)
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            while len(a):
                low = np.minimum(root[a], root[b])
                if (low == root[a]).all() and (low == root[b]).all():
                    break
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, links, root)], ["node", "links", "root"])

    return count


def near_vectors(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of ``table`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (other vectors with a
    cosine of at least ``threshold``) and ``component_id`` (the smallest ``vec_id`` reachable by links).

    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, as do vectors
    of different lengths.  Equal vectors are compared once and counted as often as they occur.
    """
    spark, folder = table.sparkSession, new_folder(table.sparkSession, "vectors")
    floats = table.schema["embedding"].dataType == ArrayType(FloatType(), table.schema["embedding"].dataType.containsNull)
    numbers = F.col("embedding") if floats else F.col("embedding").cast("array<double>")
    usable = F.expr("embedding is not null and exists(embedding, x -> x != 0)"
                    " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = table.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("embedding")).alias("_hash"),
                        numbers.alias("vector"))
    distinct = (rows.where("_hash is not null").groupBy("_hash")
                .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("vector").alias("vector")))
    distinct = stored(distinct, f"{folder}/distinct")
    bits = max(2, math.ceil(math.log2(max(distinct.count(), 1) / GROUP + 1)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    codes = stored(distinct.select("node", "weight", "vector").mapInArrow(
        _codes(tables, bits), "node long, weight long, vector binary, code binary, factor double, signs binary, keys array<bigint>"),
        f"{folder}/codes")
    keyed = codes.select("node", F.posexplode("keys").alias("table", "_key")).select("node", "table", F.xxhash64("table", "_key").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = keyed.join(sizes, "key").join(codes.drop("keys"), "node")
    met = stored(in_blocks(members, "node").mapInArrow(
        _count_links(threshold, tables, bits, "f4" if floats else "f8"), "node long, links long, root long"), f"{folder}/links")
    classes = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = met.groupBy("node").agg(F.sum("links").alias("links"))
    answers = (distinct.join(counts, "node", "left").join(classes, "node", "left")
               .select("_hash", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (
        rows.select("vec_id", "_hash").join(answers, "_hash", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
    )
