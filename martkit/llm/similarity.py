"""N-gram Jaccard join: texts that share at least three quarters of their five-word shingles.

Two sets of sizes a and b with a Jaccard similarity of 3/4 or more differ in at most (a + b) / 7
elements.  Elements are dealt into more parts than that, and each part is reduced to the XOR of its
hashes.  As one element changes one part only, similar sets agree on a part, and equal parts name
the candidate pairs.  Sizes fall into bands, so that the number of parts follows the size.

Up to ``PARTS`` parts all are compared, and agreement is certain.  For larger sets, ``PARTS`` of the
parts are: the elements are dealt by hash, and two sets just at the threshold agree on none of them
about once in 10^8 pairs.  That keeps a long text's share of the join as small as a short one's.

A parity sketch (one bit flipped for each element) then bounds the difference of two candidates from
below and drops most false ones; the rest are compared exactly.  Texts with equal sets are one node
from the start.  In large groups the members are first compared with a central one, and afterwards
only with members that are not connected to them yet, so that no group is expanded into all pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from martkit.llm.blocks import BLOCK, in_blocks, runs
from martkit.llm.components import connected_components
from martkit.llm.filters import maybe_among
from martkit.llm.storage import new_folder, stored
from martkit.llm.words import hash_words, mix, shingle_sets, text_slices

SHINGLE = 5
PARTS = 32
BITS = 1024
SMALL_GROUP = 3

# Band k holds the sizes from _LOW[k] to _LOW[k + 1] - 1; similar sets are at most one band apart.
_LOW = [1]
while _LOW[-1] < 1 << 40:
    _LOW.append(-(-4 * _LOW[-1] // 3) if _LOW[-1] > 2 else _LOW[-1] + 1)
_LOW = np.array(_LOW)


# Of so many elements, the sketches of a band take one, so that they don't fill up.
_RATE = np.array([1 << int(low // 1500).bit_length() for low in _LOW[1:]])


def _signature(elements: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts (0: none) and the parity sketch, for comparisons within ``band``, which holds
    pairs with their smaller set in it."""
    top = int(_LOW[band + 1]) - 1
    most = (top + 4 * top // 3) // 7
    parts = int(1.54 * (most + 1)) + 1
    part = (elements >> np.uint64(20)) % np.uint64(parts)
    used = elements[part < PARTS]
    part = part[part < PARTS].astype(np.int64)
    digests, filled = np.zeros(PARTS, np.uint64), np.zeros(PARTS, bool)
    np.bitwise_xor.at(digests, part, used)
    filled[part] = True
    if parts <= PARTS and filled.sum() <= most:
        filled[:parts] = True  # so few filled parts could all differ; an empty one may be what agrees
    names = mix(np.uint64(band * PARTS + 1) + np.arange(PARTS, dtype=np.uint64))
    keys = np.where(filled, mix(digests ^ names) | np.uint64(1), np.uint64(0))
    rate = int(_RATE[band])
    sampled = elements if rate == 1 else elements[(elements & np.uint64(rate - 1)) == 0]
    bits = np.bincount(((sampled >> np.uint64(40)) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return keys, np.packbits(bits.astype(np.uint8))


def _signatures(batches):
    for rows, data, offsets in text_slices(batches):
        elements, bounds = shingle_sets(*hash_words(data, offsets), SHINGLE)
        out = {"row": [], "own": [], "size": [], "digest": [], "band": [], "keys": [], "sketch": []}
        for i in range(rows.num_rows):
            own = elements[bounds[i]:bounds[i + 1]]
            digest = int(mix(np.array([np.bitwise_xor.reduce(own) ^ np.uint64(len(own))])).view(np.int64)[0]) if len(own) else 0
            band = int(np.searchsorted(_LOW, len(own), "right")) - 1
            for k in ([band, band - 1] if band > 0 else [band] if len(own) else [-1]):
                keys, sketch = _signature(own, k) if k >= 0 else (np.empty(0, np.uint64), np.empty(0, np.uint8))
                for name, value in zip(out, (i, k in (band, -1), len(own), digest, k, keys.view(np.int64), sketch.tobytes())):
                    out[name].append(value)
        ids = rows.column("doc_id").take(pa.array(out["row"], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [ids, rows.column("copy").take(pa.array(out["row"], pa.int64())), pa.array(out["own"]), pa.array(out["size"], pa.int64()), pa.array(out["digest"], pa.int64()), pa.array(out["band"], pa.int32()),
             pa.array(out["keys"], pa.list_(pa.int64())), pa.array(out["sketch"], pa.binary())],
            ["doc_id", "copy", "own", "size", "digest", "band", "keys", "sketch"])


def _most_apart(a, b, rate):
    """How many bits the sketches of two similar sets of sizes ``a`` and ``b`` may differ in.

    A sample's share of the difference varies; its bound is passed about once in 10^9 pairs."""
    most = (a + b) // 7 / rate
    return np.where(rate > 1, most + 6.5 * np.sqrt(most) + 10, most)


def _near(sketches, sizes, i, others, rate) -> np.ndarray:
    """Which of ``others`` the sketches allow to be similar to member ``i``."""
    return np.bitwise_count(sketches[others] ^ sketches[i]).sum(1) <= _most_apart(sizes[others], sizes[i], rate)


def _allowed(batches):
    """Candidate pairs whose sketches ``x`` and ``y`` don't rule them out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                for c in ("x", "y"))
        sizes = batch.column("size_x").to_numpy(), batch.column("size_y").to_numpy()
        keep = np.bitwise_count(x ^ y).sum(1) <= _most_apart(*sizes, _RATE[batch.column("band").to_numpy()])
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _read(group: pa.Table):
    """The members of a group in the order of their digests: that order, digests, sizes, sketches, and the
    rate at which these sample."""
    node = group.column("digest").to_numpy()
    order = np.argsort(node)
    sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
    return (order, node[order], group.column("size").to_numpy()[order], sketch[order],
            _RATE[group.column("band")[0].as_py()])


def _with_centre(batches):
    """The pairs of each run's central member, ``a``, with itself and with all that may be similar to it."""
    for group in runs(batches):
        _, node, size, sketch, rate = _read(group)
        bits = np.unpackbits(sketch.view(np.uint8), axis=1)
        centre = np.packbits(bits.mean(0) > 0.5).view(np.uint64)
        middle = int(np.bitwise_count(sketch ^ centre).sum(1).argmin())
        others = np.delete(np.arange(len(node)), middle)
        others = np.append(others[_near(sketch, size, middle, others, rate)], middle)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(others), group.column("key")[0].as_py())), pa.array(np.full(len(others), node[middle])),
             pa.array(node[others])], ["key", "a", "b"])


def _central_pairs(members: DataFrame, folder: str) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of the members of each group with a central one.

    A large group is cut into blocks with a central member each, and these are the next, much smaller
    group, until one block holds all: no member is copied for each block."""
    largest, level, found = members.agg(F.max("members")).first()[0] or 0, 0, []
    while True:
        pairs = in_blocks(members, "digest", across=False).mapInArrow(_with_centre, "key long, a long, b long")
        found.append(stored(pairs, f"{folder}/central-{level}"))
        if largest <= BLOCK:
            break
        centres = found[-1].where("a = b").select("key", F.col("a").alias("digest"))
        members = (members.where(F.col("members") > BLOCK).join(centres, ["key", "digest"])
                   .withColumn("members", F.expr(f"cast(ceil(members / {BLOCK}) as bigint)")))
        largest, level = -(-largest // BLOCK), level + 1
    return reduce(DataFrame.unionAll, found).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _across_components(batches):
    """Candidate pairs ``a``, ``b`` of members that aren't connected yet, from runs of ``in_blocks``."""

    def pairs_of(group: pa.Table):
        order, node, size, sketch, rate = _read(group)
        parts = np.frombuffer(b"".join(group.column("parts").to_pylist()), np.uint32).reshape(len(node), -1)[order]
        place = group.column("place")[0].as_py()
        component, block = group.column("component").to_numpy()[order], group.column("block").to_numpy()[order]
        cross = group.column("i")[0].as_py() != group.column("j")[0].as_py()
        names, counts = np.unique(component, return_counts=True)
        largest = names[counts.argmax()]
        found = []
        for i in np.flatnonzero(component != largest):
            # Members of the largest component leave the comparison to the others.
            others = np.flatnonzero((component != component[i]) & ((component == largest) | (np.arange(len(node)) > i))
                                    & ((block != block[i]) | (not cross)))
            others = others[_near(sketch, size, i, others, rate)]
            # Pairs that meet in several groups are compared in the first.
            first = (parts[others] == parts[i]) & (parts[i] != 0)
            others = others[first.argmax(1) == place]
            found.append((np.full(len(others), node[i]), node[others]))
        return tuple(map(np.concatenate, zip(*found))) if found else (node[:0], node[:0])

    for group in runs(batches):
        a, b = pairs_of(group)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _sets(batches):
    for rows, data, offsets in text_slices(batches):
        elements, bounds = shingle_sets(*hash_words(data, offsets), SHINGLE)
        values = [elements[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([rows.column("digest"), pa.array(values, pa.binary())], ["digest", "elements"])


def _verify(batches):
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= 75 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a``, ``b`` of set digests whose sets are similar.  ``nodes`` names a document for each.

    Only texts that occur in a pair are shuffled, and the set of each is built once."""
    pairs = stored(pairs.distinct(), f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    texts = stored(nodes.join(wanted, "digest").select("digest", F.col("doc_id").alias("_id"), "copy"), f"{folder}/texts")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    sets = stored(
        maybe_among(hashed, "_hash", texts.select("copy"))
        .join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("copy")))
        .dropDuplicates(["digest"]).select("digest", "text").mapInArrow(_sets, "digest long, elements binary"),
        f"{folder}/sets")
    similar = (
        pairs.join(sets.select(F.col("digest").alias("a"), F.col("elements").alias("x")), "a")
        .join(sets.select(F.col("digest").alias("b"), F.col("elements").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(_verify, "a long, b long")
    )
    return stored(similar, f"{folder}/similar")


def _members(groups: DataFrame, keyed: DataFrame, signatures: DataFrame) -> DataFrame:
    """The members of large groups with what comparing them takes."""
    parts = "unhex(array_join(transform(keys, k -> lpad(hex(k & 4294967295), 8, '0')), ''))"
    return (
        keyed.join(groups.select("key", "members"), "key")
        .join(signatures.select("digest", "band", "size", "sketch", F.expr(parts).alias("parts")), ["digest", "band"])
    )


def similarity_classes(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``copy`` (a hash of the text),
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links between similar texts.

    A text with fewer than five words has its whole sequence as its only shingle.  Null, empty and
    blank texts have none and are linked with nothing, so that each is a class of its own; repeated
    rows get the same answer, and a null ``doc_id`` counts as larger than any other.
    """
    return _classes(docs).drop("first")


def _classes(docs: DataFrame) -> DataFrame:
    """``similarity_classes`` with ``first``: whether the row has the first ``doc_id`` and ``copy`` of its class
    (null without words)."""
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "similarity")
    schema = (StructType([docs.schema["doc_id"]]).add("copy", "long").add("own", "boolean").add("size", "long")
              .add("digest", "long").add("band", "integer").add("keys", ArrayType(LongType())).add("sketch", "binary"))
    signatures = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
                        .mapInArrow(_signatures, schema), f"{folder}/signatures")
    rows = signatures.where("own").select("doc_id", "copy", "size", "digest")
    nodes = (rows.where("size > 0").groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "copy")).alias("_doc"))
             .select("digest", "_doc.*"))
    distinct = stored(signatures.where("size > 0").select("digest", "band", "size", "keys", "sketch")
                      .dropDuplicates(["digest", "band"]), f"{folder}/distinct")
    keyed = distinct.select("digest", "band", F.posexplode("keys").alias("place", "key")).where("key != 0")
    groups = stored(
        keyed.groupBy("key").agg(F.count("*").alias("members"), F.min("band").alias("band"), F.min("digest").alias("low"),
                                 F.max("digest").alias("high"), F.bit_xor("digest").alias("all"))
        .where("members > 1"), f"{folder}/groups")
    # Of two or three members, the smallest, the largest and the XOR of all name every pair.
    few = (groups.where(F.col("members") <= SMALL_GROUP)
           .withColumn("mid", F.expr("all ^ low ^ high"))
           .select("band", F.explode(F.expr(
               "if(members = 2, array(struct(low as a, high as b)),"
               " array(struct(low as a, high as b), struct(low as a, mid as b), struct(mid as a, high as b)))")).alias("p"))
           .select("band", "p.*").distinct())
    for name, node in (("x", "a"), ("y", "b")):
        few = few.join(distinct.select(F.col("digest").alias(node), "band", F.col("sketch").alias(name),
                                       F.col("size").alias(f"size_{name}")), [node, "band"])
    few = few.mapInArrow(_allowed, "a long, b long")
    members = stored(_members(groups.where(F.col("members") > SMALL_GROUP), keyed, distinct), f"{folder}/members")
    links = similar_links(docs, nodes, few.unionAll(_central_pairs(members, folder)), f"{folder}/links")
    classes = connected_components(links).select(F.col("node").alias("digest"), "component")
    placed = members.join(classes, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("_x"), F.max("component").alias("_y")).where("_x != _y")
    apart = in_blocks(placed.join(mixed.select("key"), "key"), "digest").mapInArrow(_across_components, "a long, b long")
    more = similar_links(docs, nodes, apart, f"{folder}/more")
    classes = connected_components(links.unionAll(more)).select(F.col("node").alias("digest"), "component")
    named = (nodes.join(classes, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    least = named.groupBy("component").agg(F.min(F.struct("none", "doc_id", "copy")).alias("least"))
    answer = named.join(least, "component").select(
        "digest", F.col("least.doc_id").alias("component_id"), F.col("least.copy").alias("first_copy"))
    return (
        rows.join(answer, "digest", "left")
        .select("doc_id", "copy", F.col("size").alias("n_shingles"),
                F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("copy") == F.col("first_copy"))).alias("first"))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar texts: one with the smallest ``doc_id``, with the
    columns that it came with.  Documents without words all stay."""
    classes = _classes(docs).where("n_shingles > 0").select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "first")
    # Stored, so that the few there are as a rule can be broadcast.
    several = stored(classes.where("first").groupBy("_id", "_copy").agg(F.count("*").alias("n")).where("n > 1")
                     .select("_id", "_copy"), new_folder(docs.sparkSession, "several"))
    gone = classes.where("not first").select("_id", "_copy").distinct().unionAll(several)
    # Rows travel whole in one column, whatever their columns are called.
    hashed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("hash"))
    same = F.col("own_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_copy"))
    return (hashed.join(gone, same, "left_anti")
            .unionAll(hashed.join(several, same, "left_semi").dropDuplicates(["own_id", "hash"]))
            .select("doc.*"))
