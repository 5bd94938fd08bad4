"""Mixing sources to target weights, as a join of fixed-length token blocks by index.

The words of each source are packed end to end into blocks of fixed length.  Each source has as many slots as
blocks are needed to reach its target, and a multinomial draw deals them over the output shards.  The slots are
numbered, shard by shard, and a pseudorandom permutation of the source's own turns the number of a slot into the
number of a block, with which the blocks are joined.  A source that is to give more words than it has is read
several times over, in another order each time.

Positions are running totals over hash groups: totals of the groups first, then within each group, so that no task
holds a whole source.  Only built-in functions are used, and all draws come from hashes of what the rows hold: a
rerun gives the same mix, however the rows are spread over files and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import new_folder, stored

BLOCK_WORDS = 512
SHARDS = 64
GROUPS = 1024
WEIGHTS = (3, 1, 2)
SHARE = 1.5
# Steps of the permutation, and slots listed in one row.
STEPS = 24
LISTED = 1 << 16
LIMIT = 2


def _running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one among those with the same
    ``keys``, in an order given by a hash of ``order`` (and ``order`` itself where hashes tie).  ``_row`` only
    tells apart rows that are equal in all of it."""
    df = df.withColumn("_hash", F.xxhash64(*keys, *order)).withColumn("_group", F.pmod("_hash", F.lit(GROUPS)))
    before = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (df.groupBy(*keys, "_group").agg(F.sum(value).alias("_sum"))
              .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    within = (Window.partitionBy(*keys, "_group").orderBy("_hash", *order, "_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    right = groups.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_group").alias("_g"), "_base")
    same = F.col("_group") == F.col("_g")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(right, same).withColumn(name, F.col(name) + F.col("_base"))
            .drop("_hash", "_group", "_g", "_base", *(f"_{k}" for k in keys)))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: float = LIMIT) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in the order of their code points, null last, take the weights in turn and share
    ``share`` times all words.  None gets more than ``limit`` times its size; what is above is
    shared among the others by weight until none is above.  With the sources sorted by size per
    weight, those at the limit come first, so one pass over running sums finds them.  There is one
    row for each source here, whatever the number of documents.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    by_need = Window.orderBy(F.expr("source_size / weight"), F.col("source").isNull(), "source")
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*(F.lit(float(w)) for w in weights))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(turns, (F.row_number().over(named) - 1) % len(weights)))
        .withColumn("_all", F.sum("source_size").over(Window.partitionBy()) * share)
        # What a unit of weight would get if all sources before this one were at their limits.
        .withColumn("_unit", (F.col("_all") - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * limit)
                    / F.sum("weight").over(rest))
        .withColumn("_free", F.col("_unit") * F.col("weight") <= F.col("source_size") * limit)
        .withColumn("_level", F.min(F.when(F.col("_free"), F.struct(F.expr("source_size / weight"), "_unit")))
                    .over(Window.partitionBy())["_unit"])
        .withColumn("target", F.when(F.col("_level").isNull(), F.col("source_size") * float(limit))
                    .otherwise(F.least(F.col("_level") * F.col("weight"), F.col("source_size") * float(limit))))
        .select("source", "source_size", "target")
    )


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (the number of words of ``text``; null: 0), ``content`` (a hash of the text) and
    ``_row`` of every row, stored, so that the texts are read once.  ``_row`` numbers the rows as they are read."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("content"), F.monotonically_increasing_id().alias("_row"))
    return stored(rows, new_folder(docs.sparkSession, "sizes"))


def packed(rows: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The part of each document in each block: ``source``, ``block``, ``doc_id``, ``_row``,
    ``first`` (its first word in the block), ``n`` (words) and ``opening`` (whether the document begins here).  A document without words has none."""
    placed = _running_total(rows.where("size > 0").select("source", "doc_id", "content", "_row", "size"),
                            ["source"], ["doc_id", "content"], "size", "start")
    return (
        placed.withColumn("block", F.explode(F.expr(
            f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .withColumn("first", F.greatest(F.expr(f"start - block * {block_words}"), F.lit(0)))
        .withColumn("n", F.least(F.expr(f"start + size - block * {block_words}"), F.lit(block_words)) - F.col("first"))
        .withColumn("opening", F.expr(f"block = start div {block_words}"))
        .select("source", "block", "doc_id", "_row", "first", "n", "opening")
    )


def _permuted(slot: Column, size: Column, key: list[Column], back: bool = False) -> Column:
    """The place of ``slot`` in a pseudorandom permutation of the numbers below ``size``, or with ``back`` the slot of a
    place.  Each step pairs every number with another one and swaps some of the pairs; steps undo themselves."""
    steps = F.sequence(F.lit(STEPS if back else 1), F.lit(1 if back else STEPS))

    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.xxhash64(*key, step) % size - x, size)
        return F.when(F.xxhash64(*key, step, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(steps, slot.cast("long"), swap)


def _listed(df: DataFrame, first: str, count: str, name: str) -> DataFrame:
    """One row for each of the ``count`` numbers from ``first`` on; long lists are made in many tasks."""
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"({count} - 1) div {LISTED}"))).alias("_part")
    end = F.expr(f"{first} + least({count}, (_part + 1) * {LISTED}) - 1")
    parts = df.where(F.col(count) > 0).select("*", part)
    return (parts.repartition(*df.columns, "_part")
            .select("*", F.explode(F.sequence(F.expr(f"{first} + _part * {LISTED}"), end)).alias(name)).drop("_part"))


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The blocks that the mix takes: ``source``, ``block``, ``reading`` (0, 1, ...), ``words`` (how many, from the
    block's start) and ``shard``."""
    # Enough slots for the target even if the source's last block, which may be short, comes first.
    sources = targets.where("source_size > 0").select(
        "source", "source_size", F.round("target").cast("long").alias("wanted"),
        F.expr(f"(source_size - 1) div {block_words} + 1").alias("blocks"), F.lit(0).cast("long").alias("none"),
    ).withColumn("slots", F.expr(
        f"wanted div source_size * blocks + least(blocks, (wanted % source_size + {2 * block_words - 1}) div {block_words})"))
    # How many slots of each source fall to each shard: one draw for each slot.
    shard = F.pmod(F.xxhash64(F.lit(seed), "source", "draw"), F.lit(shards)).alias("shard")
    columns = ["source", "source_size", "wanted", "blocks"]
    counts = _listed(sources, "none", "slots", "draw").groupBy(*columns, shard).agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = _listed(counts.withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "first", "count", "number")

    slots = slots.withColumns({"reading": F.expr("number div blocks"), "slot": F.expr("number % blocks")})
    key, last = [F.lit(seed), F.col("source"), F.col("reading")], F.col("blocks") - 1
    missing = F.expr(f"blocks * {block_words} - source_size")
    return (
        slots.withColumns({"block": _permuted(F.col("slot"), F.col("blocks"), key), "short": _permuted(last, F.col("blocks"), key, back=True)})
        .withColumn("before", F.col("slot") * block_words - F.when(F.col("short") < F.col("slot"), missing).otherwise(0))
        .withColumn("size", block_words - F.when(F.col("block") == last, missing).otherwise(0))
        .withColumn("words", F.expr("least(size, wanted - reading * source_size - before)"))
        .where("words > 0").select("source", "block", "reading", "words", "shard")
    )


def mixture(rows: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0
            ) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of the documents whose ``sized`` rows are given.

    Returns the passages (``shard``, ``source``, ``block``, ``reading``, ``doc_id``, ``_row``, ``first``,
    ``taken``, ``opening``): joined by ``(source, block)``, they make up the shards' blocks; and the sources'
    targets.  Null is a source like any other; repeated rows are documents of their own.
    """
    targets = source_targets(rows)
    parts = packed(rows, block_words)
    drawn = draw_blocks(targets, block_words, shards, seed)
    left = drawn.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "reading", "words", "shard")
    passages = (
        parts.join(left, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .withColumn("taken", F.least("n", F.col("words") - F.col("first")))
        .where("taken > 0")
        .select("shard", "source", "block", "reading", "doc_id", "_row", "first", "taken", "opening")
    )
    return passages, targets


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` (of its
    source) and ``taken`` (words that the mix takes of it, repeats counted)."""
    rows = sized(docs)
    passages, targets = mixture(rows, block_words, seed=seed)
    taken = passages.groupBy(F.col("_row").alias("_taken")).agg(F.sum("taken").alias("taken"))
    wanted = targets.withColumnRenamed("source", "_source")
    return (
        rows.select("doc_id", "source", "size", "_row")
        .join(taken, F.col("_row") == F.col("_taken"), "left")
        .join(wanted, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """``docs`` in the proportions of the mix, with the columns that they came with: each document
    appears whole, once for each time that the mix takes its first word.  A document without words
    is not part of any block and stays out.  ``docs`` must read stored files, as its rows are
    numbered twice."""
    passages, _ = mixture(sized(docs), block_words, seed=seed)
    copies = passages.where("opening").select(F.col("_row").alias("_copy"))
    return (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row"))
            .join(copies, F.col("_row") == F.col("_copy")).select("doc.*"))
