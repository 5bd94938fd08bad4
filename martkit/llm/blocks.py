"""Comparing the members of groups inside tasks, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2000
PLACE = ["key", "i", "j"]


def in_blocks(members: DataFrame, node: str, across: bool = True) -> DataFrame:
    """Deals the rows of ``members`` (``key``, the group's size ``members``, and ``node``) out so that every two
    members of a group meet in one run of rows with the same ``key``, ``i`` and ``j``.

    A group of up to ``BLOCK`` rows is one run.  A larger one is cut into blocks by hash, and each pair
    of blocks is a run: the work is split over tasks, and none holds more than two blocks.  Without
    ``across``, each block is a run of its own, and no row is copied.
    """
    blocks = F.expr(f"cast(ceil(members / {BLOCK}) as int)")
    return (
        members.withColumn("block", F.pmod(F.hash(node), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)) if across else F.col("block"))
        .withColumn("i", F.least("block", "_other")).withColumn("j", F.greatest("block", "_other"))
        .drop("_other", "members")
        .repartition(*PLACE).sortWithinPartitions(*PLACE)
    )


def runs(batches) -> Iterator[pa.Table]:
    """The runs of rows that ``in_blocks`` made, one table each."""
    held = []
    for batch in batches:
        marks = [batch.column(c).to_numpy() for c in PLACE]
        cuts = (np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks], axis=0)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            piece = batch.slice(start, end - start)
            if held and any(held[-1].column(c)[0] != piece.column(c)[0] for c in PLACE):
                yield pa.Table.from_batches(held)
                held = []
            held.append(piece)
    if held:
        yield pa.Table.from_batches(held)
