"""Leaving out rows before a shuffle that a later join would drop anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each bitmap holds 32,768 bits in 4 kB, so that the table of them never exceeds 8 MB.
BITMAPS = 2048


def maybe_among(rows: DataFrame, hashed: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose 64-bit hash in column ``hashed`` may be in the only column of ``wanted``.

    None that is gets lost; a few others stay, so an exact join has to follow.  Hashes set bits in a
    table of bitmaps, which has a fixed size and is broadcast.  With many more than its 67 million
    bits wanted, most rows stay, which costs time but no rows.  A null hash is never among them.
    """
    # Bits are numbered from 1, where the first bitmap begins.
    place = F.pmod(F.col(hashed), F.lit(BITMAPS * 32768)) + 1
    bits = F.pmod(F.col(wanted.columns[0]), F.lit(BITMAPS * 32768)) + 1
    maps = (wanted.select(F.bitmap_bucket_number(bits).alias("_map"), F.bitmap_bit_position(bits).alias("_bit"))
            .where("_map is not null").groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    placed = rows.select(F.struct("*").alias("_row"), F.bitmap_bucket_number(place).alias("_map"),
                         F.bitmap_bit_position(place).alias("_bit"))
    is_set = "shiftright(cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), cast(_bit % 8 as int)) & 1 = 1"
    return placed.join(F.broadcast(maps), "_map").where(is_set).select("_row.*")
