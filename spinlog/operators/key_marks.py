"""Finding the few rows whose key is among given ones, without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are marked in a bitmap of 2 ** MARK_BITS bits, 8 MB at most, however many they
#: are. With more keys, more of the other rows are taken for marked ones.
MARK_BITS = 26


def part_by_marks(rows: DataFrame, hashes: DataFrame, key: str, bits: int = MARK_BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``hashes``, and those whose key is not.

    Both keys are 64-bit hashes; ``hashes`` has one column and may repeat. The first
    part has all rows with such a key and a few others, so it needs an exact join.
    A NULL key is among none."""
    place = lambda column: F.shiftrightunsigned(column, 64 - bits)
    places = hashes.select(place(F.col(hashes.columns[0])).alias("_place"))
    words = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, int(_place & 63))")).alias("_marks"))
    looked_up = rows.withColumn("_place", place(F.col(key))).join(F.broadcast(words), F.shiftright("_place", 6) == F.col("_word"), "left")
    marked = F.expr("coalesce(shiftright(_marks, int(_place & 63)) & 1 = 1, false)")
    return looked_up.where(marked).select(*rows.columns), looked_up.where(~marked).select(*rows.columns)
