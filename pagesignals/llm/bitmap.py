"""A bitmap of hashed keys that drops most rows a join wouldn't match, before the join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap at any input size: 2 MB.
FILTER_BITS = 1 << 24


def likely_among(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """All rows whose ``columns`` occur in ``keys``, and a few others.

    Join the result with ``keys`` by an inner join: the optimizer would move a
    semi-join below the bitmap.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    bit = F.bitmap_bit_position(slot)
    bitmap = keys.select(F.bitmap_bucket_number(slot).alias("_bucket"), bit.alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "_bucket")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_bucket", "_bits")
