"""Finding the stored rows that a batch may match, without a shuffle.

The keys of a batch are hashed into a bitmap. A stored row whose bit is not set
matches no key of the batch for certain, so it can skip the join. A few others
have their bit set by chance and go through the join, which decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.schemas import KEY

#: Bits per key: about one row in twelve that matches nothing passes by chance.
BITS_PER_KEY = 12
#: Spark's bitmap functions keep so many bits, 4 KB, in a row.
BUCKET_BITS = 32_768
#: Rows of a bitmap that may be broadcast: 64 MB.
MOST_BUCKETS = 16_384


def _bit(bits: int):
    """The bit of a row's key, from 1 to `bits`."""
    return F.pmod(F.xxhash64(*KEY), F.lit(bits)) + 1


def may_match(stored: DataFrame, batch: DataFrame, keys: int) -> DataFrame | None:
    """`stored` with a column `_may_match`, false only for rows whose key is none
    of the `keys` keys of `batch`. None if the bitmap would be too large to
    broadcast."""
    buckets = -(-keys * BITS_PER_KEY // BUCKET_BITS)
    if buckets > MOST_BUCKETS:
        return None
    bit = _bit(buckets * BUCKET_BITS)
    bitmap = batch.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bitmap"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, F.pmod(at, F.lit(8)).cast("int")).bitwiseAND(F.lit(1)) == 1
    joined = stored.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "_bucket", "left")
    return joined.withColumn("_may_match", F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bitmap")
