"""Order-independent digest of a group of strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, sha2, struct, xxhash64

_LANES = 3


def multiset_digest(text: Column | str) -> Column:
    """Return an aggregate digest that is equal for groups with the same multiset of strings.

    Each string's SHA-256 is hashed into three 64-bit values, which are summed per group. The sums are partially
    aggregated before the shuffle, so large groups are never collected or sorted. Collision probability is negligible.
    """
    digest = sha2(text, 256)
    sums = (
        F.sum(xxhash64(lit(lane), digest).cast("decimal(28, 0)"))
        for lane in range(_LANES)
    )
    return struct(
        count("*").alias("text_count"),
        *(total.alias(f"sum{i}") for i, total in enumerate(sums)),
    )
