"""Join helper for keys that are often NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that rows with a NULL key are spread over.
NULL_PARTS = 256


def left_join_nullable_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread_by: str) -> DataFrame:
    """Left equi-join where many left rows may have a NULL key.

    Such rows match nothing. If the join shuffles, a second key taken from the column
    ``spread_by`` keeps them from piling into one partition.
    """
    part = F.when(left[left_key].isNull(), F.pmod(F.xxhash64(left[spread_by]), F.lit(NULL_PARTS))).otherwise(F.lit(0))
    keyed = right.withColumn("_part", F.lit(0).cast("long"))
    return left.join(keyed, (left[left_key] == keyed[right_key]) & (part == keyed["_part"]), "left").drop("_part")
