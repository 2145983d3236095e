"""Repeatable, partition-independent hashes of payment ids.

A holdout split or a row cap that depends on ``randomSplit`` or on partition
order changes when the data is repartitioned or a task is retried. Hashing
the id's decimal text with MD5 gives the same answer everywhere, including in
other engines that implement MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_md5(tx_id: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of the id's decimal text."""
    col = F.col(tx_id) if isinstance(tx_id, str) else tx_id
    return F.md5(col.cast("string"))


def id_bucket(tx_id: Column | str, buckets: int = 100) -> Column:
    """First 8 hex digits of the id's MD5 as an unsigned integer, modulo ``buckets``."""
    head = F.substring(id_md5(tx_id), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(buckets))
