"""Bounded samples of rows that do not depend on how the rows are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_by_hash(df: DataFrame, key: str, n: int, *ties: str) -> DataFrame:
    """At most ``n`` rows of ``df``, those of lowest hash of ``key``, in this order; then by ``ties``.

    Rows above a hash that about twice as many rows stay below are left out first, so that all
    tasks together send about 2 ``n`` rows, not ``n`` each. Many equal keys can make that too
    few; then more are let through.
    """
    h, total = F.xxhash64(key), df.count()
    share = 2 * n / max(total, 1)
    while share < 1:
        some = df.where(h < int(-(1 << 63) + share * (1 << 64)))
        if some.limit(n).count() == n:
            return some.orderBy(h, *ties).limit(n)
        share *= 8
    return df.orderBy(h, *ties).limit(n)
