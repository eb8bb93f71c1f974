"""Random partners without a global sort.

Rows are dealt into buckets of a bounded size by a seeded hash of their key. Within a
bucket they stand in a ring, in the order of another hash, and each row is given the next one.
So every row is given away exactly once, and neither order nor partitioning matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import seeded_hash


def with_partner(df: DataFrame, key: Sequence[str], columns: Sequence[str], seed: int | str, by: Sequence[str] = (), name: str = "partner",
                 rows: int | None = None, bucket: int = 20_000) -> DataFrame:
    """Add a struct ``name`` with ``columns`` of another row of the same ``by``; a row alone in its bucket gets itself.

    ``key`` must be unique. ``rows`` is the size of the table, counted if not given.
    """
    buckets = max(1, -(-(df.count() if rows is None else rows) // bucket))
    deal = F.pmod(seeded_hash(f"{seed}-bucket", *key), F.lit(buckets))
    ring = Window.partitionBy(*by, deal).orderBy(seeded_hash(f"{seed}-place", *key), *key)
    value = F.struct(*columns)
    return df.withColumn(name, F.coalesce(F.lead(value).over(ring), F.first(value).over(ring)))
