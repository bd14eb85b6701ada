"""Bounded samples that no single task has to gather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def bounded_sample(rows: DataFrame, most: int, *by: str) -> DataFrame:
    """At most ``most`` of ``rows``; all where there are no more.

    A hash of the columns ``by`` deals the rows to buckets, and whole buckets are
    taken while they fit. So rows that are equal in ``by`` are taken or left
    together, and the choice is the same in every run. Only the sizes of the
    buckets reach the driver. ``rows`` is computed twice.
    """
    bucket = F.pmod(F.xxhash64(*by), F.lit(BUCKETS)).cast("int")
    taken, left, all_fit = [], most, True
    for row in rows.groupBy(bucket.alias("bucket")).count().orderBy("bucket").collect():
        if row["count"] <= left:
            taken.append(row.bucket)
            left -= row["count"]
        else:
            all_fit = False
    return rows if all_fit else rows.where(bucket.isin(taken))
