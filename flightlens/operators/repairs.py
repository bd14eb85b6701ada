"""Repairs of the stored history, and the difference between two versions of it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens import defaults


def recover_callsigns(positions: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """``positions`` in which a row without a callsign takes the one that its
    aircraft used nearest in time, at most ``gap_s`` away.

    Of two equally near callsigns the earlier wins, of two at the same second the
    first by code point. Rows without an aircraft or a time stay as they are, and
    recovered callsigns aren't passed on.

    An aircraft's reports are searched inside buckets of ``gap_s``. What lies
    beyond a bucket's edge comes from one summary row for each bucket, so an
    aircraft that reports all day is spread over its active hours. Search and
    summaries share one shuffle, in which only rows without a callsign are whole.
    """
    lacks = F.coalesce(F.col("callsign"), F.lit("")) == ""
    bucket = F.floor(F.col("ts") / int(gap_s))
    searched = (F.col("icao") != "") & bucket.isNotNull()
    inside = Window.partitionBy("icao", "bucket").orderBy("ts")
    reports = positions.where(searched).select(
        "icao", "ts", bucket.alias("bucket"), F.when(~lacks, F.col("callsign")).alias("used"), F.when(lacks, F.struct("*")).alias("open"))
    reports = reports.withColumn("used", F.min("used").over(inside.rangeBetween(Window.currentRow, Window.currentRow)))
    reports = reports.withColumn("named", F.when(F.col("used").isNotNull(), F.struct("ts", "used")))
    edges = reports.groupBy("icao", "bucket").agg(
        F.min("named").alias("first"), F.max("named").alias("last"), F.max(F.col("open").isNotNull()).alias("asked"))
    edges = edges.select("icao", "bucket", "asked", F.expr("lag(last) ignore nulls over (partition by icao order by bucket)").alias("earlier"),
                         F.expr("lead(first) ignore nulls over (partition by icao order by bucket)").alias("later")).where("asked")
    found = reports.select(
        "icao", "ts", "bucket", "open", F.last("named", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.expr("lead(named) ignore nulls over (partition by icao, bucket order by ts)").alias("after")).where("open is not null").join(edges, ["icao", "bucket"])
    near = [F.when(F.abs(F.col("ts") - c.ts) <= int(gap_s), F.struct(F.abs(F.col("ts") - c.ts).alias("away"), c.ts.alias("ts"), c.used.alias("used")))
            for c in (F.coalesce("before", "earlier"), F.coalesce("after", "later"))]
    filled = found.select(F.least(*near).used.alias("recovered"), "open.*").withColumn("callsign", F.coalesce("recovered", "callsign"))
    return positions.where(~F.coalesce(searched & lacks, F.lit(False))).unionByName(filled.drop("recovered"))


def compare_versions(stored: DataFrame, repaired: DataFrame, key: str = "id") -> DataFrame:
    """(``key``, change, changed_columns) for every row that two versions of a
    table don't share: 'removed', 'added' or 'changed', with the names of the
    columns that differ.

    ``key`` names a row in each version. NULL equals only NULL, NaN equals NaN and
    -0.0 equals 0.0. Both versions have the same columns.
    """
    names = sorted(c for c in stored.columns if c != key)
    old = stored.select(F.col(key).alias("old_key"), F.struct(*names).alias("old"))
    new = repaired.select(F.col(key).alias("new_key"), F.struct(*names).alias("new"))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in names]))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full_outer").select(
        F.coalesce("old_key", "new_key").alias(key), change.alias("change"), differ.alias("changed_columns"))
    return both.where("change <> 'changed' or size(changed_columns) > 0").withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))
