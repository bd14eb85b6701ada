"""Fixed-width histograms computed on the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, column: str, width: float) -> DataFrame:
    """Count values per bin ``bin_lo = floor(v / width) * width``.

    A value on an edge falls in the higher bin; negative values fall in
    bins below zero.  NULL values are skipped; only non-empty bins appear.
    """
    v = F.col(column)
    lo = (F.floor(v / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return (values.where(v.isNotNull()).groupBy(lo.alias("bin_lo"))
            .agg(F.count(F.lit(1)).alias("flights")).orderBy("bin_lo"))
