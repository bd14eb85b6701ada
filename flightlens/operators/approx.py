"""Bounded-memory estimates for histories too large to count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.functions.times import utc_day, utc_hour
from flightlens.operators.reports import _ranked


def approx_quantiles(values: DataFrame, column: str, quantiles=defaults.QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """One row per quantile ``q`` with a value of ``column`` whose rank is
    within ``1/accuracy`` of ``q·n``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task and
    merges them, so memory is bounded by ``accuracy``, not by ``n``.  No
    rows when there are no values.
    """
    qs = [float(q) for q in quantiles]
    est = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]), accuracy).alias("est"))
    return (est.where(F.col("est").isNotNull())
            .select(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("est").alias(column))
                    .alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.q").alias("q"), F.col(f"z.{column}").cast("double").alias(column)))


def approx_median_per_day(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of flights per active day (0.0 with no flights)
    and the exact number of active days."""
    return daily.agg(
        F.coalesce(F.percentile_approx("flights", 0.5, accuracy).cast("double"),
                   F.lit(0.0)).alias("median_per_day"),
        F.count(F.lit(1)).alias("days"))


def approx_daily_aircraft_hours(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (icao, UTC hour) pairs per UTC day.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across tasks in
    fixed memory per day; ``rsd`` is the relative standard deviation.  The
    set of days is exact, and a day whose rows all lack icao shows 0.
    """
    pair = F.concat_ws("|", F.col("icao"), utc_hour("ts").cast("string"))
    pair = F.when(F.col("icao").isNotNull(), pair)
    return (positions.where(F.col("ts").isNotNull())
            .groupBy(utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct(pair, rsd).cast("double").alias("est_flights"))
            .orderBy("day"))


def aircraft_summaries(positions: DataFrame) -> DataFrame:
    """(day, aircraft): a sketch of the aircraft seen on each UTC day, of at most
    some kilobytes. A day's sketch depends on that day's reports alone."""
    return (positions.where(F.col("icao").isNotNull() & F.col("ts").isNotNull())
            .groupBy(utc_day("ts").alias("day")).agg(F.hll_sketch_agg("icao", 14).alias("aircraft")))


def rolling_aircraft(summaries: DataFrame, periods=(1, 7, 28)) -> DataFrame:
    """Estimated distinct aircraft over the ``periods`` of days that end with each
    day of ``summaries``, as columns ``aircraft_<n>d``.

    Each day's sketch is handed to the days whose periods it lies in, so the work
    grows with the days, not with the reports.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("back")
    dealt = summaries.select(F.to_date("day").alias("seen"), "aircraft", back)
    dealt = dealt.select(F.date_format(F.date_add("seen", F.col("back")), "yyyy-MM-dd").alias("day"), "back", "aircraft")
    return dealt.groupBy("day").agg(F.min("back").alias("nearest"), *[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("aircraft")))).cast("double").alias(f"aircraft_{n}d")
        for n in periods]).where("nearest = 0").drop("nearest")


def approx_top_callsigns(flights: DataFrame, n: int = defaults.TOP_N, tracked: int = 10_000) -> DataFrame:
    """Top ``n`` callsigns by estimated flights, ties by callsign.

    ``approx_top_k`` keeps at most ``tracked`` counters per task, however many
    callsigns there are; an estimate is off by a few flights in ``tracked``.
    """
    # more than n are asked for, so that ties at the end are cut by callsign
    top = flights.agg(F.expr(f"approx_top_k(callsign, {min(10 * n, tracked)}, {tracked})").alias("top"))
    top = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("callsign"), F.col("t.count").alias("est_flights"))
    return _ranked(top, [F.col("est_flights").desc(), F.col("callsign").asc()], n).select("rank", "callsign", "est_flights")


def sample_pairs(pairs: DataFrame, fraction: float = 0.01, seed=None) -> DataFrame:
    """Keep each pair independently with probability ``fraction`` (Bernoulli)."""
    return pairs.sample(withReplacement=False, fraction=float(fraction), seed=seed)
