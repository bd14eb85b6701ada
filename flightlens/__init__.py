"""flightlens: aircraft-position analytics on Apache Spark.

The library turns landed ADS-B feed snapshots into a position history and
answers the traffic reports built on it (flights per day, weekday-by-hour
heatmaps, summaries, top callsigns, speed and altitude samples, recent
tracks).  Every operator is a ``DataFrame -> DataFrame`` function made of
built-in Spark expressions, so Catalyst prunes, pushes down and code-generates
the whole plan.
"""

__version__ = "0.1.0"
