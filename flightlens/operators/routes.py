"""Usual routes: flights grouped by the map cells that they cross."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import defaults
from flightlens.operators.filters import within_capture
from flightlens.operators.sessions import _bucket, flight_rows, numbered_buckets

#: Ways that are looked at together for new leaders.
BLOCK = 500
#: Pairs of a way and a leader that a task compares at a time.
PAIRS = 1 << 20


def flight_cells(positions: DataFrame, cells_per_degree: int = 20, gap_s: int = defaults.GAP_S) -> DataFrame:
    """(callsign, flight_seq, cells): the distinct map cells of each flight inside
    the captured area, in order. Flights that never enter it are left out."""
    cell = F.struct(*[F.floor(F.col(c) * float(cells_per_degree)).cast("int").alias(c) for c in ("lat", "lon")])
    cells = within_capture(flight_rows(positions)).select("callsign", _bucket(gap_s).alias("bucket"), cell.alias("cell")).distinct()
    numbers = numbered_buckets(positions, gap_s).select("callsign", "bucket", "flight_seq")
    # a cell is one number: bands of latitude, then the place inside the band
    number = (F.col("cell.lat") + 90 * cells_per_degree) * (400 * cells_per_degree) + F.col("cell.lon") + 180 * cells_per_degree
    return cells.join(numbers, ["callsign", "bucket"]).groupBy("callsign", "flight_seq").agg(
        F.array_sort(F.collect_set(number)).alias("cells"))


def _new_leaders(block: list, least: float) -> list:
    """The ways of a ranked block that no earlier leader of the block resembles."""
    leaders = []
    for row in block:
        cells = set(row.cells)
        if all(len(cells & other) / len(cells | other) < least for other, _ in leaders):
            leaders.append((cells, row))
    return [row for _, row in leaders]


def _held_cells(flat: np.ndarray, sizes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A row for each set of cells, with 1 for those of the sorted ``known`` in it."""
    held = np.zeros((len(sizes), len(known)), np.float32)
    place = np.minimum(np.searchsorted(known, flat), len(known) - 1)
    found = known[place] == flat
    held[np.repeat(np.arange(len(sizes)), sizes)[found], place[found]] = 1
    return held


def _with_leader(ways: DataFrame, leaders: list[list[int]]) -> DataFrame:
    """``ways`` with the place of the leader most similar to each, the first of
    equal ones, and the similarity. Shared cells are counted for many pairs at once."""
    shared = ways.sparkSession.sparkContext.broadcast((np.array([c for cells in leaders for c in cells], np.int64), np.array([len(cells) for cells in leaders], np.int64)))
    names = [*ways.columns, "leader", "similarity"]

    def match(batches):
        flat, sizes = shared.value
        known = np.unique(flat)
        held, rows = _held_cells(flat, sizes, known).T, max(1, PAIRS // max(1, len(sizes)))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                cells = part.column("cells")
                own = cells.value_lengths().to_numpy()
                both = _held_cells(cells.flatten().to_numpy(), own, known) @ held
                similarity = both / (own[:, None] + sizes - both).astype(np.float64)
                best = similarity.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best), pa.array(similarity[np.arange(len(best)), best])], names=names)

    return ways.mapInArrow(match, T.StructType([*ways.schema, T.StructField("leader", T.LongType()), T.StructField("similarity", T.DoubleType())]))


def common_routes(positions: DataFrame, least: float = 0.6, cells_per_degree: int = 20, gap_s: int = defaults.GAP_S) -> DataFrame:
    """The route that each flight follows, named by the flight that leads it.

    Two flights are as similar as the share of their cells that both cross. Ways
    (sets of cells) are ranked by how many flights took them; a way leads a route
    unless it resembles an earlier leader by ``least`` or more. Each flight then
    joins the most similar leader, the higher-ranked one if equal.

    Flights with the same cells are one way, so a busy route costs no more than a
    rare one. Leaders are found in blocks of ranked ways. Only ways that resemble
    no leader yet are looked at again, and few are left after the first blocks.
    A block and the leaders reach the driver; pairs of flights are never formed.
    """
    flights = flight_cells(positions, cells_per_degree, gap_s).checkpoint()
    ways = flights.groupBy("cells").agg(F.count("*").alias("flights"), F.min(F.struct("callsign", "flight_seq")).alias("head")).checkpoint()
    leaders, free = [], ways
    while block := free.orderBy(F.desc("flights"), "head").limit(BLOCK).collect():
        new = _new_leaders(block, least)
        leaders += new
        free = _with_leader(free, [row.cells for row in new]).where(F.col("similarity") < least).select(*ways.columns).checkpoint()
    heads = [(i, row["head"].callsign, row["head"].flight_seq) for i, row in enumerate(leaders)]
    named = ways.sparkSession.createDataFrame(heads, "leader long, route_callsign string, route_seq long")
    matched = _with_leader(ways.select("cells"), [row.cells for row in leaders]).join(F.broadcast(named), "leader")
    return flights.join(matched, "cells").select("callsign", "flight_seq", "route_callsign", "route_seq", "similarity")
