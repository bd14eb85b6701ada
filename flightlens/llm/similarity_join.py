"""N-gram Jaccard join: documents whose word n-gram sets are nearly the same.

1. The sets' tokens get one order for the whole table, rare ones first. A
   fixed-size table of counters over all n-grams estimates how common each is.
2. Two sets that reach the threshold share a token among the first few of
   both. Only these prefixes are joined, with length and position filters. In
   place of a suffix filter, a 256-bit parity signature of the whole set bounds
   the difference of a pair. Documents with equal sets take part once.
3. Each surviving pair is verified once, on the whole sets.

A crowd of near copies would give a pair for every two of them. So the members
of a prefix token's group are first held against one of them; then only pairs
that are still in different components are joined. No link between components
is lost, and none inside one is needed.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.components import connected_components
from flightlens.llm.text import bounds, hash_words, map_texts, mix, space_words

N = 3
PERCENT = 90
COUNTERS = 1 << 20
SLICES = 64
#: Rows of ids that may be sent to every executor; more are shuffled.
BROADCAST_IDS = 2_000_000
#: Texts that one task compares with the same text.
COMPARED = 1000

PROFILE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
    T.StructField("signature", T.ArrayType(T.LongType())), T.StructField("prefix", T.ArrayType(T.LongType())),
])


def _shingles(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Hashes of each text's word n-grams; a shorter text is one n-gram."""
    words = [space_words(t) for t in texts]
    at = bounds(words).tolist()
    hashed = hash_words([w for own in words for w in own])
    whole = np.zeros(max(0, len(hashed) - n + 1), np.uint64)
    for k in range(n):
        whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + hashed[k:len(hashed) - n + 1 + k])
    out = []
    for start, end in zip(at, at[1:]):
        if end - start >= n:
            out.append(whole[start:end - n + 1])
        else:
            one = np.zeros(min(1, end - start), np.uint64)
            for k in range(start, end):
                one = mix(one * np.uint64(0x9E3779B97F4A7C15) + hashed[k] + np.uint64(1))
            out.append(one)
    return out


def _common(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """How often the n-grams of each counter occur in the table, on a log scale
    of 16 bits. Tasks count into their own table; slices of it are added up."""
    width = COUNTERS // SLICES

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found = _shingles(batch.column(0).cast(pa.binary()).to_pylist(), n)
            np.add.at(total, np.concatenate([*found, np.zeros(0, np.uint64)]).astype(np.int64) & (COUNTERS - 1), 1)
        parts = [zlib.compress(p.tobytes(), 1) for p in total.reshape(SLICES, width)]
        salt = np.random.default_rng(total[:64].sum()).integers(0, 256)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()),
                                          "salt": pa.array([salt] * SLICES, pa.int32()),
                                          "counts": pa.array(parts, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(c.as_py()), np.int64) for c in table.column("counts"))
        return pa.table({"slice": table.column("slice")[:1], "salt": table.column("salt")[:1],
                         "counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    kind = "slice int, salt int, counts binary"
    parts = docs.select(text).mapInArrow(count, kind).groupBy("slice", "salt").applyInArrow(add, kind)
    parts = parts.groupBy("slice").applyInArrow(add, kind).collect()
    total = np.zeros((SLICES, width), np.int64)
    for row in parts:
        total[row["slice"]] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return (np.log2(total.ravel() + 1) * 1000).astype(np.uint16)


def _ordered_sets(texts: list[bytes | None], n: int, common: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct n-grams as 64-bit tokens that sort rare ones first."""
    found = _shingles(texts, n)
    at = bounds(found).tolist()
    flat = np.concatenate([*found, np.zeros(0, np.uint64)])
    flat = (common[flat.astype(np.int64) & (len(common) - 1)].astype(np.uint64) << np.uint64(47)) | (flat >> np.uint64(17))
    return [np.unique(flat[start:end]) for start, end in zip(at, at[1:])]


def _profiles(docs: DataFrame, text: str, n: int, percent: int, common, keep: list[str]) -> DataFrame:
    """Per document its set's size, digest, parity signature and prefix."""
    def start():
        def work(texts):
            sets = _ordered_sets(texts, n, common.value)
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            signs = []
            for s in sets:
                odd = np.bincount((s & np.uint64(255)).astype(np.int64), minlength=256) & 1
                signs.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            prefixes = [s[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) for s in sets]
            return [sizes, keys, signs, prefixes]
        return work

    return map_texts(docs, PROFILE, start, text, keep)


def _places_allow(percent: int) -> Column:
    """Whether x and y, which share a prefix token, can be linked by their sizes
    and by what is left after the token's places. The first shared token of a
    linked pair always passes."""
    least = F.ceil(F.lit(percent) * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & (F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= least))


def _signatures_allow(percent: int) -> Column:
    """Whether x and y can be linked by the difference that their signatures show."""
    both = F.col("x.n") + F.col("y.n")
    least = F.ceil(F.lit(percent) * both / F.lit(100 + percent))
    differ = sum(F.bit_count(F.col("x.signature")[i].bitwiseXOR(F.col("y.signature")[i])) for i in range(4))
    return differ <= both - 2 * least


def _matched(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with ``ids`` on ``__id``, without moving the rows if the ids are few."""
    ids = ids.checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "__id", how)


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    every = len(np.union1d(x, y))
    return 100 * (len(x) + len(y) - every) >= percent * every > 0


def _verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold. The texts of all a
    travel to their b, compressed: they take a fraction of the space of their sets."""
    turn = F.row_number().over(Window.partitionBy("b").orderBy("a"))
    pairs = pairs.select("a", "b", F.floor(turn / COMPARED).alias("part"))
    moves = pairs.select(F.col("a").alias("__id"), "b", "part").union(pairs.select("b", "b", "part").distinct())
    packed = map_texts(_matched(docs, moves, "inner"), T.StructType([T.StructField("packed", T.BinaryType())]),
                       lambda: lambda texts: [[zlib.compress(t or b"", 6) for t in texts]], "__text", ["__id", "b", "part"])

    def compare(batches):
        group, heads = None, {}
        for batch in batches:
            good = []
            for a, b, part, text in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (b, part):
                    group, heads = (b, part), {}
                linked = False
                if a != b or text not in heads:
                    own = np.unique(_shingles([zlib.decompress(text)], n)[0])
                    if a == b:
                        heads[text] = own
                    else:
                        linked = any(_alike(own, head, percent) for head in heads.values())
                good.append(linked)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (packed.repartition("b", "part").sortWithinPartitions("b", "part", F.col("__id") != F.col("b"))
            .mapInArrow(compare, "a long, b long"))


def _shared(tokens: DataFrame) -> DataFrame:
    """The rows whose ``token`` others have too, and how many ``members`` it has.
    They are counted where they are gathered, so each row is shuffled once."""
    return tokens.withColumn("members", F.count("*").over(Window.partitionBy("token"))).where("members > 1")


def _member(row: str) -> Column:
    """A set's id, size and the token's place in it; ``at`` holds the last two in one number."""
    at = F.col(f"{row}at")
    return F.struct(F.col(f"{row}id").alias("id"), F.shiftright(at, 32).alias("n"),
                    at.bitwiseAND(F.lit((1 << 32) - 1)).alias("place"))


def _groups(tokens: DataFrame, percent: int) -> DataFrame:
    """(group, id, at, members, head) from (token, id, at): sets of like size that
    share a token. ``head`` is the group's smallest id if the set may be linked
    with it. All of this happens where a token's rows are gathered."""
    # linked sets differ in size by less than the step between bands, so they meet in their own band or the next
    band = F.floor(F.log(F.shiftright("at", 32)) / F.log(F.lit(100 / percent)))
    rows = _shared(tokens).select("token", "id", "at", F.explode(F.array(band, band + 1)).alias("band"))
    group = Window.partitionBy("token", "band")
    rows = rows.select("*", F.count("*").over(group).alias("members"), F.min(F.struct("id", "at")).over(group).alias("low"))
    head = F.when((F.col("x.id") != F.col("y.id")) & _places_allow(percent), F.col("y.id"))
    return (rows.where("members > 1").withColumns({"x": _member(""), "y": _member("low.")})
            .select(F.xxhash64("token", "band").alias("group"), "id", "at", "members", head.alias("head"))
            .where("members > 2 or head is not null"))


def _apart(members: DataFrame) -> DataFrame:
    """The ``members`` of groups that lie in several components, with the ``main``
    one, which has most of them. The rows are shuffled once, by group."""
    whole, own = Window.partitionBy("group"), Window.partitionBy("group", "component")
    return (members.withColumns({"low": F.min("component").over(whole), "high": F.max("component").over(whole)})
            .where("low <> high").drop("low", "high").withColumn("size", F.count("*").over(own))
            .withColumn("main", F.max(F.struct("size", "component")).over(whole)["component"]).drop("size"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = N,
                      percent: int = PERCENT) -> DataFrame:
    """(``doc_id``, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of word
    ``n``-grams is at least ``percent`` / 100; a component is named by its
    smallest id. A null or wordless text has an empty set and is linked with
    nothing; one of fewer than ``n`` words is a single n-gram. Ids are integers
    and name one text each; a row with a null id is a component without a name.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(doc_id).cast("long").alias("__id"), F.col(text).alias("__text"))
    common = context.broadcast(_common(docs, "__text", n))
    profiles = _profiles(docs, "__text", n, percent, common, ["__id"]).checkpoint()
    filled = profiles.where("n_shingles > 0 and __id is not null")
    sets = filled.groupBy("set_key").agg(F.min("__id").alias("id"))
    copies = filled.select("__id").join(sets.select(F.col("id").alias("__id")), "__id", "left_anti").distinct()
    first = _matched(filled, copies, "left_anti").withColumnsRenamed({"__id": "id", "n_shingles": "n"})
    signed = first.select("id", "n", "signature")
    # size and place travel in one number; most tokens have one member and end here
    tokens = first.select("id", "n", F.posexplode("prefix").alias("place", "token"))
    tokens = tokens.select("token", "id", F.shiftleft("n", 32).bitwiseOR(F.col("place")).alias("at"))
    tokens = _groups(tokens, percent).checkpoint()

    # each member of a token's group against one of them; signatures travel only to these pairs
    pairs = (tokens.where("head is not null").groupBy(F.col("id").alias("a")).agg(F.collect_set("head").alias("heads"))
             .select("a", F.explode("heads").alias("b")))
    pairs = (pairs.join(signed.alias("x"), F.col("a") == F.col("x.id")).join(signed.alias("y"), F.col("b") == F.col("y.id"))
             .where(_signatures_allow(percent)).select("a", "b").distinct().checkpoint())
    links = _verified(docs, pairs, n, percent).checkpoint()

    # what is still apart: those outside a group's largest component against all
    # others; a group of two has had its only pair
    found = connected_components(links)
    nodes = signed.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "signature", F.coalesce("component", "id").alias("component"))
    apart = _apart(tokens.where("members > 2").select("group", "id", "at").join(nodes, "id"))
    apart = apart.withColumn("own", _member("")).select("group", "own.*", "signature", "component", "main")
    pairs = (apart.where("component <> main").alias("x").join(apart.alias("y"), "group")
             .where((F.col("x.component") != F.col("y.component"))
                    & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                    & _places_allow(percent) & _signatures_allow(percent))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct().checkpoint())
    links = links.union(_verified(docs, pairs, n, percent))
    found = connected_components(links)

    named = sets.join(found, sets.id == found.node, "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return (profiles.select("__id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(named, "set_key", "left")
            .select(F.col("__id").alias(doc_id), "n_shingles", F.coalesce("component_id", "__id").alias("component_id")))
