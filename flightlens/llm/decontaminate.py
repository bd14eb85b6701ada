"""Find benchmark passages in training documents with an FM-index per shard.

Each task cuts its documents into shards, indexes a shard's words and searches
all benchmark windows backwards through the index. Documents are not shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.fm_index import FMIndex
from flightlens.llm.text import alnum_words, bounds, map_texts, per_document

WINDOW = 13
SHARD_BYTES = 8 << 20
#: Words of benchmark text sent to the executors in one broadcast.
BLOCK_WORDS = 2_000_000

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("n_items", T.LongType()), T.StructField("items_sha256", T.StringType()),
    T.StructField("contaminated", T.BooleanType()),
    T.StructField("removal_spans", T.ArrayType(T.ArrayType(T.LongType()))),
])


class Phrases:
    """Distinct windows of some benchmark items, as symbols of their own vocabulary."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for i in range(max(1, len(ids) - window + 1)):
                owners.setdefault(tuple(ids[i:i + window]), set()).update([item] if item is not None else [])
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners])
        self.matrix = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.matrix, owners):
            row[window - len(phrase):] = phrase


def _phrase_blocks(benchmark: DataFrame, text: str, item: str, window: int,
                   block_words: int) -> Iterator[Phrases]:
    held, size = [], 0
    rows = benchmark.select(benchmark[item].cast("string").alias("i"), benchmark[text].cast("binary").alias("t"))
    for row in rows.toLocalIterator():
        words = alnum_words(bytes(row.t)) if row.t is not None else []
        if words:
            held.append((row.i, words))
            size += len(words)
        if size >= block_words:
            yield Phrases(held, window)
            held, size = [], 0
    if held:
        yield Phrases(held, window)


def _search(phrases: Phrases, words: list[list[bytes]], at: np.ndarray,
            hit: np.ndarray, items: list[set[str]]) -> None:
    """Mark in ``hit`` every word inside an occurring window; add the items to
    their documents' sets. A window holds benchmark words only, so the index
    covers the stretches of such words that are long enough for a window."""
    get = phrases.vocabulary.get
    symbols = np.zeros(at[-1] + len(words) + 1, np.int64)  # a zero before each document and at the end
    starts = at[:-1] + np.arange(1, len(words) + 1)
    for start, own in zip(starts.tolist(), words):
        symbols[start:start + len(own)] = [get(w, 0) for w in own]
    edge = np.flatnonzero(symbols == 0)
    run = np.diff(edge) - 1
    long = run >= phrases.lengths.min()
    change = np.zeros(len(symbols) + 1, np.int64)
    change[edge[:-1][long]] += 1
    change[edge[:-1][long] + run[long] + 1] -= 1
    origin = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    if not len(origin):
        return
    index = FMIndex(symbols[origin], len(phrases.vocabulary))
    low, high = index.search(phrases.matrix, phrases.lengths)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    found = origin[index.locate(rows)]
    doc = np.searchsorted(starts, found, side="right") - 1
    first = found - doc - 1
    cover = np.zeros(len(hit) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + phrases.lengths[which], -1)
    hit |= np.cumsum(cover)[:-1] > 0
    for d, w in np.unique(np.stack((doc, which)), axis=1).T.tolist():
        items[d] |= phrases.owners[w]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       benchmark_text: str = "text", window: int = WINDOW, keep: list[str] | None = None,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with what each shares with the benchmark.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one. ``n_hit`` counts the words inside occurring windows,
    ``removal_spans`` holds them as merged [start, end) word ranges, and
    ``contaminated`` says that they make up at least a twentieth of the text.
    Null or wordless texts have no words and no hits; items without words are
    never found; items with a null id mark words but are not counted. Repeated
    items count once. The benchmark is sent to the executors in blocks of
    ``block_words`` words, so it may be of any size.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(p) for p in _phrase_blocks(benchmark, benchmark_text, item, window, block_words)]

    def start():
        def work(texts):
            words = [alnum_words(t) for t in texts]
            at = bounds(words)
            hit = np.zeros(at[-1], bool)
            items: list[set[str]] = [set() for _ in texts]
            for block in blocks:
                _search(block.value, words, at, hit, items)
            n_words, n_hit = np.diff(at), per_document(hit, at)
            spans = [[] for _ in texts]
            for d in np.flatnonzero(n_hit).tolist():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[at[d]:at[d + 1]].astype(np.int8), [0]))))
                spans[d] = edges.reshape(-1, 2).tolist()
            digest = [hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items]
            return [n_words, n_hit, [len(i) for i in items], digest, (n_hit > 0) & (20 * n_hit >= n_words), spans]
        return work

    return map_texts(docs, RESULT, start, text, keep, SHARD_BYTES)


def without_words(text: str, spans: str) -> Column:
    """The text without the words in the [start, end) ranges of ``spans``, each cut
    together with the marks and spaces after it."""
    mark = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    words = F.regexp_extract_all(F.col(text), F.lit(f"[^{mark}]+[{mark}]*"), F.lit(0))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s[1]))
    starts = F.concat(F.transform(spans, lambda s: s[0]), F.array(F.size(words).cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("first"), starts.alias("last")),
                       lambda r: F.array_join(F.slice(words, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")), ""))
    return F.concat(F.regexp_extract(F.col(text), f"^[{mark}]*", 0), F.array_join(kept, ""))
