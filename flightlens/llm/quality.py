"""Quality rules: repetition and length, and the perplexity of a Kneser-Ney model.

Spark counts the byte trigrams of every language over all texts. The modified
Kneser-Ney probabilities lie in sorted arrays of n-gram keys. Each language has
its own band of perplexity, set from labelled texts that the model has not
counted; texts above or below it are rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.text import hash_words, map_texts, mix

#: Without labels, a band reaches this many interquartile ranges beyond the quartiles.
REACH = 3.0
#: Share of the good labelled texts that a band may reject, at most.
LOSS = 0.05
#: Good labelled texts that a language needs for a band of its own labels.
LEAST_LABELS = 20
#: Steps of cross-entropy in which labelled texts are counted.
STEP = 0.01
SYMBOLS = re.compile(rb"[^#*$%&|<>]+")

RESULT = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [T.StructField("cross_entropy", T.DoubleType())])


def _grams(text: bytes) -> np.ndarray:
    b = np.frombuffer(b"  " + text.lower(), np.uint8).astype(np.int64)
    return (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def count_trigrams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n) over all texts."""
    def count(batches):
        held: dict[str, list] = {}
        for batch in batches:
            own: dict[str, list] = {}
            for one, name in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                own.setdefault(name, []).append(_grams(one or b""))
            for name, grams in own.items():
                parts = held.setdefault(name, [])
                parts.append(np.unique(np.concatenate(grams), return_counts=True))
                if len(parts) > 32:
                    held[name] = [_merged(parts)]
        for name, parts in held.items():
            keys, n = _merged(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(keys), pa.string()), "gram": keys, "n": n})

    return (docs.select(text, lang).mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, .9, 1.8, 2.7])


class KneserNey:
    """Byte trigram model: sorted keys with log-probabilities, and what the
    shorter contexts give where a trigram was never seen."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        self.keys, counts = grams[order], counts[order]
        # how many different bytes stand before each pair and each byte
        pairs, before = np.unique(self.keys & 0xFFFF, return_counts=True)
        single = np.bincount(pairs & 0xFF, minlength=256)
        unigram = (single + 0.5) / (single.sum() + 128)
        discount = _discounts(before)
        cut = discount[np.minimum(before, 3)]
        total = np.bincount(pairs >> 8, before, 256)
        left = np.bincount(pairs >> 8, cut, 256)
        spare = np.where(total > 0, left / np.maximum(total, 1), 1)
        self.pair = spare[:, None] * unigram[None, :]
        self.pair[pairs >> 8, pairs & 0xFF] += (before - cut) / total[pairs >> 8]
        cut = _discounts(counts)[np.minimum(counts, 3)]
        context = self.keys >> 8
        total, left = np.bincount(context, counts, 1 << 16), np.bincount(context, cut, 1 << 16)
        self.spare = np.where(total > 0, left / np.maximum(total, 1), 1)
        lower = self.pair[context & 0xFF, self.keys & 0xFF]
        self.log = np.log((counts - cut) / total[context] + self.spare[context] * lower)

    def cross_entropy(self, grams: np.ndarray) -> float:
        """Mean negative log-probability of a text's trigrams."""
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        new = self.keys[at] != grams
        log = self.log[at]
        log[new] = np.log(self.spare[grams[new] >> 8] * self.pair[(grams[new] >> 8) & 0xFF, grams[new] & 0xFF])
        return float(-log.mean())


def _repeated(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    h = hash_words(words)
    windows = mix(mix(h[:-2]) * np.uint64(3) + mix(h[1:-1]) * np.uint64(5) + h[2:])
    order = np.argsort(windows)
    same = np.diff(windows[order].view(np.int64)) == 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= twice
    return int(inside.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def best_band(step: np.ndarray, good: np.ndarray, bad: np.ndarray, loss: float = LOSS) -> tuple[int, int]:
    """First and last step of the band that rejects the most bad texts and no
    more than the share ``loss`` of the good ones. Among equals it keeps the
    most good texts, and it ends where those end."""
    order = np.argsort(step)
    step, good, bad = step[order], good[order], bad[order]
    ends = np.flatnonzero(good)
    above = lambda n: n.sum() - np.cumsum(n)
    below = lambda n: np.cumsum(n) - n
    lost = below(good)[ends][:, None] + above(good)[ends][None, :]
    gone = below(bad)[ends][:, None] + above(bad)[ends][None, :]
    allowed = (lost <= loss * good.sum()) & (ends[:, None] <= ends[None, :])
    low, high = np.unravel_index(np.where(allowed, gone * (good.sum() + 1.0) - lost, -np.inf).argmax(), lost.shape)
    return int(step[ends[low]]), int(step[ends[high]])


def _labelled_bands(rated: DataFrame, labels: DataFrame, doc_id: str) -> dict[str, tuple[float, float]]:
    """The band of each language with enough labelled texts."""
    steps = (rated.select(doc_id, "__lang", F.floor(F.col("cross_entropy") / STEP).alias("step"))
             .join(labels.where("quality is not null").select(doc_id, "quality"), doc_id)
             .groupBy("__lang", "step").agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")).toPandas())
    bands = {}
    for name, own in steps.groupby("__lang"):
        if own.good.sum() >= LEAST_LABELS:
            low, high = best_band(own.step.to_numpy(), own.good.to_numpy(), own.bad.to_numpy())
            bands[name] = (low * STEP, (high + 1) * STEP)
    return bands


def rate_quality(docs: DataFrame, text: str = "text", lang: str = "lang", reach: float = REACH,
                 keep: list[str] | None = None, labels: DataFrame | None = None, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with counts of words, symbols and repetitions, ``base_failed``
    (under 50 words, or over half of them repeated) and ``kept``.

    ``kept`` also needs a perplexity inside the band of the text's language.
    ``labels`` (``doc_id``, ``quality`` 0 or 1) sets the bands; a quarter of the
    documents is then held out from the model, and their labels are used. A
    language with few or no labels has a band around the quartiles of all its
    texts that pass the first rule. A language of held-out texts alone has no
    band. Rows without a language form a group of their own. A null text has no
    words and fails. ``keep`` must hold ``doc_id`` if there are labels.
    """
    added = T.StructType([*RESULT, T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])
    keep = keep or [c for c in docs.columns if c.lower() not in {n.lower() for n in added.names}]
    source = docs.withColumn("__lang", F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("")))
    held_out = F.crc32(F.col(f"`{doc_id}`").cast("string")) % 4 == 2
    table = count_trigrams(source if labels is None else source.where(~held_out), text, "__lang").toPandas()
    models = {name: KneserNey(own.gram.to_numpy(), own.n.to_numpy()) for name, own in table.groupby("lang")}
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        def one(text, name):
            text = text or b""
            words = text.split()
            grams = _grams(text)
            entropy = shared.value[name].cross_entropy(grams) if words and name in shared.value else None
            return (len(words), sum(len(w.decode()) for w in words) if not text.isascii() else sum(map(len, words)),
                    len(SYMBOLS.sub(b"", text)), _repeated_lines(text), _repeated(words), entropy)
        return lambda texts: list(zip(*(one(t[1:] and t[t.index(b"\0") + 1:], t[:t.index(b"\0")].decode()) for t in texts)))

    joined = source.withColumn("__named", F.concat("__lang", F.lit("\0"), F.coalesce(F.col(f"`{text}`"), F.lit(""))))
    rated = map_texts(joined, RESULT, start, "__named", [*keep, "__lang"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rated = rated.withColumn("base_failed", failed).checkpoint()
    passed = rated.where(~F.col("base_failed") & F.col("cross_entropy").isNotNull())
    bands = {}
    for row in passed.groupBy("__lang").agg(F.percentile_approx("cross_entropy", [0.25, 0.75], 10_000).alias("q")).collect():
        slack = reach * max(row.q[1] - row.q[0], 0.01)
        bands[row["__lang"]] = (row.q[0] - slack, row.q[1] + slack)
    if labels is not None:
        bands |= _labelled_bands(passed.where(held_out), labels, doc_id)
    inside = F.lit(True)
    for name, band in bands.items():
        inside = F.when(F.col("__lang") == name, F.col("cross_entropy").between(*band)).otherwise(inside)
    return rated.withColumn("kept", ~F.col("base_failed") & inside).drop("__lang")
