"""Language identification: each text is a mixture of languages.

Every language is a distribution over byte trigrams. Expectation-maximisation
finds the shares of the languages that make a text most likely; a language
stays in the mixture only if the gain in likelihood is worth the parameter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.text import map_texts

#: A trigram is kept if it makes up one in so many of its own language, at least.
RARE = 16_384
#: Lower-cases A-Z; digits and marks become spaces.
FOLD = bytes(b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))

RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("languages", T.ArrayType(T.StringType())),
                       T.StructField("shares", T.ArrayType(T.DoubleType()))])


def trigrams(text: bytes | None) -> np.ndarray:
    """Byte trigrams of the letters, with one space between words."""
    folded = b" ".join([b"", *(text or b"").translate(FOLD).split(), b""])
    b = np.frombuffer(folded, np.uint8).astype(np.int32)
    return (b[:-2] << 16) | (b[1:-1] << 8) | b[2:] if len(b) > 2 else np.zeros(0, np.int32)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rare: int = RARE):
    """(languages, trigrams, log-probabilities) counted over all labelled rows.
    Every language keeps its own common trigrams, however small its share of the table."""
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for one, name in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                if name not in total:
                    total[name] = np.zeros(1 << 24, np.int32)
                np.add.at(total[name], trigrams(one), 1)
        for name, counts in total.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "gram": found.astype(np.int32),
                                              "n": counts[found].astype(np.int64)})

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, F.col(lang).cast("string"))
    counts = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    top = counts.join(F.broadcast(totals), "lang").where(F.col("n") * rare >= F.col("all")).select("gram").distinct()
    found = counts.join(F.broadcast(top), "gram").select("lang", "gram", "n").toPandas()
    table = found.pivot(index="lang", columns="gram", values="n").fillna(0).sort_index()
    smooth = table.to_numpy(np.float64)
    # unseen trigrams take no more than a tenth from a language with few texts
    smooth = smooth + np.minimum(0.5, smooth.sum(axis=1, keepdims=True) / (10 * max(1, smooth.shape[1])))
    return list(table.index), table.columns.to_numpy(np.int64), smooth / smooth.sum(axis=1, keepdims=True) if len(table) else smooth


def _fit(counts: np.ndarray, probability: np.ndarray, allowed: np.ndarray, rounds: int):
    """Most likely shares among the allowed languages, and their log-likelihood."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    n = np.maximum(counts.sum(axis=1), 1e-9)[:, None]
    for _ in range(rounds):
        share = share * ((counts / (share @ probability)) @ probability.T) / n
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-30)
        share = np.where(share.sum(axis=1, keepdims=True) > 0, share, allowed / allowed.sum(axis=1, keepdims=True))
    return share, (counts * np.log(share @ probability)).sum(axis=1)


def mixtures(counts: np.ndarray, probability: np.ndarray, rounds: int = 12, penalty: float = 3.0) -> np.ndarray:
    """Shares of the languages in each row of trigram counts. A row starts with
    all languages and loses its smallest while the log-likelihood falls by no
    more than ``penalty`` * log(trigrams)."""
    allowed = np.ones((len(counts), len(probability)), counts.dtype)
    share, likelihood = _fit(counts, probability, allowed, rounds)
    price = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
    live = np.arange(len(counts))
    for _ in range(len(probability) - 1):
        fewer = allowed[live]
        fewer[np.arange(len(live)), np.where(fewer > 0, share[live], np.inf).argmin(axis=1)] = 0
        new, less = _fit(counts[live], probability, fewer, rounds)
        good = likelihood[live] - less <= price[live]
        live = live[good]
        share[live], likelihood[live], allowed[live] = new[good], less[good], fewer[good]
        if not len(live):
            break
    return share


def identify_languages(docs: DataFrame, model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` (largest share), ``score`` (that share, 0 to 1)
    and the whole mixture.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when no language was learned. Equal shares go to the first language by
    name. A text without any learned trigram has equal shares and score 0. Input columns with the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        names, grams, probability = shared.value
        slot = np.full(1 << 24, len(grams), np.int32)
        slot[grams] = np.arange(len(grams))

        def work(texts):
            out = [[], [], [], []]
            for first in range(0, len(texts), 64):
                part = texts[first:first + 64]
                lettered = [bool(t) and any(map(str.isalpha, t.decode())) for t in part]
                found = [slot[trigrams(t)] for t in part]
                found = [own[own < len(grams)] for own in found]
                used = np.unique(np.concatenate(found))
                counts = np.array([np.bincount(np.searchsorted(used, own), minlength=len(used)) for own in found], np.float32)
                shares = mixtures(counts, probability[:, used].astype(np.float32)) if names else np.zeros((len(part), 0))
                evident = [len(own) > 0 for own in found]
                shares[~np.array(evident)] = 1 / max(1, len(names))
                for row, ok, seen in zip(shares, lettered, evident):
                    known = ok and len(names) > 0
                    best = int(row.argmax()) if known else -1
                    kept = np.flatnonzero(row > 0) if known else []
                    out[0].append(names[best] if known else "und")
                    out[1].append(float(min(1, row[best])) if known and seen else 0.0)
                    out[2].append([names[i] for i in kept])
                    out[3].append([float(row[i]) for i in kept])
            return out
        return work

    return map_texts(docs, RESULT, start, text, keep)
