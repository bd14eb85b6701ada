"""Token counts with a digest cache: equal texts are encoded once, ever."""

from __future__ import annotations

import hashlib
import os

import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.byte_pair import UNITS
from flightlens.llm.text import map_texts

#: Distinct stretches a task remembers before it starts anew.
REMEMBERED = 600_000

CACHE = T.StructType([T.StructField("tokenizer", T.StringType()), T.StructField("content", T.StringType()),
                      T.StructField("n_tokens", T.LongType())])


def _encode(texts: DataFrame, definition: str) -> DataFrame:
    """(content, n_tokens) of each text. The byte-level split never joins what
    lies on two sides of a space before a visible character, so the library
    encodes each such stretch once per task; texts that hold a special token's
    string go to it whole."""
    context = texts.sparkSession.sparkContext.broadcast(definition)

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(context.value)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        lengths = lambda x: [len(e.ids) for e in tokenizer.encode_batch(x, add_special_tokens=False)]
        known: dict[str, int] = {}

        def work(rows):
            rows = [r.decode() if r else "" for r in rows]
            units = [[r] if any(s in r for s in special) else UNITS.split(r) for r in rows]
            new = list({u for own in units for u in own} - known.keys())
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list({u for own in units for u in own})
            for i in range(0, len(new), 5000):
                known.update(zip(new[i:i + 5000], lengths(new[i:i + 5000])))
            return [[sum(map(known.__getitem__, own)) for own in units]]
        return work

    return map_texts(texts, T.StructType([CACHE["n_tokens"]]), start, "__text", ["content"], 2 << 20)


def count_tokens(docs: DataFrame, definition: str, cache: str, text: str = "text", limit: int = 1024,
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``definition`` is the JSON of a byte-level tokenizer, ``cache`` the folder of
    the stored counts, which is made when missing and only ever appended to. A
    null text counts as empty. A count that two runs stored is used once. Other
    columns stay, but for those named like a new one.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    keep = keep or [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    stored = lambda: spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    missing = (docs.select(F.sha2(whole, 256).alias("content"), whole.alias("__text")).dropDuplicates(["content"])
               .join(stored().select("content"), "content", "left_anti"))
    _encode(missing, definition).select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    counts = stored().groupBy(F.col("content").alias("__content")).agg(F.min("n_tokens").alias("n_tokens"))
    return (docs.select(*keep, F.sha2(whole, 256).alias("__content"), F.octet_length(whole).cast("long").alias("n_bytes"))
            .join(counts, "__content").drop("__content").withColumn("over_limit", F.col("n_tokens") > limit))
