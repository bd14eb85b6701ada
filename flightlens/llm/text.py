"""Whole texts in blocks of bounded size, and the word rules the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20

#: Lower-cases A-Z and turns every byte that is not a letter, digit or part of
#: a non-ASCII character into a space.
ALNUM = bytes(b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
              for b in range(256))


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.translate(ALNUM).split() if text else []


def space_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space."""
    return text.lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def bounds(lists: list) -> np.ndarray:
    """Start of each list in their concatenation, and its whole length at the end."""
    return np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=np.int64))).astype(np.int64)


def per_document(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range that ``at`` (see :func:`bounds`) names."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[at[1:]] - total[at[:-1]]


def text_blocks(batches: Iterator[pa.RecordBatch], text: int, limit: int) -> Iterator[pa.Table]:
    """The rows regrouped into blocks of about ``limit`` bytes of text; a longer
    text is a block of its own."""
    held, size = [], 0
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        first = 0
        for row, n in enumerate(lengths.tolist()):
            if size and size + n > limit:
                if row > first:
                    held.append(batch.slice(first, row - first))
                yield pa.Table.from_batches(held)
                held, size, first = [], 0, row
            size += n + 16
        if len(lengths) > first:
            held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


def carried(docs: DataFrame, added: T.StructType) -> list[str]:
    """Columns of ``docs`` that stay when ``added`` are attached: an added
    column replaces one of the same name, whatever its case."""
    names = {f.name.lower() for f in added}
    return [c for c in docs.columns if c.lower() not in names]


def map_texts(docs: DataFrame, added: T.StructType, start: Callable, text: str = "text",
              keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the columns ``added``, computed from whole texts.

    ``start()`` runs once in each task and returns a function from a list of
    texts (UTF-8 bytes, or None) to one list or array for each added column.
    ``keep`` names the columns to carry over; by default all (see :func:`carried`).
    """
    keep = carried(docs, added) if keep is None else keep
    names = keep if text in keep else [*keep, text]
    source = docs.select(*[docs[f"`{c}`"] for c in names])
    at = names.index(text)
    schema = T.StructType([source.schema[c] for c in keep] + list(added))
    kinds = [_arrow(f.dataType) for f in added]
    labels = schema.names

    def run(batches):
        work = start()
        for block in text_blocks(batches, at, block_bytes):
            columns = [block.column(i).combine_chunks() for i in range(block.num_columns)]
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
            made = work(columns[at].cast(pa.binary()).to_pylist())
            made = [pa.array(m, type=k, from_pandas=False) for m, k in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays(columns[: len(keep)] + made, names=labels)

    return source.mapInArrow(run, schema)


def arrow_schema(kind: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, _arrow(f.dataType)) for f in kind])


def _arrow(kind: T.DataType) -> pa.DataType:
    plain = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
             T.StringType: pa.string(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary()}
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow(f.dataType)) for f in kind])
    return plain[type(kind)]
