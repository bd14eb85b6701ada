"""Digests of ordered pieces that lie in many rows, without joining them up."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The digest of no pieces at all.
EMPTY = hashlib.sha256(b"").hexdigest()


def ordered_digests(pieces: DataFrame, key: str, order: list, piece: str, separator: str = ",") -> DataFrame:
    """(key, sha256): lower-case hex SHA-256 of each key's ``piece`` texts in
    ``order``, with ``separator`` between them. Rows stream through the hash, so a
    task holds one batch of them however many a key has. Null pieces count as
    empty; rows with equal ``order`` must have equal pieces."""
    between = separator.encode()
    kind = T.StructType([pieces.schema[key], T.StructField("sha256", T.StringType())])

    def run(batches):
        held, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for one, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or one != held:
                    if digest is not None:
                        keys.append(held)
                        digests.append(digest.hexdigest())
                    held, digest = one, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((text or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())], names=kind.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held], batch.schema.field(0).type), pa.array([digest.hexdigest()])], names=kind.names)

    ordered = pieces.repartition(key).sortWithinPartitions(key, *order)
    return ordered.select(key, piece).mapInArrow(run, kind)
