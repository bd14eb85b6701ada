"""Byte-level BPE by replaying the merges over all words of a block at once.

Words of the same length are rows of a matrix, and one step merges the best pair
of every row. For long words an inverted index leads from each merge to the places
where its pair stands, and one merge touches only its two neighbours. A worker
remembers a bounded number of words with their ids, in flat arrays.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections import defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flightlens.llm.text import bounds, map_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Before a space that a visible character follows, the pattern always splits.
UNITS = re.compile(r"(?= \S)")
#: Distinct words a worker remembers before it starts anew, about 200 bytes each.
REMEMBERED = 200_000
#: Bytes of text encoded at once: few enough for their words to stay in a core's cache.
BLOCK = 1 << 19
#: Bytes of a word up to which its merges are replayed in a matrix.
SHORT = 48
#: The rank of a pair that doesn't merge.
NONE = 1 << 31

RESULT = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                       T.StructField("decoded_sha256", T.StringType())])


def read_ranks(lines) -> dict[bytes, int]:
    """Ranks from the lines ``base64-token rank`` of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """What two neighbouring tokens merge to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        self.single = [ranks.get(bytes([b]), -1) for b in range(256)]
        self.seen: dict[int, int] = {}
        pairs = {ranks[t[:k]] << 32 | ranks[t[k:]]: i for t, i in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array([*sorted(pairs), -1], np.int64)
        self.merged = np.array([pairs.get(p, NONE) for p in self.pairs.tolist()], np.int64)

    def find(self, pair: int) -> int:
        merged = self.ranks.get(self.tokens[pair >> 32] + self.tokens[pair & 0xFFFFFFFF], -1)
        self.seen[pair] = merged
        return merged

    def find_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)


def merge_rows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, merges: Merges) -> list[tuple[np.ndarray, np.ndarray]]:
    """Token ids of the pieces of ``data`` with these starts and sizes: matrices with
    one piece a row, each with the numbers of its pieces. A piece that has merged once
    is as wide as one of a byte less, so both go on in the same matrix."""
    token = np.array(merges.single, np.int64)[data]
    order = np.argsort(sizes, kind="stable")
    begins = np.searchsorted(sizes[order], np.arange(sizes.max(initial=0) + 2))
    width, done = len(begins) - 2, []
    own, rows, ranks = order[:0], np.zeros((0, width), np.int64), np.zeros((0, width), np.int64)
    for width in range(width, 0, -1):
        new = order[begins[width]:begins[width + 1]]
        fresh = token[starts[new][:, None] + np.arange(width)]
        # the last column stands for the end, where nothing merges
        found = np.full(fresh.shape, NONE)
        found[:, :-1] = merges.find_all(fresh[:, :-1], fresh[:, 1:])
        own, rows, ranks = np.concatenate((own, new)), np.concatenate((rows, fresh)), np.concatenate((ranks, found))
        best = ranks.argmin(axis=1)
        low = ranks[np.arange(len(own)), best]
        live = low < NONE
        done.append((own[~live], rows[~live]))
        own, rows, ranks, best, low = own[live], rows[live], ranks[live], best[live], low[live]
        every = np.arange(len(own))
        rows[every, best] = low
        rows = rows[np.arange(width) != best[:, None] + 1].reshape(len(own), width - 1)
        ranks = ranks[np.arange(width) != best[:, None]].reshape(len(own), width - 1)
        for side in (best - 1, best):
            there = np.flatnonzero((side >= 0) & (side < width - 2))
            at = side[there]
            ranks[there, at] = merges.find_all(rows[there, at], rows[there, at + 1])
    return done


def replay_merges(pieces: list[bytes], merges: Merges) -> list[list[int]]:
    """Token ids of each piece. Equal ranks merge from left to right."""
    whole = b"".join(pieces)
    single, seen, find = merges.single, merges.seen, merges.find
    token = [single[b] for b in whole]
    after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
    starts, at = [], 0
    for piece in pieces:
        starts.append(at)
        at += len(piece)
        if piece:
            before[starts[-1]] = after[at - 1] = -1
    places: dict[int, list[int]] = defaultdict(list)
    for i, right in enumerate(after):
        if right >= 0:
            pair = token[i] << 32 | token[right]
            rank = seen[pair] if pair in seen else find(pair)
            if rank >= 0:
                places[rank].append(i)
    order = list(places)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        todo = sorted(places.pop(rank, ()))
        for n, i in enumerate(todo):
            right = after[i]
            if right < 0 or token[i] < 0 or seen.get(token[i] << 32 | token[right]) != rank:
                continue  # a neighbour was merged meanwhile
            token[i], token[right] = rank, -1
            beyond = after[i] = after[right]
            lower = False
            if beyond >= 0:
                before[beyond] = i
                pair = rank << 32 | token[beyond]
                new = seen[pair] if pair in seen else find(pair)
                if new >= 0:
                    if new not in places:
                        heapq.heappush(order, new)
                    places[new].append(i)
                    lower = new < rank
            left = before[i]
            if left >= 0:
                pair = token[left] << 32 | rank
                new = seen[pair] if pair in seen else find(pair)
                if new >= 0:
                    if new not in places:
                        heapq.heappush(order, new)
                    places[new].append(left)
                    lower = lower or new < rank
            if lower and n + 1 < len(todo):  # an earlier merge became possible and goes first
                places[rank] = todo[n + 1:]
                heapq.heappush(order, rank)
                break
    out = []
    for piece, i in zip(pieces, starts):
        ids = []
        while piece and i >= 0:
            ids.append(token[i])
            i = after[i]
        out.append(ids)
    return out


def ranges(values: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ranges of ``values``, as ``at`` bounds them, in a row, and their bounds there."""
    sizes = at[which + 1] - at[which]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(at[which] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def spell(table: pa.Array, ids: np.ndarray, at: np.ndarray) -> list[memoryview]:
    """The entries of ``table`` that ``ids`` name, joined up within each range of ``at``."""
    if not len(ids):
        return [memoryview(b"")] * (len(at) - 1)
    _, ends, data = table.take(pa.array(ids)).buffers()
    ends, data = np.frombuffer(ends, np.int64)[at].tolist(), memoryview(data)
    return [data[start:end] for start, end in zip(ends, ends[1:])]


class Encoder:
    """Encodes texts by their words and remembers each word's ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.merges, self.pattern = Merges(ranks), regex.compile(pattern)
        tokens = self.merges.tokens
        self.tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        self.decimals = pa.array([b"%d," % i for i in range(max(tokens) + 1)], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.merges.seen = {}

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has. A piece that is a token stays whole."""
        data = [p.encode() for p in pieces]
        whole = np.fromiter(map(self.merges.ranks.get, data, repeat(-1)), np.int64, len(data))
        at = bounds(data)
        sizes = np.diff(at)
        short, long = (np.flatnonzero((whole < 0) & fits) for fits in (sizes <= SHORT, sizes > SHORT))
        done = [(short[own], rows) for own, rows in
                merge_rows(np.frombuffer(b"".join(data), np.uint8), at[short], sizes[short], self.merges)]
        done += [(np.array([i]), np.array([ids])) for i, ids in
                 zip(long.tolist(), replay_merges([data[i] for i in long.tolist()], self.merges))]
        done.append((np.flatnonzero(whole >= 0), whole[whole >= 0][:, None]))
        counts = np.zeros(len(pieces), np.int64)
        for own, rows in done:
            counts[own] = rows.shape[1]
        starts = np.cumsum(counts) - counts
        ids = np.zeros(counts.sum(), np.int32)
        for own, rows in done:
            ids[starts[own][:, None] + np.arange(rows.shape[1])] = rows
        return ids, counts

    def learn(self, units: set[str]) -> None:
        new = list(units - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = list(units)
        # behind a space and a visible character, units can be split as one text
        apart = [u for u in new if not UNITS.match(u)]
        new = apart + [u for u in new if UNITS.match(u)]
        pieces = [self.pattern.findall(u) for u in apart] + [self.pattern.findall("".join(new[len(apart):]))]
        pieces = list(chain.from_iterable(pieces))
        starts, at = bounds(pieces), bounds(new)
        if starts[-1] == at[-1]:
            at = np.searchsorted(starts, at)
        else:  # the pattern leaves characters out
            pieces = [self.pattern.findall(u) for u in new]
            at, pieces = bounds(pieces), list(chain.from_iterable(pieces))
        ids, counts = self.merge(pieces)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.at = np.concatenate((self.at, self.at[-1] + np.concatenate(([0], np.cumsum(counts)))[at[1:]]))
        self.ids = np.concatenate((self.ids, ids))

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        units = [UNITS.split(t) for t in texts]
        self.learn(set(chain.from_iterable(units)))
        at = bounds(units)
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64, at[-1])
        ids, ends = ranges(self.ids, self.at, which)
        return ids, ends[at]

    def encode(self, texts: list[str]) -> list[list[int]]:
        ids, at = self.encode_all(texts)
        return [ids[start:end].tolist() for start, end in zip(at, at[1:])]

    def decode(self, ids: list[int]) -> bytes:
        return bytes(spell(self.tokens, np.array(ids, np.int32), np.array([0, len(ids)]))[0])


_ENCODERS: dict[tuple[int, str], Encoder] = {}


def worker_encoder(shared, pattern: str = SPLIT) -> Encoder:
    """The encoder of this Python worker; later tasks find its words again.
    ``shared`` is the broadcast of the ranks."""
    key = (hash(frozenset(shared.value.items())), pattern)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value, pattern)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT,
                 keep: list[str] | None = None, with_ids: bool = False) -> DataFrame:
    """``docs`` with their token count, the digest of their ids (decimal, comma
    between) and of the bytes that the ids decode to; ``with_ids`` adds the ids.

    A null text counts as empty and has no tokens. Strings of special tokens
    are ordinary text. Input columns with the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder = worker_encoder(shared, pattern)

        def work(texts):
            ids, at = encoder.encode_all([t.decode() if t else "" for t in texts])
            digests = [hashlib.sha256(d[:-1]).hexdigest() for d in spell(encoder.decimals, ids, at)]
            decoded = [hashlib.sha256(d).hexdigest() for d in spell(encoder.tokens, ids, at)]
            return [np.diff(at), digests, decoded, *([np.split(ids, at[1:-1])] if with_ids else [])]
        return work

    added = RESULT if not with_ids else T.StructType([*RESULT, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return map_texts(docs, added, start, text, keep, BLOCK)
