"""Licence scan: exact notices by their words, and notices with typing errors.

A notice with at most k errors holds one of its k + 1 parts unchanged. Those
parts are the seeds of one automaton; the regex library then verifies each
place that they name, with the errors bounded.
"""

from __future__ import annotations

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flightlens.llm.text import ALNUM, map_texts

EXACT = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Short notices that are found with errors, and their labels.
NOTICES = {
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl", "licensed under the apache license": "apache",
    "mozilla public license": "mpl", "eclipse public license": "epl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by", "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
ERRORS = 2

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("fuzzy_spans", T.ArrayType(T.StringType()))])


class Notices:
    def __init__(self, notices: dict[str, str], errors: int):
        self.errors, self.seeds = errors, ahocorasick.Automaton()
        self.rules, seeds = [], {}
        for number, (notice, label) in enumerate(notices.items()):
            self.rules.append((regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}"), len(notice), label))
            cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[start:end], []).append((number, start, end - start))
        for seed, places in seeds.items():
            self.seeds.add_word(seed, places)
        self.seeds.make_automaton()

    def find(self, words: str) -> list[tuple[int, int, str, int]]:
        """(start, end, label, errors) in the words, joined by single spaces."""
        windows: dict[int, list[list[int]]] = {}
        for end, places in self.seeds.iter(words):
            for number, offset, length in places:
                low = max(0, end + 1 - length - offset - self.errors)
                high = end + 1 - length - offset + self.rules[number][1] + self.errors
                windows.setdefault(number, []).append([low, high])
        return [(m.start(), m.end(), self.rules[number][2], sum(m.fuzzy_counts))
                for number, own in windows.items() for low, high in _joined(own)
                for m in self.rules[number][0].finditer(words, low, min(high, len(words)))]


def _joined(windows: list[list[int]]) -> list[list[int]]:
    """The same places without overlaps."""
    out: list[list[int]] = []
    for low, high in sorted(windows):
        if out and low <= out[-1][1]:
            out[-1][1] = max(high, out[-1][1])
        else:
            out.append([low, high])
    return out


def scan_licences(docs: DataFrame, text: str = "text", exact: dict[str, str] = EXACT,
                  notices: dict[str, str] = NOTICES, errors: int = ERRORS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the licences that their texts name.

    ``n_base`` counts the places where the words of an ``exact`` phrase stand in
    a row, ``first_word`` and ``last_word`` are the first and last such place in
    words. ``labels`` adds those of notices with up to ``errors`` errors, whose
    places ``fuzzy_spans`` lists as label:start:end in the words joined by
    spaces. ``score`` is 1 for an exact phrase, else the best notice's share of
    right characters, else 0. A null text counts as empty and names none.
    """
    def start():
        search = Notices(notices, errors)
        phrases = [(f" {p} ", label) for p, label in exact.items()]

        def one(text):
            words = b" ".join((text or b"").translate(ALNUM).split())
            count = words.count(b" ") + 1 if words else 0
            plain = words.decode()
            padded, places, base = f" {plain} ", [], set()
            for phrase, label in phrases:
                at, last, word = padded.find(phrase), 0, 0
                while at >= 0:
                    word += padded.count(" ", last, at)
                    places.append(word)
                    base.add(label)
                    last, at = at, padded.find(phrase, at + 1)
            fuzzy = search.find(plain)
            score = max([float(bool(places)), *(1 - e / max(1, b - a) for a, b, _, e in fuzzy)])
            return (count, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {f[2] for f in fuzzy})), score, [f"{f[2]}:{f[0]}:{f[1]}" for f in sorted(fuzzy)])

        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, RESULT, start, text, keep)
