"""Personal data: exact formats, and boosted trees over looser candidates.

Generators with high recall propose overlapping spans. Gradient-boosted trees
rate them by format and context; each kind has a threshold that held-out
labelled spans set. What an exact format finds always stays.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.text import map_texts
from flightlens.llm.trees import read_trees

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
#: Each pattern begins with a set of rare characters, so the search skips most of a text.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Loose forms: anything with seven digits or more, or an address spelled out. Of
#: an address the bracketed "at" is found first, then the name before it.
NUMBER = re.compile(r"[+(0-9](?>(?<=[0-9])|[0-9])(?:[ ().:/-]{0,3}[0-9]){6,}+")
AT = re.compile(r"[\[(] ?at ?[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[\w-]{1,63}){1,5}")
NAME = re.compile(r"[\w.%+-]{1,64} ?\Z")
HINTS = re.compile(r"phone|tel|call|mobil|fax|card|visa|konto|iban|mail|contact|\bip\b", re.I)
OTHERS = re.compile(r"version|page|isbn|total|price|[$€£]|date|figure|no\.\s*$", re.I)
#: The made-up spans weigh as much as this part of all labelled spans, beside one each.
MADE_UP = 0.01
#: Forms of numbers that are not personal: dates, times, versions, plain counts.
PLAIN = re.compile(r"(?:[12][0-9]{3}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][12][0-9]{3})(?:[ :].*)?|[0-9]{1,9}|[0-9]{1,4}-[0-9]{1,4}")
#: Made-up labelled spans, so that every training knows both classes. A 9 stands
#: for any digit.
EXAMPLES = [
    ("call me on ", "(020) 7946 0018", "", 1), ("phone ", "555-010-4477", "", 1), ("card ", "4000 1234 5678 9010", "", 1),
    ("mail ", "jo (at) example (dot) org", "", 1), ("on ", "2024-01-31 10:15:00", "", 0), ("total ", "1000000", " units", 0),
    ("version ", "10.4.22.1083", "", 0), ("ISBN ", "978-3-16-148410-0", "", 0), ("pages ", "1021-1034", "", 0),
]
FORMS = {1: ["(099) 9999 9999", "099 9999 9999", "(999) 999-9999", "999-999-9999", "099/9999999", "099 99 99 99 99", "09999 999999", "99.99.99.99.99"],
         0: ["2099-01-19", "19.01.2099 10:19", "2099/11/09", "9999999", "99999999", "1999-2009", "199 000 000", "9.99.99.9999"]}


def _made_up(times: int = 12) -> list[tuple[str, str, str, int]]:
    """The examples, and numbers of each form after hints and after plain words."""
    draw = random.Random(5)
    filled = lambda form: re.sub("9", lambda _: draw.choice(string.digits), form)
    before = {1: ["", "reach us: ", "the number is ", "phone ", "tel. ", "or "], 0: ["", "on ", "from ", "about ", "total ", "the number is "]}
    return EXAMPLES + [(draw.choice(before[label]), filled(form), draw.choice(["", ".", " and"]), label)
                       for label, forms in FORMS.items() for form in forms for _ in range(times)]

RESULT = T.StructType([*(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
                       T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything in an exact format."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:  # from each @ outwards: linear in texts without addresses
        low = at
        while low > last and (text[low - 1].isascii() and text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        match = DOMAIN.match(text, at + 1) if low < at else None
        if match:
            found.append((low, match.end(), "email"))
            last = match.end()
        at = text.find("@", max(at + 1, last))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def features(before: str, found: str, after: str) -> list[float]:
    digits = _digits(found)
    groups = re.findall("[0-9]+", found)
    return [float(x) for x in (
        len(digits), len(found) - len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        found.count("."), found.count("-"), found.count(" "), found.count(":") + found.count("/"), found[0] in "+(",
        "at" in found, bool(HINTS.search(before)), bool(OTHERS.search(before)), after[:1].isalnum(), before[-1:].isalnum())]


def _kind(found: str) -> str:
    digits = len(_digits(found))
    return "email" if "at" in found else "ip" if found.count(".") == 3 else "card" if digits >= 12 and found[0] != "+" else "phone"


def loose_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of everything in a loose form, by start."""
    found, last = [m.span() for m in NUMBER.finditer(text)], 0
    for match in AT.finditer(text):
        name = NAME.search(text, max(last, match.start() - 65), match.start())
        if name:
            last = match.end()
            found.append((name.start(), last))
    return sorted(found, key=lambda s: s[0])


def candidates(text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int, list[float], int | None]]:
    """(start, end, features, label) of loose spans. One that an exact format
    covers is labelled 1, one that its form or the words before it show to be
    something else 0. The others are not labelled: they may well be private."""
    out, at = [], 0
    for start, end in loose_spans(text):
        found = text[start:end]
        while at < len(base) and base[at][1] <= start:
            at += 1
        known = at < len(base) and base[at][0] < end
        before = text[max(0, start - 30):start]
        other = "at" not in found and (PLAIN.fullmatch(found) or OTHERS.search(before)) and not HINTS.search(before)
        out.append((start, end, features(before, found, text[end:end + 8]), 1 if known else 0 if other else None))
    return out


def labelled_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(kind, features, label, held_out, n): how many labelled spans of all texts
    look alike to the trees. Spans with the same characters are held out together."""
    names = ["kind", "features", "label", "held_out", "n"]

    def find(batches):
        for batch in batches:
            seen = Counter()
            for one in batch.column(0).to_pylist():
                for start, end, found, label in candidates(one or "", exact_spans(one or "")):
                    if label is not None:
                        span = one[start:end]
                        seen[_kind(span), tuple(found), float(label), crc32(span.encode()) % 5 == 0] += 1
            if seen:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*seen)), pa.array(seen.values(), pa.int64())], names=names)

    found = docs.select(text).mapInArrow(find, "kind string, features array<double>, label double, held_out boolean, n long")
    return found.groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


def train_model(docs: DataFrame, text: str = "text", precision: float = 0.9):
    """(trees, threshold by kind) from all labelled spans of the table; those that
    look alike are one row with a weight. A fifth is held out to set the thresholds:
    the lowest score from which ``precision`` of a kind's spans are right, 0.5 where
    none is held out."""
    spans = labelled_spans(docs, text).sortWithinPartitions("features", "label").checkpoint()
    total = spans.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    examples = _made_up()
    weight = 1 + MADE_UP * total / len(examples)
    made_up = docs.sparkSession.createDataFrame([(features(b, f, a), float(y), weight) for b, f, a, y in examples],
                                                "features array<double>, label double, n double").coalesce(1)
    fitted = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="n").fit(
        spans.where("not held_out").select("features", "label", F.col("n").cast("double")).union(made_up)
        .select(array_to_vector("features").alias("features"), "label", "n"))
    trees = read_trees(fitted.toDebugString)

    def score(batches):
        for batch in batches:
            scores = [math.floor(rate(trees, f) * 10_000) / 10_000 for f in batch.column("features").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(scores, pa.float64()), batch.column("label"), batch.column("n")], names=["kind", "score", "label", "n"])

    # scores are rounded down, so that few distinct ones reach the driver
    scored: dict[str, list] = {k: [] for k in KINDS}
    held_out = spans.where("held_out").mapInArrow(score, "kind string, score double, label double, n long")
    for row in held_out.groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).collect():
        scored[row.kind].append((row.score, row.n, row.right))
    return trees, {k: _threshold(v, precision) for k, v in scored.items()}


def _threshold(scored: list[tuple[float, int, float]], precision: float) -> float:
    """``scored`` lists a score, the spans that have it and how many of them are right."""
    best, seen, right = None, 0, 0.0
    for score, n, true in sorted(scored, reverse=True):
        seen, right = seen + n, right + true
        if right >= precision * seen:
            best = score
    return 0.5 if best is None else max(0.5, best)


def rate(trees, values) -> float:
    """Probability that the boosted trees give a candidate."""
    total = 0.0
    for weight, node in trees:
        while isinstance(node, tuple):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        total += weight * node
    return 1 / (1 + math.exp(-2 * total))


def find_personal_data(docs: DataFrame, model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the number of exact spans of each kind, their digest and
    all spans as kind:start:end (characters). Spans of the trees that overlap an
    exact one are left out. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        trees, limits = shared.value

        def one(text):
            text = text.decode() if text else ""
            base = exact_spans(text)
            more = [(s, e, _kind(text[s:e])) for s, e, f, label in candidates(text, base)
                    if label != 1 and rate(trees, f) >= limits[_kind(text[s:e])]]
            written = lambda spans: ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]))))
            kinds = [k for _, _, k in base]
            return (*(kinds.count(k) for k in KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(base + more))
        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, RESULT, start, text, keep)
