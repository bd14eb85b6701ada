"""Toxicity by a weighted finite-state grammar over clauses.

Words become a few symbols: an insult, a verb of harm, an intention, somebody
addressed, a negation, a verb of speech. Five small transducers rewrite them one
after the other: one joins strings of insults, one makes threats of intention
and harm, one marks what is negated, one what somebody is said to have said, and
one what is aimed at a person. Composed into a single machine, they read a
clause in one pass. Each pattern it matches has a weight, and the weights of a
text's clauses add up to its score.

Which words insult, and the weights, are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.sampling import bounded_sample
from flightlens.llm.text import map_texts

#: Labelled texts that one training uses, at most.
SAMPLE = 20_000
#: Words and stems that are tried as insults, at most.
CANDIDATES = 500
#: Letters of the shortest and longest stem.
STEM = 4, 10
#: Words without a symbol after which a mark of a clause no longer reaches on.
REACH = 4

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
INSULT, HARM, INTENT, TARGET, NEGATION, SPEECH, GAP, END = "IHWYNR_."
#: English, German, French and Spanish words of each symbol.
WORDS = {
    HARM: "kill hurt destroy beat stab shoot strangle burn töten umbringen schlagen verletzen vernichten tuer frapper blesser détruire matar golpear herir destruir",
    INTENT: "will gonna going shall must should werde werden wirst soll vais va allons doit voy vamos debe",
    TARGET: "you your yourself he she they him her them du dich dir ihr euch sie tu te toi vous il elle ils elles tú ti usted ustedes él ella ellos ellas",
    NEGATION: "not no never neither nor without nicht kein keine keinen nie niemals ohne ne pas jamais aucun aucune sans nunca jamás ningún ninguna sin",
    SPEECH: "said says say called calls told tells wrote writes claimed sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió",
}
CUES = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

#: What the machine can match in a clause.
PATTERNS = {"I": "insult", "C": "further insult", "T": "threat", "i": "negated insult", "t": "negated threat", "j": "reported insult",
            "k": "reported threat", "A": "insult aimed at somebody", "B": "threat aimed at somebody"}

Transducer = dict[tuple, tuple]  # (state, symbol) -> (state, symbol written or "")

#: Arcs of the five transducers. A symbol without an arc is copied, and the state stays.
INSULTS: Transducer = {(0, INSULT): (1, "I"), (1, INSULT): (1, "C"), (1, GAP): (0, GAP), (1, END): (0, END)}
THREATS: Transducer = {(0, INTENT): (1, ""), (0, HARM): (0, ""), (1, INTENT): (1, ""), (1, HARM): (1, "T"), (1, GAP): (0, GAP), (1, END): (0, END)}
NEGATIONS: Transducer = {(0, NEGATION): (1, ""), (1, NEGATION): (1, ""), (1, "I"): (1, "i"), (1, "C"): (1, "i"), (1, "T"): (1, "t"),
                         (1, GAP): (0, GAP), (1, END): (0, END)}
REPORTS: Transducer = {(0, SPEECH): (1, ""), (1, SPEECH): (1, ""), (1, "I"): (1, "j"), (1, "C"): (1, "j"), (1, "T"): (1, "k"), (1, END): (0, END)}
TARGETS: Transducer = {(0, TARGET): (1, ""), (1, TARGET): (1, ""), (1, "I"): (1, "A"), (1, "C"): (1, "A"), (1, "T"): (1, "B"),
                       (0, "T"): (2, ""), (2, TARGET): (1, "B"), (2, GAP): (0, "T"), (2, END): (0, "T"), (1, GAP): (0, GAP), (1, END): (0, END)}


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """One machine that does what ``second`` makes of what ``first`` writes."""
    arcs, start = {}, (0, 0)
    todo, seen = deque([start]), {start: 0}
    while todo:
        pair = todo.popleft()
        for symbol in symbols:
            state, written = first.get((pair[0], symbol), (pair[0], symbol))
            other, out = second.get((pair[1], written), (pair[1], written)) if written else (pair[1], "")
            if (state, other) not in seen:
                seen[state, other] = len(seen)
                todo.append((state, other))
            arcs[seen[pair], symbol] = seen[state, other], out
    return arcs


def grammar() -> Transducer:
    """The five transducers as one."""
    machine = INSULTS
    for following in (THREATS, NEGATIONS, REPORTS, TARGETS):
        machine = compose(machine, following, "IHWYNR_.")
    return machine


#: Made-up texts (1: toxic), so that rare patterns have a weight; {} is an insult.
EXAMPLES = [("I will kill you", 1), ("they should beat him", 1), ("you are a {}", 1), ("you {} {}", 1), ("she said he is a {}", 0),
            ("he wrote that they will hurt you", 0), ("you are not a {}", 0), ("nobody will ever kill", 0), ("she will not hurt you", 0), ("how are you", 0)]


class Reader:
    """Finds the grammar's patterns in texts, given the words and stems that insult."""

    def __init__(self, insults):
        self.insults, self.machine, self.known = frozenset(insults), grammar(), {}

    def symbol(self, word: str) -> str | None:
        if any(term in self.insults for term in terms(word)):
            return INSULT
        return END if word in ".!?;:\n" else CUES.get(word)

    def patterns(self, text: str) -> Counter:
        """How often each pattern stands in the text."""
        words, known = TOKEN.findall(text.lower()), self.known
        if len(known) > 1_000_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.symbol(word)
        found = [(n, known[w]) for n, w in enumerate(words) if known[w]]
        if not any(s in (INSULT, HARM) for _, s in found):
            return Counter()
        state, last, counts = 0, 0, Counter()
        for n, symbol in [*found, (len(words), END)]:
            if n - last > REACH:
                state, out = self.machine[state, GAP]
                counts[out] += 1
            state, out = self.machine[state, symbol]
            counts[out] += 1
            last = n
        return Counter({p: counts[p] for p in PATTERNS if counts[p]})


def terms(word: str) -> list[str]:
    """The word and its stems, written with a star."""
    return [word, *(word[:n] + "*" for n in range(STEM[0], min(len(word), STEM[1]) + 1))]


def _text_terms(text: str | None) -> set[str]:
    return {term for word in set(TOKEN.findall((text or "").lower())) if word not in ".!?;:\n" and word not in CUES for term in terms(word)}


def _rows(make, kind: pa.Schema):
    """A function for ``mapInArrow`` from (text, label) to the rows of ``make``."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(make(*(c.to_pylist() for c in batch.columns)), kind.types)], schema=kind)
    return run


def _candidates(texts: DataFrame, most: int) -> list[str]:
    """Terms that stand in toxic texts much more often than in others, by a
    likelihood ratio. Of a word and its stem in the same texts the word counts."""
    def count(text, label):
        n, toxic = Counter(), Counter()
        for one, bad in zip(text, label):
            own = _text_terms(one)
            n.update(own)
            toxic.update(own if bad else ())
        return list(n), list(n.values()), [toxic[t] for t in n]

    kind = pa.schema([("term", pa.string()), ("n", pa.int64()), ("toxic", pa.int64())])
    share = texts.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return []
    rate = F.col("toxic") / F.col("n")
    part = lambda x, ratio: F.when(x > 0, x * F.log(ratio)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), rate / share) + part(F.col("n") - F.col("toxic"), (1 - rate) / (1 - share)))
    counted = texts.mapInArrow(_rows(count, kind), "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    # 12: a chance of about one in two thousand; at least a third of the texts must be toxic
    found = counted.where((F.col("n") >= 3) & (rate > share) & (F.col("toxic") * 3 >= F.col("n") + 1)).withColumn("ratio", ratio).where("ratio > 12")
    number = {r.term: r.n for r in found.orderBy(F.desc("ratio"), "term").limit(most).collect()}
    for term in sorted(number, key=len):
        for longer in range(STEM[0], len(term.rstrip("*")) + 1):
            stem = term[:longer] + "*"
            if stem != term and number.get(stem) == number.get(term, -1):
                del number[stem]
    return sorted(number)


def _weights(rows: DataFrame, sparse: bool):
    """(weights, offset) of a logistic model of ``rows(label, features)``."""
    model = LogisticRegression(regParam=0.0005 if sparse else 0.0001, elasticNetParam=float(sparse), maxIter=60, standardization=False)
    fitted = model.fit(rows.select("label", array_to_vector("features").alias("features")))
    return fitted.coefficients.toArray().tolist(), fitted.intercept


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", sample: int = SAMPLE) -> dict:
    """A model for :func:`score_toxicity` from at most ``sample`` texts of
    ``docs(key, text)`` whose ``label`` in ``labels(key, label)`` is 0 or 1. Rows
    without a label or key are ignored, and of rows with one key one counts.
    Without texts of both labels only threats and the made-up examples count."""
    spark = docs.sparkSession
    rated = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label in (0, 1) and key is not null")
    rated = bounded_sample(rated, sample, "key")  # so few that every executor can hold them, and no text is shuffled
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(rated), "key")
    texts = texts.dropDuplicates(["key"]).select("text", "label").repartition(spark.sparkContext.defaultParallelism).checkpoint()
    kind = pa.schema([("label", pa.float64()), ("features", pa.list_(pa.float64()))])
    tried = _candidates(texts, CANDIDATES)
    place = {term: n for n, term in enumerate(tried)}

    def stands(text, label):
        rows = []
        for one in text:
            row = [0.0] * len(place)
            words = Counter(TOKEN.findall(one.lower()))
            for word, n in words.items():
                for term in terms(word):
                    if term in place:
                        row[place[term]] = min(1.0, row[place[term]] + n / 3)
            rows.append(row)
        return label, rows

    insults = []
    if tried:
        weights, _ = _weights(texts.mapInArrow(_rows(stands, kind), "label double, features array<double>"), sparse=True)
        insults = [term for term, weight in zip(tried, weights) if weight > 0.1]

    def matched(text, label):
        found = map(Reader(insults).patterns, text)
        return label, [[float(f[p]) for p in PATTERNS] for f in found]

    word = next((t for t in insults if not t.endswith("*")), insults[0].rstrip("*") if insults else "idiot")
    made_up = spark.createDataFrame([(t.replace("{}", word), float(y)) for t, y in EXAMPLES], "text string, label double")
    weights, offset = _weights(texts.union(made_up).mapInArrow(_rows(matched, kind), "label double, features array<double>"), sparse=False)
    return {"insults": insults or ["idiot"], "weights": dict(zip(PATTERNS, weights)), "offset": offset}


RESULT = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("patterns", T.StringType())])


def score_toxicity(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and the
    ``patterns`` found in it, such as ``insult aimed at somebody: 2``.

    Whole texts are read, however long. A null or empty text matches nothing and
    has the score of a text without patterns. Equal texts have equal scores. A
    column of ``docs`` with the name of a new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        reader = Reader(model["insults"])

        def work(texts):
            found = [reader.patterns(t.decode()) if t else {} for t in texts]
            sums = [model["offset"] + sum(n * model["weights"][p] for p, n in f.items()) for f in found]
            return ([1 / (1 + math.exp(-max(-700.0, min(700.0, s)))) for s in sums],
                    [", ".join(f"{PATTERNS[p]}: {n}" for p, n in f.items()) for f in found])
        return work

    return map_texts(docs, RESULT, start, text, keep)
