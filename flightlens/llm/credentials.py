"""Secret scan: a random forest removes false positives from the candidates.

Runs on DataFrame functions alone. The text is cut at its candidates, so each
keeps its place and neighbours; the fitted trees become one column expression.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.trees import read_trees

NAMES = "token|secret|passw(?:or)?d|pwd|api.?key|access.?key|credential|auth"
CREDENTIAL = rf"(?i)({NAMES})\W{{0,12}}$"
ASSIGNED = r"[=:]\s*[\"']?$"
#: A value of 8 or more characters after an assignment or a credential's name,
#: up to its closing quote or the next space; anywhere else, a long run without marks.
CANDIDATE = (rf"(?<=[\s\"'=:])(?=\S{{8}})(?!//)(?:(?<=[=:]\s{{0,3}}[\"']?)|(?<=(?i:{NAMES})\W{{1,12}}))"
             r"(?:(?<=\")[^\s\"]{8,}(?=\")|(?<=')[^\s']{8,}(?=')|[^\s\"'<>]{8,})"
             r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![\w\"']))?")
#: Formats in which services issue keys; they label a candidate as a secret.
KEY = (r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsru]_[A-Za-z0-9]{36}|sk[_-][A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}"
       r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}[.][A-Za-z0-9._-]+|(?=[0-9]*[a-f])(?=[a-f]*[0-9])(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}))$")
#: Words without digits or inner capitals, and numbers or lines without letters.
PLAIN = r"^(?:[^0-9\p{Lu}]*+|[^0-9\p{Ll}]*+|[^0-9\p{L}]*+\p{Lu}[^0-9\p{Lu}]*+|[^\p{L}]*+)$"
#: Frequent letter pairs of written language; random keys have few of them.
PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|nt|ou|de|qu|ch|le|la|ei|ie|ge|un|ra|co"
#: Labelled findings that are used for one training, at most.
SAMPLE = 20_000

#: Made-up findings (text before, candidate, secret or not), so that every
#: training knows both classes and short values.
EXAMPLES = [
    ("secret_key: ", "Zk3vQ9xT7bLw2RmY8sHd5NcF", 1.0), ("the value ", "9f3a7c1e5b8d2046af13ce79b5d80e2461fa93bc", 1.0),
    ("password=", "q7Xw-2Lp9_Vt4Zr8Km3Bn6Ys", 1.0), ("and ", "Hw4Kz9Qb7TxR2mVc8LpN", 1.0), ("then ", "xT7/bLw2Rm+Y8sHd5NcFq1Zk3vQ9", 1.0),
    ("password=", "hunter2024", 1.0), ("password: ", "Sommer!2023", 1.0), ("pwd = '", "p@ss.W0rd#9", 1.0), ("api_key=", "k3J9x2Lq", 1.0),
    ("passwd=", "tr0ub4dor&3", 1.0), ("password=", "sunshine", 1.0), ("secret: \"", "x9$Lq.2v!Zr8", 1.0),
    ("password=", "Blue-Horse-77-Lamp", 1.0), ("DB_PASSWORD=", "correct-horse-battery-staple", 1.0), ("auth: ", "Paris.1998.Finale", 1.0),
    ("see /usr/share/", "documentation/reference/index", 0.0), ("a ", "counterrevolutionaries", 0.0),
    ("line ", "------------------------------", 0.0), ("note: ", "afterwards,", 0.0), ("the secret ", "ingredients", 0.0),
    ("date: ", "2024-05-17", 0.0), ("start = ", "12:30:45.000", 0.0), ("token = ", "tokenizer.encode(text)", 0.0),
    ("href=\"", "index.html", 0.0), ("class=\"", "col-md-12", 0.0), ("version: ", "10.4.2-beta", 0.0), ("password = ", "get_password(user)", 0.0),
]
#: How many findings of the table one made-up finding counts for.
WEIGHT = 20.0


def _features(before: Column, found: Column, after: Column) -> Column:
    """Length, character transitions, dictionary coverage, path, neighbouring words and calls of functions."""
    length = F.length(found).cast("double")
    share = lambda pattern: F.regexp_count(found, F.lit(pattern)) / length
    return F.array(
        length, share("[0-9]"), share("[A-Z]"),
        share("(?<=[a-z])(?=[0-9A-Z])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"),
        F.length(F.regexp_replace(F.lower(found), PAIRS, "")) / length,
        share("[/_=-]"), (before.rlike(r"[/.:\\]$") | after.rlike(r"^[/.]")).cast("double"),
        before.rlike(CREDENTIAL).cast("double"), before.rlike(ASSIGNED).cast("double"),
        found.rlike(r"\w[(\[]").cast("double"))


def _cut(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the candidates and the stretches of text around them."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumns({"__found": F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0)),
                             "__around": F.split(whole, CANDIDATE, -1)})


def _each(make) -> Column:
    """``make(before, found, after)`` for every candidate of a row."""
    before = lambda i: F.concat(F.coalesce(F.get("__found", i - 1), F.lit("")), F.get("__around", i))
    return F.transform("__found", lambda found, i: make(F.right(before(i), F.lit(40)), found,
                                                        F.left(F.get("__around", i + 1), F.lit(8))))


def train_forest(docs: DataFrame, text: str = "text", trees: int = 15, depth: int = 5, sample: int = SAMPLE) -> str:
    """Fit the forest and return it as text.

    The labels come from the candidate's own form: the known formats of keys are
    secrets, plain words and numbers are not, and all others stay out of the
    training, as do plain values assigned to a credential's name. A key is one
    wherever it stands, so it is also learned without its neighbours, and cut
    short as a password. Keys are drawn 50 times as readily as others, up to
    ``sample`` findings in all.
    """
    def labelled(b, f, a):
        key = F.when(f.rlike(KEY), 1.0)
        short = F.right(f, (F.pmod(F.xxhash64(f), F.lit(12)) + 8).cast("int"))
        plain = f.rlike(PLAIN) & ~(b.rlike(CREDENTIAL) & b.rlike(ASSIGNED))
        row = lambda features, label: F.struct(f.alias("found"), features.alias("features"), label.alias("label"))
        return F.array(row(_features(b, f, a), F.when(plain, 0.0).otherwise(key)), row(_features(F.lit(" "), f, F.lit(" ")), key),
                       row(_features(F.lit("password="), short, F.lit(" ")), key))

    found = _cut(docs.select(text), text).select(F.explode(F.flatten(_each(labelled))).alias("x")).where("x.label is not null")
    order = F.pmod(F.xxhash64("x.found"), F.lit(1 << 40)) / F.when(F.col("x.label") > 0, 50.0).otherwise(1.0)
    rows = found.orderBy(order, "x.found").limit(sample).select("x.features", "x.label", F.lit(1.0).alias("weight"))
    made_up = docs.sparkSession.createDataFrame(EXAMPLES, "before string, found string, label double")
    rows = rows.union(made_up.select(_features(F.col("before"), F.col("found"), F.lit("")), "label", F.lit(WEIGHT))).checkpoint()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=1, weightCol="weight")
    return forest.fit(rows.select(array_to_vector("features").alias("features"), "label", "weight")).toDebugString


def forest_share(forest: str, features: Column) -> Column:
    """The share of trees that call a candidate a secret."""
    def column(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, limit, low, high = node
        return F.when(features[feature] <= limit, column(low)).otherwise(column(high))

    trees = [column(root) for _, root in read_trees(forest)]
    return sum(trees[1:], trees[0]) / len(trees)


def find_secrets(docs: DataFrame, forest: str, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``n_candidates``, ``n_secrets``, ``secret_spans`` ([start,
    end) in characters) and ``redacted_text``, where each secret is ``[SECRET]``.

    Null and empty texts have no candidates and an empty redacted text. Columns
    of the input with these names are replaced.
    """
    scored = _cut(docs, text).withColumn("__features", _each(_features)).withColumn(
        "__secret", F.transform("__features", lambda x: forest_share(forest, x) >= least))
    place = F.transform("__found", lambda f, i: F.aggregate(F.slice("__around", F.lit(1), i + 1), F.lit(0), lambda s, x: s + F.length(x))
                        + F.aggregate(F.slice("__found", F.lit(1), i), F.lit(0), lambda s, x: s + F.length(x)))
    spans = F.filter(F.transform("__found", lambda f, i: F.when(F.get("__secret", i), F.struct(
        F.get("__place", i).alias("start"), (F.get("__place", i) + F.length(f)).alias("end")))), lambda x: x.isNotNull())
    parts = F.transform("__around", lambda x, i: F.concat(x, F.when(i >= F.size("__found"), "").when(
        F.get("__secret", i), "[SECRET]").otherwise(F.get("__found", i))))
    return (scored.withColumn("__place", place).withColumns({
        "n_candidates": F.size("__found").cast("long"),
        "n_secrets": F.size(F.filter("__secret", lambda x: x)).cast("long"),
        "secret_spans": spans, "redacted_text": F.array_join(parts, "")})
        .drop("__found", "__around", "__features", "__secret", "__place"))
