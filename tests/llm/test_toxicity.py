"""The clause grammar and its training. All insulting texts here are made up."""

import random

import pytest
from pyspark.sql import functions as F

from flightlens.llm import jobs, toxicity
from flightlens.llm.sampling import bounded_sample
from flightlens.llm.toxicity import Reader, grammar, learn_toxicity, score_toxicity


def test_composed_machine_writes_what_its_parts_write():
    """One pass of the machine equals five passes one after the other."""
    draw, machine = random.Random(1), grammar()
    for _ in range(500):
        line = [draw.choice("IHWYNR_.") for _ in range(draw.randint(0, 12))]
        state, got = 0, []
        for symbol in line:
            state, out = machine[state, symbol]
            got += [out] if out else []
        for part in (toxicity.INSULTS, toxicity.THREATS, toxicity.NEGATIONS, toxicity.REPORTS, toxicity.TARGETS):
            state, written = 0, []
            for symbol in line:
                state, out = part.get((state, symbol), (state, symbol))
                written += [out] if out else []
            line = written
        assert got == line


@pytest.mark.parametrize("text, found", [
    ("You are a moron.", "A"), ("What a moron!", "I"), ("You are not a moron.", "i"), ("She said he is a moron.", "j"),
    ("I will kill you.", "B"), ("They kill time.", ""), ("He wrote that they will kill you.", "k"), ("Not you. What a moron", "I"),
    ("moron moron", "IC"), ("You and all of the people here saw a moron", "I"), ("", ""), ("Oxymoron", ""), ("MORONIC plan", "I")])
def test_patterns_of_clauses(text, found):
    assert "".join(sorted(Reader(["moron", "moroni*"]).patterns(text).elements())) == "".join(sorted(found))


def test_learns_insults_and_scores_odd_rows(spark):
    draw = random.Random(3)
    plain = ["tree", "river", "house", "cloud", "stone", "walk", "green", "paper", "window", "bread"]
    rows = [(" ".join(draw.choices(plain, k=20) + ["blorf", "zub" + draw.choice("aeiou") * 2] * (n % 5 == 0)), int(n % 5 == 0)) for n in range(300)]
    table = spark.createDataFrame([(n, *row) for n, row in enumerate([*rows, (None, 1), ("blorf", None)])], "k int, text string, toxic int")
    model = learn_toxicity(table, table, "k", "toxic")
    assert {"blorf"} & set(model["insults"]) or {"zub*"} & set(model["insults"])
    odd = [(1, None, "x"), (2, "", "x"), (3, "you blorf, you zubaa, blorf zubee", "x"), (3, "you blorf, you zubaa, blorf zubee", "x"),
           (4, "river " * 200_000 + "blorf zubaa blorf zubii", "x"), (5, "green trees", "x")]
    got = score_toxicity(spark.createDataFrame(odd, "doc_id int, text string, SCORE string"), model).orderBy("doc_id").collect()
    score = [r["score"] for r in got]
    assert score[0] == score[1] == score[5] < 0.3 and min(score[2:5]) > 0.7 and score[2] == score[3]
    nothing = learn_toxicity(table.limit(0), table.limit(0), "k", "toxic")
    assert score_toxicity(spark.createDataFrame(odd, "doc_id int, text string, x string").limit(0), nothing).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = jobs.toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] > 2 * found.get((1, 0), 0) and found.get((0, 1), 0) * 50 < found[0, 0]


def test_bounded_sample_keeps_equal_rows_together(spark):
    rows = spark.range(20_000).select((F.col("id") % 5000).alias("k"), F.when(F.col("id") < 7000, "hot").otherwise(F.col("id").cast("string")).alias("t"))
    taken = bounded_sample(rows, 5000, "t")
    assert 4000 < taken.count() <= 5000 and taken.where("t = 'hot'").count() == 0
    assert bounded_sample(rows, 20_000, "t").count() == 20_000
