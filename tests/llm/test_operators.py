"""Operators on small tables with odd rows, against brute force, round trips and libraries."""

import hashlib
import itertools
import os
import random
import re
import sys
import tracemalloc
from math import log10

import numpy as np
import pytest
import tiktoken
import tokenizers

import corpus_pipeline
from flightlens.llm import attention, byte_pair, personal_data, similarity_join
from flightlens.llm.credentials import find_secrets, train_forest
from flightlens.llm.decontaminate import find_contamination
from flightlens.llm.languages import identify_languages, learn_languages
from flightlens.llm.licences import scan_licences
from flightlens.llm.quality import rate_quality
from flightlens.llm.similarity_join import similar_documents
from flightlens.llm.token_counts import count_tokens

R = random.Random(5)
WORDS = "the of and ring stone river KLM mañana über 中文 a1 don't x-y".split()
SCHEMA = "doc_id long, text string, lang string, n_tokens string"


def prose(n):
    return "".join(R.choice(WORDS) + R.choice([" ", " ", "\n", ", ", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, wordless, one very long word, repeats and near copies."""
    base = [prose(60) for _ in range(6)]
    near = [b.replace("stone", "rock", 1) for b in base]
    return [None, "", " \n\t ", "...", "a" * 50_000, "one two", "one  TWO", *base, *base[:3], *near, prose(3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The added column ``n_tokens`` clashes with what some operators return."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "old") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return byte_pair.read_ranks(lines)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def alnum(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_contamination_equals_brute_force(spark, docs, texts):
    items = [("i1", " ".join(alnum(texts[7])[5:30])), ("i2", "one two"), ("i3", None), (None, " ".join(alnum(texts[8])[:13])), ("i2", "one two"), ("i4", "!")]
    windows = {}
    for item, text in items:
        words = alnum(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item)
    for block in (10, 10_000):
        found = by_id(find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), block_words=block))
        for i, text in enumerate(texts):
            words, hit, own = alnum(text), set(), set()
            for window, names in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        own |= names - {None}
            row = found[i]
            assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(own))
            assert row.items_sha256 == hashlib.sha256(",".join(sorted(own)).encode()).hexdigest()
            assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
            assert sum(b - a for a, b in row.removal_spans) == len(hit)


def test_similar_documents_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(similar_documents(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_shared_tokens_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9), (5, 9), (6, 9)], "id long, token long")
    found = similarity_join._shared(rows)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.id, r.members) for r in found.collect()) == [(1, 2), (2, 2), (4, 3), (5, 3), (6, 3)]


def test_groups_and_their_heads_take_one_shuffle(spark, capsys):
    """Sets 1, 2 and 3 share a token early on, 4 is much larger and 5 has it too late to be linked."""
    rows = [(7, 1, 100, 0), (7, 2, 100, 1), (7, 3, 101, 0), (7, 4, 900, 0), (8, 1, 100, 2), (8, 5, 100, 10), (9, 5, 100, 3)]
    tokens = spark.createDataFrame([(t, i, n << 32 | place) for t, i, n, place in rows], "token long, id long, at long")
    found = similarity_join._groups(tokens, 90)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {(r.id, r.members, r.head) for r in found.collect()} == {(1, 3, None), (2, 3, 1), (3, 3, 1)}


def test_members_outside_the_main_component_take_one_shuffle(spark, capsys):
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 3), (2, 4, 4), (2, 5, 4)], "group long, id long, component long")
    found = similarity_join._apart(rows)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.id, r.component, r.main) for r in found.collect()) == [(1, 1, 1), (2, 1, 1), (3, 3, 1)]


def test_many_texts_are_compared_with_one_in_parts(spark, monkeypatch):
    """Repeated rows and a text that differs too much; each part has the common text."""
    monkeypatch.setattr(similarity_join, "COMPARED", 2)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:200 - i]) for i in range(7)] + [" ".join(words[:100])]
    docs = spark.createDataFrame([*enumerate(texts)] * 2, "__id long, __text string")
    pairs = spark.createDataFrame([(i, 0) for i in range(1, 8)], "a long, b long")
    found = similarity_join._verified(docs, pairs, 3, 90)
    assert sorted({(r.a, r.b) for r in found.collect()}) == [(i, 0) for i in range(1, 7)]


def test_pipeline_drops_copies_with_scattered_changes(spark):
    words = [f"w{i}" for i in range(500)]
    changed = [f"new{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words), "en", "web", 0), (2, " ".join(changed), "en", "web", 0), (3, " ".join(words[::-1]), "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs.union(docs), "").collect()) == [1, 3]


def test_benchmark_passages_are_cut_from_long_documents(spark, scratch):
    """Made-up texts: one repeats the benchmark, one holds a passage of it, others are clean or empty."""
    item = " ".join(f"Item{i}" for i in range(15))
    own = [f"wörd{i}," for i in range(600)]
    texts = [item, " -- " + " ".join(own[:300]) + f" {item.upper()}! " + " ".join(own[300:]) + "\n", " ".join(own), "", None]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = by_id(corpus_pipeline.drop_contaminated(spark, docs, scratch))
    assert sorted(found) == [1, 2, 3, 4] and [found[i].text for i in (2, 3, 4)] == texts[2:]
    assert found[1].text == " -- " + " ".join(own) + "\n" and found[1].n_chars == len(found[1].text)


def test_pipeline_stages_on_odd_rows(spark, data_root):
    """Nulls, empty and repeated rows pass all stages; what is kept has ids once."""
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    found = corpus_pipeline.run(spark, f"{data_root}/odd").select("doc_id", "ids").collect()
    assert 0 < len(found) <= docs.count() and len({r.doc_id for r in found}) == len(found)


def test_byte_pairs_equal_the_library_and_round_trip(docs, texts, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_pair.Encoder(ranks)
    for _ in range(500):
        text = "".join(R.choice("aabethn  \n\t'sd1.,!é中\xa0\x1c ") for _ in range(R.randint(0, 40)))
        ids = encoder.encode([text])[0]
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    found = by_id(byte_pair.encode_texts(docs, ranks, with_ids=True))
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def made_up_words(n):
    """Distinct words of six to nine letters that no language has."""
    own = random.Random(9)
    return list({"".join(own.choices("abcdefghijklmnoprstuv", k=own.randint(6, 9))) for _ in range(n)})


def test_new_words_are_merged_together(ranks):
    """Encoding runs a few lines of Python a word, not some for each of its bytes."""
    encoder, lines = byte_pair.Encoder(ranks), 0
    text = " ".join(words := made_up_words(5_000))

    def count(frame, event, _):
        nonlocal lines
        lines += event == "line"
        return count

    sys.settrace(count)
    try:
        encoder.encode([text])
    finally:
        sys.settrace(None)
    assert lines < 20 * len(words)


def test_remembered_words_take_little_memory(ranks):
    """A worker keeps its encoder while other steps run in it."""
    encoder, words = byte_pair.Encoder(ranks), made_up_words(400_000)
    tracemalloc.start()
    try:
        for i in range(0, len(words), 20_000):
            encoder.encode([" ".join(words[i:i + 20_000])])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 60e6


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, texts, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = tokenizers.Tokenizer.from_str(definition)
    docs = docs.union(spark.createDataFrame([(99, "a <|endoftext|> b", "en", "")], SCHEMA))
    for _ in range(2):
        found = by_id(count_tokens(docs, definition, f"{scratch}/cache"))
        for i, text in [*enumerate(texts), (99, "a <|endoftext|> b")]:
            assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in texts}) + 1


def test_languages(spark):
    english, french = "the house of the river and stone ", "les maisons de la rivière et des pierres "
    rows = [(i, (english if i % 2 else french) * 5, "en" if i % 2 else "fr", "") for i in range(10)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    odd = spark.createDataFrame([(0, None, None, ""), (1, "", None, ""), (2, "12 !", None, ""), (3, "of the stone", None, ""),
                                 (4, english * 20 + french * 20, None, "")], SCHEMA)
    found = by_id(identify_languages(odd, model))
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert sorted(found[4].languages) == ["en", "fr"] and 0.3 < found[4].score < 0.7
    nothing = learn_languages(odd.where("false"))
    assert {r.lang_pred for r in identify_languages(odd, nothing).collect()} == {"und"}


def test_secrets_are_redacted_and_words_stay(spark):
    # made-up credentials
    key, word = "8f14e45fceea167a5a36dedd4bea2543aa11bb22", "internationalizationguidelines"
    rows = [(0, f'x token = "{key}" y', "", ""), (1, f"see {word} now", "", ""), (2, None, "", ""), (3, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = by_id(find_secrets(docs, train_forest(docs)))
    assert found[0].redacted_text == 'x token = "[SECRET]" y'
    assert [(s.start, s.end) for s in found[0].secret_spans] == [(11, 51)]
    assert [(found[i].n_secrets, found[i].redacted_text) for i in (1, 2, 3)] == [(0, rows[1][1]), (0, ""), (0, "")]


def test_small_languages_keep_their_trigrams(spark):
    letters = lambda abc: " ".join("".join(R.choices(abc, k=6)) for _ in range(20_000))
    rows = [(1, letters("abcdefghijklmnopqrstuvwxyz"), "en", ""), (2, letters("abcdefghijklmnopqrstuvwxyz"), "fr", ""),
            (3, "το σπίτι και το ποτάμι", "el", "")]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    found = by_id(identify_languages(spark.createDataFrame([(1, "το ποτάμι και το σπίτι", None, ""), (2, "中文", None, "")], SCHEMA), model))
    assert found[1].lang_pred == "el" and found[1].score > 0.9
    assert found[2].score == 0 and len(found[2].languages) == 3


def test_keys_without_a_credential_word_are_redacted(spark):
    # made-up credentials
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    rows = [(i, f'so token = "{k}" is' if i % 3 == 0 else f"we saw {k} there", "", "") for i, k in enumerate(keys)]
    rows += [(100 + i, f"an internationalization{w} text", "", "") for i, w in enumerate(["guide", "rules", "office"] * 20)]
    rows += [(200, "we saw Rk7mZ2xQ9vLw4TbY8sHd3NcF there", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for learned in (docs, docs.where("doc_id % 3 = 0")):  # with and without such keys to learn from
        found = by_id(find_secrets(docs, train_forest(learned)))
        assert [i for i, r in sorted(found.items()) if r.n_secrets] == [*range(60), 200]


def test_short_and_marked_secrets_are_redacted(spark):
    # made-up credentials
    rows = ["password=tiger4711 and", "DB_PASSWORD=Winter-2031-Regen now", 'pwd: "k#9.Lq!2v$Zr" end', "api_key = 'a8F3k2L9' end",
            "note: international rules", "the secret ingredients are", "date: 2031-05-17 or", "see https://example.org/documents here"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(rows)], SCHEMA)
    found = by_id(find_secrets(docs, train_forest(docs)))
    assert [found[i].redacted_text for i in range(len(rows))] == [
        "password=[SECRET] and", "DB_PASSWORD=[SECRET] now", 'pwd: "[SECRET]" end', "api_key = '[SECRET]' end", *rows[4:]]


def test_exact_personal_data_equals_the_plain_patterns():
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(R.choice(["a", "@", ".", "1", "25", "4111111111111111", "+", " ", "-", "b.c", "x@y.z", "1.2.3.4", "é", "("]) for _ in range(R.randint(1, 16)))
        expected = []
        for kind, rule in rules.items():
            for m in re.finditer(rule, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                        "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
                if good:
                    expected.append((*m.span(), kind))
        assert personal_data.exact_spans(text) == sorted(expected, key=lambda s: (s[0], personal_data.KINDS.index(s[2]))), text
    assert personal_data.exact_spans("1" * 200_000 + "a" * 200_000) == []


def test_loose_spans_equal_the_plain_patterns():
    """On made-up addresses and numbers."""
    rules = [r"[+(]?[0-9](?:[ ().:/-]{0,3}[0-9]){6,}", r"[\w.%+-]{1,64} ?[\[(] ?at ?[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[\w-]{1,63}){1,5}"]
    parts = ["(at)", " (at) ", "[at]", "( at )", "(at ", " [dot] ", "(dot)", ".", " ", "b.c", "jo", "é", "%", "x" * 40, "y" * 64, "1", "25", "(", "+", "020 7946 0018", "4000-1234", "/", "\n"]
    draw = random.Random(7)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 20)))
        expected = sorted((m.span() for rule in rules for m in re.finditer(rule, text)), key=lambda s: s[0])
        assert personal_data.loose_spans(text) == expected, text
    assert personal_data.loose_spans("") == []


def test_personal_data_patterns_skip_plain_words():
    """Each begins with a set of characters or a character that few words hold, so
    no place in a word is tried."""
    for pattern in (personal_data.IP, personal_data.CARD, personal_data.PHONE, personal_data.NUMBER, personal_data.AT):
        first = re.match(r"\\.|\[(?:\\.|[^\]])+\]", pattern.pattern)
        assert first and pattern.pattern[first.end()] not in "?*{" and not re.search(first[0], "plain words, é and _"), pattern.pattern


def test_personal_data_model_adds_spans_and_keeps_exact_ones(spark, docs):
    # made-up personal data
    rows = spark.createDataFrame([(100, "call (020) 7946 0018 or +1 (555) 010-4477, mail jo (at) example (dot) org", "", "")], SCHEMA)
    found = by_id(personal_data.find_personal_data(docs.union(rows), personal_data.train_model(docs.union(rows))))
    assert found[100].n_phone == 1 and "phone:24:41" in found[100].spans
    assert found[0].spans == found[1].spans == ""


def test_personal_data_model_learns_from_every_labelled_span(spark):
    """Made-up card numbers and dates, more than 20,000 of each."""
    made_up = [(f"card 4000 0000 0000 0002 and on 20{i:02d}-01-31 10:15:00, " * 300,) for i in range(80)] + [(None,)]
    spans = personal_data.labelled_spans(spark.createDataFrame(made_up, "text string")).collect()
    assert sum(r.n for r in spans if r.label == 1) == sum(r.n for r in spans if r.label == 0) == 80 * 300
    assert len(spans) < 20
    # a threshold counts each span, not each distinct one
    assert personal_data._threshold([(0.9, 1, 1.0), (0.8, 100, 50.0)], 0.9) == 0.9
    assert personal_data._threshold([(0.9, 1000, 1000.0), (0.8, 100, 50.0)], 0.9) == 0.8


def test_licences(spark):
    rows = ["Under the MIT License, mit-license", "the gnu generel public licence v2", "summit license", None, "", "CC BY! cc by"]
    found = by_id(scan_licences(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(rows)], SCHEMA)))
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (2, 2, 4, "mit")
    assert (found[1].base_labels, found[1].labels) == ("", "gpl") and 0.8 < found[1].score < 1
    assert [(found[i].n_base, found[i].labels) for i in (2, 3, 4)] == [(0, "")] * 3
    assert (found[5].n_base, found[5].last_word) == (2, 2)


def test_quality_counts_equal_brute_force(docs, texts):
    found = by_id(rate_quality(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 500 else None
        seen, lines = set(), 0
        for line in (text or "").split("\n"):
            lines += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
            seen.add(line)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), lines)
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert repeated is None or row.n_repeat_words == len(repeated)
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert not (row.base_failed and row.kept)


def test_perplexity_rejects_junk_and_monotonous_texts(spark):
    # made-up texts, some corrupted on purpose
    words = "stone river house garden window morning letter friend mountain winter silver market bridge captain".split()
    clean = lambda: " ".join(R.choices(words, k=120))
    marked = lambda: " ".join(w + R.choice(["$$$", "%%%", "&&&"]) for w in R.choices(words, k=120))
    junk = lambda: " ".join("".join(R.choices("qxzjkvwy#$%", k=6)) for _ in range(120))
    dull = lambda: " ".join(R.choices(["on", "onon", "ononon", "onononon", "ononononon", "onononononon"], k=60))
    rows = [(i, marked() if i % 10 == 0 else clean(), "en", "") for i in range(800)]
    rows += [(1000 + i, make(), "en", "") for i, make in enumerate([junk, junk, dull, dull])]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(800)], "doc_id long, quality int")
    found = by_id(rate_quality(spark.createDataFrame(rows, SCHEMA), labels=labels))
    assert not any(r.base_failed for r in found.values())
    assert not any(found[i].kept for i in [*range(0, 800, 10), *range(1000, 1004)])
    assert sum(found[i].kept for i in range(800) if i % 10) >= 0.95 * 720


def test_shares_within_a_class_sum_to_one():
    """For every subword before, seen or not; and pairs seen often are likely."""
    size, classes = 40, 8
    counts = np.array([R.randrange(50) for _ in range(size)])
    group, inner = attention.classes_of(counts, classes)
    pairs = np.array(sorted(R.sample(range((size - 5) * size), 200)))
    shares = attention.Shares(group, inner, pairs, np.array([R.randrange(1, 9) for _ in pairs]), classes)
    for before in range(size + 1):
        share = 10 ** shares.log10(np.full(size, before), np.arange(size))
        assert np.bincount(group, share, classes) == pytest.approx(np.ones(classes), abs=1e-5)
    none = attention.Shares(group, inner, pairs[:0], pairs[:0], classes)
    assert none.log10(np.zeros(size, int), np.arange(size)) == pytest.approx(inner)


def test_empty_tables(spark, docs, ranks):
    none = docs.where("false")
    for made in (similar_documents(none), byte_pair.encode_texts(none, ranks), scan_licences(none), rate_quality(none),
                 find_contamination(none, none.selectExpr("doc_id item_id", "text")), find_secrets(none, train_forest(none)),
                 personal_data.find_personal_data(none, personal_data.train_model(none))):
        assert made.count() == 0


def test_a_second_vocabulary_has_its_own_ids(docs, ranks):
    """The two differ in two entries alone."""
    first, second = sorted(t for t in ranks if t in (b" th", b"th", b" stone", b" river"))[:2]
    swapped = ranks | {first: ranks[second], second: ranks[first]}
    for used in (ranks, swapped):
        ids = {r.doc_id: r.ids for r in byte_pair.encode_texts(docs.where("text is not null"), used, with_ids=True).collect()}
        encoding = tiktoken.Encoding("x", pat_str=byte_pair.SPLIT, mergeable_ranks=used, special_tokens={})
        assert ids == {r.doc_id: encoding.encode_ordinary(r.text) for r in docs.where("text is not null").collect()}


def test_notices_with_repeated_parts(spark):
    """All texts within two errors are found, wherever the unharmed part stands."""
    notice = "banana banana banana"
    texts = ["bXnana bXnana banana", "banana bXnana bXnana", "bXnana banana bXnana", "bXnXna bXnana banana", "so banana banan banana it is"]
    rows = spark.createDataFrame([(i, t.lower()) for i, t in enumerate(texts)], "doc_id int, text string")
    found = by_id(scan_licences(rows, exact={}, notices={notice: "fruit"}, errors=2))
    assert [found[i].labels for i in range(5)] == ["fruit", "fruit", "fruit", "", "fruit"]


@pytest.mark.parametrize("in_table", [False, True])
def test_national_numbers_are_found_however_common(spark, docs, in_table):
    """Made-up phone numbers in a form that no exact rule covers; dates and prices stay."""
    calls = spark.createDataFrame([(n, f"You can ring (0{n % 80 + 20}) {7000 + n} {1234 + n} after lunch.", "", "") for n in range(1000, 1500)], SCHEMA)
    plain = spark.createDataFrame([(n, f"On 2024-01-{n % 28 + 1:02d} it cost {1000000 + n} in all.", "", "") for n in range(2000, 2100)], SCHEMA)
    learned = docs.union(plain).union(calls) if in_table else docs.union(plain)
    found = personal_data.find_personal_data(calls.union(plain), personal_data.train_model(learned)).collect()
    assert sum("phone" in r.spans for r in found if r.doc_id < 2000) >= 490
    assert sum(r.spans != "" for r in found if r.doc_id >= 2000) <= 2
