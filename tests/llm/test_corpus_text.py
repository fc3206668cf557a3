"""Near-duplicates, repeated passages, quality rules, toxicity and personal data, against plain versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from studyflow.llm import near_text, personal_data, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(count: int = 260, seed: int = 5) -> list[tuple]:
    """Invented words, with copies, edited copies, shared passages, and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 6))) for _ in range(400)]
    texts: list = [None, "", " \n", "One", "one two", "ONE two", "x" * 49, "y" * 50, "y" * 120, "ab " * 300]
    while len(texts) < count:
        kind = r.random()
        if kind < 0.5 or len(texts) < 40:
            texts.append(" ".join(r.choices(words, k=r.randint(1, 160))))
        else:
            parts = (r.choice(texts[10:]) or "x").split(" ")
            for _ in range(r.choice((0, 1, 2, 8))):
                parts[r.randrange(len(parts))] = r.choice(words)
            texts.append(" ".join(parts[:r.choice((len(parts), 40))]))
    ids = r.sample(range(10_000), count)
    return [(i, t, "en", r.choice(["a", "b", None]), None) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS)


def word_sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent,most_rows", [(3, 85, 1500), (5, 80, 7)])
def test_near_duplicates_match_all_pairs(docs, size, percent, most_rows):
    sets = {i: word_sets(t, size) for i, t, *_ in made_up_texts()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_text.near_duplicates(docs, size, percent, most_rows=most_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == \
        {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(set(root.values())) < len(root) - 20


def test_rows_with_the_same_id_and_text_stay_once(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (None, "a b c"), (None, "d"), (3, None), (3, None)]
    got = near_text.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 'a b c')", "(3, None)", "(None, 'a b c')", "(None, 'd')"]


def test_quality_counts(spark):
    line = "a b c d e"
    rows = [("x", f"{line}\n{line}\n\n \n{line} f"), ("none", None), ("symbols", "#a $b%\x0bc|")]
    got = {r["row"]["k"]: tuple(r)[1:] for r in quality.text_counts(
        spark.createDataFrame(rows, "k string, text string")).collect()}
    assert got == {"x": (16, 16, 0, 1, 15), "none": (0, 0, 0, 0, 0), "symbols": (3, 7, 4, 0, 0)}


def test_quality_rules_find_a_planted_rule():
    r = np.random.default_rng(2)
    data = {k: r.random(3000) for k in quality.STATISTICS}
    bad = (data["symbols_per_word"] > 0.7) & (data["word_length"] <= 0.5)
    rules = quality.learn_rules(data, bad)
    hit = np.zeros(3000, dtype=bool)
    for rule in rules:
        hit |= quality._covers(rule, data, np.ones(3000, dtype=bool))
    assert (hit & bad).sum() > 0.95 * bad.sum() and (hit & ~bad).sum() < 0.03 * hit.sum()


def test_folding_undoes_substitutions():
    assert toxicity.fold("An 1d10t, l0ser! the%%% pаthetic\n cl0wn$$$") == " an idiot loser the pathetic clown"


def test_exceptions_outweigh_the_words_in_them():
    model = toxicity.Model({" clown": 4.0}, ("clown fish",))
    found = model.automaton()
    assert toxicity.measures(toxicity.fold("a clown fish"), found) == (0.0, 0.0)
    assert toxicity.measures(toxicity.fold("a clown"), found)[0] > 1


@pytest.mark.parametrize("scale,least", [("sf0.1", 0.85)])
def test_toxicity_and_quality_on_documents_held_out(spark, scale, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    found = rows[rows["predicted"] == 1]
    assert (rows[rows["toxic"] == 1]["predicted"]).mean() > least and (found["toxic"] == 1).mean() > 0.95
    rows = quality.document_quality(spark, root).join(labels, "doc_id").toPandas()
    assert rows[(rows["quality"] == 1) & ~rows["base_failed"]]["kept"].mean() > 0.99


def test_strict_personal_data():
    # Made up for the test: no real addresses or numbers.
    text = ("é a.b@c.example.org x@y 10.0.0.300 10.0.0.30 4111 1111 1111 1111 4111 1111 1111 1112 "
            "+1 (202) 555-0100 +12 34")
    found = [(k, text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.30"), ("phone", "+1 (202) 555-0100")]
    assert personal_data.strict_spans("no 4111-1111-1111-1111.") == [("card", 3, 22)]


def test_addresses_match_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choices("ab.@- é", k=25))
        assert [m.span() for m in plain.finditer(text)] == [s[1:] for s in personal_data.emails(text)]


def test_selected_candidates_are_precise_on_new_examples():
    trees, least = personal_data.fit()
    x, y = personal_data._examples(99, 1500)
    chosen = trees.margin(x) >= [least[personal_data.KINDS[int(k)]] for k in x[:, 0]]
    assert y[chosen].mean() > 0.97 and chosen[y == 1].mean() > 0.9


@pytest.mark.parametrize("size", [513, 1700, 20_000])
def test_long_secrets_are_redacted_whole(size):
    # A made-up key in one line of base64.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    key = "".join(random.Random(size).choices(letters, k=size)) + "=="
    text = f"the private key {key} is old"
    _, spans = personal_data.all_spans(text, *personal_data.fit())
    assert personal_data.redact(text, spans) == "the private key [SECRET] is old"
    path = "/".join(["some", "folder", "names"] * (size // 18)) + "/12"
    assert not personal_data.all_spans(f"see {path} there", *personal_data.fit())[1]


def test_secrets_of_letters_alone_are_redacted():
    # Made-up passwords, and words that are none.
    model = personal_data.fit()
    for secret in ("qwzxkjhgfrtplmnbvcxzasdfg", "qWzxkJhgfRtplMnbvcxZasdfg"):
        text = f"password: {secret} is old"
        assert personal_data.redact(text, personal_data.all_spans(text, *model)[1]) == "password: [SECRET] is old"
    for text in ("key internationalization and authentication", "the password administratorenhandbuch", "donaudampfschifffahrt"):
        assert not personal_data.all_spans(text, *model)[1]


def test_toxic_words_of_any_length_are_learned(spark):
    # A made-up insult of 60 letters.
    word = "grzmblfx" * 7 + "ugly"
    rows = [(i, f"you {word} there" if i % 2 else "a calm and plain text") for i in range(400)]
    labels = spark.createDataFrame([(i, None, i % 2) for i in range(400)], "doc_id long, quality int, toxic int")
    assert f" {word}" in toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"), labels).lexicon


def test_redaction_keeps_columns_and_nulls(spark):
    # A made-up credential.
    rows = [(1, 'say token = "0f3a9b77c1d2e4f5a6b7c8d9" now', 7), (2, None, 7), (3, "plain words", 7)]
    got = personal_data.redacted_documents(spark.createDataFrame(rows, "doc_id long, text string, spans int"))
    assert sorted(map(tuple, got.collect())) == [(1, 'say token = "[SECRET]" now', 7), (2, None, 7), (3, "plain words", 7)]


def test_no_labels_no_rejections(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == docs.count()
    assert quality.fit_rules(quality.text_counts(docs).select("row.doc_id", *quality.COUNTS.names), labels) == []
