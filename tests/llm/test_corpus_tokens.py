"""Sentence pieces, collocations, fill-in-the-middle and packing's tokens, each against a plain version."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from studyflow.llm import fill_in_middle, packing, phrases, sentence_pieces
from studyflow.llm.common import read

# Made-up texts with odd white space, signs and characters outside the vocabularies.
ODD_TEXTS = ["", " ", "  two  spaces\t\n\n", "The cat.", "The cat.", None, "▁ marks ▁▁", "\x00 é é 中文 😀 \U000e0001",
             "<s> </s> <0x41> <P>", "a" * 5000, "ab" * 3000, "\n" * 40]


@pytest.fixture(scope="module")
def encoder():
    return sentence_pieces.MergeEncoder(sentence_pieces.model_file(), most=500)


def test_pieces_equal_those_of_the_library(encoder):
    r = random.Random(11)
    known = list(encoder.ids)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(r.choice("aaabcdeehinorst  ▁\n.é中😀<>0") for _ in range(r.randint(0, 30))) for _ in range(5000)]
    texts += ["".join(r.choice(known) for _ in range(r.randint(1, 6))) for _ in range(5000)]
    for text in texts:
        assert encoder.encode(text).tolist() == encoder.model.encode(text), repr(text)


def test_documents_are_encoded_whole_and_decoded(spark, odd_dir, encoder):
    docs = read(spark, odd_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    got = sentence_pieces.document_pieces(spark, odd_dir).collect()
    assert len(got) == docs.count()
    for row in got:
        ids = encoder.model.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(encoder.model.decode(ids).encode()).hexdigest()


def test_clashing_columns_and_empty_tables_of_pieces(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 3)], "doc_id long, text string, ids string, row int")
    ids = sentence_pieces.encoded(docs, sentence_pieces.model_file())
    [row] = sentence_pieces.decoded(ids, sentence_pieces.model_file()).collect()
    assert row["text"] == "a b" and row["row"]["row"].asDict() == {"doc_id": 1, "text": "a b", "ids": "x", "row": 3}
    assert sentence_pieces.encoded(docs.limit(0), sentence_pieces.model_file()).count() == 0


def plain_collocations(docs, minimum, most):
    """Collocations by counting every phrase of every text."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for part in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", part)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if a >= minimum and len(p) > 1}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if a >= found[p[i:i + n]]}
        rows = []
        for p in found.keys() - inside:
            score, k = min((1000 * found[p] * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, filter_bits, most", [(1 << 25, 27, 2000), (50_000, 10, 7)])
def test_collocations_match_counts_of_all_phrases(monkeypatch, spark, odd_dir, shard_bytes, filter_bits, most):
    monkeypatch.setattr(phrases, "PLACES", 1000 if most == 7 else phrases.PLACES)
    docs = read(spark, odd_dir, "documents").repartition(5)
    got = phrases.collocations(docs, 20, most=most, shard_bytes=shard_bytes, filter_bits=filter_bits)
    want = plain_collocations(docs.select("lang", "text").collect(), 20, most)
    assert want and sorted(map(tuple, got.collect())) == want


def test_collocations_of_odd_texts(spark):
    rows = [(None, t) for t in ODD_TEXTS] * 3 + [("x", "A b a b a b, a b")] * 2
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, phrases.collocations(docs, 2).collect()))
    assert got == plain_collocations(rows, 2, 2000)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_frequent_phrases_are_spelled_out_once_after_counting(spark):
    texts = ["a b c d e f g h i j", "b c d e f g h i, a b", "a a a a a a a a a a a"] * 2  # made up for the test
    docs = spark.createDataFrame([("x", t) for t in texts], "lang string, text string").repartition(4)
    found = phrases.frequent_phrases(docs, 4, longest=9, shard_bytes=1, filter_bits=8)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()  # no shard's phrases are shuffled as text
    parts = [p.split() for t in texts for p in t.split(",")]
    want = Counter(" ".join(p[i:i + n]) for p in parts for n in range(1, 10) for i in range(len(p) - n + 1))
    want = {(p, len(p.split()), n) for p, n in want.items() if n >= 4} | {("", 0, sum(map(len, parts)))}
    got = [(r["phrase"], r["size"], r["n"]) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


def plain_middle(number, text, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = hashlib.sha256(f"{seed}:{'' if number is None else number}".encode()).hexdigest()
    first, second, _, order = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if order % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece", [3, 1 << 16])
def test_texts_are_rearranged_and_restored(monkeypatch, spark, odd_dir, piece):
    monkeypatch.setattr(fill_in_middle, "PIECE_CHARS", piece)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "one\ntwo<\nS>three"), (3, "one\ntwo<\nS>three"), (None, "a\nb\nc")]
    rows += [tuple(r) for r in read(spark, odd_dir, "documents").select("doc_id", "text").limit(100 if piece == 3 else 1000).collect()]
    pieces = fill_in_middle.rearranged(spark.createDataFrame(rows, "doc_id long, text string"))
    want, texts = [], []
    for number, text in rows:
        *about, output = plain_middle(number, text)
        want.append((number, *about, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or ""))))
        texts.append((number, about[1], output))
    assert sorted(map(tuple, fill_in_middle.digests(pieces).collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, fill_in_middle.texts(pieces).collect()), key=str) == sorted(texts, key=str)


def test_no_texts_to_rearrange(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.digests(fill_in_middle.rearranged(docs)).count() == 0
    assert packing.pack(docs, packing.tokenizer_file()).count() == 0


def test_words_with_separate_accents_have_the_tokenizers_ids():
    words, r = packing.WordTokenizer(packing.tokenizer_file()), random.Random(5)
    texts = ["café", "naïve, café."]
    texts += ["".join(r.choice("aecń̈ \n.,!-'<>ßÀÉ´¨1​") for _ in range(r.randint(1, 12))) for _ in range(3000)]
    for text, ids in zip(texts, words.encode(texts)):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
