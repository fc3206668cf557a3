"""Toxicity: a weighted lexicon, matched by Aho-Corasick on folded text and normalised by length.

Folding maps look-alike letters of other alphabets and digits or signs that stand for letters
("1d10t") to plain letters. Lexicon entries are beginnings of words, so that inflected and compound
forms match too. Entries, their weights, the phrases in which they are harmless, and the weight of a
text's total in its score are all learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, held_out, map_texts, read, stored

#: Letters of other alphabets that look like the Latin letters below them.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһӏνοαιτκρυεηωɡ",
                           "aeopcyxijsdhlvoaitkpuenwg")
LOOKALIKES |= {0xFF41 + i: chr(97 + i) for i in range(26)}
#: Digits and signs that stand for letters.
SUBSTITUTES = str.maketrans("0134578@$!", "oieastbasi")
OTHER = re.compile(r"[^\x00-\xff]")
#: Digits or signs before a letter; they stand for letters within a word or at its beginning.
SUBSTITUTED = re.compile(r"[0134578@$!]+(?=[^\W\d_])")
BETWEEN = re.compile(r"[\W\d_]+")
#: Latin-1 bytes: lower-case letters stay, all else becomes a space.
LATIN = bytes(c if chr(c).isalpha() else 32 for c in range(256))
PREFIXES = range(3, 9)


def fold(text: str) -> str:
    """Lower-case words with plain letters, each after one space."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES) if OTHER.search(text) else text
    text = SUBSTITUTED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    try:
        words = text.encode("latin-1").translate(LATIN).decode("latin-1").split()
    except UnicodeEncodeError:
        words = BETWEEN.sub(" ", text).split()
    return " " + " ".join(words)


@dataclass(frozen=True)
class Model:
    """``lexicon``: weight by word beginning, led by a space. ``exceptions``: phrases that weigh nothing.
    ``scale``: intercept and weights of a text's two measures in the logistic score."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = ()
    scale: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in {**self.lexicon, **{f" {fold(p).strip()}": 0.0 for p in self.exceptions}}.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found


def measures(folded: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Total weight of the longest entries found, and the same per hundred words, as logarithms."""
    if not len(automaton):
        return 0.0, 0.0
    total = sum(weight for _, weight in automaton.iter_long(folded))
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ")))


def _score(model: Model):
    def run(texts: Iterator[list[str]]) -> Iterator[list[tuple]]:
        automaton, (bias, of_total, of_share) = model.automaton(), model.scale
        for batch in texts:
            rows = []
            for text in batch:
                total, share = measures(fold(text), automaton)
                z = bias + of_total * total + of_share * share
                rows.append((total, share, 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))))
            yield rows
    return run


def toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """total, share and score (0 to 1) of every whole text, beside the input's columns in ``row``.

    Null and empty texts have no matches and score as such."""
    return map_texts(docs, text, _score(model), columns(total="double", share="double", score="double"))


def _word_beginnings(entries: frozenset[str] | None = None):
    """Beginnings of a text's words, and its whole words, each once; only ``entries`` if given."""
    def run(texts: Iterator[list[str]]) -> Iterator[list[tuple]]:
        for batch in texts:
            rows = []
            for text in batch:
                words = {w for w in fold(text).split() if len(w) > 2}
                found = words.union(w[:n] for w in words for n in PREFIXES)
                rows.append((sorted(found if entries is None else found & entries),))
            yield rows
    return run


def _phrases(entries: list[str]):
    """Two-word phrases around each lexicon match."""
    def run(texts: Iterator[list[str]]) -> Iterator[list[tuple]]:
        starts = tuple(x.strip() for x in entries)
        for batch in texts:
            rows = []
            for text in batch:
                words = fold(text).split()
                at = [i for i, w in enumerate(words) if w.startswith(starts)] if starts else []
                rows.append((sorted({" ".join(words[j:j + 2]) for i in at for j in (i - 1, i)
                                     if 0 <= j < len(words) - 1}),))
            yield rows
    return run


def _frequencies(sample: DataFrame, function) -> DataFrame:
    """In how many toxic and other texts each item occurs."""
    items = map_texts(sample, "text", function, columns(items="strings"))
    toxic = F.col("toxic")
    return (items.select(F.explode("items").alias("item"), F.col("row.toxic").alias("toxic"))
            .groupBy("item").agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("other")))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000, max_entries: int = 5_000) -> Model:
    """Learn a model from at most ``max_labelled`` labelled documents, chosen by hash of their id.

    Rows of the held-out fifth, and null labels, are not used. Three quarters of the rest give the lexicon,
    one quarter the weight of its matches. An entry has to occur in toxic texts far
    more often than chance allows; its weight is its log odds. Of more than ``max_entries``, those that chance explains
    least are kept, and of the phrases that weigh nothing the most frequent ones. Without toxic labels the lexicon is
    empty and every text scores low.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    learn, check = sample.where(F.xxhash64("doc_id") % 4 != 0), sample.where(F.xxhash64("doc_id") % 4 == 0)
    size = {r["toxic"]: r["count"] for r in learn.groupBy("toxic").count().collect()}
    n1, n0 = size.get(1, 0), size.get(0, 0)
    if not n1 or not n0:
        return Model({})
    base = n1 / (n1 + n0)
    common = (_frequencies(learn.where("toxic = 1"), _word_beginnings()).where(F.col("toxic") >= 4)
              .orderBy(F.desc("toxic"), "item").limit(20 * max_entries).toPandas())
    a, b = F.col("toxic"), F.col("other")
    # Likelihood ratio of the split between toxic and other texts against the overall one.
    surprise = 2 * (a * F.log(a / (a + b) / base) + F.when(b > 0, b * F.log(b / (a + b) / (1 - base))).otherwise(0))
    odds = F.log((a + 0.5) / (n1 + 1) / ((b + 0.5) / (n0 + 1)))
    entries = (_frequencies(learn, _word_beginnings(frozenset(common["item"])))
               .where((a > 4 * b) & (surprise > 20)).select("item", odds.alias("weight"), surprise.alias("surprise"))
               .orderBy(F.desc("surprise"), "item").limit(max_entries).toPandas())
    lexicon = {f" {item}": float(weight) for item, weight in zip(entries["item"], entries["weight"])}
    harmless = (_frequencies(learn, _phrases(list(lexicon))).where((b >= 5) & (b > 10 * a))
                .orderBy(F.desc("other"), "item").limit(max_entries).toPandas())
    model = Model(lexicon, tuple(harmless["item"]))
    seen = toxicity(check, model).select("row.toxic", "total", "share").toPandas()
    return Model(lexicon, model.exceptions,
                 _logistic(seen[["total", "share"]].to_numpy(), seen["toxic"].to_numpy(dtype=float)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> tuple[float, float, float]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return tuple(map(float, w))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labelled ones.

    ``held_out`` marks the fifth of all ids that the model has not learned from.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    return toxicity(docs, fit(docs, read(spark, root, "labels"))).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more."""
    return toxicity(docs, fit(docs, labels)).where(F.col("score") < 0.5).select("row.*")
