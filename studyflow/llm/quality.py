"""Quality rules: an ordered list of threshold rules learned from labelled documents.

Sequential covering: a rule is grown as a conjunction of thresholds on a document's statistics until
it covers hardly any good document, pruned on labelled rows that it was not grown on, and kept if it
holds there. The rows it covers are set aside and the next rule is learned. The list becomes one
ordered Spark conditional expression, readable as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, held_out, map_texts, read, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = columns(n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long", n_repeat_words="long")

#: What the rules look at, as expressions over the counts of a document with words.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines_per_100_words": "100 * n_dup_lines / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
}


def repeated_words(words: list, window: int = 5) -> int:
    """Words that lie in a window of words occurring twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    if len(number) == len(codes):
        return 0
    found = codes[:n]
    for k in range(1, window):
        # Windows of k + 1 words, numbered anew so that the numbers stay small.
        found = np.unique(found * len(number) + codes[k:k + n], return_inverse=True)[1]
    repeated = np.bincount(found)[found] > 1
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + window, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def _count(texts: Iterator[list[str]]) -> Iterator[list[tuple]]:
    for batch in texts:
        rows = []
        for text in batch:
            words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
            rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                         duplicate_lines(text), repeated_words(words)))
        yield rows


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The counts of every whole text, beside the input's columns in ``row``; null texts count as empty."""
    return map_texts(docs, text, _count, COUNTS)


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``statistic <= value`` or ``statistic > value``."""

    statistic: str
    below: bool
    value: float

    def holds(self, data: dict[str, np.ndarray]) -> np.ndarray:
        x = data[self.statistic]
        return x <= self.value if self.below else x > self.value

    def __str__(self) -> str:
        return f"{STATISTICS[self.statistic]} {'<=' if self.below else '>'} {self.value!r}D"


Rule = list[Condition]


def _covers(rule: Rule, data: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(data)
    return rows


def _grow(data: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the condition of highest information gain until no good row is covered."""
    rule: Rule = []
    while len(rule) < most and (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best = (0.0, None)
        for name, x in data.items():
            for value in np.unique(np.quantile(x[rows], np.linspace(0.01, 0.99, 50))):
                for below in (True, False):
                    hit = rows & (x <= value if below else x > value)
                    q, m = (hit & bad).sum(), (hit & ~bad).sum()
                    gain = q * (np.log2((q + 1e-9) / (q + m + 1e-9)) - np.log2(p / (p + n))) if q else 0.0
                    best = max(best, (gain, Condition(name, below, float(value))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        rows = rows & best[1].holds(data)
    return rule


def learn_rules(data: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97, least: int = 5,
                most_rules: int = 12, most_conditions: int = 3) -> list[Rule]:
    """Rules that pick out ``bad`` rows, in the order in which they apply.

    Every third row is kept for pruning: trailing conditions go as long as a rule does no worse on
    these rows. A rule stays if at least ``precision`` of what it covers, over all rows, is bad and
    it covers ``least`` bad rows; learning stops at the first rule that fails.
    """
    left = np.ones(len(bad), dtype=bool)
    prune = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []

    def worth(rule: Rule) -> float:
        hit = _covers(rule, data, left & prune)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    while len(rules) < most_rules and (left & bad & ~prune).any():
        rule = _grow(data, bad, left & ~prune, most_conditions)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, data, left)
        if not rule or (hit & bad).sum() < least or (hit & bad).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left = left & ~hit
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that a document meets, null if it meets none."""
    out = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        out = out.when(F.expr(" AND ".join(map(str, rule))), F.lit(i))
    return out


def fit_rules(counts: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn from at most ``max_labelled`` labelled documents that pass the base rule, chosen by hash.

    ``counts`` has doc_id and the counts, ``labels`` doc_id and quality (1 good, 0 bad). Documents of
    the held-out fifth and null labels are not used. Without labels there are no rules.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    rows = (counts.where(~base_failed()).join(known, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
            .select("quality", *(F.expr(e).cast("double").alias(k) for k, e in STATISTICS.items())).toPandas())
    return learn_rules({k: rows[k].to_numpy() for k in STATISTICS}, (rows["quality"] == 0).to_numpy())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the base rule and by rules learned from the labelled ones.

    ``rule`` numbers the learned rule that rejects a document; ``kept`` is false for documents that
    fail either. Null texts have no words and fail the base rule.
    """
    counts = stored(text_counts(read(spark, root, "documents").select("doc_id", "text"))
                    .select("row.doc_id", *COUNTS.names), "text-counts")
    rule = rule_number(fit_rules(counts, read(spark, root, "labels")))
    return (counts.withColumn("base_failed", base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), rule))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
